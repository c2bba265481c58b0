"""Named jobs. Every job takes (spark, source_dir), where source_dir is the
folder holding the input tables as Parquet, and returns its result DataFrame."""
