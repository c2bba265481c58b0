"""Reading the landed customer feed from JSON.

Loads land as folders of JSON documents of any layout. They are read with a
declared schema -- never inferred -- so a field whose raw form mixes numbers and
text cannot change type between loads. A load's time comes from its folder or
file name (``load_ts=YYYYMMDDTHHMMSS``), read from each record's source path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow.sources.json_documents import read_records
from cellflow.sources.tables import FEED_COLUMNS, FEED_SCHEMA

CORRUPT = "_corrupt_record"
LOAD_TAG = r"load_ts=(\d{8}T\d{6})"


def load_folder_name(ts_text: str) -> str:
    """Folder name for a load time given as 'YYYYMMDDTHHMMSS'."""
    return f"load_ts={ts_text}"


def load_time_from_path(path: Column) -> Column:
    """The load time encoded in a landed file's path, as timestamp_ntz."""
    return F.to_timestamp_ntz(F.regexp_extract(path, LOAD_TAG, 1), F.lit("yyyyMMdd'T'HHmmss"))


def stamp_load_time(df: DataFrame, load_time) -> DataFrame:
    """Set ``ingestion_timestamp`` to one value for a whole load (a load landed without a dated folder)."""
    return df.withColumn("ingestion_timestamp", F.lit(load_time).cast("timestamp_ntz"))


def _read_schema(nested_as_variant: bool) -> T.StructType:
    fields = []
    for f in FEED_SCHEMA.fields:
        if f.name == "ingestion_timestamp":
            continue
        if nested_as_variant and f.name in ("contracted_services", "payment_history"):
            fields.append(T.StructField(f.name, T.VariantType()))
        else:
            fields.append(f)
    fields.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(fields)


def read_json_feed(spark: SparkSession, landing_dir: str, nested_as_variant: bool = False) -> DataFrame:
    """The records of landed JSON documents, with ``ingestion_timestamp`` from their load folder.

    Documents may have any layout: arrays or plain sequences of objects, on one line, indented
    or one object per line. What does not parse as a record with the declared schema does not
    stop the read: it keeps its text in ``_corrupt_record``.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    record = F.from_json("text", _read_schema(nested_as_variant), options)
    read = read_records(spark, landing_dir).select("text", record.alias("r"), load_time_from_path(F.col("path")).alias("ingestion_timestamp"))
    return read.select("r.*", "text", "ingestion_timestamp").withColumn(CORRUPT, F.when(F.col("text").startswith("{"), F.col(CORRUPT)).otherwise(F.col("text"))).drop("text")


def split_parsed(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records in feed column order, other texts with their load time)."""
    good = df.where(F.col(CORRUPT).isNull()).select(*FEED_COLUMNS)
    bad = df.where(F.col(CORRUPT).isNotNull()).select(
        F.col(CORRUPT).alias("raw_line"), "ingestion_timestamp"
    )
    return good, bad


def service_list_text(v: Column) -> Column:
    """A service list as text: a JSON array renders as '{a,b}', a string stays, null is NULL."""
    kind = F.schema_of_variant(v)
    as_list = F.try_variant_get(v, "$", "array<string>")
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(kind.startswith("ARRAY"), F.concat(F.lit("{"), F.array_join(as_list, ","), F.lit("}")))
        .otherwise(F.try_variant_get(v, "$", "string"))
    )


def nested_json_text(v: Column) -> Column:
    """A nested value as its JSON text, a string unchanged, null as NULL."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def serialize_nested(df: DataFrame) -> DataFrame:
    """Store nested service lists and payment histories as the text the cleaning jobs read."""
    return df.withColumns(
        {
            "contracted_services": service_list_text(F.col("contracted_services")),
            "payment_history": nested_json_text(F.col("payment_history")),
        }
    )
