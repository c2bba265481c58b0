"""Landing and layer-refresh jobs.

Functions named ``*_from`` take explicit input and output folders; the named
jobs take (spark, source_dir) and store their results below the warehouse.
Refreshes publish their tables by name; incremental jobs resume where the last call stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.plans import incremental
from cellflow.plans.lake import Lakehouse
from cellflow.plans.refresh import refresh, stored_silver_at, written_tables
from cellflow.session import apply_job_conf, new_run_folder
from cellflow.sources.job_state import state_folder
from cellflow.sources.json_feed import read_json_feed, serialize_nested, split_parsed
from cellflow.sources.store import publish, read_stored, write_and_read
from cellflow.sources.tables import FEED, read_feed


def _publish_bronze(spark: SparkSession, parsed: DataFrame, bronze_root: str) -> DataFrame:
    """Publish the parsed records as the new bronze version and the unreadable texts beside it.

    The parsed feed is stored first, so that the documents are scanned once for both.
    """
    good, bad = split_parsed(write_and_read(parsed, new_run_folder(spark, "parsed")))
    path = publish(good, bronze_root)
    publish(bad, bronze_root.rstrip("/") + "_rejects")
    return read_stored(spark, path)


def ingest_json_from(spark: SparkSession, landing_dir: str, bronze_root: str) -> DataFrame:
    """Read landed JSON documents of any layout with the declared feed schema and replace bronze.

    The new bronze version replaces the previous one for readers (``read_published``). Every
    record is either in bronze or, if it cannot be read, kept as text with its load time under
    ``<bronze_root>_rejects``. Large documents are shared by many tasks.
    """
    apply_job_conf(spark)
    return _publish_bronze(spark, read_json_feed(spark, landing_dir), bronze_root)


def ingest_nested_json_from(spark: SparkSession, landing_dir: str, bronze_root: str) -> DataFrame:
    """Read JSON documents whose service lists and payment histories may be nested, store them as text."""
    apply_job_conf(spark)
    return _publish_bronze(spark, serialize_nested(read_json_feed(spark, landing_dir, nested_as_variant=True)), bronze_root)


def medallion_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze, the eight silver tables and the 21 gold reports; one row per written table."""
    lake = Lakehouse(spark, source_dir)
    return written_tables(spark, refresh(lake))


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild only the silver layer from the stored bronze table (the landed feed)."""
    lake = Lakehouse(spark, source_dir)
    return written_tables(spark, refresh(lake, layers=("silver",), bronze=read_feed(spark, source_dir)), with_layer=False)


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild only the 21 gold reports from the silver tables that the last refresh published."""
    return written_tables(spark, refresh(Lakehouse(spark, source_dir), layers=("gold",)), with_layer=False)


def gold_refresh_from(spark: SparkSession, silver_root: str, source_dir: str) -> DataFrame:
    """Rebuild only the 21 gold reports from silver tables stored under ``silver_root``.

    ``source_dir`` supplies the score bands; nothing in silver is rewritten.
    """
    lake = Lakehouse(spark, source_dir)
    written = refresh(lake, layers=("gold",), silver=stored_silver_at(spark, silver_root))
    return written_tables(spark, written, with_layer=False)


def incremental_bronze_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the feed to bronze one load at a time under a commit log; one row per committed load."""
    apply_job_conf(spark)
    root = state_folder(spark, "bronze-append", source_dir, FEED)
    log = incremental.append_loads(read_feed(spark, source_dir), f"{root}/bronze", f"{root}/_commits")
    return log.select("load_time", "row_count").orderBy("load_time")


def customer_state_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each daily load into the customer state table; return the final state."""
    apply_job_conf(spark)
    root = state_folder(spark, "customer-state", source_dir, FEED)
    feed = read_feed(spark, source_dir).select("customer_id", "record_uuid", "ingestion_timestamp")
    return incremental.upsert_loads(feed, root)
