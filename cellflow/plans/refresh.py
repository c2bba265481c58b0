"""Refresh jobs: rebuild layers in dependency order and report what was written.

A layer's tables replace the published ones of the same names once all of them are
written. A failure in any layer raises before a later layer is written, so a refresh
never publishes gold built from a half-written silver layer.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cellflow.plans import gold
from cellflow.plans.lake import Lakehouse, count_rows, published_tables, run_concurrently
from cellflow.plans.tables import SILVER_TABLES, Silver
from cellflow.sources.store import read_stored

LAYERS = ("bronze", "silver", "gold")


def refresh(lake: Lakehouse, layers=LAYERS, bronze: DataFrame | None = None, silver: Silver | None = None) -> list[tuple[str, str, int]]:
    """Rebuild the chosen layers; return (layer, table_name, row_count) per written table.

    A silver-only or gold-only run starts from ``bronze`` / ``silver``, or else from the published tables.
    """
    written: list[tuple[str, str, int]] = []
    if "bronze" in layers:
        bronze = lake.write_bronze(bronze)
        written.append(("bronze", "bronze_mobile_customers", count_rows(bronze)))
        lake.publish("bronze", ["bronze_mobile_customers"])
    if "silver" in layers:
        if bronze is None:
            bronze = published_tables(lake.spark, lake.source_dir)["bronze_mobile_customers"]
        silver = lake.build_silver(bronze)
        written += [("silver", name, count_rows(df)) for name, df in silver.by_name().items()]
        lake.publish("silver", list(SILVER_TABLES))
    if "gold" in layers:
        if silver is None:
            silver = lake.published_silver()
        silver = replace(silver, summary=lake.store_result(gold.customer_summary(silver), "work", "customer_summary"))
        counts = run_concurrently(
            {name: (lambda n=name: count_rows(lake.build_report(n, silver))) for name in gold.GOLD_REPORTS}
        )
        written += [("gold", name, counts[name]) for name in gold.GOLD_REPORTS]
        lake.publish("gold", list(gold.GOLD_REPORTS))
    return written


def written_tables(spark: SparkSession, written: list[tuple[str, str, int]], with_layer: bool = True) -> DataFrame:
    if with_layer:
        return spark.createDataFrame(written, "layer string, table_name string, row_count bigint")
    return spark.createDataFrame([(t, n) for _, t, n in written], "table_name string, row_count bigint")


def stored_silver_at(spark: SparkSession, silver_root: str) -> Silver:
    """Silver tables stored as ``<silver_root>/<table name>``."""
    return Silver.from_names({n: read_stored(spark, f"{silver_root.rstrip('/')}/{n}") for n in SILVER_TABLES})
