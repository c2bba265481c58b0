"""Building and storing the layers.

A ``Lakehouse`` ties one input folder to one storage folder and one run
time. Silver tables are written in dependency order and every later step
scans the stored files, so each table is computed once per run and a report
never repeats the cleaning. Jobs in the same process that name the same input
share one ``Lakehouse`` (and so one silver build).
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators.categories import category_vocabulary
from cellflow.plans import gold, silver
from cellflow.plans.staging import build_staging
from cellflow.plans.tables import SILVER_TABLES, Silver
from cellflow.session import apply_job_conf, new_run_folder, warehouse_root
from cellflow.sources.job_state import input_files, source_tag
from cellflow.sources.store import append_rows, read_stored, write_table
from cellflow.sources.tables import CATEGORY_RULES, CITY_COUNTRIES, FEED, FEED_COLUMNS, STATUS_SYNONYMS, RuleTables, read_feed

_LOCK = threading.Lock()
_SHARED: dict[tuple[str, str], tuple[tuple, "Lakehouse"]] = {}

# Independent tables of one layer are written as concurrent Spark jobs, so
# small tables do not leave the cluster idle while each waits its turn.
PARALLEL_WRITES = 6


def run_concurrently(tasks: dict[str, callable], workers: int = PARALLEL_WRITES) -> dict:
    """Run independent table builds as concurrent Spark jobs; re-raise the first failure."""
    if len(tasks) == 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _table_log(spark: SparkSession, source_dir: str) -> str:
    return f"{warehouse_root(spark)}/tables/{source_tag(source_dir)}"


def published_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The tables that refreshes of this input folder published last, by name."""
    log = spark.read.parquet(_table_log(spark, source_dir))
    last = log.groupBy("table_name").agg(F.max_by("path", "published_at").alias("path")).collect()  # one row per table name
    return {r["table_name"]: read_stored(spark, r["path"]) for r in last}


def input_state(spark: SparkSession, source_dir: str) -> tuple:
    """A digest of the paths, sizes and times of the files that the silver tables are built from."""
    files = [input_files(spark, source_dir, name) for name in (FEED, CATEGORY_RULES, STATUS_SYNONYMS, CITY_COUNTRIES)]
    return tuple(reduce(DataFrame.union, files).agg(F.count("*"), F.expr("bit_xor(xxhash64(*))")).first())


class Lakehouse:
    """One run over one input folder: stores bronze, silver and gold below a fresh run folder."""

    def __init__(self, spark: SparkSession, source_dir: str, run_ts: datetime | None = None, kind: str = "lake"):
        apply_job_conf(spark)
        self.spark = spark
        self.source_dir = source_dir
        # Always a fresh folder of this run: tables below it are overwritten only by this run.
        self.root = new_run_folder(spark, kind).rstrip("/")
        self.run_ts = run_ts or datetime.now(timezone.utc).replace(microsecond=0)
        self.refs = RuleTables(spark, source_dir)
        self._silver: Silver | None = None
        self._build_lock = threading.Lock()

    @classmethod
    def shared(cls, spark: SparkSession, source_dir: str) -> "Lakehouse":
        """The process-wide lakehouse for this session and input folder, renewed when an input file changes."""
        key = (spark.sparkContext.applicationId, source_dir)
        with _LOCK:
            state = input_state(spark, source_dir)
            known, lake = _SHARED.get(key, (None, None))
            if known != state:
                lake = cls(spark, source_dir, kind=f"lake-{source_tag(source_dir)}")
                _SHARED[key] = state, lake
            return lake

    # -- paths -------------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _store(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        p = self.path(layer, name)
        write_table(df, p)
        return read_stored(self.spark, p)

    # -- layers ------------------------------------------------------------
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.source_dir)

    def write_bronze(self, feed: DataFrame | None = None) -> DataFrame:
        """Overwrite the bronze table with the landed feed, rows unchanged."""
        return self._store((feed if feed is not None else self.feed()).select(*FEED_COLUMNS), "bronze", "bronze_mobile_customers")

    def category_map(self, bronze: DataFrame) -> DataFrame:
        return self._store(category_vocabulary(bronze, self.refs.category_rules), "work", "category_map")

    def build_silver(self, bronze: DataFrame) -> Silver:
        """Write the eight silver tables (and two helper tables) in dependency order.

        Tables whose inputs are already stored are written concurrently:
        staging; then locations, devices, services and payments; then
        customers and the per-customer service sets; then the numbered sets;
        then the group members and the customer map.
        """
        ts = self.run_ts
        cmap = self.category_map(bronze)
        staging = self._store(
            build_staging(bronze, self.refs.category_rules, self.refs.status_synonyms, self.refs.city_countries, ts, cmap),
            "silver", "silver_staging_mobile_customers",
        )
        first = run_concurrently({
            "locations": lambda: self._store(silver.locations(staging, ts), "silver", "silver_locations"),
            "devices": lambda: self._store(silver.devices(staging, ts), "silver", "silver_devices"),
            "services": lambda: self._store(silver.services(staging, ts), "silver", "silver_services"),
            "payments": lambda: self._store(silver.payment_history(staging, ts), "silver", "silver_payment_history"),
        })
        second = run_concurrently({
            "customers": lambda: self._store(
                silver.customers(staging, first["locations"], first["devices"]), "silver", "silver_customers"
            ),
            "customer_sets": lambda: self._store(
                silver.customer_service_sets(staging, first["services"]), "work", "customer_service_sets"
            ),
        })
        sets = self._store(silver.service_sets(second["customer_sets"]), "work", "service_sets")
        third = run_concurrently({
            "groups": lambda: self._store(silver.service_groups(sets, first["services"], ts), "silver", "silver_service_groups"),
            "map": lambda: self._store(
                silver.customer_service_map(second["customer_sets"], sets, ts), "silver", "silver_map_customer_services"
            ),
        })
        self._silver = Silver(
            staging, first["locations"], first["devices"], second["customers"], first["services"],
            third["groups"], third["map"], first["payments"],
        )
        return self._silver

    def silver(self) -> Silver:
        """The silver tables of this run, built from the input feed on first use."""
        with self._build_lock:
            if self._silver is None:
                self.build_silver(self.feed())
        return self._silver

    def publish(self, layer: str, names: list[str]) -> None:
        """Let these stored tables replace the ones published before under their names."""
        now = datetime.now(timezone.utc)
        rows = [(name, self.path(layer, name), now) for name in names]
        append_rows(self.spark, rows, "table_name string, path string, published_at timestamp", _table_log(self.spark, self.source_dir))

    def published_silver(self) -> Silver:
        """The silver tables that the last refresh published."""
        tables = published_tables(self.spark, self.source_dir)
        return Silver.from_names({n: tables[n] for n in SILVER_TABLES})

    def silver_table(self, name: str) -> DataFrame:
        return self.silver().by_name()[name]

    def build_report(self, name: str, s: Silver | None = None) -> DataFrame:
        """Write one gold report from stored silver tables; return the stored report, sorted."""
        s = s or self.silver()
        df = gold.BUILDERS[name](s, self.refs.score_bands, self.run_ts)
        stored = self._store(df, "gold", name)
        order = gold.REPORT_ORDER[name]
        return stored.orderBy(*gold.order_columns(order)) if order else stored

    def report(self, name: str) -> DataFrame:
        """A gold report computed now from the stored silver tables, with its own run time."""
        now = datetime.now(timezone.utc).replace(microsecond=0)
        df = gold.BUILDERS[name](self.silver(), self.refs.score_bands, now)
        order = gold.REPORT_ORDER[name]
        return df.orderBy(*gold.order_columns(order)) if order else df

    def store_result(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write a job's result table under this run and return its scan."""
        return self._store(df, layer, name)


def count_rows(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]
