"""Input tables and their declared schemas.

Every reader takes the folder that holds the tables as an argument; nothing
here names a particular deployment path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The landed customer feed, as the bronze layer holds it: fields whose raw
# form mixes numbers and text are strings, nested values arrive as text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("monthly_data_gb", T.StringType()),
        T.StructField("monthly_bill_usd", T.StringType()),
        T.StructField("registration_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("device_brand", T.StringType()),
        T.StructField("device_model", T.StringType()),
        T.StructField("contracted_services", T.StringType()),
        T.StructField("record_uuid", T.StringType()),
        T.StructField("last_payment_date", T.StringType()),
        T.StructField("credit_limit", T.StringType()),
        T.StructField("data_usage_current_month", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("credit_score", T.DoubleType()),
        T.StructField("payment_history", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampNTZType()),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Content sessions logged by the app; a resent session repeats its whole row.
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("watch_time_minutes", T.DoubleType()),
        T.StructField("network", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SESSION_COLUMNS = [f.name for f in SESSION_SCHEMA.fields]

FEED = "customer_records"
SESSIONS = "engagement_sessions"
CATEGORY_RULES = "category_rules"
STATUS_SYNONYMS = "status_synonyms"
CITY_COUNTRIES = "city_countries"
SCORE_BANDS = "score_bands"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet under ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw customer feed with its declared column order."""
    return read_table(spark, source_dir, FEED).select(*FEED_COLUMNS)


def read_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SESSIONS).select(*SESSION_COLUMNS)


class RuleTables:
    """The small rule tables that configure cleaning and banding."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.category_rules = read_table(spark, source_dir, CATEGORY_RULES)
        self.status_synonyms = read_table(spark, source_dir, STATUS_SYNONYMS)
        self.city_countries = read_table(spark, source_dir, CITY_COUNTRIES)
        self._spark = spark
        self._source_dir = source_dir

    @property
    def score_bands(self) -> DataFrame:
        return read_table(self._spark, self._source_dir, SCORE_BANDS)
