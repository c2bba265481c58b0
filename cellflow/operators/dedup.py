"""Keeping one row per key.

Batch: ``row_number() = 1`` over a window partitioned by the key. Spark plans
this as a partial per-task top-1 (``WindowGroupLimit``) before the shuffle and
a final top-1 after it, so a key that holds a large share of all rows (an
account re-sent in every load) is reduced to one row per input task before
anything moves.

Streaming: windows are not available on streams, so the same choice is a
grouped ``min`` over a struct whose leading fields encode the order
(``latest_first``), which the state store merges batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.dates import ntz_micros


def latest_first(ts: Column) -> Column:
    """An ascending key that puts later timestamp_ntz values first (independent of the session time zone)."""
    return -ntz_micros(ts)


def keep_latest(
    df: DataFrame,
    key: str = "customer_id",
    order_ts: str = "ingestion_timestamp",
    tiebreak: str = "record_uuid",
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per non-NULL ``key``: latest ``order_ts``, then smallest ``tiebreak`` (NULL last).

    Rows still tied compare on the remaining columns (NULL first), so the
    choice is deterministic, and tied rows that are equal in the output
    columns give the same result whichever is kept.
    """
    columns = columns or [c for c in df.columns if c != key]
    rest = [c for c in columns if c not in (order_ts, tiebreak)]
    order = [
        F.col(order_ts).desc_nulls_last(),
        F.col(tiebreak).asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in rest],
    ]
    first = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.where(F.col(key).isNotNull()).withColumn("_rank", first).where(F.col("_rank") == 1).select(key, *columns)
