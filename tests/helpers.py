"""Small builders for hand-made feed rows."""

from __future__ import annotations

from datetime import datetime

from cellflow.sources.tables import FEED_COLUMNS, FEED_SCHEMA

BASE_TS = datetime(2024, 1, 5, 2, 0, 0)


def feed_rows(spark, rows: list[dict]):
    """A feed DataFrame from partial dicts; absent fields are NULL."""
    full = []
    for i, r in enumerate(rows):
        row = {c: None for c in FEED_COLUMNS}
        row["record_uuid"] = f"u{i:04d}"
        row["ingestion_timestamp"] = BASE_TS
        row.update(r)
        full.append(tuple(row[c] for c in FEED_COLUMNS))
    return spark.createDataFrame(full, FEED_SCHEMA)


def column_values(df, col: str) -> list:
    return [r[col] for r in df.orderBy("record_uuid").collect()]


def counted(df, reads):
    """``df``, adding the number of rows to the accumulator ``reads`` whenever they are computed."""

    def run(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return df.mapInArrow(run, df.schema)
