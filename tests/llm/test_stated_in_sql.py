"""Operators that SQL can state, compared with their statements on stored and on made-up tables."""

from pathlib import Path

import duckdb
import pytest

from cellflow.llm import queries

STATED = {
    "exact_duplicate_groups": "exact_duplicates",
    "documents_for_benchmark": "documents_by_shared_terms",
    "frequent_collocations": "collocations",
}


def compare(spark, folder, query):
    database = duckdb.connect()
    for name in ("documents", "benchmark"):
        database.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet{'/*.parquet' if Path(f'{folder}/{name}.parquet').is_dir() else ''}')")
    expected = sorted(database.sql(queries.sql_statement(STATED[query])).fetchall(), key=repr)
    found = sorted((tuple(r) for r in getattr(queries, query)(spark, folder).collect()), key=repr)
    assert found == expected
    return found


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", sorted(STATED))
def test_stored_tables(spark, data_root, table, query):
    assert compare(spark, f"{data_root}/{table}", query)


@pytest.mark.parametrize("query", sorted(STATED))
def test_made_up_texts(spark, scratch, query):
    """Odd bytes, repeated texts, pieces of every length, ties, and words of one letter."""
    texts = [None, "", " ", "A", "a", "Straße ÉTÉ x", "straße ÉTÉ x", "tab\tand\x0bline\nnew york, new york city!", "x\x00y \x7f z", "日本語 日本語。", "no match"]
    texts += ["New York is big. new york is old; New York"] * 60 + ["one two three four five six seven"] * 120 + ["q " * 3000, "a." * 500, ";,"]
    rows = [(i, t, ("en", None, "de")[i % 7 % 3], "s", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, n_terms long").write.parquet(f"{scratch}/documents.parquet")
    items = [(1, "New York city, city"), (2, None), (3, "été STRASSE straße"), (4, "nowhere"), (5, "one two three q a")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    compare(spark, scratch, query)
