"""Exact duplicates on rows with missing and repeated ids; the made-up texts differ late or not at all."""

from pyspark.sql import functions as F

from cellflow.llm.exact_dedup import BEGINNING, exact_duplicates

SCHEMA = "doc_id long, text string, digest string, row int"


def test_one_row_of_each_group_stays(spark):
    long = "ä" * (BEGINNING * 2)
    rows = [(1, long + "x"), (2, long + "y"), (3, long + "x"), (4, None), (5, ""), (6, "alone"), (7, "twice"), (7, "twice"), (None, "twice"), (None, "lost"), (None, "lost"), (8, "x" * 2_000_000), (9, "x" * 2_000_000)]
    found = exact_duplicates(spark.createDataFrame([(*r, "d", 0) for r in rows], SCHEMA), size=F.length("text")).collect()
    assert len(found) == len(rows) and found[0].__fields__ == ["doc_id", "keep_id", "group_size", "kept", "size"]
    groups = {(r.doc_id, r.size): (r.keep_id, r.group_size) for r in found}
    assert groups[(1, 513)] == groups[(3, 513)] == (3, 2) and groups[(2, 513)] == (2, 1)
    assert groups[(4, None)] == groups[(5, 0)] == (5, 2) and groups[(6, 5)] == (6, 1)
    assert groups[(7, 5)] == groups[(None, 5)] == (7, 3) and groups[(None, 4)] == (None, 2) and groups[(8, 2_000_000)] == (9, 2)
    assert sorted(str(r.doc_id) for r in found if r.kept) == sorted(map(str, [2, 3, 5, 6, 7, None, 9]))


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
