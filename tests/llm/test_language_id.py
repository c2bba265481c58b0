"""Language identification on held-out documents and odd rows."""

from pyspark.sql import functions as F

from cellflow.llm.language_id import identify_languages, learn_languages


def test_held_out_accuracy_and_odd_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    training = "crc32(cast(doc_id as string)) % 4 <> 2"
    model = learn_languages(docs.where(training))
    assert set(model.languages) == {"de", "en", "es", "fr"} and len(model.languages) > 4
    found = identify_languages(docs.where(f"not ({training})"), model).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None, 0), (2, "12 34 !", 0), (None, "und der die", 0), (3, "the and " * 100_000, 0), (3, "Жук", 0)], "doc_id long, text string, score int")
    rows = {(r.doc_id, r.lang_pred): r for r in identify_languages(odd, model).collect()}
    assert len(rows) == 5 and (1, "und") in rows and (2, "und") in rows and (3, "en") in rows
    assert not any(r.accepted for (d, l), r in rows.items() if d == 3 and l != "en")
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, learn_languages(docs)).first().lang_pred == "und"
    assert identify_languages(docs.limit(0), learn_languages(docs)).count() == 0
