"""Toxicity: automaton matches against a plain edit distance, and held-out labels. Insults are made-up test input."""

import random

from pyspark.sql import functions as F

from cellflow.llm.toxicity import Lexicon, learn_lexicon, score_toxicity, toxicity, without_toxic


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(3)
    words = lambda n: {"".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(n)}
    terms = words(150)
    lexicon = Lexicon(dict.fromkeys(terms, 0.9))
    for word in words(300):
        for errors in (0, 1, 2):
            want = sorted((d, t) for t in terms if (d := edit_distance(word, t)) <= errors)
            assert sorted(lexicon.within(word, errors)) == want


def test_misspellings_quotations_and_ordinary_words():
    lexicon = Lexicon({"worthless": 0.95, "trash": 0.95}, frozenset({"crash"}))
    assert toxicity("what a worthles thing", lexicon)[0] >= 0.7
    assert toxicity("you are trash", lexicon)[0] > toxicity("such trash", lexicon)[0] >= 0.7
    assert toxicity('she said: "trash", and left', lexicon)[0] < 0.7
    assert toxicity("a crash", lexicon) == (0.0, [])
    assert toxicity(None, lexicon) == toxicity("", lexicon) == (0.0, [])


def test_errors_anywhere_and_other_characters():
    """Made-up misspellings: every placement of the allowed errors is found."""
    lexicon = Lexicon({"worthless": 0.95, "idiot": 0.95, "stupid": 0.95})
    for i in range(9):
        for j in range(i):
            word = "".join("q" if k in (i, j) else c for k, c in enumerate("worthless"))
            assert lexicon.match(word)[1:] == ("worthless", 2)
    for text in ("an idxot", "an idi0t.", "how st*pid!", "(1diot)"):
        assert toxicity(text, lexicon)[0] >= 0.7
    assert toxicity('she said: "idi0t", and left', lexicon)[0] < 0.7


def test_rare_terms_are_learned_beside_many_ordinary_words(spark):
    """Made-up words: 21,000 ordinary ones come up in more places of toxic texts than the one insult."""
    rng, usual = random.Random(4), [f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}on" for i in range(17_000)]
    usual += [f"{w}el" for w in usual[:4_000]]
    mixed = lambda: " ".join(rng.sample(usual, len(usual)))
    texts = [(i, mixed() + " grobnak" * (i % 2 and i < 46), i % 2) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    assert set(learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).terms) == {"grobnak"}


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    training = "crc32(cast(doc_id as string)) % 3 <> 1"
    lexicon = learn_lexicon(docs.where(training), labels)
    scored = score_toxicity(docs.where(f"not ({training})"), lexicon).join(labels.where("toxic is not null"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    caught, missed, false = (counts.get(k, 0) for k in ((1, 1), (1, 0), (0, 1)))
    assert caught >= 0.85 * (caught + missed) and false <= 0.02 * (false + counts[0, 0])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "trash", "x"), (3, "y " * 100_000 + "trash", "x"), (3, "fine", "x")], "doc_id long, text string, score string")
    lexicon = Lexicon({"trash": 0.95})
    rows = score_toxicity(docs, lexicon).collect()
    assert sorted((str(r.doc_id), r.predicted) for r in rows) == [("1", 0), ("2", 0), ("3", 0), ("3", 1), ("None", 1)]
    assert without_toxic(docs, lexicon).columns == docs.columns and without_toxic(docs, lexicon).count() == 3
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert learn_lexicon(docs.select("doc_id", "text"), labels).terms == {}
    assert score_toxicity(docs.limit(0), lexicon).count() == 0
