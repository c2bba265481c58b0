"""Personal data against plain regular expressions; all addresses and numbers are made up for the tests."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from cellflow.llm.personal_data import _luhn, find_personal_data, fixed_spans, label_reliability, redact_personal_data


def _plain(text):
    spans = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def test_fixed_spans_equal_plain_patterns():
    rng = random.Random(2)
    pieces = ["a", "b.c", "@", "@x.org", ".", "1", "25", "256", "4111 1111-1111 1111", "+1 (212) 555-0100", " ", "-", "é", "1.2.3.4", "\n", "%", "+", "007."]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert fixed_spans(text) == _plain(text), text


def test_long_runs_take_linear_time():
    for run in ("a" * 500_000, "1" * 500_000, "1." * 250_000, "1-" * 250_000, "a@" * 250_000, "+1" * 200_000):
        fixed_spans(run)


def test_votes_reveal_unreliable_labelers():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.4
    right = np.array([0.9, 0.8, 0.85, 0.6])
    votes = np.where(rng.random((20_000, 4)) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    patterns, where, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    likely, chances = label_reliability(patterns, counts.astype(float))
    assert ((likely[where.ravel()] > 0.5) == truth).mean() > 0.9
    assert chances[3, 1, 2] < min(chances[:3, 1, 2])


TEXTS = {
    1: None, 2: "", 3: "write to ann@mail.example.org or +1 (212) 555-0100 now", 4: "card 4111 1111 1111 1111 from 10.0.0.7", 5: "é@x.y " * 3,
    6: "contact joe (at) example (dot) org please", 7: "call 212-555-0199 today", 8: "nothing here", 9: "x" * 200_000 + " z@q.de",
}


def test_documents_keep_fixed_spans_and_gain_more(spark):
    docs = spark.createDataFrame([(d, t, "s") for d, t in TEXTS.items()] * 2, "doc_id long, text string, spans string")
    rows = find_personal_data(docs).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        assert [tuple(s) for s in r.fixed] == sorted(_plain(TEXTS[r.doc_id] or ""))
        assert set(map(tuple, r.fixed)) <= set(map(tuple, r.spans))
    assert find_personal_data(docs.limit(0)).count() == 0


def test_redaction_replaces_spans_only(spark):
    docs = spark.createDataFrame([(d, t, len(t or "")) for d, t in TEXTS.items()], "doc_id long, text string, n_chars int")
    got = {r.doc_id: r for r in redact_personal_data(docs).collect()}
    assert got[3].text == "write to [email] or [phone] now" and got[3].n_chars == len(got[3].text)
    assert got[4].text == "card [card] from [ip]" and got[1].text is None and got[8].text == "nothing here"


def test_patterns_in_sql_agree(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    emails = docs.select("doc_id", F.size(F.expr(r"regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+', 0)")).alias("n"))
    got = find_personal_data(docs).select("doc_id", F.size(F.filter("fixed", lambda s: s["kind"] == 0)).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, emails.collect()))
