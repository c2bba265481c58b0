"""Phrase mining against plain counting of all word sequences, on made-up sentences."""

import random
import re
from collections import Counter

from cellflow.llm.collocations import collocations


def counted(rows, least):
    counts, n = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").lower()):
            words = [w for w in re.split(r"[ \t]", piece) if w]
            n[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least}
    inner = {(lang, p[i : i + k]) for (lang, p), a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if frequent[lang, p[i : i + k]] == a}
    found = set()
    for (lang, p), a in frequent.items():
        if len(p) > 1 and (lang, p) not in inner:
            score, _, l, r = min((1000 * a * n[lang] // (frequent[lang, p[:k]] * frequent[lang, p[k:]]), k, frequent[lang, p[:k]], frequent[lang, p[k:]]) for k in range(1, len(p)))
            found.add((lang, " ".join(p), a, l, r, n[lang], score))
    return found


def test_equals_plain_counting(spark):
    rng = random.Random(3)
    fixed = ["at the end of the day it is", "new york", "a b a b a b a"]
    texts = [" ".join(rng.choice(fixed + ["day", "the", "x%d" % rng.randrange(40), "york.", "new,", "End\tof"]) for _ in range(rng.randrange(40))) for _ in range(300)]
    rows = [(t, rng.choice(["en", "de", None, "und"])) for t in texts] + [(None, "en"), ("", None), (" ..  ,", "fr")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, count int").repartition(4)
    found = collocations(docs, least=20, top=10_000).collect()
    assert {(r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == counted(rows, 20)
    best = [r for r in found if r.lang == "en" and r["rank"] <= 5]
    assert {tuple(r) for r in collocations(docs, least=20, top=5).collect() if r.lang == "en"} == {tuple(r) for r in best}


def test_words_count_where_their_phrase_is_missing(spark):
    """Made-up texts: one task reads the phrase, another only its words apart."""
    together, apart = (spark.createDataFrame([(t, "en")] * 30, "text string, lang string").coalesce(1) for t in ("new york", "york x. new"))
    rows = collocations(together.union(apart), least=20).where("phrase = 'new york'").collect()
    assert [(r.a, r.l, r.r, r.n) for r in rows] == [(30, 60, 60, 150)]


def test_no_phrases(spark):
    docs = spark.createDataFrame([("a b", "en")], "text string, lang string")
    assert collocations(docs).collect() == collocations(docs.limit(0)).collect() == []
