"""Near-duplicate groups against a brute-force comparison of all shingle sets."""

import random

import pytest

from cellflow.llm.neardup import _unsettled, near_duplicates, without_near_duplicates


def _shingles(text, width):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return set()
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    sets = [_shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j]:
                shared = len(sets[i] & sets[j])
                if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    a, b = root(i), root(j)
                    group[a] = b
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((d, len(sets[i]), least[root(i)], d == least[root(i)]) for i, (d, _) in enumerate(rows))


def _made_up_rows():
    """Invented word lists with exact copies, chains of edits, short and empty texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows, doc_id = [], 100
    for _ in range(25):
        text = [rng.choice(words) for _ in range(rng.randint(1, 120))]
        for _ in range(rng.randint(1, 9)):
            rows.append((doc_id, " ".join(text)))
            doc_id += rng.randint(1, 3)
            if rng.random() < 0.7:
                text = list(text)
                for _ in range(rng.randint(1, 3)):
                    text[rng.randrange(len(text))] = rng.choice(words)
    rows += [(1, None), (2, ""), (3, " \n\t "), (4, "One"), (5, "one "), (6, "one two"), (7, "ÉTÉ one"), (8, "été one"), (9, "x" * 50_000), (9, "x" * 50_000)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width,similarity", [(3, 0.85), (5, 0.8)])
def test_groups_equal_brute_force(spark, width, similarity):
    rows = _made_up_rows()
    docs = spark.createDataFrame([(d, t, None) for d, t in rows], "doc_id long, text string, component_id string")
    got = sorted(tuple(r) for r in near_duplicates(docs, width, similarity).collect())
    assert got == brute_force(rows, width, round(similarity * 100))


def test_large_group_of_different_copies_is_one_component(spark):
    """A made-up family: every copy changes two words of one text, so copies are closer to it than to each other."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(90)]
    rows = [(0, " ".join(base))]
    for i in range(1, 400):
        copy = list(base)
        copy[rng.randrange(90)] = f"x{i}"
        copy[rng.randrange(90)] = f"y{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in near_duplicates(docs, 3, 0.85).collect())
    assert got == brute_force(rows, 3, 85)


def test_sets_that_meet_in_many_buckets_are_compared_once(spark):
    """Their shingles are then moved once, not once for each bucket."""
    rows = [(key, set_id, bytearray(30), 2) for key in range(6) for set_id in (1, 2)]
    buckets = spark.createDataFrame(rows, "key long, set_id long, sign binary, n long")
    linked = spark.createDataFrame([], "node long, component long")
    assert sorted(r.set_id for r in _unsettled(buckets, linked, 12).collect()) == [1, 2]


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (3, "a b c d")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(docs, 3).collect())
    assert got == [("3", "3", True), ("None", "None", True), ("None", "None", True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_are_judged_separately(spark):
    """Made-up texts: copies, near copies and unrelated texts under repeated ids."""
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcd"}
    rows = [(9, "a"), (9, "b"), (3, "c"), (5, "c"), (5, "d"), (5, "d"), (7, "a"), (None, "a"), (11, "c+"), (2, ""), (2, "")]
    text = lambda name: texts[name[0]] + " more" * (len(name) > 1) if name else ""
    docs = spark.createDataFrame([(i, text(name), name, "x") for i, name in rows], "doc_id int, text string, text_id string, possible string")
    kept = without_near_duplicates(docs.repartition(3))
    assert kept.columns == docs.columns
    expected = [(9, "b"), (3, "c"), (5, "d"), (7, "a"), (None, "a"), (2, ""), (2, "")]
    assert sorted(((r.doc_id, r.text_id) for r in kept.collect()), key=repr) == sorted(expected, key=repr)
