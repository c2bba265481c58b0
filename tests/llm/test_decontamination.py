"""Benchmark matches against a plain dynamic program over all positions."""

import random

from cellflow.llm import decontamination
from cellflow.llm.decontamination import ItemIndex, best_match, find_benchmark_items, plain, without_benchmark_items


def nearest(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_equals_dynamic_program():
    rng = random.Random(5)
    for _ in range(500):
        item, text = ("".join(rng.choice("abc ") for _ in range(rng.randint(1, n))) for n in (70, 90))
        want = nearest(item, text)
        got = best_match(item, text, len(item) - 1)
        assert (got[0] if got else len(item)) == min(want, len(item))


def test_every_item_within_budget_is_found():
    """Made-up sentences with random edits."""
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("tra", "lo", "mi", "ker") for b in ("ne", "st", "vo", "pi")]
    items = [(i, " ".join(rng.choice(words) for _ in range(30))) for i in range(20)]
    index = ItemIndex(items)
    for _ in range(300):
        i, item = rng.choice(items)
        text = list(item)
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(text))
            text[at : at + 1] = rng.choice(([], ["x"], [text[at], "y"]))
        text = plain("Before it " + "".join(text).upper() + "\n\nafter it")
        budget = int(len(item) * decontamination.EDITS_PER_CHARACTER)
        found = {m[0]: m[1] for m in index.search(text)}
        want = nearest(item, text)
        assert (found.get(i) == want) if want <= budget else i not in found


def test_short_items_are_found_exactly_and_as_whole_words():
    """Made-up questions."""
    index = ItemIndex([(1, "who won?"), (2, "日本の首都はどこですか"), (3, "art")])
    assert [m[:2] for m in index.search("So: Who  won? Nobody")] == [(1, 0)]
    assert [m[:2] for m in index.search("質問は日本の首都はどこですかと")] == [(2, 0)]
    assert index.search("who wan? a party starts, smart") == [] and index.search("modern art")[0][:2] == (3, 0)


def test_tables(spark, monkeypatch):
    item = "The quick brown fox jumps over the lazy dog near the river bank"
    rows = [(1, None), (2, ""), (3, "so: " + item.replace(" ", "\n ").upper()), (None, item), (4, "short"), (5, "z " * 100_000 + item.replace("quick", "quack"))]
    docs = spark.createDataFrame([(d, t, 7) for d, t in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, item, None), (1, item, None), (2, "short", None), (3, None, None), (4, item + " and on it goes for a while", None)], "item_id long, text string, doc_id int")
    for size in (4_000_000, 80):
        monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", size)
        found = sorted((str(r.doc_id), r.item_id, r.edits) for r in find_benchmark_items(docs, benchmark).collect())
        assert found == [("3", 1, 0), ("4", 2, 0), ("5", 1, 1), ("None", 1, 0)]
        kept = without_benchmark_items(docs, benchmark)
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0 and find_benchmark_items(docs.limit(0), benchmark).count() == 0
