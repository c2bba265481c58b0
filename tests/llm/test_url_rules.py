"""URL parts, listed rules and mined rules."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from cellflow.llm.url_rules import CONFIDENCE, SUPPORT, host_of, judge_urls, mine_rules, mined_verdict, path_of, url_tokens

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_parts_and_listed_rules(spark):
    cases = {
        "http://WWW.Example.com/en/1?x=/a#b": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/es": ("a.net", "/es", None, None),
        "x://a.net?q://b.com/": ("a.net", "", None, None),
        "É://É.COM/É": ("É.com", "/É", "com/", "allow"),
        "no scheme.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(cases)], "page_id long, url string, host string")
    parts = pages.select("page_id", host_of(F.col("url")), path_of(F.col("url"))).collect()
    assert {r[0]: r[1:] for r in map(tuple, parts)} == {i: v[:2] for i, v in enumerate(cases.values())}
    for r, (host, path, rule, verdict) in zip(judge_urls(pages, RULES).orderBy("page_id").collect(), cases.values()):
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_mined_rules_carry_over_to_unlabelled_urls(spark):
    """Made-up hosts: pages of the bets folder are blocked wherever a label exists."""
    rows = [(f"https://a{i % 7}.com/{'bets' if i % 3 else 'news'}/{i}", "block" if i % 3 else "allow") for i in range(300)]
    rules = mine_rules(spark.createDataFrame(rows, "url string, label string"))
    assert any(list(r.tokens) == ["folder:bets"] and r.verdict == "block" and r.confidence == 1 for r in rules.itertuples())
    assert all(0 < r.support <= 1 and r.confidence >= 0.8 for r in rules.itertuples())
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(rows)] + [(1000, "http://b.org/bets/1"), (1001, "http://b.org/news/1")], "page_id long, url string")
    judged = {r.page_id: r.verdict for r in judge_urls(pages, {"com/bets/": "block", "com/news/": "allow"}).collect()}
    assert judged[1000] == "block" and judged[1001] == "allow"


def test_late_tokens_and_rare_templates_decide(spark):
    """Made-up URLs: a parameter after 30 folders, and a small site beside one whose 13 folders always come together."""
    deep = lambda i: f"https://a.com/{'/'.join(f'x{i}y{k}' for k in range(30))}?{'bets' if i % 2 else 'news'}=1"
    rows = [(deep(i), "block" if i % 2 else "allow") for i in range(200)]
    rows += [(f"https://b.com/{'/'.join(f'part{k}' for k in range(13))}/{i}", "block") for i in range(200)] + [(f"https://c.com/odd/{i}", "block") for i in range(20)]
    rules = mine_rules(spark.createDataFrame(rows, "url string, label string"))
    urls = spark.createDataFrame([(1, deep(1001)), (2, deep(1000)), (3, "https://d.org/odd/1"), (4, "https://d.org/part7/1")], "n int, url string")
    judged = urls.select("n", mined_verdict(url_tokens(F.col("url")), rules).alias("verdict"))
    assert dict(judged.collect()) == {1: "block", 2: "allow", 3: "block", 4: "block"}


def test_verdicts_equal_those_of_all_combinations(spark):
    """Made-up URLs with six parameters and noisy labels, against every combination of tokens."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        names = [n for n in "abcdef" if rng.random() < 0.5]
        bad = "a" in names or {"b", "c"} <= set(names)
        rows.append((f"x://h{i % 2}?{'&'.join(f'{n}=1' for n in names)}", "block" if bad != (rng.random() < 0.1 and "a" not in names) else "allow"))
    data = spark.createDataFrame(rows, "url string, label string")
    rules = mine_rules(data)
    judged = data.select("url", url_tokens(F.col("url")).alias("tokens")).distinct()
    judged = judged.select("url", "tokens", mined_verdict(F.col("tokens"), rules).alias("verdict")).collect()
    tokens = {r.url: frozenset(r.tokens) for r in judged}
    every = sorted(set().union(*tokens.values()))
    best = {}
    for size in range(1, len(every) + 1):
        for combination in map(frozenset, combinations(every, size)):
            labels = [label for url, label in rows if combination <= tokens[url]]
            for verdict in ("allow", "block"):
                n = labels.count(verdict)
                if n >= SUPPORT * len(rows) and n >= CONFIDENCE * len(labels):
                    best[combination, verdict] = n / len(labels), n
    for r in judged:
        fitting = {key: rank for key, rank in best.items() if key[0] <= tokens[r.url]}
        top = max(fitting.values(), default=None)
        assert r.verdict in ({verdict for (_, verdict), rank in fitting.items() if rank == top} or {"allow"})


def test_many_independent_parameters(spark):
    """Made-up URLs: 25 parameters in any combination, which all belong to blocked pages."""
    rng = random.Random(4)
    rows = [(f"https://shop.com/?{'&'.join(f'p{k}=1' for k in range(25) if rng.random() < 0.7)}", "block") for _ in range(500)]
    rows += [(f"https://news.org/story/{i}", "allow") for i in range(500)]
    rules = mine_rules(spark.createDataFrame(rows, "url string, label string"))
    assert len(rules) < 40 and {"name:p24"} in [set(t) for t in rules["tokens"]]
