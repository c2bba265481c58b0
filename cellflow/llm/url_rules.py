"""URL filtering by mined association rules.

FP-growth finds combinations of URL tokens that come with a label. Rules of enough support
and confidence are kept unless a shorter rule says the same at least as surely. Tokens that
always occur together are mined as one, and any of them stands for all. A token that always
comes with the same label is a rule by itself and is left out of the mining, since no
combination with it can say more. URLs are matched
through an inverted index that lists each rule under its rarest token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.llm.store import stored

SUPPORT, CONFIDENCE = 0.005, 0.8
ALLOW, BLOCK = "allow", "block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The part from the first :// to the next /, ? or #, with A-Z lower-cased; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty if there is none."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host/path -> verdict) that fits a host or its subdomains and starts the path."""

    def fits(rule: str) -> Column:
        own, _, start = rule.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith("/" + start)

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)), F.lit(None).cast("string"))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: its host's labels and last label, folders and parameter names."""
    host, path = host_of(url), path_of(url)
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(path, "/"), lambda p: (p != "") & ~p.rlike(r"^[0-9]+([.].*)?$"))
    names = F.regexp_extract_all(F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1), F.lit(r"(?:^|&)([^=&]+)"), F.lit(1))
    tagged = lambda tag, items: F.transform(items, lambda x: F.concat(F.lit(tag), x))
    last = F.array(F.concat(F.lit("last:"), F.element_at(labels, -1)))
    return F.array_distinct(F.concat(last, tagged("host:", F.filter(labels, lambda x: x != "")), tagged("folder:", folders), tagged("name:", names)))


def _frequent(rows: DataFrame, least: int) -> tuple[dict[str, str], dict[str, tuple[str, int]]]:
    """Tokens that at least ``least`` of ``rows`` (url, label, tokens) have.

    Returns each with the first of those found in the same rows, and the label and number of
    rows of those (first) tokens whose rows all have the same label.
    """
    mark = F.xxhash64("url")  # tokens of the same rows have equal counts and sums
    found = rows.select(F.explode("tokens").alias("token"), mark.bitwiseAND(0x7FFFFFFF).alias("low"), F.shiftrightunsigned(mark, 33).alias("high"), "label")
    found = found.groupBy("token").agg(F.count("*").alias("n"), F.sum("low"), F.sum("high"), F.min("label"), F.max("label")).where(F.col("n") >= least)
    first: dict[tuple, str] = {}
    alike = {token: first.setdefault(tuple(same), token) for token, *same in sorted(found.collect())}
    return alike, {token: (low, n) for (n, _, _, low, high), token in first.items() if low == high}


def _unless_said(kept: dict[str, list[tuple[frozenset, str, float]]]):
    """Drop rules that a shorter one in ``kept`` (by first token) makes redundant."""

    def said(tokens, verdict: str, confidence: float) -> bool:
        own = set(tokens)
        return any(v == verdict and c >= confidence and t <= own for token in own for t, v, c in kept.get(token, ()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rules in batches:
            yield rules[[not said(*r) for r in zip(rules["tokens"], rules["verdict"], rules["confidence"])]]

    return run


def mine_rules(labelled: DataFrame) -> pd.DataFrame:
    """Rules (tokens, verdict, confidence, support, alike) from ``labelled`` (url, label), best first.

    ``alike`` lists for each token of a rule those that always occur together with it, itself
    included. Labels other than allow and block are ignored; no labelled rows give no rules.
    """
    labelled = labelled.where(F.col("url").isNotNull() & F.col("label").isin(ALLOW, BLOCK))
    rows = labelled.select("url", "label", url_tokens(F.col("url")).alias("tokens"))
    columns = ["tokens", "verdict", "confidence", "support"]
    count = rows.count()
    if not count:
        return pd.DataFrame(columns=[*columns, "alike"])
    first, sure = _frequent(rows, math.ceil(SUPPORT * count))  # rarer tokens are in no rule
    unsure = {token: merged for token, merged in first.items() if merged not in sure}
    items = rows.select(F.concat(_merged(F.col("tokens"), unsure), F.array(F.concat(F.lit("="), F.col("label")))).alias("items"))
    rules = FPGrowth(minSupport=SUPPORT, minConfidence=CONFIDENCE).fit(items).associationRules
    verdict = F.col("consequent")[0]
    rules = stored(rules.where(verdict.startswith("=") & ~F.exists("antecedent", lambda t: t.startswith("="))).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(verdict, 2, 10).alias("verdict"), "confidence", "support"
    ), "url_rules")
    found, kept = [pd.DataFrame([([token], label, 1.0, n / count) for token, (label, n) in sure.items()], columns=columns)], {}
    for (length,) in sorted(rules.select(F.size("tokens")).distinct().collect()):
        found.append(rules.where(F.size("tokens") == length).mapInPandas(_unless_said(kept), rules.schema).toPandas())
        for r in found[-1].itertuples():
            kept.setdefault(r.tokens[0], []).append((frozenset(r.tokens), r.verdict, r.confidence))
    found = [f for f in found if len(f)]
    if not found:
        return pd.DataFrame(columns=[*columns, "alike"])
    members: dict[str, list[str]] = {}
    for token, merged in first.items():
        members.setdefault(merged, []).append(token)
    best = pd.concat(found).assign(tokens=lambda f: f["tokens"].map(tuple))
    best = best.sort_values(["confidence", "support", "tokens"], ascending=[False, False, True], ignore_index=True)
    return best.assign(alike=[[members[t] for t in tokens] for tokens in best["tokens"]])


def _merged(tokens: Column, first: dict[str, str]) -> Column:
    """Put the first of tokens that always occur together in place of each; drop tokens not in ``first``."""

    def merge(urls: pd.Series) -> pd.Series:
        return urls.map(lambda own: sorted({first[t] for t in own if t in first}))

    return F.pandas_udf(merge, "array<string>")(tokens)


def mined_verdict(tokens: Column, rules: pd.DataFrame) -> Column:
    """The verdict of the surest rule whose tokens a URL has; allow if none fits."""
    first = {token: t for row, alike in zip(rules["tokens"], rules["alike"]) for t, same in zip(row, alike) for token in same}
    uses: dict[str, int] = {}
    for row in rules["tokens"]:
        for token in row:
            uses[token] = uses.get(token, 0) + 1
    index: dict[str, list[tuple[int, frozenset, str]]] = {}
    for place, (row, verdict) in enumerate(zip(rules["tokens"], rules["verdict"])):
        index.setdefault(min(row, key=lambda t: (uses[t], t)), []).append((place, frozenset(row), verdict))

    def judge(urls: pd.Series) -> pd.Series:
        def one(tokens) -> str:
            own = {first[t] for t in tokens if t in first}
            fitting = ((place, verdict) for t in own for place, needed, verdict in index.get(t, ()) if needed <= own)
            return min(fitting, default=(0, ALLOW))[1]

        return urls.map(one)

    return F.pandas_udf(judge, "string")(tokens)


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (page_id, url).

    Listed rules decide where one fits. Their decisions are also the labels from which
    further rules are mined, which judge all other URLs. Returns page_id, host, path, rule
    (the listed rule, else null) and verdict. Null URLs and URLs without :// have an empty
    host and path and are allowed unless a mined rule says otherwise. Repeated rows are judged
    alike; an empty table gives no rows.
    """
    url = F.col("url").cast("string")
    judged = pages.select("page_id", url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    listed = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()))
    mined = mine_rules(judged.select("url", listed.alias("label")))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(listed, mined_verdict(url_tokens(F.col("url")), mined)).alias("verdict"))
