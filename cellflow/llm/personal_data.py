"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

Labelers that know number formats, a gazetteer or the words around a span vote on every
candidate: yes, no or nothing. Expectation-maximisation over the vote patterns of the whole
corpus estimates how reliable each labeler is, and so how likely each pattern means personal
data. A logistic classifier trained on those likelihoods then decides on candidates by their
votes and shape. Vote patterns are few whatever the corpus size, so only their counts reach
the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow.llm.store import stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELT_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}(?: ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]{1,63}){1,4}")
_NUMBER = re.compile(r"(?<![\w.,-])[(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w-]|[.,][0-9])")

# Issuer prefixes of payment cards, common top-level domains and common area openings.
CARD_PREFIXES = ("34", "37", "36", "38", "4", "51", "52", "53", "54", "55", "60", "62", "65", "22", "23", "24", "25", "26", "27")
TOP_DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk")
PHONE_OPENINGS = ("0", "(", "1")
# Words near a span that speak for its kind, and words that speak for another kind of number.
NEAR_WORDS = {
    "email": ("mail", "contact", "write", "reach", "schreib", "correo", "courriel"),
    "card": ("card", "visa", "credit", "payment", "karte", "tarjeta", "carte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "anruf", "llam", "appel"),
}
OTHER_WORDS = ("order", "invoice", "isbn", "version", "serial", "token", "hash", "article", "population")


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of e-mail and IP addresses, card and phone numbers."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            spans.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    if _HAS_DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0")[:3] or 0) < 256 for p in m.groups())]
        for m in _CARD.finditer(text):
            digits = _digits(m[0]) if m.end() - m.start() < 40 else ""
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *m.span()))
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


_HAS_DIGIT = re.compile(r"[0-9]")


def _votes(kind: str, text: str, start: int, end: int) -> str:
    """One sign per labeler (format, checksum, gazetteer, context, neighbours), then the span's shape."""
    span, before = text[start:end], text[max(0, start - 40) : start].lower()
    digits = _digits(span)
    if kind == "email":
        form, check = "@" in span, None
        listed = span.rsplit(".", 1)[-1].rsplit(" ", 1)[-1].strip("[]()").lower() in TOP_DOMAINS
        shape = "@" if form else "at"
    else:
        form = len(digits) == 16 if kind == "card" else "+" in span or bool(re.fullmatch(r"[(]?\d{3}[)]?[ .-]\d{3}[ .-]\d{4}", span))
        check = _luhn(digits) if kind == "card" else None
        listed = digits.startswith(CARD_PREFIXES) if kind == "card" else span.startswith(("+", *PHONE_OPENINGS))
        shape = str(len(digits)) + ("s" if len(digits) < len(span) else "")
    near = any(w in before for w in NEAR_WORDS[kind])
    other = any(w in before for w in OTHER_WORDS)
    crowded = bool(_HAS_DIGIT.search(text[max(0, start - 6) : start] + text[end : end + 6]))
    signs = ("+" if form else "-", "0" if check is None else "+" if check else "-", "+" if listed else "-", "+" if near else "-" if other else "0", "-" if crowded else "0")
    return f"{kind} {''.join(signs)} {shape}"


def candidates(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """Spans to vote on: the fixed ones but IP addresses, spelt-out addresses and other long numbers."""
    found = [(k, s, e, _votes(KINDS[k], text, s, e)) for k, s, e in fixed if k != 1]
    spans = [(0, *m.span()) for m in _SPELT_EMAIL.finditer(text)] if "dot" in text else []
    if _HAS_DIGIT.search(text):
        for m in _NUMBER.finditer(text):
            spans.append((2 if len(_digits(m[0])) > 12 else 3, *m.span()))
    taken = sorted((s, e) for _, s, e in fixed)
    at = 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            found.append((kind, start, end, _votes(KINDS[kind], text, start, end)))
    return found


_SPAN = T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_CANDIDATE = T.StructType([*_SPAN.fields, T.StructField("votes", T.StringType())])
_MARKED = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("fixed", T.ArrayType(_SPAN)), T.StructField("candidates", T.ArrayType(_CANDIDATE))])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
    names = ("kind", "start", "end", "votes")
    for batch in batches:
        fixed, others = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            spans = fixed_spans(text)
            fixed.append([dict(zip(names, s)) for s in spans])
            others.append([dict(zip(names, s)) for s in candidates(text, spans)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(fixed, pa.list_(pa.struct(span))), pa.array(others, pa.list_(pa.struct([*span, ("votes", pa.string())])))],
            names=["doc_id", "fixed", "candidates"],
        )


def label_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    ``votes`` holds -1, 0 or 1 per pattern and labeler. Returns each pattern's likelihood of
    being personal data, and per labeler the chance of each vote for (other, personal) spans.
    """
    likely = 1 / (1 + np.exp(-votes.sum(1)))
    prior = np.array([[4.0, 2.0, 1.0], [1.0, 2.0, 4.0]])  # labelers are right more often than not
    cast = np.stack([votes == v for v in (-1, 0, 1)], -1)
    chances = None
    for _ in range(rounds):
        weight = np.stack([1 - likely, likely]) * counts
        chances = np.einsum("zp,plv->lzv", weight, cast) + prior * max(1.0, 0.05 * counts.sum())
        chances /= chances.sum(-1, keepdims=True)
        share = (weight.sum(1) + 1) / (weight.sum() + 2)
        score = np.log(share) + np.einsum("plv,lzv->pz", cast, np.log(chances))
        likely = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
    return likely, chances


def _accepted_patterns(marked: DataFrame) -> list[str]:
    """Vote patterns that the trained classifier takes for personal data."""
    patterns = marked.select(F.explode("candidates.votes").alias("votes")).groupBy("votes").count().toPandas()
    if patterns.empty:
        return []
    parts = [p.split(" ") for p in patterns["votes"]]
    votes = np.array([["-0+".index(c) - 1 for c in p[1]] for p in parts])
    counts = patterns["count"].to_numpy(float)
    likely, _ = label_reliability(votes, counts)
    traits = sorted({f"{p[0]} {p[2]}" for p in parts})
    inputs = np.hstack([votes == 1, votes == -1, [[f"{p[0]} {p[2]}" == t for t in traits] for p in parts], np.ones((len(parts), 1))]).astype(float)
    weights = np.zeros(inputs.shape[1])
    share = counts / counts.sum()
    for _ in range(25):  # Newton steps of a ridge-regularised logistic fit
        p = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (share * (p - likely)) + 1e-3 * weights
        curve = (inputs * (share * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return patterns["votes"][inputs @ weights > 0].tolist()


def _marked(docs: DataFrame) -> DataFrame:
    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_mark, _MARKED), "personal")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (doc_id, text); one row per input row.

    Returns doc_id, fixed (spans of the fixed patterns) and spans (those and the ones the
    classifier adds). A span has kind (its place in ``KINDS``), start and end in code points,
    end exclusive; arrays are ordered by kind and start. Null and empty texts have no spans.
    Repeated rows and rows without a doc_id are handled like others.
    """
    marked = _marked(docs)
    return _with_spans(marked, _accepted_patterns(marked))


def _with_spans(marked: DataFrame, accepted: list[str]) -> DataFrame:
    more = F.filter("candidates", lambda c: c["votes"].isin(accepted))
    more = F.transform(more, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return marked.select("doc_id", F.array_sort("fixed").alias("fixed"), F.array_sort(F.array_union("fixed", more)).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as [email]; n_chars follows if present.

    All columns and rows are kept; null texts stay null. Where spans overlap, the one that
    starts first counts.
    """
    accepted = frozenset(_accepted_patterns(_marked(docs)))
    at = docs.columns.index("text")

    def redacted(text: str | None) -> str | None:
        if not text:
            return text
        fixed = fixed_spans(text)
        spans = {*fixed, *(c[:3] for c in candidates(text, fixed) if c[3] in accepted)}
        out, done = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
            if start >= done:
                out += [text[done:start], f"[{KINDS[kind]}]"]
                done = end
        return "".join(out) + text[done:] if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redacted(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
