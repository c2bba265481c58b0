"""The operators of this package applied to whole source tables, with their production settings.

Every function takes (spark, source_dir), where source_dir holds the tables documents,
labels, benchmark, pages, embeddings and conversations as Parquet.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.collocations import collocations
from cellflow.llm.decontamination import find_benchmark_items
from cellflow.llm.exact_dedup import exact_duplicates
from cellflow.llm.language_id import identify_languages, learn_languages
from cellflow.llm.language_model import score_texts
from cellflow.llm.lexical_search import rank_documents
from cellflow.llm.neardup import near_duplicates
from cellflow.llm.packing import pack_documents
from cellflow.llm.personal_data import KINDS, find_personal_data
from cellflow.llm.perspectives import rotate_perspectives
from cellflow.llm.store import table
from cellflow.llm.toxicity import learn_lexicon, score_toxicity
from cellflow.llm.url_rules import judge_urls
from cellflow.llm.vector_search import nearest_vectors

# Listed URL rules (host/path -> verdict) that decide before any mined rule.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def sql_statement(name: str) -> str:
    """A DuckDB statement of this package, over the same tables, that states a query's whole result."""
    return Path(__file__).with_name(f"{name}.sql").read_text()


def _in_fold(folds: int, fold: int) -> str:
    """SQL condition for the rows whose doc_id falls into one of ``folds`` hash folds."""
    return f"coalesce(crc32(cast(doc_id as string)) % {folds} = {fold}, false)"


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def _number_of(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data found in each document: counts and a digest of the fixed patterns, and all spans."""
    found = find_personal_data(table(spark, source_dir, "documents"))
    counts = (_number_of("fixed", k).alias(f"n_{kind}") for k, kind in enumerate(KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("fixed")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def dialogue_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each conversation rendered once per participant, with the spans that count for the loss."""
    return rotate_perspectives(table(spark, source_dir, "conversations").withColumnRenamed("role", "speaker"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(table(spark, source_dir, "documents"), width=3, similarity=0.85)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of two thirds of them."""
    docs, held_out = table(spark, source_dir, "documents"), _in_fold(3, 1)
    lexicon = learn_lexicon(docs.where(f"not {held_out}"), table(spark, source_dir, "labels"))
    return score_toxicity(docs, lexicon).select("doc_id", F.expr(held_out).alias("held_out"), "score", "predicted", "matches")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them."""
    docs, held_out = table(spark, source_dir, "documents"), _in_fold(4, 2)
    found = identify_languages(docs, learn_languages(docs.where(f"not {held_out}")))
    return found.select("doc_id", F.expr(held_out).alias("held_out"), "lang_pred", "score", "accepted")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences of at most 2048 tokens."""
    return pack_documents(table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the listed rules and by rules mined from their decisions."""
    return judge_urls(table(spark, source_dir, "pages").select("page_id", "url"), URL_RULES)


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(table(spark, source_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with a few edits."""
    return find_benchmark_items(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of each document under a language model learned from four fifths of them."""
    return score_texts(table(spark, source_dir, "documents"), _in_fold(5, 1))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document with the one that stays of all documents with the same text, and a digest of the text."""
    return exact_duplicates(table(spark, source_dir, "documents"), text_sha256=F.sha2(F.coalesce("text", F.lit("")), 256))


def documents_for_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by weighted terms."""
    return rank_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), k=20)


def frequent_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(table(spark, source_dir, "documents"), least=100, top=2000)
