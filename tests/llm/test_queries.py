"""Queries on stored tables with odd rows, and the pipeline on a small corpus."""

import os

import pytest

import corpus_pipeline
from cellflow.llm import queries

COLUMNS = {
    "personal_data_spans": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    "near_duplicate_groups": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int, matches array<string>",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double, accepted boolean",
    "packed_sequences": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, context_size int, step_group bigint",
    "url_verdicts": "page_id bigint, host string, path string, rule string, verdict string",
    "vector_neighbours": "query_id bigint, rank int, vec_id bigint, score double",
    "benchmark_leaks": "doc_id bigint, item_id bigint, edits int, end bigint",
    "text_probabilities": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, perplexity double",
    "exact_duplicate_groups": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    "documents_for_benchmark": "item_id bigint, rank int, doc_id bigint, score bigint",
    "frequent_collocations": "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint",
    "dialogue_perspectives": "conv_id bigint, participant string, part bigint, n_turns bigint, text string, loss_spans array<struct<start:bigint,end:bigint>>",
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_query_on_odd_tables(spark, data_root, name):
    df = getattr(queries, name)(spark, os.path.join(data_root, "odd"))
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema) == COLUMNS[name]
    assert df.count() > 0


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    """Made-up addresses and numbers, a different number of each kind."""
    texts = ["a@x.org b@x.org c@x.org 10.0.0.1", "4111 1111 1111 1111 and +1 (212) 555-0100, +1 (212) 555-0101", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [(3, 1, 0, 0), (0, 0, 1, 2), (0, 0, 0, 0)]


def test_pipeline_keeps_clean_documents_and_columns(spark, tmp_path):
    """Made-up texts: one of each kind that a stage acts on, and many plain ones."""
    plain = [(i, " ".join(f"w{i}x{j}" for j in range(40)), "en", "s", 0) for i in range(60)]
    toxic = [(100 + i, f"alpha{i} loser {plain[i][1]} q{i}", "en", "s", 0) for i in range(30)]
    item = "what is the capital of the country that lies north of here"
    rows = plain + toxic + [(200, plain[0][1] + " more", "en", "s", 0), (201, item, "en", "s", 0), (202, "mail to a.b@example.org " + " ".join(f"k{j}" for j in range(30)), "en", "s", 0), (203, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(100 <= r[0] < 200)) for r in rows[:-4]], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == columns, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(60), 202, 203} and kept[202].startswith("mail to [email] k0") and kept[5] == plain[5][1]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)
