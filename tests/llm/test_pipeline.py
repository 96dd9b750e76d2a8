"""Tests for the corpus pipeline. The low-quality text and the email address are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.samples import generate_text, with_conflicting_columns, words
from tickloom.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMAIL_ADDRESS = "someone.12@mail.example.com"


def write_corpus(spark, data_dir, rows):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "score size id copies names"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage function."""
    texts = {
        seed: generate_text(seed) if seed < 40 else "!! ".join(words(seed, 60)).upper()
        for seed in range(81)
    }
    texts |= {
        100: generate_text(1),
        101: generate_text(2) + " more",
        102: f"{generate_text('a')} {EMAIL_ADDRESS} {generate_text('b')}",
        103: generate_text(0, 9000),
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[3],
        (None, generate_text("no id"), None, None, None),
        (200, None, "en", "a", 0),
        (201, "", "en", "a", 0),
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = write_corpus(spark, data_dir, rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs[stage] = docs.collect()
    return stage_outputs


def get_non_empty_doc_ids(rows):
    return sorted(row.doc_id or 0 for row in rows if row.text)


def test_removes_low_quality_documents_then_duplicates(stages):
    assert get_non_empty_doc_ids(stages[corpus_pipeline.filter_quality]) == sorted(
        [0, 3, *range(40), *range(100, 104)]
    )
    assert get_non_empty_doc_ids(stages[corpus_pipeline.deduplicate]) == [
        0,
        *range(40),
        102,
        103,
    ]


def test_scrub_changes_only_documents_with_pii(stages):
    before = {row.doc_id: row.text for row in stages[corpus_pipeline.deduplicate]}
    after = stages[corpus_pipeline.scrub]
    assert len(after) == len(before)
    assert [
        (row.doc_id, EMAIL_ADDRESS in row.text)
        for row in after
        if row.text != before[row.doc_id]
    ] == [(102, False)]
    assert all(row.n_chars == len(row.text) for row in after if row.text)


def test_upsamples_underrepresented_sources_and_encodes_every_row(stages):
    mixed = stages[corpus_pipeline.mix_sources]
    encoded = stages[corpus_pipeline.encode]
    encoding = bpe.load_encoding()
    assert get_non_empty_doc_ids(mixed).count(102) == 3
    assert sorted(encoding.decode(row.token_ids) for row in encoded) == sorted(
        row.text or "" for row in mixed
    )
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded)


def test_every_stage_preserves_extra_columns(stages):
    extra_values = {
        (row.score, row.size, row.id, row.copies, row.names)
        for rows in stages.values()
        for row in rows
    }
    assert extra_values == {("mine",) * 5}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "token_ids")
        .collect()
        == []
    )
