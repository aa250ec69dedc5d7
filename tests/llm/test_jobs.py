"""The jobs over the sample tables keep every row and their columns."""

import pytest

import corpus_pipeline
from orderhouse.llm import jobs
from orderhouse.sources.tables import read_table

JOBS = {
    jobs.near_duplicates: ("documents", ["doc_id", "fingerprint", "component_id"]),
    jobs.source_mix: ("documents", ["doc_id", "size", "source_size", "target", "taken"]),
    jobs.url_verdicts: ("pages", ["page_id", "host", "path", "rule", "verdict"]),
    jobs.benchmark_contamination: ("documents", ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]),
    jobs.toxicity_scores: ("documents", ["doc_id", "held_out", "score", "predicted"]),
    jobs.secret_spans: ("documents", ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]),
    jobs.document_tokens: ("documents", ["doc_id", "start", "n_tokens", "ids_crc32"]),
    jobs.quality_scores: ("documents", ["doc_id", "held_out", "score", "predicted"]),
    jobs.vector_codes: ("embeddings", ["vec_id", "code", "error", "label_error", "codebooks_sha256"]),
    jobs.documents_without_recurring_lines: ("documents", ["doc_id", "text", "n_lines", "n_dropped"]),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_one_row_per_input_row(spark, tiny_folder, job):
    table, columns = JOBS[job]
    result = job(spark, tiny_folder)
    assert result.columns == columns
    assert result.count() == read_table(spark, tiny_folder, table).count()


def test_pipeline_stages_keep_the_columns(spark, tiny_folder):
    docs = read_table(spark, tiny_folder, "documents")
    rows = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, corpus_pipeline.stored(stage(spark, docs, tiny_folder), "documents")
        assert docs.columns == columns
        rows.append(docs.count())
    assert rows[0] >= rows[1] >= rows[2] >= rows[3] > 0
    assert corpus_pipeline.write_tokens(spark, docs, tiny_folder).count() == rows[-1]
