"""Every corpus job over a whole small table."""

import hashlib

import pytest

from carelens.llm import jobs
from carelens.llm.shared import read_documents

COLUMNS = {
    "mix_sources": "doc_id size source_size target copies taken",
    "find_secrets": "doc_id n_assign n_access n_hex base_sha256 spans",
    "exact_duplicates": "doc_id keep_id group_size kept text_sha256",
    "place_documents": "doc_id slot shard",
    "pack_documents": "doc_id piece start length ids_crc32 sequence_id offset",
    "score_documents": "doc_id held_out n_tokens n_known train_tokens base_score score",
    "judge_documents": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "drop_repeated_lines": "doc_id n_lines n_dropped kept_sha256",
    "near_duplicates": "doc_id fingerprint component_id",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_one_row_for_each_document(spark, small_dir, name):
    found = getattr(jobs, name)(spark, small_dir)
    assert found.columns == COLUMNS[name].split()
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert ids == {r.doc_id for r in read_documents(spark, small_dir).select("doc_id").collect()}


def test_secret_digests_list_the_base_spans(spark, small_dir):
    rows = jobs.find_secrets(spark, small_dir).collect()
    for r in rows:
        base = [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert len(base) == r.n_assign + r.n_access + r.n_hex


def test_token_totals(spark, small_dir):
    totals = jobs.token_totals(spark, small_dir)
    assert totals.selectExpr("sum(n_docs)").first()[0] == read_documents(spark, small_dir).count()
