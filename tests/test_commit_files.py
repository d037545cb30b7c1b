"""Commit files are whole or count as absent."""

import pytest

from carelens.streaming import fs, upsert
from carelens.sources.tables import read_table


def test_text_files_are_written_once(spark, tmp_path):
    path = f"{tmp_path}/commits/7"
    fs.write_text(spark, path, "first\nsecond")
    assert fs.read_text(spark, path) == "first\nsecond"
    with pytest.raises(Exception, match="exists"):
        fs.write_text(spark, path, "other")
    assert fs.read_text(spark, path) == "first\nsecond"
    assert fs.list_written(spark, f"{tmp_path}/commits") == ["7"]


def test_claim_batch_is_applied_after_an_interrupted_commit(spark, tmp_path, small_dir):
    lines = read_table(spark, small_dir, "inpatient_lines")
    table = f"{tmp_path}/claims"
    (tmp_path / "claims" / "_commits").mkdir(parents=True)
    (tmp_path / "claims" / "_commits" / "0").touch()
    assert upsert.current_table(spark, table) is None
    assert upsert.merge_claim_batch(spark, table, 0, lines)
    assert not upsert.merge_claim_batch(spark, table, 0, lines)
    kept = lines.filter("trim(clm_id) <> '' and trim(clm_from_dt) <> ''").count()
    assert upsert.current_table(spark, table).selectExpr("sum(line_item_count)").first()[0] == kept
