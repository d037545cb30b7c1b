"""Batches whose commit was cut off count once when they are tried again."""

import hashlib

from carelens.llm.line_dedup import LineRuns
from carelens.llm.token_counts import TokenRollup


def leave_empty(folder, name):
    (folder / "commits").mkdir(parents=True)
    (folder / "commits" / name).touch()


def test_token_rollup(spark, tmp_path):
    leave_empty(tmp_path / "totals", hashlib.sha256(b"day 1").hexdigest())
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    counted = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7)], "source string, lang string, tokenizer string, n_tokens long")
    assert rollup.totals().count() == 0
    assert rollup.commit("day 1", inserted=counted)
    assert not rollup.commit("day 1", inserted=counted)
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v1", 2, 12)]


def test_line_runs(spark, tmp_path):
    leave_empty(tmp_path / "lines", "000000000")
    runs = LineRuns(spark, str(tmp_path / "lines"), min_chars=3)
    docs = spark.createDataFrame([(1, "same line\nother"), (2, "same line")], "doc_id long, text string")
    runs.add("first", docs)
    runs.add("first", docs)
    assert runs.state()["batches"] == ["first"]
    assert [(r.n_docs, r.last_id) for r in runs.repeated(2).collect()] == [(2, 2)]
