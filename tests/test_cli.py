"""The command line lists jobs and writes a job's result to a new folder."""

import os
import tempfile

import pytest

from carelens.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_providers" in names and "detect_anomalies" in names


def test_run_writes_a_new_folder(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="carelens-cli-"), "kpis")
    assert main(["run", "kpi_cards", "--data", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out).collect()
    assert len(written) == 1 and written[0]["total_billed"] > 0


def test_prepare_replaces_an_earlier_run_only_when_asked(small_dir, tmp_path, capsys):
    command = ["prepare", "--raw", small_dir, "--out", str(tmp_path / "clean")]
    assert main(command) == 0
    first = capsys.readouterr().out
    assert "inpatient_lines" in first and "beneficiary_years" in first
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert main([*command, "--overwrite"]) == 0
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(first.splitlines())


def test_export_scored_claims(small_dir, tmp_path, capsys):
    assert main(["export-scored", "--data", small_dir, "--out", str(tmp_path / "scored")]) == 0
    paths = capsys.readouterr().out.split()
    assert len(paths) == 2 and all(os.path.isdir(path) for path in paths)
