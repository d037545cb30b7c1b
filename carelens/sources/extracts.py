"""Batch preparation of the raw extracts into clean tables, with a row manifest.

Each dataset becomes one table, ``<out_dir>/clean_<dataset>``. A second run
into the same folder fails unless the caller asks Spark to overwrite.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelens.functions import duckdb_sql as sq
from carelens.operators.cleaning import (
    CLAIM_LINE_COLUMNS,
    CLEAN_BENEFICIARY_YEARS_SQL,
    clean_beneficiary_years,
    clean_claim_lines,
    clean_line_columns_sql,
    stack_beneficiary_years,
)
from carelens.sources.delimited import normalize_headers, read_claim_file, read_scored_claims, write_table
from carelens.sources.tables import BENEFICIARY_TABLE, CLAIM_LINE_TABLES, read_table, table_path
from carelens.streaming import fs

EXTRACT_DATASETS = tuple(CLAIM_LINE_TABLES.values()) + (BENEFICIARY_TABLE,)
FLAGGED_TABLE = "flagged_claims"


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text except the load time and the snapshot year."""
    keep = {"received_ts", "ref_year"}
    return df.select(*[F.col(c) if c.lower() in keep else F.col(c).cast("string").alias(c)
                       for c in df.columns])


def clean_dataset(raw: DataFrame, dataset: str) -> DataFrame:
    """Clean one raw extract by its kind: beneficiary snapshots or claim lines."""
    df = normalize_headers(_as_text(raw))
    if dataset != BENEFICIARY_TABLE:
        return clean_claim_lines(df)
    year = [c for c in df.columns if c.lower() == "ref_year"]
    if year:
        df = df.withColumn(year[0], F.col(year[0]).try_cast("int"))
    return clean_beneficiary_years(df)


def _yearly_files(spark: SparkSession, raw_dir: str) -> dict[int, str]:
    """Folders or files that hold one year of beneficiaries, such as ``beneficiary_2019.csv``, by year."""
    names = {name: re.fullmatch(r"beneficiary_(\d{4})(\.\w+)?", name) for name in fs.list_names(spark, raw_dir)}
    return {int(found[1]): f"{raw_dir}/{name}" for name, found in names.items() if found}


def _read_raw(spark: SparkSession, raw_dir: str, dataset: str, source_format: str, sep: str) -> DataFrame | None:
    """The raw extract, or none if it is absent."""
    if source_format == "parquet":
        return read_table(spark, raw_dir, dataset) if fs.exists(spark, table_path(raw_dir, dataset)) else None
    if fs.exists(spark, f"{raw_dir}/{dataset}"):
        return read_claim_file(spark, f"{raw_dir}/{dataset}", sep)
    if dataset == BENEFICIARY_TABLE and (years := _yearly_files(spark, raw_dir)):
        return stack_beneficiary_years({year: read_claim_file(spark, path, sep) for year, path in years.items()})
    return None


def prepare_extracts(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet", datasets=EXTRACT_DATASETS,
                     parallel: int = 4, source_format: str = "parquet", sep: str = "|", mode: str = "errorifexists") -> DataFrame:
    """Clean each raw extract present in ``raw_dir`` and write it under ``out_dir``.

    Raw extracts are Parquet tables (``<dataset>.parquet``) or, with
    ``source_format="delimited"``, headed delimited files in a folder per
    dataset (``<dataset>/``); beneficiaries may also come as one file per
    year (``beneficiary_<year>``), which are stacked. Both folders can be any
    path that Spark reaches. ``mode="overwrite"`` replaces the tables of an
    earlier run. Returns the manifest: ``dataset, rows_in, rows_out``. An
    absent dataset is skipped and has no manifest row. Rows are counted as
    they are read and from the written table. Up to ``parallel`` datasets are
    written at once, as concurrent Spark jobs, so small extracts do not leave
    the cluster idle.
    """
    raw_dir = raw_dir.rstrip("/")

    def prepare(dataset: str):
        raw = _read_raw(spark, raw_dir, dataset, source_format, sep)
        if raw is None:
            return None
        seen = Observation()
        write_table(clean_dataset(raw.observe(seen, F.count(F.lit(1)).alias("n")), dataset), clean_table_path(out_dir, dataset), fmt, mode=mode)
        return dataset, seen.get["n"], read_clean_table(spark, out_dir, dataset, fmt).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = [row for row in pool.map(prepare, datasets) if row]
    return spark.createDataFrame(rows, "dataset string, rows_in bigint, rows_out bigint")


def prepare_file_delivery(spark: SparkSession, raw_dir: str, out_dir: str, sep: str = "|", parallel: int = 4,
                          mode: str = "errorifexists") -> DataFrame:
    """Clean a delivery of text files and write one table per dataset, as :func:`prepare_extracts` does.

    ``raw_dir`` holds claim extracts and one beneficiary file per year, each
    delimited by ``sep``, and the comma-delimited sample ``flagged_claims``.
    The years are stacked in one table. Whatever is missing is skipped.
    Returns a row for each file read: dataset, ref_year (of a yearly file),
    rows_in and rows_out, its rows in the written table.
    """
    raw_dir, counted = raw_dir.rstrip("/"), F.count(F.lit(1)).alias("n")
    claims = prepare_extracts(spark, raw_dir, out_dir, datasets=tuple(CLAIM_LINE_TABLES.values()), parallel=parallel,
                              source_format="delimited", sep=sep, mode=mode)
    rows = [(r.dataset, None, r.rows_in, r.rows_out) for r in claims.collect()]
    if years := _yearly_files(spark, raw_dir):
        seen = {year: Observation() for year in years}
        files = {year: read_claim_file(spark, path, sep).observe(seen[year], counted) for year, path in years.items()}
        write_table(clean_dataset(stack_beneficiary_years(files), BENEFICIARY_TABLE), clean_table_path(out_dir, BENEFICIARY_TABLE), mode=mode)
        kept = dict(read_clean_table(spark, out_dir, BENEFICIARY_TABLE).groupBy("REF_YEAR").count().collect())
        rows += [(BENEFICIARY_TABLE, year, seen[year].get["n"], kept.get(year, 0)) for year in years]
    if fs.exists(spark, f"{raw_dir}/{FLAGGED_TABLE}"):
        sample = Observation()
        write_table(read_scored_claims(spark, f"{raw_dir}/{FLAGGED_TABLE}").observe(sample, counted), clean_table_path(out_dir, FLAGGED_TABLE), mode=mode)
        rows.append((FLAGGED_TABLE, None, sample.get["n"], read_clean_table(spark, out_dir, FLAGGED_TABLE).count()))
    return spark.createDataFrame(rows, "dataset string, ref_year int, rows_in bigint, rows_out bigint")


def clean_table_path(out_dir: str, dataset: str) -> str:
    return f"{out_dir.rstrip('/')}/clean_{dataset}"


def read_clean_table(spark: SparkSession, out_dir: str, dataset: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(clean_table_path(out_dir, dataset))


# SQL statement of the manifest over the raw tables (rows in, distinct cleaned rows out), used to check it.
PREPARE_EXTRACTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{table}' AS dataset, (SELECT CAST(count(*) AS BIGINT) FROM {table}) AS rows_in, "
     f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {', '.join(clean_line_columns_sql(cols))} "
     f"FROM {table} WHERE {sq.null_token('clm_id')} IS NOT NULL)) AS rows_out"
     for table, cols in CLAIM_LINE_COLUMNS.items()]
    + [f"SELECT '{BENEFICIARY_TABLE}', (SELECT CAST(count(*) AS BIGINT) FROM {BENEFICIARY_TABLE}), "
       f"(SELECT CAST(count(*) AS BIGINT) FROM ({CLEAN_BENEFICIARY_YEARS_SQL}))"]
)
