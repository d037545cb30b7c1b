"""Delimited extract files: read as text, normalize headers, write tables.

Extract files arrive pipe-delimited with a header line. They are read with
every column as text (no inference, so leading zeros and minus signs of
identifiers survive) and null tokens become NULL. Reads are splittable and
run in parallel across files and file blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.money import MONEY
from carelens.functions.text import parse_date, parse_decimal
from carelens.operators.cleaning import replace_null_tokens


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and upper-case column names; raise when two names collide."""
    names = [c.strip().upper() for c in df.columns]
    seen = set()
    dupes = sorted({n for n in names if n in seen or seen.add(n)})
    if dupes:
        raise ValueError(f"column names collide after normalization: {dupes}")
    return df.toDF(*names)


def read_delimited(spark: SparkSession, path: str, sep: str = "|", mode: str = "PERMISSIVE") -> DataFrame:
    """Read a headed delimited file (or folder of files) with every column as text.

    Values are kept exactly, inner and outer spaces included; quoted values
    use doubled quotes. ``mode`` is passed to the reader (``FAILFAST``
    rejects ragged rows instead of padding or cutting them).
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", mode)
        .csv(path)
    )


def read_claim_file(spark: SparkSession, path: str, sep: str = "|", mode: str = "PERMISSIVE") -> DataFrame:
    """A raw claim extract: text columns, null tokens as NULL, names trimmed and upper-cased."""
    return replace_null_tokens(normalize_headers(read_delimited(spark, path, sep, mode)))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", sep: str = ",", mode: str = "errorifexists") -> None:
    """Write a table to a new folder (Parquet, or headed delimited text).

    The folder must not exist yet, unless ``mode`` is one of Spark's other save modes.
    """
    writer = df.write.mode(mode)
    if fmt == "csv":
        (writer.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))
    else:
        writer.format(fmt).save(path)


def read_scored_claims(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read back a scored-claims export: upper-case names, parsed dates, missing pay as 0.

    Rows are neither clipped nor deduplicated.
    """
    df = normalize_headers(read_delimited(spark, path, sep))
    zero = F.lit(0).cast(MONEY)
    conversions = {c: parse_date(c) for c in ("CLM_FROM_DT", "CLM_THRU_DT") if c in df.columns}
    if "CLM_PMT_AMT" in df.columns:
        conversions["CLM_PMT_AMT"] = F.coalesce(parse_decimal("CLM_PMT_AMT", MONEY), zero)
    return df.withColumns(conversions)
