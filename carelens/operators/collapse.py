"""Line-to-claim collapse: one row per (bene_id, clm_id) with a true line count.

Raw extracts repeat claim-level values on every line of a claim, so money
must never be summed over lines. The collapse keeps lines that have a claim
id and a (raw) start date, converts each claim column, takes its maximum
over the kept lines, and counts the kept lines as ``line_item_count``.

Values are converted *before* the maximum, so '9.00' never beats '100.00'.
A null ``bene_id`` forms a group of its own, like any other key value.

Scale: the grouping is a hash shuffle on the claim key, which has at most a
few hundred lines per key, so no task receives a hot group. Partial
aggregation runs before the shuffle, so re-sent copies of a line are folded
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions import duckdb_sql
from carelens.functions.money import MONEY
from carelens.functions.text import blank_to_null, is_present, parse_date, parse_decimal, parse_int_truncated

CLAIM_KEY = ("bene_id", "clm_id")

# How a claim column is converted from its raw text before the maximum.
MONEY_KIND, DATE_KIND, DAYS_KIND, TEXT_KIND = "money", "date", "days", "text"

# Claim columns carried by each setting's collapse, in output order.
CLAIM_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "inpatient": [
        ("prvdr_num", TEXT_KIND),
        ("clm_from_dt", DATE_KIND),
        ("clm_thru_dt", DATE_KIND),
        ("clm_pmt_amt", MONEY_KIND),
        ("clm_tot_chrg_amt", MONEY_KIND),
        ("clm_utlztn_day_cnt", DAYS_KIND),
        ("clm_mdcr_non_pmt_rsn_cd", TEXT_KIND),
        ("prncpal_dgns_cd", TEXT_KIND),
        ("clm_drg_cd", TEXT_KIND),
        ("ptnt_dschrg_stus_cd", TEXT_KIND),
    ],
    "snf": [
        ("prvdr_num", TEXT_KIND),
        ("clm_from_dt", DATE_KIND),
        ("clm_pmt_amt", MONEY_KIND),
        ("clm_tot_chrg_amt", MONEY_KIND),
        ("clm_utlztn_day_cnt", DAYS_KIND),
        ("clm_mdcr_non_pmt_rsn_cd", TEXT_KIND),
    ],
    "hha": [
        ("prvdr_num", TEXT_KIND),
        ("clm_from_dt", DATE_KIND),
        ("clm_pmt_amt", MONEY_KIND),
        ("clm_tot_chrg_amt", MONEY_KIND),
        ("clm_mdcr_non_pmt_rsn_cd", TEXT_KIND),
    ],
    "hospice": [
        ("prvdr_num", TEXT_KIND),
        ("clm_from_dt", DATE_KIND),
        ("clm_pmt_amt", MONEY_KIND),
        ("clm_tot_chrg_amt", MONEY_KIND),
        ("clm_utlztn_day_cnt", DAYS_KIND),
        ("clm_mdcr_non_pmt_rsn_cd", TEXT_KIND),
    ],
    "dme": [
        ("prvdr_num", TEXT_KIND),
        ("clm_from_dt", DATE_KIND),
        ("carr_num", TEXT_KIND),
        ("clm_pmt_amt", MONEY_KIND),
    ],
}

# Report label of each setting.
SETTING_LABELS = {
    "inpatient": "Inpatient",
    "snf": "SNF",
    "hha": "HHA",
    "hospice": "Hospice",
    "dme": "DME",
}


def convert_claim_value(raw: Column | str, kind: str) -> Column:
    """Typed value of one raw claim column."""
    if kind == MONEY_KIND:
        return parse_decimal(raw, MONEY)
    if kind == DATE_KIND:
        return parse_date(raw)
    if kind == DAYS_KIND:
        return parse_int_truncated(raw)
    return blank_to_null(raw)


def claim_columns(setting: str, more: dict[str, str] | None = None) -> dict[str, str]:
    """Name and kind of a setting's claim columns, with ``more`` added where it lacks them."""
    return dict(CLAIM_COLUMNS[setting]) | (more or {})


def claim_lines(lines: DataFrame, setting: str, more: dict[str, str] | None = None) -> DataFrame:
    """Kept lines of a setting with converted claim columns, still at line grain.

    This is the map side of the collapse; :func:`collapse_claims` and the
    incremental merges aggregate its output.
    """
    kept = lines.filter(is_present("clm_id") & is_present("clm_from_dt"))
    return kept.select(
        *CLAIM_KEY,
        *[convert_claim_value(F.col(name), kind).alias(name) for name, kind in claim_columns(setting, more).items()],
    )


def claim_aggregates(setting: str, count_col: str | None = None, more: dict[str, str] | None = None) -> list[Column]:
    """Aggregate expressions that fold converted lines into a claim.

    With ``count_col`` the line count sums an existing count column (for
    merging partial collapses) instead of counting rows.
    """
    count = F.sum(count_col) if count_col else F.count(F.lit(1))
    return [F.max(name).alias(name) for name in claim_columns(setting, more)] + [
        count.cast("bigint").alias("line_item_count")
    ]


def collapse_claims(lines: DataFrame, setting: str, more: dict[str, str] | None = None) -> DataFrame:
    """Collapse raw claim lines of ``setting`` to one row per claim.

    ``more`` maps further raw columns to their kind; they are collapsed like
    the setting's own.
    """
    return claim_lines(lines, setting, more).groupBy(*CLAIM_KEY).agg(*claim_aggregates(setting, more=more))


def collapse_inpatient(lines: DataFrame) -> DataFrame:
    return collapse_claims(lines, "inpatient")


def collapse_snf(lines: DataFrame) -> DataFrame:
    return collapse_claims(lines, "snf")


def collapse_hha(lines: DataFrame) -> DataFrame:
    return collapse_claims(lines, "hha")


def collapse_hospice(lines: DataFrame) -> DataFrame:
    return collapse_claims(lines, "hospice")


def collapse_dme(lines: DataFrame) -> DataFrame:
    return collapse_claims(lines, "dme")


def collapse_sql(setting: str, more: dict[str, str] | None = None) -> str:
    """DuckDB statement of the collapse of one setting over its raw table."""
    convert = {
        MONEY_KIND: duckdb_sql.money,
        DATE_KIND: duckdb_sql.date,
        DAYS_KIND: duckdb_sql.days,
        TEXT_KIND: duckdb_sql.blank,
    }
    columns = ",\n  ".join(
        f"max({convert[kind](name)}) AS {name}" for name, kind in claim_columns(setting, more).items()
    )
    return (
        f"SELECT bene_id, clm_id,\n  {columns},\n  count(*) AS line_item_count\n"
        f"FROM {setting}_lines\n"
        f"WHERE {duckdb_sql.present('clm_id')} AND {duckdb_sql.present('clm_from_dt')}\n"
        f"GROUP BY bene_id, clm_id"
    )


# SQL statements of each setting's collapse, over the raw tables by name.
INPATIENT_CLAIMS_SQL = collapse_sql("inpatient")
SNF_CLAIMS_SQL = collapse_sql("snf")
HHA_CLAIMS_SQL = collapse_sql("hha")
HOSPICE_CLAIMS_SQL = collapse_sql("hospice")
DME_CLAIMS_SQL = collapse_sql("dme")
