"""Line-level cleaning of raw extracts.

These operators keep the input grain. They replace null tokens, drop lines
without a claim id, coerce amounts to non-negative decimals, parse dates,
and remove rows that became exact repeats once the dirt was cleaned away.
A rule applies only when its column exists, so one function serves every
claim-line extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carelens.functions import duckdb_sql as sq
from carelens.functions.money import MONEY
from carelens.functions.text import (
    is_present,
    null_tokens_to_null,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int_truncated,
)

# Claim-line amounts that cleaning coerces to non-negative numbers.
AMOUNT_COLUMNS = ("clm_pmt_amt", "clm_tot_chrg_amt", "nch_prmry_pyr_clm_pd_amt")
# Claim-line dates that cleaning parses.
DATE_COLUMNS = (
    "clm_from_dt",
    "clm_thru_dt",
    "clm_admsn_dt",
    "nch_bene_dschrg_dt",
    "nch_wkly_proc_dt",
    "fi_clm_proc_dt",
)
# Beneficiary snapshot dates.
BENEFICIARY_DATE_COLUMNS = ("bene_birth_dt", "bene_death_dt")


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def present_columns(df: DataFrame, names) -> list[str]:
    """The columns of ``df`` matching ``names`` (case-insensitively), in ``names`` order."""
    by_lower = {c.lower(): c for c in df.columns}
    return [by_lower[n.lower()] for n in names if n.lower() in by_lower]


def replace_null_tokens(df: DataFrame) -> DataFrame:
    """Every text value that is a null token becomes NULL."""
    return df.withColumns({c: null_tokens_to_null(c) for c in _string_columns(df)})


def drop_unidentified(df: DataFrame) -> DataFrame:
    """Drop lines whose claim id is NULL, when the column exists."""
    found = present_columns(df, ["clm_id"])
    return df.dropna(subset=found) if found else df


def sanitize_amounts(df: DataFrame, columns=AMOUNT_COLUMNS) -> DataFrame:
    """Amounts as decimals; unreadable or NULL becomes 0, negatives become 0."""
    present = present_columns(df, columns)
    zero = F.lit(0).cast(MONEY)
    return df.withColumns(
        {c: F.greatest(F.coalesce(parse_decimal(c, MONEY), zero), zero) for c in present}
    )


def standardize_dates(df: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Parse the listed date columns that exist; unreadable text becomes NULL."""
    return df.withColumns({c: parse_date(c) for c in present_columns(df, columns)})


def dedupe_lines(df: DataFrame) -> DataFrame:
    """Keep one of each group of rows equal in every column."""
    return df.dropDuplicates()


def convert_line_values(lines: DataFrame) -> DataFrame:
    """Null tokens, amounts and dates converted, every line kept."""
    return lines.transform(replace_null_tokens).transform(sanitize_amounts).transform(standardize_dates)


def clean_claim_lines(lines: DataFrame) -> DataFrame:
    """Null tokens, missing ids, amounts, dates, then exact repeats, in that order.

    Repeats are removed after conversion, so lines that differed only in
    dirt (a padded amount, '4' against '4.00') become one. Applying the
    cleaning to its own output changes nothing.
    """
    return (
        lines.transform(replace_null_tokens)
        .transform(drop_unidentified)
        .transform(sanitize_amounts)
        .transform(standardize_dates)
        .transform(dedupe_lines)
    )


def clean_beneficiary_years(snapshots: DataFrame) -> DataFrame:
    """Yearly beneficiary snapshots with null tokens, parsed dates, one copy per row.

    ``ref_year`` carries the snapshot year; every other column keeps its text.
    """
    return (
        snapshots.transform(replace_null_tokens)
        .transform(lambda d: standardize_dates(d, BENEFICIARY_DATE_COLUMNS))
        .dropDuplicates()
    )


def stack_beneficiary_years(snapshots_by_year: dict[int, DataFrame]) -> DataFrame:
    """Stack yearly snapshot files into one table with ``ref_year``, matching columns by name.

    Years whose file carries extra or fewer columns still stack: missing
    columns are NULL. Years absent from the mapping are simply not there.
    """
    if not snapshots_by_year:
        raise ValueError("no snapshot years given")
    parts = [df.withColumn("ref_year", F.lit(int(year))) for year, df in sorted(snapshots_by_year.items())]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def clean_drug_events(events: DataFrame) -> DataFrame:
    """Typed view of prescription drug events, one row per raw row.

    Rows need a non-blank event id and service date. No repeat removal:
    re-sent copies stay, so counts match the raw feed.
    """
    kept = events.filter(is_present("pde_id") & is_present("srvc_dt"))
    return kept.select(
        "pde_id",
        "bene_id",
        parse_date("srvc_dt").alias("srvc_dt"),
        "prod_srvc_id",
        parse_double("qty_dspnsd_num").alias("qty_dspnsd_num"),
        parse_int_truncated("days_suply_num").alias("days_suply_num"),
        parse_decimal("tot_rx_cst_amt", MONEY).alias("tot_rx_cst_amt"),
        parse_decimal("cvrd_d_plan_pd_amt", MONEY).alias("cvrd_d_plan_pd_amt"),
        parse_decimal("ptnt_pay_amt", MONEY).alias("ptnt_pay_amt"),
        "brnd_gnrc_cd",
    )


def is_denied(code_col: str = "clm_mdcr_non_pmt_rsn_cd"):
    """A claim is denied when its (already trimmed) non-payment code is present."""
    return F.col(code_col).isNotNull()


def denied_claims(claims: DataFrame) -> DataFrame:
    """Claims carrying a non-payment reason code."""
    return claims.filter(is_denied())


# SQL statement of the clean drug events over the raw table.
CLEAN_DRUG_EVENTS_SQL = f"""
SELECT pde_id, bene_id, {sq.date('srvc_dt')} AS srvc_dt, prod_srvc_id,
       {sq.double('qty_dspnsd_num')} AS qty_dspnsd_num, {sq.days('days_suply_num')} AS days_suply_num,
       {sq.money('tot_rx_cst_amt')} AS tot_rx_cst_amt, {sq.money('cvrd_d_plan_pd_amt')} AS cvrd_d_plan_pd_amt,
       {sq.money('ptnt_pay_amt')} AS ptnt_pay_amt, brnd_gnrc_cd
FROM drug_events
WHERE {sq.present('pde_id')} AND {sq.present('srvc_dt')}
"""


# Raw columns of each claim-line extract, in file order.
CLAIM_LINE_COLUMNS = {
    "inpatient_lines": ("bene_id", "clm_id", "clm_line_num", "clm_from_dt", "clm_thru_dt", "prvdr_num",
                        "clm_pmt_amt", "clm_tot_chrg_amt", "nch_prmry_pyr_clm_pd_amt", "clm_mdcr_non_pmt_rsn_cd",
                        "clm_utlztn_day_cnt", "clm_admsn_dt", "nch_bene_dschrg_dt", "nch_wkly_proc_dt",
                        "fi_clm_proc_dt", "prncpal_dgns_cd", "clm_drg_cd", "ptnt_dschrg_stus_cd", "rev_cntr",
                        "hcpcs_cd", "rev_cntr_tot_chrg_amt", "received_ts"),
    "snf_lines": ("bene_id", "clm_id", "clm_line_num", "clm_from_dt", "clm_thru_dt", "prvdr_num", "clm_pmt_amt",
                  "clm_tot_chrg_amt", "nch_prmry_pyr_clm_pd_amt", "clm_mdcr_non_pmt_rsn_cd", "clm_utlztn_day_cnt",
                  "clm_admsn_dt", "nch_bene_dschrg_dt", "nch_wkly_proc_dt", "fi_clm_proc_dt", "prncpal_dgns_cd",
                  "ptnt_dschrg_stus_cd", "rev_cntr", "hcpcs_cd", "rev_cntr_tot_chrg_amt", "received_ts"),
    "hha_lines": ("bene_id", "clm_id", "clm_line_num", "clm_from_dt", "clm_thru_dt", "prvdr_num", "clm_pmt_amt",
                  "clm_tot_chrg_amt", "nch_prmry_pyr_clm_pd_amt", "clm_mdcr_non_pmt_rsn_cd", "nch_wkly_proc_dt",
                  "fi_clm_proc_dt", "prncpal_dgns_cd", "rev_cntr", "hcpcs_cd", "rev_cntr_tot_chrg_amt",
                  "received_ts"),
    "hospice_lines": ("bene_id", "clm_id", "clm_line_num", "clm_from_dt", "clm_thru_dt", "prvdr_num",
                      "clm_pmt_amt", "clm_tot_chrg_amt", "nch_prmry_pyr_clm_pd_amt", "clm_mdcr_non_pmt_rsn_cd",
                      "clm_utlztn_day_cnt", "nch_wkly_proc_dt", "fi_clm_proc_dt", "prncpal_dgns_cd", "rev_cntr",
                      "hcpcs_cd", "rev_cntr_tot_chrg_amt", "received_ts"),
    "outpatient_lines": ("bene_id", "clm_id", "clm_line_num", "clm_from_dt", "clm_thru_dt", "prvdr_num",
                         "clm_pmt_amt", "clm_tot_chrg_amt", "nch_prmry_pyr_clm_pd_amt", "clm_mdcr_non_pmt_rsn_cd",
                         "nch_wkly_proc_dt", "fi_clm_proc_dt", "rev_cntr", "hcpcs_cd", "rev_cntr_tot_chrg_amt",
                         "received_ts"),
    "dme_lines": ("bene_id", "clm_id", "clm_line_num", "clm_from_dt", "clm_thru_dt", "prvdr_num", "carr_num",
                  "clm_pmt_amt", "nch_prmry_pyr_clm_pd_amt", "line_cms_type_srvc_cd", "hcpcs_cd",
                  "line_nch_pmt_amt", "received_ts"),
}


def clean_line_columns_sql(columns) -> list[str]:
    """The cleaned value of every column of a claim-line table, as DuckDB SQL."""
    out = []
    for c in columns:
        tok = sq.null_token(c)
        if c in AMOUNT_COLUMNS:
            out.append(f"greatest(coalesce({sq.money(tok)}, 0), 0) AS {c}")
        elif c in DATE_COLUMNS:
            out.append(f"{sq.date(tok)} AS {c}")
        elif c == "received_ts":
            out.append(c)
        else:
            out.append(f"{tok} AS {c}")
    return out


# SQL statement of the cleaned inpatient lines over the raw table.
CLEAN_INPATIENT_LINES_SQL = (
    f"SELECT DISTINCT {', '.join(clean_line_columns_sql(CLAIM_LINE_COLUMNS['inpatient_lines']))}\n"
    f"FROM inpatient_lines WHERE {sq.null_token('clm_id')} IS NOT NULL"
)

_BENEFICIARY_COLUMNS = ("bene_id", "ref_year", "state_code", "age_at_end_ref_yr", "sex_ident_cd", "bene_race_cd",
                        "esrd_ind", "bene_enrollmt_ref_yr", "bene_birth_dt", "bene_death_dt")

# SQL statement of the cleaned beneficiary snapshots over the raw table.
CLEAN_BENEFICIARY_YEARS_SQL = "SELECT DISTINCT " + ", ".join(
    c if c == "ref_year" else
    f"{sq.date(sq.null_token(c))} AS {c}" if c in BENEFICIARY_DATE_COLUMNS else
    f"{sq.null_token(c)} AS {c}"
    for c in _BENEFICIARY_COLUMNS
) + "\nFROM beneficiary_years"
