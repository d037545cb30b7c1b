"""Data-quality audits: row counts, payment checks, duplicate keys, cleaning and features.

Each audit returns a small table of named checks. Counts come from one
aggregate pass per input; the passes are unioned into one result, so an
audit is one Spark job however many checks it carries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.money import MONEY
from carelens.functions.text import null_tokens_to_null, parse_decimal
from carelens.functions import duckdb_sql as sq
from carelens.operators import collapse, features
from carelens.operators.cleaning import (
    CLAIM_LINE_COLUMNS,
    CLEAN_DRUG_EVENTS_SQL,
    clean_line_columns_sql,
    convert_line_values,
)
from carelens.operators.deliveries import line_digest
from carelens.operators.union import INSTITUTIONAL_CLAIMS_SQL


def _check(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(
        F.lit(name).alias("check_name"), "value")


def _union(parts) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def row_count_audit(raw_lines: dict[str, DataFrame], claims: dict[str, DataFrame],
                    clean_pde: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Raw and collapsed row counts per setting, clean drug events, beneficiary-years."""
    parts = []
    for setting, lines in raw_lines.items():
        parts.append(_check(lines, f"raw_{setting}", F.count(F.lit(1))))
        parts.append(_check(claims[setting], f"clean_{setting}", F.count(F.lit(1))))
    parts.append(_check(clean_pde, "clean_pde", F.count(F.lit(1))))
    parts.append(_check(snapshots, "beneficiary_years", F.count(F.lit(1))))
    return _union(parts)


def payment_audit(claims: dict[str, DataFrame]) -> DataFrame:
    """Claims with a NULL and with a negative payment, per setting (both expected 0)."""
    parts = []
    for setting, df in claims.items():
        counts = df.agg(
            F.count_if(F.col("clm_pmt_amt").isNull()).alias("n"),
            F.count_if(F.col("clm_pmt_amt") < 0).alias("neg"),
        )
        parts.append(counts.select(F.lit(f"null_payment_{setting}").alias("check_name"),
                                   F.col("n").cast("bigint").alias("value")))
        parts.append(counts.select(F.lit(f"negative_payment_{setting}").alias("check_name"),
                                   F.col("neg").cast("bigint").alias("value")))
    return _union(parts)


def duplicate_key_audit(institutional: DataFrame, clean_pde: DataFrame) -> DataFrame:
    """Repeated claim keys in the institutional union and repeated drug event ids."""
    claims = _check_repeats(institutional, "institutional_claim_keys", "bene_id", "clm_id")
    events = _check_repeats(clean_pde.filter(F.col("pde_id").isNotNull()), "drug_event_ids", "pde_id")
    return claims.unionByName(events)


def _check_repeats(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Number of distinct key values occurring in more than one row (NULL is a value)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("value")).select(
        F.lit(name).alias("check_name"), "value")


AMOUNT_CHECKS = (
    ("negative_pmt", "clm_pmt_amt"),
    ("negative_chrg", "clm_tot_chrg_amt"),
    ("negative_primary_payer", "nch_prmry_pyr_clm_pd_amt"),
)


def cleaning_audit(raw_lines: dict[str, DataFrame]) -> DataFrame:
    """What line cleaning does to each extract: ids missing, negatives, repeats removed, rows kept.

    Each extract is read once. Lines are grouped by a digest of their cleaned
    values, with the checks of the raw ones as sums, so that no whole line is
    shuffled. Lines without a claim id share the group without a digest.
    """
    parts = []
    for name, lines in raw_lines.items():
        checks = {"_identified": null_tokens_to_null("clm_id").isNotNull()} | {
            label: (parse_decimal(null_tokens_to_null(col), MONEY) < 0) if col in lines.columns else F.lit(False) for label, col in AMOUNT_CHECKS}
        cleaned = lines.withColumns(checks).transform(convert_line_values)
        groups = cleaned.groupBy(F.when(F.col("_identified"), line_digest(lines.columns)).alias("line")).agg(
            F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("_identified") & F.col(label)).alias(label) for label, _ in AMOUNT_CHECKS))

        def total(value: Column) -> Column:
            return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

        no_id = F.when(F.col("line").isNull(), F.col("n"))
        parts.append(groups.agg(
            total(F.col("n")).alias("rows_in"), total(no_id).alias("missing_claim_id"), *(total(F.col(label)).alias(label) for label, _ in AMOUNT_CHECKS),
            F.count("line").alias("rows_out")).select(
            F.lit(name).alias("dataset"), "rows_in", "missing_claim_id", *(label for label, _ in AMOUNT_CHECKS),
            (F.col("rows_in") - F.col("missing_claim_id") - F.col("rows_out")).alias("duplicates_removed"), "rows_out"))
    return _union(parts)


def feature_audit(deviations: DataFrame) -> DataFrame:
    """Claims loaded, missing providers, low-history claims, dropped and ready rows."""
    ready = F.col("clm_pmt_amt").isNotNull() & F.col("clm_utlztn_day_cnt").isNotNull() \
        & F.col("line_item_count").isNotNull() & F.col("provider_payment_deviation").isNotNull()
    agg = deviations.agg(
        F.count(F.lit(1)).alias("claims_loaded"),
        F.count_if(F.col("provider_id") == "UNKNOWN_PROVIDER").alias("missing_provider"),
        F.count_if(F.col("low_provider_history")).alias("low_history"),
        F.count_if(ready).alias("ready"),
    )
    return agg.select(
        "claims_loaded",
        "missing_provider",
        "low_history",
        (F.col("claims_loaded") - F.col("ready")).alias("dropped"),
        "ready",
        F.when(F.col("claims_loaded") > 0,
               F.lit(100.0) * F.col("missing_provider") / F.col("claims_loaded")).otherwise(F.lit(0.0)).alias(
            "missing_share_pct"),
    )


# SQL statements of the audits over the raw tables, used to check them.
_SETTINGS_SQL = (("inpatient", collapse.INPATIENT_CLAIMS_SQL), ("snf", collapse.SNF_CLAIMS_SQL),
                 ("hha", collapse.HHA_CLAIMS_SQL), ("hospice", collapse.HOSPICE_CLAIMS_SQL),
                 ("dme", collapse.DME_CLAIMS_SQL))

ROW_COUNT_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'raw_{s}' AS check_name, CAST(count(*) AS BIGINT) AS value FROM {s}_lines\n"
     f"UNION ALL SELECT 'clean_{s}', CAST(count(*) AS BIGINT) FROM ({sql})" for s, sql in _SETTINGS_SQL]
    + [f"SELECT 'clean_pde', CAST(count(*) AS BIGINT) FROM ({CLEAN_DRUG_EVENTS_SQL})",
       "SELECT 'beneficiary_years', CAST(count(*) AS BIGINT) FROM beneficiary_years"]
)

PAYMENT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT 'null_payment_{s}' AS check_name, CAST(count(*) FILTER (WHERE clm_pmt_amt IS NULL) AS BIGINT) AS value "
    f"FROM ({sql})\nUNION ALL SELECT 'negative_payment_{s}', "
    f"CAST(count(*) FILTER (WHERE clm_pmt_amt < 0) AS BIGINT) FROM ({sql})"
    for s, sql in _SETTINGS_SQL
)

DUPLICATE_KEY_AUDIT_SQL = f"""
SELECT 'institutional_claim_keys' AS check_name, CAST(count(*) AS BIGINT) AS value
FROM (SELECT bene_id, clm_id FROM ({INSTITUTIONAL_CLAIMS_SQL}) GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'drug_event_ids', CAST(count(*) AS BIGINT)
FROM (SELECT pde_id FROM ({CLEAN_DRUG_EVENTS_SQL}) WHERE pde_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
"""

FEATURE_AUDIT_SQL = f"""
WITH d AS ({features.PROVIDER_PAYMENT_DEVIATION_SQL}),
a AS (SELECT count(*) AS loaded, count(*) FILTER (WHERE provider_id = 'UNKNOWN_PROVIDER') AS missing,
             count(*) FILTER (WHERE low_provider_history) AS low,
             count(*) FILTER (WHERE clm_pmt_amt IS NOT NULL AND clm_utlztn_day_cnt IS NOT NULL
                              AND line_item_count IS NOT NULL AND provider_payment_deviation IS NOT NULL) AS ready
      FROM d)
SELECT CAST(loaded AS BIGINT) AS claims_loaded, CAST(missing AS BIGINT) AS missing_provider,
       CAST(low AS BIGINT) AS low_history, CAST(loaded - ready AS BIGINT) AS dropped, CAST(ready AS BIGINT) AS ready,
       CASE WHEN loaded > 0 THEN 100.0 * missing / loaded ELSE 0.0 END AS missing_share_pct
FROM a
"""


def _cleaning_audit_sql(table: str, columns: tuple[str, ...]) -> str:
    """Line-cleaning counts of one raw claim-line table (with its column list)."""
    tok = {c: sq.null_token(c) for c in columns}
    converted = clean_line_columns_sql(columns)
    negatives = ", ".join(
        f"count(*) FILTER (WHERE {tok['clm_id']} IS NOT NULL AND {sq.money(tok[col])} < 0) AS {label}"
        if col in columns else f"0 AS {label}"
        for label, col in AMOUNT_CHECKS
    )
    return f"""
SELECT '{table}' AS dataset, CAST(r.rows_in AS BIGINT) AS rows_in, CAST(r.missing AS BIGINT) AS missing_claim_id,
       CAST(r.negative_pmt AS BIGINT) AS negative_pmt, CAST(r.negative_chrg AS BIGINT) AS negative_chrg,
       CAST(r.negative_primary_payer AS BIGINT) AS negative_primary_payer,
       CAST(r.rows_in - r.missing - o.rows_out AS BIGINT) AS duplicates_removed, CAST(o.rows_out AS BIGINT) AS rows_out
FROM (SELECT count(*) AS rows_in, count(*) FILTER (WHERE {tok['clm_id']} IS NULL) AS missing, {negatives}
      FROM {table}) r,
     (SELECT count(*) AS rows_out FROM (SELECT DISTINCT {', '.join(converted)} FROM {table}
                                        WHERE {tok['clm_id']} IS NOT NULL)) o"""


CLEANING_AUDIT_SQL = "\nUNION ALL\n".join(
    _cleaning_audit_sql(table, cols) for table, cols in CLAIM_LINE_COLUMNS.items())
