"""Financial reports over claim-grain tables: providers, settings, suppliers, costs.

All reports aggregate claims (never lines). Sums stay exact decimals until
the output cast; rounded amounts round half away from zero. Grouped
aggregates use partial (map-side) aggregation, so a provider holding a third
of all claims costs one pre-aggregated row per task, not a hot reducer.
Top-k reports end in ``orderBy().limit()``, which plans as a bounded
``TakeOrderedAndProject``; every ordering ends with key columns so ties
resolve the same way on every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import duckdb_sql as sq
from carelens.functions.money import mean_half_away, round_half_away
from carelens.functions.reuse import keep_columns, kept
from carelens.operators import collapse
from carelens.operators.cleaning import CLEAN_DRUG_EVENTS_SQL
from carelens.operators.collapse import SETTING_LABELS
from carelens.operators.union import INSTITUTIONAL_CLAIMS_SQL, left_join_beneficiary


def top_providers(institutional: DataFrame, limit: int = 10) -> DataFrame:
    """Institutional providers with the highest total payments."""
    by_provider = (
        institutional.filter(F.col("prvdr_num").isNotNull())
        .groupBy(F.col("prvdr_num").alias("provider_id"))
        .agg(
            F.count_distinct("clm_id").alias("total_claims"),
            F.sum("clm_pmt_amt").alias("_total"),
            F.count("clm_pmt_amt").alias("_paid"),
        )
    )
    return (
        by_provider.select(
            "provider_id",
            "total_claims",
            round_half_away(F.col("_total")).alias("total_payment_received"),
            mean_half_away(F.col("_total"), F.col("_paid")).alias("average_payment_per_claim"),
            mean_half_away(F.col("_total"), F.col("total_claims")).alias("payment_per_claim_check"),
        )
        .orderBy(F.desc_nulls_last("total_payment_received"), F.asc("provider_id"))
        .limit(limit)
    )


def payment_by_claim_type(institutional: DataFrame) -> DataFrame:
    """Claims, payments and line items per institutional setting, null providers included."""
    agg = institutional.groupBy("claim_type").agg(
        F.count_distinct("clm_id").alias("total_claims"),
        F.sum("clm_pmt_amt").alias("_total"),
        F.count("clm_pmt_amt").alias("_paid"),
        F.sum("line_item_count").alias("_lines"),
        F.count("line_item_count").alias("_counted"),
    )
    return agg.select(
        "claim_type",
        "total_claims",
        round_half_away(F.col("_total")).alias("total_payment"),
        mean_half_away(F.col("_total"), F.col("_paid")).alias("avg_payment_per_claim"),
        mean_half_away(F.col("_lines").cast("decimal(38,2)"), F.col("_counted")).alias(
            "avg_line_items_per_claim"),
    ).orderBy(F.desc_nulls_last("total_payment"), F.asc("claim_type"))


def high_complexity_claims(institutional: DataFrame, factor: float = 5.0,
                           limit: int = 25) -> DataFrame:
    """Claims with more than ``factor`` times their setting's mean line count.

    Null providers are dropped before the mean. The per-setting means are a
    four-row aggregate, so broadcasting them is bounded by the number of
    settings, not by the data.
    """
    known = institutional.filter(F.col("prvdr_num").isNotNull())
    # the claim columns are referenced so both sides of the join share one collapse
    means = kept(known.groupBy("claim_type").agg(
        F.avg("line_item_count").alias("_mean_lines"),
        *keep_columns("bene_id", "clm_id", "clm_pmt_amt"),
    ))
    flagged = known.join(F.broadcast(means), "claim_type").filter(
        F.col("line_item_count") > F.col("_mean_lines") * F.lit(factor)
    )
    return (
        flagged.select(
            "claim_type",
            "clm_id",
            F.col("prvdr_num").alias("provider_id"),
            "line_item_count",
            F.col("clm_pmt_amt").cast("double").alias("claim_payment_amount"),
            F.lit("High Line-Item Complexity").alias("flag_reason"),
        )
        .orderBy(F.desc("line_item_count"), F.asc("claim_type"), F.asc("clm_id"))
        .limit(limit)
    )


def top_dme_suppliers(dme: DataFrame, limit: int = 10) -> DataFrame:
    """Equipment carriers with the highest total payments."""
    agg = (
        dme.filter(F.col("carr_num").isNotNull())
        .groupBy(F.col("carr_num").alias("supplier_id"))
        .agg(
            F.count_distinct("clm_id").alias("total_claims"),
            F.sum("clm_pmt_amt").alias("_total"),
            F.count("clm_pmt_amt").alias("_paid"),
        )
    )
    return (
        agg.select(
            "supplier_id",
            "total_claims",
            round_half_away(F.col("_total")).alias("total_payment_received"),
            mean_half_away(F.col("_total"), F.col("_paid")).alias("average_payment_per_claim"),
        )
        .orderBy(F.desc_nulls_last("total_payment_received"), F.asc("supplier_id"))
        .limit(limit)
    )


def drug_cost_overview(drug_events: DataFrame) -> DataFrame:
    """One-row overview of prescription drug spending over clean drug events."""
    agg = drug_events.agg(
        F.count_distinct("pde_id").alias("total_prescriptions"),
        F.count_distinct("bene_id").alias("distinct_beneficiaries"),
        F.sum("tot_rx_cst_amt").alias("_cost"),
        F.sum("cvrd_d_plan_pd_amt").alias("_plan"),
        F.sum("ptnt_pay_amt").alias("_patient"),
        F.count("tot_rx_cst_amt").alias("_priced"),
    )
    return agg.select(
        "total_prescriptions",
        "distinct_beneficiaries",
        round_half_away(F.col("_cost")).alias("total_drug_cost"),
        round_half_away(F.col("_plan")).alias("total_plan_paid"),
        round_half_away(F.col("_patient")).alias("total_patient_paid"),
        mean_half_away(F.col("_cost"), F.col("_priced")).alias("avg_cost_per_rx"),
    )


def _source_sum(source: str):
    return F.coalesce(
        F.sum(F.when(F.col("source") == source, F.col("total_cost"))),
        F.lit(0).cast("decimal(28,2)"),
    )


def beneficiary_costs(ledger: DataFrame) -> DataFrame:
    """Exact per-beneficiary cost totals by source (decimal), null bene_id a group."""
    return ledger.groupBy("bene_id").agg(
        F.sum("total_cost").alias("total_cost"),
        _source_sum("Institutional").alias("institutional_cost"),
        _source_sum("DME").alias("dme_cost"),
        _source_sum("PDE").alias("drug_cost"),
    )


def costliest_beneficiaries(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Beneficiaries with the highest total cost of care across all sources."""
    costs = beneficiary_costs(ledger)
    return (
        costs.select(
            "bene_id",
            round_half_away(F.col("total_cost")).alias("total_cost_of_care"),
            round_half_away(F.col("institutional_cost")).alias("institutional_cost"),
            round_half_away(F.col("dme_cost")).alias("dme_cost"),
            round_half_away(F.col("drug_cost")).alias("drug_cost"),
        )
        .orderBy(F.desc_nulls_last("total_cost_of_care"), F.asc_nulls_last("bene_id"))
        .limit(limit)
    )


def all_settings_union(claims_by_setting: dict[str, DataFrame]) -> DataFrame:
    """Claims of every setting, equipment included, with key, date, pay and label."""
    parts = [
        df.select("bene_id", "clm_id", "clm_from_dt", "clm_pmt_amt",
                  F.lit(SETTING_LABELS[s]).alias("claim_type"))
        for s, df in claims_by_setting.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def claim_year(col: str = "clm_from_dt"):
    """Four-digit text year of a date; NULL for a NULL date."""
    return F.date_format(F.col(col), "yyyy")


def yearly_spend(claims: DataFrame) -> DataFrame:
    """Claims and payments per start year and setting (exact distinct counts)."""
    return (
        claims.groupBy(claim_year().alias("claim_year"), "claim_type")
        .agg(F.count_distinct("clm_id").alias("total_claims"),
             round_half_away(F.sum("clm_pmt_amt")).alias("total_payment"))
        .orderBy(F.asc_nulls_first("claim_year"), F.asc("claim_type"))
    )


def approx_yearly_spend(claims: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Yearly spend with a HyperLogLog++ distinct claim count.

    The sketch keeps a fixed-size state per group, so the count costs the
    same memory for a group of ten claims or ten billion. With the default
    relative standard deviation of 2%, a count is off by more than 5% in
    about one group in a hundred.
    """
    return (
        claims.groupBy(claim_year().alias("claim_year"), "claim_type")
        .agg(F.approx_count_distinct("clm_id", rsd).alias("total_claims_approx"),
             round_half_away(F.sum("clm_pmt_amt")).alias("total_payment"))
        .orderBy(F.asc_nulls_first("claim_year"), F.asc("claim_type"))
    )


def with_state(claims: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Claims with the state of their beneficiary's snapshot for the claim's own start year.

    Snapshot copies are collapsed to one row per (bene_id, ref_year) before
    the join, so the join cannot fan out.
    """
    states = snapshots.groupBy("bene_id", F.col("ref_year").alias("_year")).agg(
        F.max("state_code").alias("state_code"))
    dated = claims.withColumn("_year", F.year("clm_from_dt"))
    return left_join_beneficiary(dated, states, ("bene_id", "_year"))


def state_yearly_spend(claims: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Claims and payments per beneficiary state, start year and setting."""
    return (
        with_state(claims, snapshots).groupBy("state_code", claim_year().alias("claim_year"), "claim_type")
        .agg(F.count_distinct("clm_id").alias("total_claims"),
             round_half_away(F.sum("clm_pmt_amt")).alias("total_payment"))
    )


def spend_subtotals(claims: DataFrame, by: tuple[str, ...] = ("claim_year", "claim_type", "state_code")) -> DataFrame:
    """Claims and payments for each group of ``by``, with subtotals that drop its columns from the last one on.

    ``level`` tells how many of the columns a row is for: 0 is the grand total.
    A null in one of them is a group of claims without that value, a null
    after them belongs to the subtotal.

    A claim id can occur in several groups and counts once in each row. The
    claims are shuffled once, by id, and one sort marks the first row of an
    id in every level's group. Subtotals then only add up marks, instead of
    comparing ids once more for every level.
    """
    ids = claims.repartition("clm_id")
    for level in range(len(by) + 1):
        split = min(level, len(by) - 1)
        group = Window.partitionBy("clm_id", *by[:split]).orderBy(*by[split:])
        first = F.lit(1) if level == split else F.rank().over(group)  # all columns: the first of each tie
        ids = ids.withColumn(f"_first_{level}", (F.row_number().over(group) == first).cast("long"))
    dropped = F.grouping_id()
    rows = ids.rollup(*by).agg(dropped.alias("_dropped"), F.sum("clm_pmt_amt").alias("_paid"),
                               *(F.sum(f"_first_{level}").alias(f"_ids_{level}") for level in range(len(by) + 1)))
    level = F.lit(len(by)) - F.bit_count("_dropped")
    counts = F.array(*(f"_ids_{level}" for level in range(len(by) + 1)))
    return rows.select(level.alias("level"), *by, F.coalesce(F.get(counts, level), F.lit(0)).alias("total_claims"),
                       round_half_away(F.col("_paid")).alias("total_payment"))


def provider_revenue_gap(claims_by_setting: dict[str, DataFrame],
                         settings=("inpatient", "snf"), limit: int = 25) -> DataFrame:
    """Providers with the largest gap between billed charges and payments."""
    parts = [
        claims_by_setting[s].select("prvdr_num", "clm_pmt_amt", "clm_tot_chrg_amt",
                                    F.lit(SETTING_LABELS[s]).alias("claim_type"))
        for s in settings
    ]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    agg = union.groupBy("prvdr_num", "claim_type").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("clm_tot_chrg_amt").alias("_billed"),
        F.sum("clm_pmt_amt").alias("_paid"),
    )
    return (
        agg.select(
            "prvdr_num",
            "claim_type",
            "claim_count",
            round_half_away(F.col("_billed")).alias("total_billed"),
            round_half_away(F.col("_paid")).alias("total_paid"),
            round_half_away(F.col("_billed") - F.col("_paid")).alias("revenue_gap"),
        )
        .orderBy(F.desc_nulls_last("revenue_gap"), F.asc_nulls_last("prvdr_num"),
                 F.asc("claim_type"))
        .limit(limit)
    )


def top_inpatient_providers(inpatient: DataFrame, limit: int = 10) -> DataFrame:
    """Inpatient providers with the highest total payments."""
    return (
        inpatient.filter(F.col("prvdr_num").isNotNull())
        .groupBy(F.col("prvdr_num").alias("provider_id"))
        .agg(round_half_away(F.sum("clm_pmt_amt")).alias("total_paid"))
        .orderBy(F.desc_nulls_last("total_paid"), F.asc("provider_id"))
        .limit(limit)
    )


def top_denial_codes(inpatient: DataFrame, limit: int = 5) -> DataFrame:
    """Most frequent denial reason codes among inpatient claims (case kept)."""
    return (
        inpatient.filter(F.col("clm_mdcr_non_pmt_rsn_cd").isNotNull())
        .groupBy(F.col("clm_mdcr_non_pmt_rsn_cd").alias("denial_code"))
        .agg(F.count(F.lit(1)).alias("claims"))
        .orderBy(F.desc("claims"), F.asc("denial_code"))
        .limit(limit)
    )


def drug_cost_by_beneficiary_year(drug_events: DataFrame) -> DataFrame:
    """Prescription drug cost per beneficiary and service year, unrounded."""
    zero = F.lit(0).cast("decimal(28,2)")
    return drug_events.groupBy(
        "bene_id", F.date_format("srvc_dt", "yyyy").alias("service_year")
    ).agg(
        F.count_distinct("pde_id").alias("prescriptions"),
        F.coalesce(F.sum("tot_rx_cst_amt"), zero).cast("double").alias("total_drug_cost"),
        F.coalesce(F.sum("cvrd_d_plan_pd_amt"), zero).cast("double").alias("total_plan_paid"),
        F.coalesce(F.sum("ptnt_pay_amt"), zero).cast("double").alias("total_patient_paid"),
    )


# SQL statements of the reports over the raw tables, used to check them.
_IC = f"ic AS ({INSTITUTIONAL_CLAIMS_SQL})"
_ALL = (
    "allc AS (\n" + "\nUNION ALL\n".join(
        f"SELECT bene_id, clm_id, clm_from_dt, clm_pmt_amt, '{label}' AS claim_type FROM ({sql})"
        for label, sql in (
            ("Inpatient", collapse.INPATIENT_CLAIMS_SQL),
            ("SNF", collapse.SNF_CLAIMS_SQL),
            ("HHA", collapse.HHA_CLAIMS_SQL),
            ("Hospice", collapse.HOSPICE_CLAIMS_SQL),
            ("DME", collapse.DME_CLAIMS_SQL),
        )
    ) + ")"
)
_PDE = f"pde AS ({CLEAN_DRUG_EVENTS_SQL})"

TOP_PROVIDERS_SQL = f"""
WITH {_IC},
g AS (SELECT prvdr_num AS provider_id, count(DISTINCT clm_id) AS total_claims,
             sum(clm_pmt_amt) AS t, count(clm_pmt_amt) AS n
      FROM ic WHERE prvdr_num IS NOT NULL GROUP BY prvdr_num)
SELECT provider_id, CAST(total_claims AS BIGINT) AS total_claims,
       {sq.round2('t')} AS total_payment_received,
       {sq.mean2('t', 'n')} AS average_payment_per_claim,
       {sq.mean2('t', 'total_claims')} AS payment_per_claim_check
FROM g ORDER BY total_payment_received DESC NULLS LAST, provider_id LIMIT 10
"""

PAYMENT_BY_CLAIM_TYPE_SQL = f"""
WITH {_IC},
g AS (SELECT claim_type, count(DISTINCT clm_id) AS total_claims, sum(clm_pmt_amt) AS t,
             count(clm_pmt_amt) AS n, sum(line_item_count) AS l, count(line_item_count) AS ln
      FROM ic GROUP BY claim_type)
SELECT claim_type, CAST(total_claims AS BIGINT) AS total_claims, {sq.round2('t')} AS total_payment,
       {sq.mean2('t', 'n')} AS avg_payment_per_claim, {sq.mean2('l', 'ln')} AS avg_line_items_per_claim
FROM g ORDER BY total_payment DESC NULLS LAST, claim_type
"""

HIGH_COMPLEXITY_CLAIMS_SQL = f"""
WITH {_IC},
k AS (SELECT * FROM ic WHERE prvdr_num IS NOT NULL),
m AS (SELECT claim_type, avg(line_item_count) AS mean_lines FROM k GROUP BY claim_type)
SELECT k.claim_type, clm_id, prvdr_num AS provider_id, CAST(line_item_count AS BIGINT) AS line_item_count,
       CAST(clm_pmt_amt AS DOUBLE) AS claim_payment_amount, 'High Line-Item Complexity' AS flag_reason
FROM k JOIN m ON k.claim_type = m.claim_type
WHERE line_item_count > 5 * mean_lines
ORDER BY line_item_count DESC, k.claim_type, clm_id LIMIT 25
"""

TOP_DME_SUPPLIERS_SQL = f"""
WITH dme AS ({collapse.DME_CLAIMS_SQL}),
g AS (SELECT carr_num AS supplier_id, count(DISTINCT clm_id) AS total_claims, sum(clm_pmt_amt) AS t,
             count(clm_pmt_amt) AS n FROM dme WHERE carr_num IS NOT NULL GROUP BY carr_num)
SELECT supplier_id, CAST(total_claims AS BIGINT) AS total_claims, {sq.round2('t')} AS total_payment_received,
       {sq.mean2('t', 'n')} AS average_payment_per_claim
FROM g ORDER BY total_payment_received DESC NULLS LAST, supplier_id LIMIT 10
"""

DRUG_COST_OVERVIEW_SQL = f"""
WITH {_PDE},
g AS (SELECT count(DISTINCT pde_id) AS p, count(DISTINCT bene_id) AS b, sum(tot_rx_cst_amt) AS c,
             sum(cvrd_d_plan_pd_amt) AS pl, sum(ptnt_pay_amt) AS pt, count(tot_rx_cst_amt) AS n FROM pde)
SELECT CAST(p AS BIGINT) AS total_prescriptions, CAST(b AS BIGINT) AS distinct_beneficiaries,
       {sq.round2('c')} AS total_drug_cost, {sq.round2('pl')} AS total_plan_paid,
       {sq.round2('pt')} AS total_patient_paid, {sq.mean2('c', 'n')} AS avg_cost_per_rx
FROM g
"""

COST_LEDGER_SQL = f"""
SELECT bene_id, clm_pmt_amt AS total_cost, 'Institutional' AS source FROM ({INSTITUTIONAL_CLAIMS_SQL})
UNION ALL SELECT bene_id, clm_pmt_amt, 'DME' FROM ({collapse.DME_CLAIMS_SQL})
UNION ALL SELECT bene_id, tot_rx_cst_amt, 'PDE' FROM ({CLEAN_DRUG_EVENTS_SQL})
"""

COSTLIEST_BENEFICIARIES_SQL = f"""
WITH led AS ({COST_LEDGER_SQL}),
g AS (SELECT bene_id, sum(total_cost) AS t,
             coalesce(sum(CASE WHEN source = 'Institutional' THEN total_cost END), 0) AS i,
             coalesce(sum(CASE WHEN source = 'DME' THEN total_cost END), 0) AS d,
             coalesce(sum(CASE WHEN source = 'PDE' THEN total_cost END), 0) AS p
      FROM led GROUP BY bene_id)
SELECT bene_id, {sq.round2('t')} AS total_cost_of_care, {sq.round2('i')} AS institutional_cost,
       {sq.round2('d')} AS dme_cost, {sq.round2('p')} AS drug_cost
FROM g ORDER BY total_cost_of_care DESC NULLS LAST, bene_id ASC NULLS LAST LIMIT 10
"""

YEARLY_SPEND_SQL = f"""
WITH {_ALL}
SELECT strftime(clm_from_dt, '%Y') AS claim_year, claim_type,
       CAST(count(DISTINCT clm_id) AS BIGINT) AS total_claims, {sq.round2('sum(clm_pmt_amt)')} AS total_payment
FROM allc GROUP BY 1, 2 ORDER BY claim_year ASC NULLS FIRST, claim_type
"""

STATE_YEARLY_SPEND_SQL = f"""
WITH {_ALL},
st AS (SELECT bene_id, ref_year, max(state_code) AS state_code FROM beneficiary_years GROUP BY 1, 2)
SELECT st.state_code, strftime(allc.clm_from_dt, '%Y') AS claim_year, claim_type,
       CAST(count(DISTINCT clm_id) AS BIGINT) AS total_claims, {sq.round2('sum(clm_pmt_amt)')} AS total_payment
FROM allc LEFT JOIN st ON allc.bene_id = st.bene_id AND year(allc.clm_from_dt) = st.ref_year
GROUP BY 1, 2, 3
"""

SPEND_SUBTOTALS_SQL = f"""
WITH {_ALL},
st AS (SELECT bene_id, ref_year, max(state_code) AS state_code FROM beneficiary_years GROUP BY 1, 2),
c AS (SELECT strftime(clm_from_dt, '%Y') AS claim_year, claim_type, st.state_code, clm_id, clm_pmt_amt
      FROM allc LEFT JOIN st ON allc.bene_id = st.bene_id AND year(allc.clm_from_dt) = st.ref_year)
SELECT 3 - bit_count(grouping(claim_year, claim_type, state_code)) AS level, claim_year, claim_type, state_code,
       CAST(count(DISTINCT clm_id) AS BIGINT) AS total_claims, {sq.round2('sum(clm_pmt_amt)')} AS total_payment
FROM c GROUP BY ROLLUP (claim_year, claim_type, state_code)
"""

PROVIDER_REVENUE_GAP_SQL = f"""
WITH u AS (SELECT prvdr_num, clm_pmt_amt, clm_tot_chrg_amt, 'Inpatient' AS claim_type
           FROM ({collapse.INPATIENT_CLAIMS_SQL})
           UNION ALL SELECT prvdr_num, clm_pmt_amt, clm_tot_chrg_amt, 'SNF' FROM ({collapse.SNF_CLAIMS_SQL})),
g AS (SELECT prvdr_num, claim_type, count(*) AS c, sum(clm_tot_chrg_amt) AS b, sum(clm_pmt_amt) AS p
      FROM u GROUP BY 1, 2)
SELECT prvdr_num, claim_type, CAST(c AS BIGINT) AS claim_count, {sq.round2('b')} AS total_billed,
       {sq.round2('p')} AS total_paid, {sq.round2('b - p')} AS revenue_gap
FROM g ORDER BY revenue_gap DESC NULLS LAST, prvdr_num ASC NULLS LAST, claim_type LIMIT 25
"""

TOP_INPATIENT_PROVIDERS_SQL = f"""
SELECT prvdr_num AS provider_id, {sq.round2('sum(clm_pmt_amt)')} AS total_paid
FROM ({collapse.INPATIENT_CLAIMS_SQL}) WHERE prvdr_num IS NOT NULL
GROUP BY 1 ORDER BY total_paid DESC NULLS LAST, provider_id LIMIT 10
"""

TOP_DENIAL_CODES_SQL = f"""
SELECT clm_mdcr_non_pmt_rsn_cd AS denial_code, CAST(count(*) AS BIGINT) AS claims
FROM ({collapse.INPATIENT_CLAIMS_SQL}) WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL
GROUP BY 1 ORDER BY claims DESC, denial_code LIMIT 5
"""

DRUG_COST_BY_BENEFICIARY_YEAR_SQL = f"""
SELECT bene_id, strftime(srvc_dt, '%Y') AS service_year, CAST(count(DISTINCT pde_id) AS BIGINT) AS prescriptions,
       CAST(coalesce(sum(tot_rx_cst_amt), 0) AS DOUBLE) AS total_drug_cost,
       CAST(coalesce(sum(cvrd_d_plan_pd_amt), 0) AS DOUBLE) AS total_plan_paid,
       CAST(coalesce(sum(ptnt_pay_amt), 0) AS DOUBLE) AS total_patient_paid
FROM ({CLEAN_DRUG_EVENTS_SQL}) GROUP BY 1, 2
"""
