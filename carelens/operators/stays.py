"""Reports on hospital stays: patients in bed by day, readmissions and the last prescription fill before a stay.

Every window here runs over rows that were added up by calendar day first. A
patient or hospital with a large share of all claims therefore brings a task at
most a few rows for each day of the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.text import trim_spaces
from carelens.operators.cleaning import CLEAN_DRUG_EVENTS_SQL
from carelens.operators.collapse import INPATIENT_CLAIMS_SQL
from carelens.operators.union import left_join_beneficiary

READMISSION_DAYS = 30


def daily_census(inpatient: DataFrame) -> DataFrame:
    """Patients in bed at each hospital on each day that has any.

    A stay covers the days from its start to the day before its end, and its
    first day in any case. Each stay of a patient adds only the days that the
    earlier ones don't cover, as one arrival and one departure; the running sum
    of these changes is the number of patients until the next change. Claims
    without a beneficiary are patients of their own.
    """
    patient = F.coalesce("bene_id", F.concat(F.lit("\0"), "clm_id"))
    last_day = F.greatest(F.date_sub("clm_thru_dt", 1), "clm_from_dt")
    stays = inpatient.filter(F.col("prvdr_num").isNotNull() & F.col("clm_from_dt").isNotNull()).groupBy(
        F.col("prvdr_num").alias("provider_id"), patient.alias("patient"), F.col("clm_from_dt").alias("start")).agg(F.max(last_day).alias("end"))
    earlier = Window.partitionBy("provider_id", "patient").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new_days = stays.withColumn("start", F.greatest("start", F.date_add(F.max("end").over(earlier), 1))).filter("start <= end")
    arrival, departure = F.struct(F.col("start").alias("day"), F.lit(1).alias("change")), F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("change"))
    changes = new_days.select("provider_id", F.inline(F.array(arrival, departure))).groupBy("provider_id", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("provider_id").orderBy("day")
    levels = changes.select("provider_id", "day", F.sum("change").over(by_day).alias("patients"), F.lead("day").over(by_day).alias("next_day")).filter("patients > 0")
    return levels.select("provider_id", F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day"), "patients")


def hospital_readmissions(inpatient: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Share of each hospital's discharges that another admission of the patient follows within ``days``.

    The new admission may be at any hospital. One on the day of discharge is a
    transfer and doesn't count, nor does the discharged stay itself when its
    dates are reversed.
    """
    stays = inpatient.filter(F.col("bene_id").isNotNull() & F.col("clm_from_dt").isNotNull() & F.col("clm_thru_dt").isNotNull())
    own_start = F.date_diff("clm_from_dt", "clm_thru_dt").between(1, days).cast("int")
    starts = stays.groupBy("bene_id", F.col("clm_from_dt").alias("day")).agg(F.count("*").alias("starts"))
    ends = stays.groupBy("bene_id", F.col("clm_thru_dt").alias("day"), F.col("prvdr_num").alias("provider_id"), own_start.alias("own")).agg(F.count("*").alias("discharges"))
    both = ends.unionByName(starts, allowMissingColumns=True)
    after = Window.partitionBy("bene_id").orderBy(F.unix_date("day")).rangeBetween(1, days)
    followed = (both.withColumn("starts_after", F.coalesce(F.sum("starts").over(after), F.lit(0)))
                .filter(F.col("provider_id").isNotNull())
                .withColumn("readmitted", F.when(F.col("starts_after") > F.col("own"), F.col("discharges")).otherwise(0)))
    totals = followed.groupBy("provider_id").agg(F.sum("discharges").alias("discharges"), F.sum("readmitted").alias("readmitted"))
    return totals.withColumn("readmission_rate_pct", F.lit(100.0) * F.col("readmitted") / F.col("discharges"))


def _nulls_last(name: str) -> Column:
    return F.struct(F.col(name).isNull(), F.col(name))


def last_fill_before_admission(inpatient: DataFrame, drug_events: DataFrame) -> DataFrame:
    """Each inpatient claim with its patient's latest prescription fill before the day of admission.

    ``drug_events`` are clean drug events. Of the fills of one day the smallest
    event id counts, then the smallest product, missing ones last. Fills and
    admission days of a patient are put in order together, and the latest fill
    is carried on to the next admissions. Claims without an earlier fill stay,
    with nulls.
    """
    person = F.nullif(trim_spaces("bene_id"), F.lit(""))
    fill = F.struct(F.col("srvc_dt").alias("last_fill_date"), "pde_id", "prod_srvc_id")
    fills = drug_events.filter(person.isNotNull() & F.col("srvc_dt").isNotNull()).groupBy(person.alias("bene_id"), F.col("srvc_dt").alias("day")).agg(
        F.min_by(fill, F.struct(_nulls_last("pde_id"), _nulls_last("prod_srvc_id"))).alias("fill"))
    admissions = inpatient.filter(person.isNotNull() & F.col("clm_from_dt").isNotNull()).select(person.alias("bene_id"), F.col("clm_from_dt").alias("day")).distinct()
    earlier = Window.partitionBy("bene_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = fills.withColumn("admitted", F.lit(False)).unionByName(admissions.withColumn("admitted", F.lit(True)), allowMissingColumns=True)
    # A fill takes effect on the day after it, so that one on the day of admission doesn't count.
    marked = marked.withColumn("day", F.when(F.col("admitted"), F.col("day")).otherwise(F.date_add("day", 1)))
    latest = (marked.withColumn("fill", F.max("fill").over(earlier)).filter("admitted")
              .select("bene_id", F.col("day").alias("clm_from_dt"), "fill.last_fill_date", "fill.pde_id", "fill.prod_srvc_id"))
    claims = inpatient.select(F.col("bene_id").alias("raw_id"), person.alias("bene_id"), "clm_id", "clm_from_dt")
    return left_join_beneficiary(claims, latest, ("bene_id", "clm_from_dt")).select(
        F.col("raw_id").alias("bene_id"), "clm_id", "clm_from_dt", "last_fill_date", "pde_id", "prod_srvc_id",
        F.date_diff("clm_from_dt", "last_fill_date").alias("days_since_fill"))


# SQL statements of the stay reports over the raw tables, used to check them.
DAILY_CENSUS_SQL = f"""
WITH days AS (
  SELECT prvdr_num AS provider_id, coalesce('b' || bene_id, 'c' || clm_id) AS patient,
         unnest(generate_series(clm_from_dt, greatest(clm_from_dt, coalesce(clm_thru_dt, clm_from_dt) - 1), INTERVAL 1 DAY)) AS day
  FROM ({INPATIENT_CLAIMS_SQL}) WHERE prvdr_num IS NOT NULL AND clm_from_dt IS NOT NULL)
SELECT provider_id, CAST(day AS DATE) AS day, count(DISTINCT patient) AS patients FROM days GROUP BY ALL
"""

HOSPITAL_READMISSIONS_SQL = f"""
WITH stays AS (SELECT *, row_number() OVER () AS n FROM ({INPATIENT_CLAIMS_SQL})
               WHERE bene_id IS NOT NULL AND clm_from_dt IS NOT NULL AND clm_thru_dt IS NOT NULL),
judged AS (SELECT prvdr_num, EXISTS (SELECT 1 FROM stays b WHERE b.bene_id = a.bene_id AND b.n <> a.n
                                     AND b.clm_from_dt BETWEEN a.clm_thru_dt + 1 AND a.clm_thru_dt + 30) AS followed
           FROM stays a)
SELECT prvdr_num AS provider_id, count(*) AS discharges, count(*) FILTER (followed) AS readmitted,
       100.0::DOUBLE * count(*) FILTER (followed) / count(*) AS readmission_rate_pct
FROM judged WHERE prvdr_num IS NOT NULL GROUP BY prvdr_num
"""

LAST_FILL_BEFORE_ADMISSION_SQL = f"""
WITH claims AS (SELECT row_number() OVER () AS n, * FROM ({INPATIENT_CLAIMS_SQL})),
fills AS (SELECT * FROM ({CLEAN_DRUG_EVENTS_SQL}) WHERE srvc_dt IS NOT NULL AND trim(bene_id, ' ') <> ''),
ranked AS (SELECT c.bene_id, c.clm_id, c.clm_from_dt, f.srvc_dt AS last_fill_date, f.pde_id, f.prod_srvc_id,
                  c.clm_from_dt - f.srvc_dt AS days_since_fill,
                  row_number() OVER (PARTITION BY c.n ORDER BY f.srvc_dt DESC NULLS LAST, f.pde_id NULLS LAST, f.prod_srvc_id NULLS LAST) AS place
           FROM claims c LEFT JOIN fills f ON trim(c.bene_id, ' ') = trim(f.bene_id, ' ') AND f.srvc_dt < c.clm_from_dt)
SELECT bene_id, clm_id, clm_from_dt, last_fill_date, pde_id, prod_srvc_id, days_since_fill FROM ranked WHERE place = 1
"""
