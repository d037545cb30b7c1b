"""What service months will finally cost, from how payments arrived for the months before them.

Claims arrive months after their service. How much a month's payments grow from
one month after it to the next is estimated over all months that are old enough
to show it; the product of the growth still to come turns what has been paid
into what is to be expected (the chain-ladder method).
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import duckdb_sql as sq
from carelens.functions.money import MONEY
from carelens.functions.text import is_present, parse_date, parse_decimal
from carelens.operators.collapse import CLAIM_KEY
from carelens.operators.union import INSTITUTIONAL_SETTINGS
from carelens.session import materialize

LAST_MONTH = date(2023, 12, 1)


def _months_between(earlier: Column, later: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def payment_delays(lines_by_setting: dict[str, DataFrame]) -> DataFrame:
    """service_month, delay and paid: payments of all claims that arrived so many months after their service began.

    A claim arrives with the first of its lines.
    """
    claims = [df.filter(is_present("clm_id") & is_present("clm_from_dt")).groupBy(*CLAIM_KEY).agg(
        F.max(parse_date("clm_from_dt")).alias("start"), F.max(parse_decimal("clm_pmt_amt", MONEY)).alias("paid"), F.min("received_ts").alias("received"))
        for df in lines_by_setting.values()]
    delay = F.greatest(_months_between(F.col("start"), F.col("received")), F.lit(0))
    return reduce(DataFrame.unionByName, claims).filter("start is not null").groupBy(F.trunc("start", "month").alias("service_month"), delay.alias("delay")).agg(
        F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"))


def payment_runout(delays: DataFrame, last_month: date = LAST_MONTH) -> DataFrame:
    """Paid by the end of ``last_month``, expected in the end and really paid in the end, for each service month up to it.

    ``delays`` comes from :func:`payment_delays`; it holds a row for each pair
    of months at most, whatever the number of claims.
    """
    spark = delays.sparkSession
    delays = materialize(delays.filter(F.col("service_month") <= F.lit(last_month)))
    age = _months_between(F.col("service_month"), F.lit(last_month))
    months = delays.groupBy("service_month").agg(F.sum("paid").alias("final")).withColumn("age", age)
    grid = months.select("service_month", "age", F.explode(F.sequence(F.lit(0), "age")).alias("delay"))
    by_delay = Window.partitionBy("service_month").orderBy("delay")
    so_far = grid.join(delays, ["service_month", "delay"], "left").withColumn("paid", F.sum(F.coalesce("paid", F.lit(0))).over(by_delay))
    so_far = materialize(so_far.withColumn("next", F.lead("paid").over(by_delay)))
    steps = so_far.filter("delay < age").groupBy("delay").agg(F.sum("next").cast("double"), F.sum("paid").cast("double")).collect()  # at most one for each month
    still_to_come, factors = 1.0, [(max((row[0] for row in steps), default=-1) + 1, 1.0)]
    for delay, after, before in sorted(steps, reverse=True):
        still_to_come *= after / before if before else 1.0
        factors.append((delay, still_to_come))
    growth = F.broadcast(spark.createDataFrame(factors, "delay int, growth double"))
    paid = so_far.filter("delay = age").select("service_month", "delay", F.col("paid").cast("double").alias("paid_to_date")).join(growth, "delay")
    return paid.join(months, "service_month").select("service_month", "paid_to_date", (F.col("paid_to_date") * F.col("growth")).alias("expected_total"),
                                                     F.col("final").cast("double").alias("final_total"))


# SQL statement of the run-out over the raw tables, used to check it.
PAYMENT_RUNOUT_SQL = f"""
WITH claims AS ({" UNION ALL ".join(
    f"SELECT max({sq.date('clm_from_dt')}) AS start, coalesce(max({sq.money('clm_pmt_amt')}), 0) AS pay, min(received_ts) AS received FROM {s}_lines "
    f"WHERE {sq.present('clm_id')} AND {sq.present('clm_from_dt')} GROUP BY bene_id, clm_id" for s in INSTITUTIONAL_SETTINGS)}),
c AS (SELECT CAST(date_trunc('month', start) AS DATE) AS m, pay, greatest(date_diff('month', start, CAST(received AS DATE)), 0) AS delay,
             date_diff('month', start, DATE '2023-12-01') AS age FROM claims WHERE start IS NOT NULL AND start < DATE '2024-01-01'),
ages AS (SELECT m, any_value(age) AS age, sum(pay) AS final FROM c GROUP BY m),
steps AS (SELECT k, sum(pay) FILTER (delay <= k + 1) AS after, sum(pay) FILTER (delay <= k) AS before
          FROM c, (SELECT unnest(range((SELECT max(age) FROM ages))) AS k) WHERE age > k GROUP BY k)
SELECT m AS service_month, paid AS paid_to_date, paid * growth AS expected_total, CAST(final AS DOUBLE) AS final_total
FROM (SELECT a.m, final, CAST(coalesce((SELECT sum(pay) FROM c WHERE c.m = a.m AND delay <= a.age), 0) AS DOUBLE) AS paid,
             coalesce((SELECT product(CASE WHEN before <> 0 THEN CAST(coalesce(after, 0) AS DOUBLE) / CAST(before AS DOUBLE) ELSE 1 END) FROM steps WHERE k >= a.age), 1) AS growth
      FROM ages a)
"""
