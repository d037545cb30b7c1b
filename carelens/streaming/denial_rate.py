"""Weekly denial rate of institutional claims while their lines arrive.

A line counts in the week in which its service ended, unless it arrives more
than ``LATE_DAYS`` days after that. Late lines, and lines without a readable end
date, are set aside in a table of their own and change no rate.

Each micro-batch adds what its lines say about their claims to an idempotent
batch folder. Once every extract has been received up to a day on which a week's
lines can only be late, :func:`close_weeks` replaces the week's claims by their
totals. What has to be read and merged therefore stays about half a year of
claims, however long the stream runs.
"""

from __future__ import annotations

import uuid
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelens.functions import duckdb_sql as sq
from carelens.functions.money import MONEY
from carelens.functions.text import blank_to_null, is_present, parse_date, parse_decimal
from carelens.operators.collapse import SETTING_LABELS
from carelens.operators.union import INSTITUTIONAL_SETTINGS
from carelens.streaming import batch_folders
from carelens.streaming.intake import week_start

LATE_DAYS = 180
LINE_COLUMNS = ("bene_id", "clm_id", "clm_line_num", "clm_from_dt", "clm_thru_dt", "clm_pmt_amt", "clm_tot_chrg_amt", "clm_mdcr_non_pmt_rsn_cd", "received_ts")
WEEK_CLAIM = ("week_start", "claim_type", "bene_id", "clm_id")
TOTALS = ("claim_count", "denied_paid", "charged")


def _folders(table_dir: str) -> tuple[str, str]:
    return f"{table_dir.rstrip('/')}/claims", f"{table_dir.rstrip('/')}/set_aside"


def _closed_before(spark: SparkSession, claims_dir: str):
    """First week that is still open, or None if no week was closed."""
    snapshot = batch_folders.latest_snapshot(spark, claims_dir)
    return snapshot and spark.read.parquet(snapshot[1]).agg(F.max("open_from")).first()[0]


def start_denial_rate(spark: SparkSession, sources: dict[str, tuple[str, StructType]], checkpoint_dir: str, table_dir: str,
                      late_days: int = LATE_DAYS, max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream over ``{setting: (folder, raw schema)}``.

    The files of an extract must arrive in the order in which their lines were
    received. A line that comes in for a closed week all the same is set aside.
    """
    streams = []
    for setting, (folder, schema) in sources.items():
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(folder).select(F.lit(SETTING_LABELS[setting]).alias("claim_type"), *LINE_COLUMNS))
    lines = reduce(DataFrame.unionByName, streams).filter(is_present("clm_id") & is_present("clm_from_dt"))
    claims_dir, aside_dir = _folders(table_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ended = parse_date("clm_thru_dt")
        late = F.date_diff(F.col("received_ts").cast("date"), ended) > late_days
        open_from = _closed_before(spark, claims_dir)
        if open_from is not None:
            late = late | (week_start(ended) < F.lit(open_from))
        dated = batch.withColumns({"week_start": week_start(ended), "late": F.coalesce(late, F.lit(True))}).persist()
        batch_folders.write_batch(dated.filter("late").drop("late"), aside_dir, batch_id)
        on_time = dated.filter("not late").groupBy(*WEEK_CLAIM).agg(
            F.max(parse_decimal("clm_pmt_amt", MONEY)).alias("paid"), F.max(parse_decimal("clm_tot_chrg_amt", MONEY)).alias("charge"),
            F.max(blank_to_null("clm_mdcr_non_pmt_rsn_cd")).alias("code"), F.max("received_ts").alias("received_ts"))
        batch_folders.write_batch(on_time, claims_dir, batch_id)
        dated.unpersist()

    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def _current(spark: SparkSession, claims_dir: str) -> tuple[DataFrame, DataFrame | None] | None:
    """Claims of open weeks, one row each, and the totals of closed weeks."""
    claims, closed = batch_folders.read_batches(spark, claims_dir), None
    if claims is None:
        return None
    snapshot = batch_folders.latest_snapshot(spark, claims_dir)
    if snapshot is not None:
        stored = spark.read.parquet(snapshot[1])
        closed = stored.filter("claim_count is not null").select("week_start", *TOTALS)
        earlier = stored.filter("claim_count is null and week_start is not null")
        claims = claims.filter(F.col("batch_id") > snapshot[0]).drop("batch_id")
        claims = claims.unionByName(earlier.select(*claims.columns))
    return claims.groupBy(*WEEK_CLAIM).agg(*(F.max(c).alias(c) for c in ("paid", "charge", "code", "received_ts"))), closed


def _week_totals(claims: DataFrame) -> DataFrame:
    return claims.groupBy("week_start").agg(F.count("*").alias("claim_count"), F.sum(F.when(F.col("code").isNotNull(), F.col("paid"))).alias("denied_paid"),
                                            F.sum("charge").alias("charged"))


def close_weeks(spark: SparkSession, table_dir: str, settings: tuple[str, ...] = INSTITUTIONAL_SETTINGS, late_days: int = LATE_DAYS):
    """Replace the claims of weeks that only late lines can follow by their totals; returns the first open week.

    Run it while the stream is stopped. Nothing is closed before lines of all
    ``settings`` have arrived. Older folders stay, but are not read again.
    """
    claims_dir, _ = _folders(table_dir)
    current = _current(spark, claims_dir)
    if current is None:
        return None
    claims, closed = current
    received = claims.groupBy("claim_type").agg(F.max("received_ts").cast("date").alias("day")).collect()  # a row for each setting
    if len(received) < len(settings):
        return _closed_before(spark, claims_dir)
    last_late = min(row.day for row in received) - timedelta(days=late_days + 7)  # a week that starts later isn't over for all lines
    open_from = last_late + timedelta(days=7 - last_late.weekday())
    last = max(int(path.rstrip("/").split("/")[-2][len("batch_id="):]) for path in batch_folders.committed_paths(spark, claims_dir))
    totals = _week_totals(claims.filter(F.col("week_start") < F.lit(open_from)))
    totals = totals if closed is None else totals.unionByName(closed)
    marker = spark.createDataFrame([(open_from,)], "open_from date")
    parts = [totals, claims.filter(F.col("week_start") >= F.lit(open_from)), marker]
    stored = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    stored.write.parquet(f"{claims_dir}/snapshot_batch={last}-{uuid.uuid4().hex[:8]}")
    return open_from


def set_aside_lines(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Late and undated lines as they arrived, with the week in which they would have counted."""
    return batch_folders.read_batches(spark, _folders(table_dir)[1])


def weekly_denial_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """week_start, claim_count, denial_rate_pct (denied payments by charges) and late_lines of each week that has a line."""
    current = _current(spark, _folders(table_dir)[0])
    if current is None:
        return spark.createDataFrame([], "week_start date, claim_count long, denial_rate_pct double, late_lines long")
    claims, closed = current
    totals = _week_totals(claims) if closed is None else _week_totals(claims).unionByName(closed)
    late = set_aside_lines(spark, table_dir).filter("week_start is not null").groupBy("week_start").agg(F.count("*").alias("late_lines"))
    rate = F.lit(100.0) * F.try_divide(F.col("denied_paid").cast("double"), F.col("charged").cast("double"))

    def or_zero(value: Column | str) -> Column:
        return F.coalesce(value, F.lit(0))

    return totals.join(late, "week_start", "full").select("week_start", or_zero("claim_count").alias("claim_count"), or_zero(rate).cast("double").alias("denial_rate_pct"),
                                                          or_zero("late_lines").alias("late_lines"))


# SQL statement of the weekly rates over the raw tables, used to check them.
WEEKLY_DENIAL_RATE_SQL = f"""
WITH lines AS ({" UNION ALL ".join(
    f"SELECT '{SETTING_LABELS[s]}' AS claim_type, bene_id, clm_id, {sq.date('clm_thru_dt')} AS ended, {sq.money('clm_pmt_amt')} AS paid, "
    f"{sq.money('clm_tot_chrg_amt')} AS charge, {sq.blank('clm_mdcr_non_pmt_rsn_cd')} AS code, CAST(received_ts AS DATE) AS received "
    f"FROM {s}_lines WHERE {sq.present('clm_id')} AND {sq.present('clm_from_dt')}" for s in INSTITUTIONAL_SETTINGS)}),
weeks AS (SELECT *, CAST(date_trunc('week', ended) AS DATE) AS week_start, received - ended > {LATE_DAYS} AS late FROM lines WHERE ended IS NOT NULL),
claims AS (SELECT week_start, max(paid) AS paid, max(charge) AS charge, max(code) AS code FROM weeks WHERE NOT late GROUP BY week_start, claim_type, bene_id, clm_id),
totals AS (SELECT week_start, count(*) AS n, CAST(sum(paid) FILTER (code IS NOT NULL) AS DOUBLE) AS denied, CAST(sum(charge) AS DOUBLE) AS charged FROM claims GROUP BY 1),
asides AS (SELECT week_start, count(*) FILTER (late) AS n FROM weeks GROUP BY 1)
SELECT a.week_start, coalesce(t.n, 0) AS claim_count, CASE WHEN charged <> 0 AND denied IS NOT NULL THEN 100 * denied / charged ELSE 0 END AS denial_rate_pct, a.n AS late_lines
FROM asides a LEFT JOIN totals t USING (week_start)
"""
