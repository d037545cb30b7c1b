"""Journeys of care that close while claim lines arrive.

A journey closes once lines received more than ``gap_days`` after its last day
show that no further claim followed. Timers on the received time do that, so
people whose claims have ended are not looked at again until then.

A line may arrive years late and still counts: it can extend, join or reopen
journeys that were closed. The stream therefore keeps every claim in its state,
and writes all closed journeys of a person anew whenever one of them has
changed. The table of journeys is the newest version of each person.
"""

from __future__ import annotations

import sys
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import StructType

from carelens.functions.money import MONEY
from carelens.functions.text import is_present, parse_date, parse_decimal
from carelens.operators.collapse import SETTING_LABELS
from carelens.operators.journeys import PATIENT_JOURNEYS_SQL
from carelens.operators.union import INSTITUTIONAL_SETTINGS
from carelens.session import ship_with_tasks
from carelens.streaming import batch_folders
from carelens.streaming.claim_stream import use_rocksdb_state

ship_with_tasks(sys.modules[__name__])

GAP_DAYS = 30
LINE_COLUMNS = ("bene_id", "clm_id", "clm_from_dt", "clm_thru_dt", "clm_pmt_amt", "received_ts")
JOURNEY = "patient_id string, journey_start date, journey_end date, claim_count long, care_path array<string>, total_payment double"
CLOSED = "patient_id string, start int, end int, care_path array<string>, paid_cents long"
GROUP = ("claims array<struct<bene_id: string, claim_type: string, clm_id: string, start: int, thru: int, cents: long>>, "
         "timer long, updated long")
GROUPS = 8192  # of people; a checkpoint depends on it
DAY_MS = 86_400_000


def _larger(a, b):
    return b if a is None else a if b is None else max(a, b)


def join_claims(claims, gap_days: int) -> list[list]:
    """[start, end, care path, cents] of each journey in ``claims``, which are (start, end, type, cents) with days as numbers."""
    journeys: list[list] = []
    for start, end, claim_type, cents in sorted(claims, key=lambda claim: (claim[0], claim[2])):
        if not journeys or start > journeys[-1][1] + gap_days:
            journeys.append([start, end, [], 0])
        last = journeys[-1]
        last[1] = max(last[1], end)
        last[2].append(claim_type)
        last[3] += cents or 0
    return journeys


class JourneyCloser(StatefulProcessor):
    """The claims of a group of people, and a timer for the next day on which a journey of theirs can no longer be continued.

    Every call for state or timers leaves the Python worker, which costs far
    more than joining a person's claims anew. A group therefore keeps its
    claims in one value, which is read and written once in a batch.
    """

    def __init__(self, gap_days: int) -> None:
        self.gap_days = gap_days

    def init(self, handle) -> None:
        self.handle = handle
        self.group = handle.getValueState("group", GROUP)

    def _closes_at(self, journey: list) -> int:
        return max(0, (journey[1] + self.gap_days + 1) * DAY_MS)

    def _journeys(self, claims: dict) -> list[list]:
        """A person's journeys, in the order in which they close."""
        return join_claims([(start, _larger(start, thru), claim_type, cents) for (claim_type, _), (start, thru, cents) in claims.items() if start is not None],
                           self.gap_days)

    def handleInputRows(self, key, rows, timerValues):
        return self._update(rows, timerValues.getCurrentWatermarkInMs(), None)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        return self._update((), timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs())

    def _update(self, rows, now: int, expired: int | None):
        """Add ``rows`` and give all closed journeys of each person for whom they differ from those at the last update."""
        stored, timer, updated = self.group.get() or ((), None, -1)
        people: dict[str, dict] = {}
        for person, claim_type, clm_id, start, thru, cents in stored:
            people.setdefault(person, {})[claim_type, clm_id] = (start, thru, cents)
        before: dict[str, list] = {}
        for _, person, claim_type, clm_id, *values in rows:
            claims, claim = people.setdefault(person, {}), (claim_type, clm_id)
            if person not in before:
                before[person] = [journey for journey in self._journeys(claims) if self._closes_at(journey) <= updated]
            claims[claim] = tuple(map(_larger, claims[claim], values)) if claim in claims else tuple(values)
        found, following = [], None
        for person, claims in people.items():
            journeys = self._journeys(claims)
            closed = [journey for journey in journeys if self._closes_at(journey) <= now]
            if len(closed) < len(journeys):
                next_close = self._closes_at(journeys[len(closed)]) - 1  # a timer goes off once the time is past it
                following = next_close if following is None else min(following, next_close)
            if closed != before[person] if person in before else closed and self._closes_at(closed[-1]) > updated:
                # A row without dates takes the place of journeys that were written before and are open again.
                found += [Row(patient_id=person, start=start, end=end, care_path=path, paid_cents=cents)
                          for start, end, path, cents in closed or [(None, None, [], 0)]]
        if timer != following:
            if timer is not None and timer != expired:
                self.handle.deleteTimer(timer)
            if following is not None:
                self.handle.registerTimer(following)
        self.group.update(([(person, *claim, *values) for person, claims in people.items() for claim, values in claims.items()], following, now))
        return iter(found)


def start_journeys(spark: SparkSession, sources: dict[str, tuple[str, StructType]], checkpoint_dir: str, table_dir: str, gap_days: int = GAP_DAYS,
                   max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream over ``{setting: (folder, raw schema)}``.

    Time is the received time that the lines of every setting have reached.
    Lines without a beneficiary belong to no journey.
    """
    use_rocksdb_state(spark)
    streams = []
    for setting, (folder, schema) in sources.items():
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The received time only moves the clock. It isn't passed on, because Spark would drop lines that are behind it.
        streams.append(reader.parquet(folder).withColumn("clock", F.col("received_ts").cast("timestamp")).withWatermark("clock", "0 seconds").filter(
            F.col("bene_id").isNotNull() & is_present("clm_id") & is_present("clm_from_dt")).select(
            "bene_id", F.lit(SETTING_LABELS[setting]).alias("claim_type"), "clm_id", F.unix_date(parse_date("clm_from_dt")).alias("start"),
            F.unix_date(parse_date("clm_thru_dt")).alias("thru"), (parse_decimal("clm_pmt_amt", MONEY) * 100).cast("long").alias("cents")))
    closing = reduce(DataFrame.unionByName, streams).select(F.pmod(F.xxhash64("bene_id"), F.lit(GROUPS)).alias("people"), "*").groupBy("people").transformWithState(
        JourneyCloser(gap_days), outputStructType=CLOSED, outputMode="Update", timeMode="EventTime").select(
        "patient_id", F.date_from_unix_date("start").alias("journey_start"), F.date_from_unix_date("end").alias("journey_end"),
        F.size("care_path").cast("long").alias("claim_count"), "care_path", "paid_cents")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch_folders.write_batch(batch, table_dir, batch_id)

    writer = closing.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def _newest_versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Each person's closed journeys as last written, from the newest snapshot and the batches after it."""
    versions, snapshot = batch_folders.read_batches(spark, table_dir), batch_folders.latest_snapshot(spark, table_dir)
    if versions is None:
        return None
    if snapshot is not None:
        stored = spark.read.parquet(snapshot[1]).withColumn("batch_id", F.lit(snapshot[0]))
        versions = versions.filter(F.col("batch_id") > snapshot[0]).unionByName(stored)
    newest = F.max("batch_id").over(Window.partitionBy("patient_id"))
    return versions.withColumn("newest", newest).filter("batch_id = newest and journey_start is not null").drop("batch_id", "newest")


def compact_journeys(spark: SparkSession, table_dir: str) -> None:
    """Write the closed journeys as a snapshot, so that later reads skip the batches before it. Run it while the stream is stopped."""
    versions = _newest_versions(spark, table_dir)
    if versions is not None:
        last = max(int(path.rstrip("/").split("/")[-2][len("batch_id="):]) for path in batch_folders.committed_paths(spark, table_dir))
        versions.write.parquet(f"{table_dir.rstrip('/')}/snapshot_batch={last}-{uuid.uuid4().hex[:8]}")


def closed_journeys(spark: SparkSession, table_dir: str) -> DataFrame:
    """The journeys that are closed by now, with the columns of the batch report; none before the first batch."""
    versions = _newest_versions(spark, table_dir)
    if versions is None:
        return spark.createDataFrame([], JOURNEY)
    return versions.select("patient_id", "journey_start", "journey_end", "claim_count", "care_path", (F.col("paid_cents") / 100).alias("total_payment"))


# SQL statement of the closed journeys over the raw tables, used to check them.
CLOSED_JOURNEYS_SQL = f"""
WITH clock AS (SELECT min(t) AS reached FROM ({" UNION ALL ".join(f"SELECT max(received_ts) AS t FROM {s}_lines" for s in INSTITUTIONAL_SETTINGS)}))
SELECT j.* FROM ({PATIENT_JOURNEYS_SQL}) j, clock WHERE journey_end + INTERVAL {GAP_DAYS + 1} DAY <= reached
"""
