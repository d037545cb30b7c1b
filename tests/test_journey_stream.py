"""Journeys that close while claim lines arrive, also when late lines reopen or join them."""

from datetime import date, datetime

from carelens.streaming import journey_stream

SCHEMA = "bene_id string, clm_id string, clm_from_dt string, clm_thru_dt string, clm_pmt_amt string, received_ts timestamp"


def run(spark, tmp_path, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    frame.write.mode("append").parquet(f"{tmp_path}/in")
    query = journey_stream.start_journeys(spark, {"snf": (f"{tmp_path}/in", frame.schema)}, f"{tmp_path}/ck", f"{tmp_path}/out")
    query.awaitTermination()
    found = journey_stream.closed_journeys(spark, f"{tmp_path}/out").collect()
    return sorted((r.patient_id, r.journey_start, r.journey_end, r.claim_count, r.total_payment) for r in found)


def test_late_lines_extend_join_and_reopen_journeys(spark, tmp_path):
    journey_stream.compact_journeys(spark, f"{tmp_path}/out")
    assert journey_stream.closed_journeys(spark, f"{tmp_path}/out").count() == 0
    first = [("A", "1", "2020-01-01", "2020-01-05", "1.10", datetime(2020, 1, 6)), ("A", "1", "2020-01-01", None, "2.20", datetime(2020, 1, 6)),
             (None, "9", "2020-01-01", None, "5", datetime(2020, 1, 6)), ("C", "8", "no date", None, "5", datetime(2020, 1, 6)),
             ("B", "2", "2020-01-20", "2020-01-10", None, datetime(2020, 2, 4, 23, 59))]
    assert run(spark, tmp_path, first) == []  # 5 January and 30 days are only over after 4 February has ended
    a = ("A", date(2020, 1, 1), date(2020, 1, 5), 1, 2.2)
    b = ("B", date(2020, 1, 20), date(2020, 1, 20), 1, 0.0)
    assert run(spark, tmp_path, [("E", "7", "2020-02-04", None, "1", datetime(2020, 2, 5))]) == [a]
    assert run(spark, tmp_path, [("A", "3", "2020-03-01", "2020-03-02", "3", datetime(2020, 3, 3))]) == [a, b]
    journey_stream.compact_journeys(spark, f"{tmp_path}/out")
    # A late claim 30 days after the first journey reaches the second one, which is still open.
    assert run(spark, tmp_path, [("A", "4", "2020-02-04", None, "4", datetime(2020, 3, 4))]) == [b]
    # Received long before the last lines, and counted all the same; nothing else moves the clock.
    assert run(spark, tmp_path, [("B", "5", "2020-01-22", None, "7", datetime(2020, 1, 23))]) == [("B", date(2020, 1, 20), date(2020, 1, 22), 2, 7.0)]
    assert run(spark, tmp_path, [("D", "6", "2020-06-01", None, "7", datetime(2020, 6, 2))]) == [
        ("A", date(2020, 1, 1), date(2020, 3, 2), 3, 9.2), ("B", date(2020, 1, 20), date(2020, 1, 22), 2, 7.0), ("E", date(2020, 2, 4), date(2020, 2, 4), 1, 1.0)]


def test_a_group_of_people_is_read_and_written_once_in_a_batch():
    calls = []

    class Group:  # stands in for the state store
        value = None

        def get(self):
            calls.append("get")
            return self.value

        def update(self, value):
            calls.append("update")
            self.value = value

    class Handle:
        def getValueState(self, *_):
            return Group()

        def registerTimer(self, time):
            calls.append(time)

        def deleteTimer(self, time):
            calls.append(-time)

    class Times:
        def getCurrentWatermarkInMs(self):
            return 50 * journey_stream.DAY_MS

    closer = journey_stream.JourneyCloser(30)
    closer.init(Handle())
    lines = [(0, f"P{i % 40}", "SNF", str(i), i % 40, None, 100) for i in range(200)]
    assert {row.patient_id for row in closer.handleInputRows((0,), lines, Times())} == {f"P{i}" for i in range(20)}
    assert calls == ["get", 51 * journey_stream.DAY_MS - 1, "update"]
