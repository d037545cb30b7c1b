"""The weekly denial rate over lines that arrive in parts, early, late and without an end date."""

from datetime import date, datetime, timedelta

from carelens.streaming import denial_rate

SCHEMA = "bene_id string, clm_id string, clm_line_num string, clm_from_dt string, clm_thru_dt string, clm_pmt_amt string, clm_tot_chrg_amt string, clm_mdcr_non_pmt_rsn_cd string, received_ts timestamp"
END = date(2020, 1, 8)  # a Wednesday


def line(claim, days, ended=END, paid="10", charge="40", code=None, start="2020-01-01"):
    """A line received so many days after the end of the service."""
    return ("B", claim, "1", start, ended and ended.isoformat(), paid, charge, code, datetime(2020, 1, 8) + timedelta(days=days))


def run(spark, tmp_path, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    frame.write.mode("append").parquet(f"{tmp_path}/in")
    query = denial_rate.start_denial_rate(spark, {"snf": (f"{tmp_path}/in", frame.schema)}, f"{tmp_path}/ck", f"{tmp_path}/out")
    query.awaitTermination()
    return [tuple(r) for r in denial_rate.weekly_denial_rate(spark, f"{tmp_path}/out").orderBy("week_start").collect()]


def test_weeks_close_and_no_line_is_lost(spark, tmp_path):
    monday = date(2020, 1, 6)
    assert denial_rate.weekly_denial_rate(spark, f"{tmp_path}/out").count() == 0
    assert denial_rate.close_weeks(spark, f"{tmp_path}/out") is None
    assert run(spark, tmp_path, [line("1", 5, code="N"), line("2", 6), line("3", 6, ended=None), line("4", 6, start=" ")]) == [(monday, 2, 12.5, 0)]
    # The same claim again with a higher payment, the last day that counts and the first that doesn't.
    assert run(spark, tmp_path, [line("1", 180, paid="20"), line("5", 181, code="N")]) == [(monday, 2, 25.0, 1)]
    assert denial_rate.close_weeks(spark, f"{tmp_path}/out", ("snf", "hha")) is None  # nothing of home health yet
    later = date(2020, 8, 3)
    rows = run(spark, tmp_path, [line("6", 210, ended=later)])
    assert rows == [(monday, 2, 25.0, 1), (later, 1, 0.0, 0)]
    assert denial_rate.close_weeks(spark, f"{tmp_path}/out", ("snf",)) == date(2020, 2, 3)
    # A line that comes too late for a closed week is kept aside, whenever it was received.
    assert run(spark, tmp_path, [line("7", 9)]) == [(monday, 2, 25.0, 2), (later, 1, 0.0, 0)]
    assert denial_rate.close_weeks(spark, f"{tmp_path}/out", ("snf",)) == date(2020, 2, 3)
    assert run(spark, tmp_path, [line("6", 211, ended=later, code="N")]) == [(monday, 2, 25.0, 2), (later, 1, 25.0, 0)]
    assert sorted(r.clm_id for r in denial_rate.set_aside_lines(spark, f"{tmp_path}/out").collect()) == ["3", "5", "7"]
