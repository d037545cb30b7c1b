"""Streams and incremental merges with restarts, and the file readers and writers."""

import datetime
import glob
import os
import tempfile

from pyspark.sql import functions as F

from carelens.operators import collapse
from carelens.sources import delimited, extracts, views
from carelens.streaming import claim_stream, drug_dedup, intake, upsert

RAW = ("bene_id string, clm_id string, clm_line_num string, clm_from_dt string, clm_thru_dt string, "
       "prvdr_num string, clm_pmt_amt string, clm_tot_chrg_amt string, clm_mdcr_non_pmt_rsn_cd string, "
       "clm_utlztn_day_cnt string, prncpal_dgns_cd string, clm_drg_cd string, ptnt_dschrg_stus_cd string, "
       "received_ts timestamp")


def raw_lines(spark):
    t0 = datetime.datetime(2020, 1, 6, 8)
    rows = []
    for i in range(60):
        claim = f"C{i % 9}"
        rows.append((None if i % 9 == 0 else "B", claim, str(i), "05-Mar-2019", "07-Mar-2019",
                     "P1" if i % 4 else " ", f"{100 + i % 9}.00", "500", "A" if i % 9 == 3 else " ", "2",
                     "D", "001", "01", t0 + datetime.timedelta(days=3 * i)))
    rows.append(rows[5])  # an exact re-sent copy, arriving last
    return spark.createDataFrame(rows, RAW)


def batches(df, n=4):
    """Consecutive load-time ranges of the test lines (all lines load in 2020-2021)."""
    edges = [datetime.datetime(2020, 1, 1) + datetime.timedelta(days=50 * k) for k in range(n)] \
        + [datetime.datetime(2100, 1, 1)]
    return [df.filter((F.col("received_ts") >= edges[k]) & (F.col("received_ts") < edges[k + 1]))
            for k in range(n)]


def rows_of(df):
    return sorted(df.collect(), key=str)


def folder():
    return tempfile.mkdtemp(prefix="carelens-test-")


def test_incremental_merge_equals_batch_collapse_after_restart(spark):
    df = raw_lines(spark)
    table = os.path.join(folder(), "claims")
    parts = list(enumerate(batches(df)))
    assert upsert.merge_batches(spark, table, parts[:2]) == 2
    assert upsert.merge_batches(spark, table, parts) == 2  # applied batches are skipped
    assert rows_of(upsert.current_table(spark, table)) == rows_of(collapse.collapse_inpatient(df))


def test_stream_collapse_equals_batch_collapse_after_restart(spark):
    df = raw_lines(spark)
    work = folder()
    landing = os.path.join(work, "landing")
    parts = batches(df)
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(landing)
    args = (landing, df.schema, os.path.join(work, "ckpt"), os.path.join(work, "claims"))
    claim_stream.start_claim_collapse(spark, *args, max_files_per_trigger=1).awaitTermination()
    # compact between the runs, so the final read combines a snapshot with later batches
    assert claim_stream.compact_claims(spark, args[3]) == 1
    for p in parts[2:]:
        p.coalesce(1).write.mode("append").parquet(landing)
    claim_stream.start_claim_collapse(spark, *args, max_files_per_trigger=1).awaitTermination()
    assert rows_of(claim_stream.current_claims(spark, args[3])) == rows_of(collapse.collapse_inpatient(df))
    # compaction writes a snapshot; reads combine it with later batches and give the same table
    assert claim_stream.compact_claims(spark, args[3]) is not None
    assert rows_of(claim_stream.current_claims(spark, args[3])) == rows_of(collapse.collapse_inpatient(df))


def test_weekly_intake_counts_by_load_week(spark):
    df = raw_lines(spark).select("clm_id", "received_ts")
    work = folder()
    landing = os.path.join(work, "landing")
    for p in batches(df):
        p.coalesce(1).write.mode("append").parquet(landing)
    intake.start_weekly_intake(spark, {"inpatient_lines": (landing, df.schema)}, os.path.join(work, "ckpt"),
                               os.path.join(work, "partials")).awaitTermination()
    got = {r["week_start"]: (r["lines"], r["claims"])
           for r in intake.weekly_intake_report(spark, os.path.join(work, "partials")).collect()}
    rows = df.collect()
    want = {}
    for r in rows:
        wk = (r["received_ts"] - datetime.timedelta(days=r["received_ts"].weekday())).date()
        lines, claims = want.get(wk, (0, set()))
        want[wk] = (lines + 1, claims | {r["clm_id"]})
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}
    assert all(w.weekday() == 0 for w in got)


def test_drug_event_stream_keeps_each_event_once(spark):
    schema = ("pde_id string, bene_id string, srvc_dt string, prod_srvc_id string, qty_dspnsd_num string, "
              "days_suply_num string, tot_rx_cst_amt string, cvrd_d_plan_pd_amt string, ptnt_pay_amt string, "
              "brnd_gnrc_cd string, received_ts timestamp")
    t = datetime.datetime(2021, 1, 1)
    base = [(f"E{i}", "B", "05-Mar-2019", "00000000001", "1", "30", "5.00", "4.00", "1.00", "G", t)
            for i in range(5)]
    late = [base[1], base[2], (" ",) + base[0][1:]]
    work = folder()
    landing = os.path.join(work, "landing")
    args = (landing, spark.createDataFrame([], schema).schema, os.path.join(work, "ckpt"),
            os.path.join(work, "events"))
    spark.createDataFrame(base, schema).coalesce(1).write.mode("append").parquet(landing)
    drug_dedup.start_drug_event_dedup(spark, *args).awaitTermination()
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(landing)
    drug_dedup.start_drug_event_dedup(spark, *args).awaitTermination()
    got = sorted(r["pde_id"] for r in drug_dedup.ingested_events(spark, args[3]).collect())
    assert got == ["E0", "E1", "E2", "E3", "E4"]


def test_pipe_file_round_trip_keeps_text(spark):
    # made-up claim lines for this test, with a pipe and a quote inside values
    rows = [("-100", "00042", " 12.50 ", "NA", 'a|b "c"'), ("-101", "7", "", " ", "x")]
    df = spark.createDataFrame(rows, " bene_id string, clm_id string, clm_pmt_amt string, code string, note string")
    path = os.path.join(folder(), "extract")
    delimited.write_table(df.coalesce(1), path, fmt="csv", sep="|")
    back = delimited.read_claim_file(spark, path)
    assert back.columns == ["BENE_ID", "CLM_ID", "CLM_PMT_AMT", "CODE", "NOTE"]
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("-100", "00042", " 12.50 ", None, 'a|b "c"'), ("-101", "7", None, None, "x")]


def test_header_collision_is_an_error(spark):
    df = spark.createDataFrame([("a", "b")], "clm_id string, CLM_ID  string")
    try:
        delimited.normalize_headers(df)
    except ValueError as exc:
        assert "CLM_ID" in str(exc)
    else:
        raise AssertionError("collision not detected")


def test_prepare_extracts_skips_absent_and_reruns(spark, small_dir):
    out = folder()
    first = {r["dataset"]: (r["rows_in"], r["rows_out"]) for r in
             extracts.prepare_extracts(spark, small_dir, out, datasets=("inpatient_lines", "no_such_table")).collect()}
    assert list(first) == ["inpatient_lines"] and first["inpatient_lines"][1] <= first["inpatient_lines"][0]
    second = extracts.prepare_extracts(spark, f"file://{small_dir}", f"file://{out}", datasets=("inpatient_lines",), mode="overwrite").first()
    assert (second["rows_in"], second["rows_out"]) == first["inpatient_lines"]
    table = extracts.read_clean_table(spark, out, "inpatient_lines")
    assert "CLM_ID" in table.columns and table.count() == second["rows_out"]


def test_prepare_extracts_stacks_yearly_beneficiary_files(spark):
    raw, out = folder(), folder()
    for year in (2015, 2018):
        people = spark.createDataFrame([(f"B{year}", "05"), ("B1", "07")], "bene_id string, state_code string")
        delimited.write_table(people, os.path.join(raw, f"beneficiary_{year}"), fmt="csv", sep="|")
    manifest = extracts.prepare_extracts(spark, raw, out, source_format="delimited").collect()
    assert [tuple(r) for r in manifest] == [("beneficiary_years", 4, 4)]
    rows = extracts.read_clean_table(spark, out, "beneficiary_years").select("BENE_ID", "STATE_CODE", "REF_YEAR").collect()
    assert sorted(map(tuple, rows)) == [("B1", "07", 2015), ("B1", "07", 2018), ("B2015", "05", 2015), ("B2018", "05", 2018)]


def test_jobs_see_files_that_arrive_between_two_calls(spark, small_dir):
    from carelens.plans import clean_layer

    data = folder()
    events = spark.read.parquet(os.path.join(small_dir, "drug_events.parquet")).filter("trim(pde_id) <> ''").dropDuplicates(["pde_id"])
    events.limit(50).write.parquet(os.path.join(data, "drug_events.parquet"))
    before = clean_layer.clean_drug_events(spark, data).count()
    events.limit(50).withColumn("pde_id", F.concat("pde_id", F.lit("-2"))).write.mode("append").parquet(os.path.join(data, "drug_events.parquet"))
    assert clean_layer.clean_drug_events(spark, data).count() == 2 * before > 0


def test_publish_is_rerunnable(spark, small_dir):
    first = sorted(views.publish_clean_layer(spark, small_dir).collect())
    second = sorted(views.publish_clean_layer(spark, small_dir).collect())
    assert first == second and len(first) == 8 and views.clean_layer_present(spark)
    assert spark.sql("SELECT count(*) FROM vw_all_provider_claims").first()[0] == \
        dict((r["view_name"], r["row_count"]) for r in first)["vw_all_provider_claims"]
    denied = spark.sql("SELECT count(*) FROM vw_all_provider_claims WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL")
    assert views.denied_claims_view(spark).count() == denied.first()[0]


def test_export_keeps_header_when_no_claim_is_flagged(spark):
    from carelens.sources import exports

    schema = ("bene_id string, clm_id string, clm_pmt_amt double, anomaly_score int, anomaly_severity double, "
              "risk_category string")
    df = spark.createDataFrame([("B", "C1", 10.0, 1, 0.5, "Normal Claim")], schema)
    out = folder()
    paths = exports.export_scored_claims(df, out)
    files = [f for f in os.listdir(paths["flagged_sample"]) if f.endswith(".csv")]
    text = "".join(open(os.path.join(paths["flagged_sample"], f)).read() for f in files)
    assert text.strip() == "bene_id,clm_id,clm_pmt_amt,anomaly_score,anomaly_severity,risk_category"
    assert exports.read_export(df.schema, spark, paths["scored_claims"]).count() == 1
    assert exports.export_scored_claims(df.limit(0), folder()) is None


def test_publish_to_a_store_reads_back_the_same_counts(spark, small_dir):
    lazy = sorted(views.publish_clean_layer(spark, small_dir).collect())
    stored = sorted(views.publish_clean_layer(spark, small_dir, store_dir=folder()).collect())
    assert lazy == stored
    plan = spark.table("vw_clean_inpatient")._jdf.queryExecution().executedPlan().toString()
    assert "vw_clean_inpatient/run_id=" in plan


def test_merge_ignores_a_version_left_by_a_crash(spark):
    df = raw_lines(spark)
    table = os.path.join(folder(), "claims")
    parts = list(enumerate(batches(df)))
    upsert.merge_batches(spark, table, parts[:1])
    # a crash after writing batch 1's version but before its commit marker
    collapse.collapse_inpatient(parts[1][1]).write.parquet(os.path.join(table, "version=1-crashed"))
    assert upsert.last_committed_batch(spark, table) == 0
    upsert.merge_batches(spark, table, parts)
    assert rows_of(upsert.current_table(spark, table)) == rows_of(collapse.collapse_inpatient(df))


def test_merge_leaves_earlier_batches_alone_and_compaction_changes_nothing(spark):
    df = raw_lines(spark)
    table = os.path.join(folder(), "claims")
    parts = list(enumerate(batches(df)))
    upsert.merge_batches(spark, table, parts[:1])
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{table}/**/*.parquet", recursive=True)}
    assert upsert.compact_claims(spark, table) and not upsert.compact_claims(spark, table)
    assert upsert.merge_batches(spark, table, parts) == len(parts) - 1
    assert before == {p: os.stat(p).st_mtime_ns for p in before}
    assert rows_of(upsert.current_table(spark, table)) == rows_of(collapse.collapse_inpatient(df))
    assert upsert.compact_claims(spark, table)
    assert rows_of(upsert.current_table(spark, table)) == rows_of(collapse.collapse_inpatient(df))


def test_batch_folder_ignores_half_written_attempts(spark):
    from carelens.streaming import batch_folders

    table = os.path.join(folder(), "partials")
    one = spark.createDataFrame([("a", 1)], "k string, v int")
    # a half-written attempt: files but no _SUCCESS marker
    os.makedirs(os.path.join(table, "batch_id=0", "attempt=crashed"))
    open(os.path.join(table, "batch_id=0", "attempt=crashed", "part-0.parquet"), "w").close()
    batch_folders.write_batch(one, table, 0)
    batch_folders.write_batch(one, table, 0)  # a replay of a committed batch writes nothing
    batch_folders.write_batch(one, table, 1)
    got = batch_folders.read_batches(spark, table)
    assert sorted((r["k"], r["v"], r["batch_id"]) for r in got.collect()) == [("a", 1, 0), ("a", 1, 1)]


def test_prepare_extracts_from_delimited_files(spark, small_dir):
    raw = os.path.join(folder(), "raw")
    for name in ("snf_lines", "beneficiary_years"):
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        delimited.write_table(table.select(*[F.col(c).cast("string") for c in table.columns]),
                              os.path.join(raw, name), fmt="csv", sep="|")
    out = folder()
    from_files = {r["dataset"]: (r["rows_in"], r["rows_out"]) for r in
                  extracts.prepare_extracts(spark, raw, out, source_format="delimited").collect()}
    from_tables = {r["dataset"]: (r["rows_in"], r["rows_out"]) for r in
                   extracts.prepare_extracts(spark, small_dir, folder(),
                                             datasets=("snf_lines", "beneficiary_years")).collect()}
    assert from_files == from_tables
    snapshots = extracts.read_clean_table(spark, out, "beneficiary_years")
    assert dict(snapshots.dtypes)["REF_YEAR"] == "int"


def test_prepare_extracts_manifest_matches_sql(spark, odd_dir):
    from tests.oracle import assert_matches

    assert_matches(extracts.prepare_extracts(spark, odd_dir, folder()), odd_dir, extracts.PREPARE_EXTRACTS_SQL)
