"""A delivery of text files made up for the test: repeats, a missing year, missing extracts and a second run."""

from decimal import Decimal

from carelens.sources import extracts


def test_delivery_writes_one_table_per_dataset(spark, tmp_path):
    files = {
        "hha_lines": " clm_id | bene_id |clm_pmt_amt\nC1|B1|10.00\nC1|B1|10.00\nNA|B1|3\n",
        "beneficiary_2019": "bene_id|state_code\nB1|05\nB1|05\nB2|06\n",
        "beneficiary_2021": "bene_id|sex_ident_cd\nB1|1\n",
        "flagged_claims": "clm_id,clm_pmt_amt\nC1,12.50\nC1,12.50\nC2,unknown\n",
    }
    for name, text in files.items():
        (tmp_path / "raw" / name).mkdir(parents=True)
        (tmp_path / "raw" / name / "part.csv").write_text(text)
    raw, out = str(tmp_path / "raw"), str(tmp_path / "out")
    want = {("hha_lines", None, 3, 1), ("beneficiary_years", 2019, 3, 2), ("beneficiary_years", 2021, 1, 1), ("flagged_claims", None, 3, 3)}
    assert set(map(tuple, extracts.prepare_file_delivery(spark, raw, out).collect())) == want
    assert set(map(tuple, extracts.prepare_file_delivery(spark, raw, out, mode="overwrite").collect())) == want

    years = extracts.read_clean_table(spark, out, "beneficiary_years").select("BENE_ID", "REF_YEAR", "STATE_CODE", "SEX_IDENT_CD")
    assert set(map(tuple, years.collect())) == {("B1", 2019, "05", None), ("B2", 2019, "06", None), ("B1", 2021, None, "1")}
    paid = extracts.read_clean_table(spark, out, "flagged_claims").select("CLM_PMT_AMT").collect()
    assert sorted(r[0] for r in paid) == [Decimal(0), Decimal("12.50"), Decimal("12.50")]
