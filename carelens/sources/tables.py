"""Access to the raw extract tables stored as Parquet, one folder per table.

A data folder holds ``<name>.parquet`` for each extract. Every raw column is
text except ``received_ts`` (load time) and ``ref_year`` (snapshot year).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Claim-line extracts by care setting, in the order reports list them.
CLAIM_LINE_TABLES = {
    "inpatient": "inpatient_lines",
    "snf": "snf_lines",
    "hha": "hha_lines",
    "hospice": "hospice_lines",
    "outpatient": "outpatient_lines",
    "dme": "dme_lines",
}
BENEFICIARY_TABLE = "beneficiary_years"
DRUG_EVENT_TABLE = "drug_events"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the raw extracts of one data folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def lines(self, setting: str) -> DataFrame:
        return self.table(CLAIM_LINE_TABLES[setting])

    @property
    def beneficiary_years(self) -> DataFrame:
        return self.table(BENEFICIARY_TABLE)

    @property
    def drug_events(self) -> DataFrame:
        return self.table(DRUG_EVENT_TABLE)
