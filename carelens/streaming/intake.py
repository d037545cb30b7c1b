"""Weekly intake monitor: lines and distinct claims received per week and extract.

All claim-line extracts are read as one stream, keyed by their load time
``received_ts``. Each micro-batch is folded into partial counts per
(extract, week, claim) and written to an idempotent batch folder; the
report adds the partial line counts and counts distinct claims across
batches. Rows count in the week they were received, however late the
claim itself is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelens.sources.tables import CLAIM_LINE_TABLES
from carelens.streaming import batch_folders


def week_start(when: Column | str = "received_ts") -> Column:
    """Monday on or before a date or the date of a timestamp."""
    return F.date_trunc("week", when).cast("date")


def weekly_partials(lines: DataFrame) -> DataFrame:
    return lines.groupBy("extract", week_start().alias("week_start"), "clm_id").agg(
        F.count(F.lit(1)).alias("lines"))


def start_weekly_intake(spark: SparkSession, sources: dict[str, tuple[str, StructType]],
                        checkpoint_dir: str, table_dir: str, max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the intake stream over ``{extract name: (folder, raw schema)}``."""
    streams = []
    for name, (folder, schema) in sources.items():
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(folder).select(
            F.lit(name).alias("extract"), "clm_id", "received_ts"))
    lines = reduce(lambda a, b: a.unionByName(b), streams)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch_folders.write_batch(weekly_partials(batch), table_dir, batch_id)

    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def weekly_intake_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """extract, week_start, lines, claims (distinct non-null claim ids) over all batches."""
    partials = batch_folders.read_batches(spark, table_dir)
    if partials is None:
        return spark.createDataFrame([], "extract string, week_start date, lines bigint, claims bigint")
    return partials.groupBy("extract", "week_start").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_distinct("clm_id").alias("claims"),
    )


# SQL statement of the final weekly counts over the raw tables, used to check them.
WEEKLY_INTAKE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS extract, CAST(date_trunc('week', received_ts) AS DATE) AS week_start, "
    f"CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT clm_id) AS BIGINT) AS claims FROM {name} GROUP BY 1, 2"
    for name in CLAIM_LINE_TABLES.values()
)
