"""Drug event ingestion that drops re-sent copies, however late they arrive.

Rows are filtered as the clean drug-event view requires, then deduplicated
on a SHA-256 fingerprint of all raw columns with streaming state (no
watermark, so a copy arriving years later is still recognised; the state
holds one 32-byte fingerprint per event). New events are converted and
appended to a Parquet table by the file sink, whose commit log makes each
event land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelens.functions.text import is_present
from carelens.operators.cleaning import CLEAN_DRUG_EVENTS_SQL, clean_drug_events
from carelens.streaming.claim_stream import use_rocksdb_state


def fingerprint(columns) -> F.Column:
    """SHA-256 of a JSON record of the columns (NULL and '' stay distinct)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def start_drug_event_dedup(spark: SparkSession, source_dir: str, raw_schema: StructType,
                           checkpoint_dir: str, table_dir: str,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> StreamingQuery:
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir)
    kept = events.filter(is_present("pde_id") & is_present("srvc_dt"))
    unique = kept.withColumn("_fp", fingerprint(raw_schema.fieldNames())).dropDuplicates(["_fp"])
    cleaned = clean_drug_events(unique)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", table_dir))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def ingested_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events the stream has committed (read through the sink's commit log)."""
    return spark.read.parquet(table_dir)


# SQL statement of the final table over the raw table (each distinct raw row once), used to check it.
DISTINCT_DRUG_EVENTS_SQL = CLEAN_DRUG_EVENTS_SQL.replace("FROM drug_events", "FROM (SELECT DISTINCT * FROM drug_events)")
