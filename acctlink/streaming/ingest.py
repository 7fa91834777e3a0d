"""Streaming ingest of a compact registration log.

Lines arrive as a stream of ``(file_name, line_no, line)`` rows in any order
and batching. Each micro-batch is classified and written to
``<out>/parsed/epoch=N`` (valid lines, typed) and ``<out>/rejected/epoch=N``
(malformed lines with their reason). Writing a batch replaces its own epoch
folder, so a batch replayed after a restart does not duplicate rows, and the
stream's checkpoint records which input was consumed, so nothing is lost.

The header (the first line of the first file) cannot be known until all
files are seen and may be an empty line, so batches keep every line and the
reading side drops empty lines and lines equal to the header: ``registrations(out)`` and
``quarantine(out)`` give the tables as of all data consumed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlink.functions.schema import LINES_SCHEMA
from acctlink.session import new_scratch_dir
from acctlink.sources import logs
from acctlink.sources.tables import read_written, stream_source

_NUMBERS = ("short_id", "reg_time", "client_version")
PARSED_SCHEMA = "file_name string, line_no long, line string, " + ", ".join(
    f"{c} {'long' if c in _NUMBERS else 'string'}" for c in logs.COMPACT_COLUMNS)
REJECTED_SCHEMA = "file_name string, line_no long, line string, reason string"


def _classify_batch(batch: DataFrame, layout: logs.Layout) -> DataFrame:
    b = batch.withColumn("fields", F.split("line", "\t", -1))
    return b.withColumn("reason", F.when(F.col("line") == "", "empty").otherwise(logs.line_reason(layout)))


def ingest_batch(batch: DataFrame, epoch: int, out: str, layout: logs.Layout = logs.COMPACT) -> None:
    """Classify one micro-batch and write it under its epoch folder."""
    c = _classify_batch(batch, layout)
    good = c.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "line", *logs.typed_columns(layout))
    bad = c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    good.write.mode("overwrite").parquet(f"{out}/parsed/epoch={epoch}")
    bad.write.mode("overwrite").parquet(f"{out}/rejected/epoch={epoch}")


def _without_header(spark: SparkSession, out: str, rows: DataFrame) -> DataFrame:
    header = logs.header_line(read_written(spark, f"{out}/parsed", LINES_SCHEMA)
                              .unionByName(read_written(spark, f"{out}/rejected", LINES_SCHEMA)))
    return rows if header is None else rows.where(F.col("line") != F.lit(header))


def registrations(spark: SparkSession, out: str) -> DataFrame:
    """Valid registrations ingested so far, header lines removed."""
    parsed = read_written(spark, f"{out}/parsed", PARSED_SCHEMA)
    return _without_header(spark, out, parsed).select("file_name", "line_no", *logs.COMPACT_COLUMNS)


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines ingested so far with their reasons, header lines removed."""
    rejected = read_written(spark, f"{out}/rejected", REJECTED_SCHEMA).where(F.col("line") != "")
    return _without_header(spark, out, rejected).select("file_name", "line_no", "line", "reason")


def start_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 file_pattern: str | None = None):
    """Start the streaming ingest of the Parquet line files in folder ``source``
    (only names matching ``file_pattern`` when given)."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    stream = reader.parquet(source)
    writer = (stream.writeStream
              .foreachBatch(lambda df, epoch: ingest_batch(df, epoch, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_registration_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the compact log table through the ingest and return the
    registrations table once every line has arrived."""
    out = new_scratch_dir(spark, "stream_ingest")
    source, pattern = stream_source(spark, tables_dir, "reg_compact_lines")
    query = start_ingest(spark, source, out, f"{out}/_checkpoint", file_pattern=pattern)
    query.awaitTermination()
    return registrations(spark, out)
