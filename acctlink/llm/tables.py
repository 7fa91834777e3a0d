"""Shared steps of the corpus operators: document keys and stored stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlink.session import new_scratch_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from files that survive a lost executor. The shuffle
    files of the finished step are freed at once, so a job of several steps
    needs the disk of its largest step, not of all of them.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def with_row(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``row`` (unique, ascending with doc_id), ``doc_id`` and ``columns``.

    ``row`` is the doc_id itself where ids are whole numbers, unique and not
    null. Otherwise documents are numbered in the order of doc_id, null ids
    last, and equal ids count as different documents.
    """
    whole = docs.schema["doc_id"].dataType.typeName() in ("long", "integer", "short", "byte")
    repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if whole and repeated.isEmpty():
        return docs.select(F.col("doc_id").cast("long").alias("row"), "doc_id", *columns)
    ordered = docs.select("doc_id", *columns).repartitionByRange(F.col("doc_id").asc_nulls_last(), F.rand(7))
    ordered = ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_last())
    return stored(ordered.select(F.monotonically_increasing_id().alias("row"), "*"), "documents")


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias("text")


def appended(docs: DataFrame, keep: list[str], add: Callable[[pa.Array], list[pa.Array]], schema: str) -> DataFrame:
    """Columns that Python computes from whole texts, beside the document's own.

    The ``keep`` columns come back as one struct ``doc``, so that their names
    cannot clash with the new ones. ``add`` gets texts as UTF-8 bytes, null as
    empty, and returns the new columns, whose names and types ``schema`` gives.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc"], *add(batch["text"])], ["doc", *names])

    source = docs.select(F.struct(*keep).alias("doc"), text_bytes())
    return source.mapInArrow(each, f"doc {source.schema['doc'].dataType.simpleString()}, {schema}")
