"""Incremental similarity graph over a stream of registrations.

Each micro-batch of registrations is cleaned and paired twice: among its own
rows, and against the rows of earlier batches that share a block with it.
Strong pairs are written as edges under ``<out>/edges/epoch=N`` and the
batch's rows join the history under ``<out>/rows/epoch=N``, one row per block
key and partitioned by a hash bucket of the key, so that a later batch reads
only the buckets of the keys it carries. A batch only
reads history from lower epochs and replaces its own epoch folders, so a
batch replayed after a restart gives the same files; the stream checkpoint
records consumed input. The graph at any time is the union of all epochs'
edges with one edge per vertex pair at its highest score, which does not
depend on arrival order, lateness or repeats.

Pairing against history uses the same tiling as the batch pairing: history
rows of a large block are spread over buckets, and each new row of that
block is replicated to every bucket, so no task holds a whole hot block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctlink.functions.cleaning import clean_registrations
from acctlink.functions.schema import REGISTRATIONS_SCHEMA
from acctlink.operators import linkage
from acctlink.operators.assignment import cross_keyed_pairs
from acctlink.session import new_scratch_dir, path_exists
from acctlink.sources.tables import Scoring, load_scoring, read_written, stream_source


# History rows are stored by block key, spread over this many key-hash
# buckets, so a batch reads only the buckets its own keys fall into.
KEY_BUCKETS = 256


def cross_row_pairs(new_rows: DataFrame, old_rows: DataFrame, scoring: Scoring,
                    tile_rows: int = linkage.DEFAULT_TILE_ROWS) -> DataFrame:
    """Pairs of one new row and one old row sharing a block, accounts differing.

    Both inputs are pairing rows (``linkage.pairing_rows``). Output columns as
    ``linkage.candidate_row_pairs``: ``a_*`` is the smaller identity.
    """
    cols = new_rows.columns
    return cross_keyed_pairs(linkage.explode_keys(new_rows, scoring, cols),
                             linkage.explode_keys(old_rows, scoring, cols),
                             cols, linkage.first_shared_key(scoring), scoring, tile_rows)


def _key_bucket() -> F.Column:
    return F.pmod(F.xxhash64("key_type", "key"), F.lit(KEY_BUCKETS)).cast("int")


def _history(spark: SparkSession, out: str, epoch: int, buckets: list[int],
             columns: T.StructType) -> DataFrame | None:
    """Keyed rows of earlier epochs in the given key buckets, or None before
    the first batch. Both filters prune partitions at the scan. The schema is
    given, as a batch without keys, or one that was cut short, leaves no files."""
    if not buckets or not path_exists(spark, f"{out}/rows"):
        return None
    schema = T.StructType([*columns.fields, T.StructField("epoch", T.IntegerType()),
                           T.StructField("kb", T.IntegerType())])
    rows = (spark.read.schema(schema).parquet(f"{out}/rows")
            .where((F.col("epoch") < epoch) & F.col("kb").isin(buckets)))
    return rows.drop("epoch", "kb")


def similarity_batch(batch: DataFrame, epoch: int, out: str, scoring: Scoring,
                     tile_rows: int = linkage.DEFAULT_TILE_ROWS) -> None:
    """Pair one micro-batch of registrations and write its edges and rows."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        clean = clean_registrations(batch)
        rows = linkage.pairing_rows(clean, scoring).distinct()
        cols = rows.columns
        keyed = linkage.explode_keys(rows, scoring, cols).withColumn("kb", _key_bucket())
        buckets = [r["kb"] for r in keyed.select("kb").distinct().collect()]
        pairs = linkage.candidate_row_pairs(clean, scoring, tile_rows)
        old = _history(spark, out, epoch, buckets, keyed.drop("kb").schema)
        if old is not None:
            pairs = pairs.unionByName(
                cross_keyed_pairs(keyed.drop("kb"), old, cols, linkage.first_shared_key(scoring), scoring, tile_rows))
        edges = (pairs.where(F.col("score") > F.lit(scoring.threshold))
                 .select(F.least("a_short_id", "b_short_id").alias("src"),
                         F.greatest("a_short_id", "b_short_id").alias("dst"), "score")
                 .groupBy("src", "dst").agg(F.max("score").cast("double").alias("weight")))
        edges.write.mode("overwrite").parquet(f"{out}/edges/epoch={epoch}")
        (keyed.repartition("kb").write.mode("overwrite").partitionBy("kb")
         .parquet(f"{out}/rows/epoch={epoch}"))
    finally:
        batch.unpersist()


def graph_so_far(spark: SparkSession, out: str) -> DataFrame:
    """The similarity graph of all registrations consumed so far."""
    edges = read_written(spark, f"{out}/edges", "src long, dst long, weight double")
    return (edges.groupBy("src", "dst")
            .agg(F.max("weight").alias("weight")))


def start_similarity(spark: SparkSession, source: str, out: str, checkpoint: str,
                     scoring: Scoring, max_files_per_trigger: int | None = None,
                     available_now: bool = True, file_pattern: str | None = None):
    """Start the incremental graph over the Parquet registration files in
    folder ``source`` (only names matching ``file_pattern`` when given)."""
    schema = REGISTRATIONS_SCHEMA
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    writer = (reader.parquet(source).writeStream
              .foreachBatch(lambda df, epoch: similarity_batch(df, epoch, out, scoring))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_similarity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the registrations table through the incremental graph and
    return the graph once every row has arrived."""
    out = new_scratch_dir(spark, "stream_similarity")
    source, pattern = stream_source(spark, tables_dir, "registrations")
    query = start_similarity(spark, source, out, f"{out}/_checkpoint",
                             load_scoring(spark, tables_dir), file_pattern=pattern)
    query.awaitTermination()
    return graph_so_far(spark, out)
