"""Raw text files as a lines table ``(file_name, line_no, line)``.

Registration logs and edge lists often arrive as plain text files. This
reader turns a folder (or glob) of them into the lines table the log and
edge-list readers take, numbering lines from 0 within each file.

Line numbers are exact without gathering a file into one task: Spark reads
each file split in order, so within a split the rows keep file order and
``monotonically_increasing_id`` grows with it. One small table with a row per
split (its start, first id and line count) gives each split's offset in its
file by a running sum over that file's splits, and every line's number is
its split offset plus its position within the split. Lines are split on
``\\n`` only, so a carriage return stays part of its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The split table is broadcast only up to this many splits (about 25 TB of
# input at 128 MB per split); larger inputs join it with a shuffle.
MAX_BROADCAST_SPLITS = 200_000


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``(file_name, line_no, line)``."""
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("mid"),
                   F.col("value").alias("line")))
    splits = (raw.groupBy("file_name", "block_start")
              .agg(F.min("mid").alias("first_mid"), F.count(F.lit(1)).alias("n")))
    per_file = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "block_start", "first_mid",
                            F.coalesce(F.sum("n").over(per_file), F.lit(0)).alias("offset"))
    n_splits = offsets.count()
    side = F.broadcast(offsets) if n_splits <= MAX_BROADCAST_SPLITS else offsets
    return (raw.join(side, ["file_name", "block_start"])
            .select("file_name",
                    (F.col("offset") + F.col("mid") - F.col("first_mid")).alias("line_no"),
                    "line"))
