"""Mix sources to target weights by weighted fair queueing.

Every document of a shuffled source finishes at a virtual time: the words its source
has given so far, divided by the source's share of the mix. Taken in that order, the
sources advance together, and the mix can stop anywhere and still have its weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctlink.llm.tables import stored
from acctlink.sources.tables import read_table

#: Documents whose running sum one task works out.
SLICE_ROWS = 10_000


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """``target`` of each source, given its ``source_size`` (one row a source).

    ``weights`` go to the sources in order of their names, null last, over and over.
    A target stops at ``repeats`` times its source's size; the others share what is
    left by weight. In order of size for weight, those that stop come first.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")
    most = (F.lit(repeats) * F.col("source_size")).cast("double")
    ranked = sizes.withColumn("weight", weight).withColumn("most", most).withColumn("tightness", F.col("most") / F.col("weight"))
    order = Window.orderBy("tightness", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    leveled = ranked.withColumn("level", left / heavy)
    # The first source that its fair share does not fill sets the level for the rest.
    level = F.min(F.when(F.col("level") <= F.col("tightness"), F.struct("tightness", "level"))).over(whole)
    target = F.least(F.col("most"), F.coalesce(level["level"], F.lit(0.0)) * F.col("weight"))
    return leveled.withColumn("target", target).select("source", "source_size", "target")


def first_left_out(placed: DataFrame, times: Column, slices: int) -> Column | None:
    """Time and source of the first copy that the budget, the words of all documents, has no room for.

    Copies are summed by ranges of time first; only the range in which the budget ends
    is put in order. None if all copies fit.
    """
    budget = placed.agg(F.sum("size")).first()[0]
    each = placed.where("size > 0").select("source", "size", F.explode(times).alias("time"))
    each = each.withColumn("range", F.floor(F.least("time", F.lit(3.0)) * slices))
    upto = F.sum("words").over(Window.orderBy("range"))
    ranges = each.groupBy("range").agg(F.sum("size").alias("words")).withColumn("upto", upto)
    last = ranges.where(F.col("upto") > F.lit(budget)).orderBy("range").first()
    if last is None:
        return None
    inside = Window.partitionBy("range").orderBy("time", "source").rowsBetween(Window.unboundedPreceding, 0)
    border = each.where(F.col("range") == last["range"]).withColumn("upto", F.sum("size").over(inside) + (last["upto"] - last["words"]))
    cut = border.where(F.col("upto") > budget).orderBy("time", "source").first()
    return F.struct(F.lit(cut["time"]).alias("time"), F.lit(cut["source"]).cast(placed.schema["source"].dataType).alias("source"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3, seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs``: doc_id, source, text. The mix is as large as the corpus, in words.
    Returns doc_id, source, size, source_size, target, ``copies`` (0 to ``repeats``),
    taken (words) and ``finish``, the virtual time of the first copy. Each further copy
    follows a full pass of the source later. All copies are taken in the order of time
    until the next one does not fit the budget, near time 1, where targets are met. A
    copy counts at the time when half of it is given, so a source's last document is
    taken if that brings the source nearer to its target than leaving it out. The order inside a source is a hash
    of the doc_id, so runs agree; documents that share an id and a size are alike.
    Documents without words are never taken.
    """
    sized = stored(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sizes, weights, repeats)
    # A source is cut into slices by the shuffled order; sums of whole slices come first.
    slices = sized.count() // SLICE_ROWS + 1
    order = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    placed = sized.withColumn("order", order).withColumn("slice", F.pmod(F.shiftright("order", 20), F.lit(slices)))
    by_slice = placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    by_slice = by_slice.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    known = by_slice.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source")
    known = known.withColumnRenamed("slice", "k")
    inside = Window.partitionBy("source", "slice").orderBy("order", "size", "doc_id")
    running = placed.withColumn("inside", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    found = running.join(known, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
    found = found.withColumn("given", F.col("before") + F.col("inside"))
    found = stored(found.select("doc_id", "source", "size", "source_size", "target", "given"), "order")
    half_given = lambda k: F.try_divide(F.col("given") + k * F.col("source_size") - F.col("size") / 2, F.col("target"))
    times = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), half_given)
    cut = first_left_out(found, times, slices)
    fits = F.lit(repeats) if cut is None else F.size(F.filter(times, lambda t: F.struct(t.alias("time"), F.col("source").alias("source")) < cut))
    copies = F.when(F.col("size") > 0, fits).otherwise(0).cast("int")
    return found.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"), F.try_divide("given", "target").alias("finish"),
    )


def mixed_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from each document, and its source's target."""
    planned = plan_mix(read_table(spark, tables, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", "taken")
