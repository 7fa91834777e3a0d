"""Reports on single sign-ups: the earlier account each resembles, and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlink.operators.linkage import DEFAULT_TILE_ROWS, explode_keys, pair_rows, pairing_rows
from acctlink.sources.tables import Scoring


def earlier_matches(clean: DataFrame, scoring: Scoring,
                    tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Per registered identity, the earlier registration of another account that
    it resembles most, if one scores above the threshold.

    Rows that differ only in time are paired once, with their first and last
    time: one of them is later than some row of the other side exactly if its
    last time is later than the other's first. Ties go to the smallest
    matched identity. Rows without a time match nothing.
    """
    timed = pairing_rows(clean, scoring, "reg_time").where("reg_time is not null")
    alike = [c for c in timed.columns if c != "reg_time"]
    rows = timed.groupBy(*alike).agg(F.min("reg_time").alias("first_time"),
                                     F.max("reg_time").alias("last_time"))
    strong = pair_rows(rows, scoring, tile_rows).where(F.col("score") > F.lit(scoring.threshold))

    def match(later: str, earlier: str):
        found = F.struct(F.col(f"{later}_short_id").alias("short_id"),
                         F.col(f"{later}_account_id").alias("account_id"),
                         F.struct((-F.col("score")).alias("below"),
                                  F.col(f"{earlier}_short_id").alias("short_id"),
                                  F.col(f"{earlier}_account_id").alias("account_id")).alias("match"))
        return F.when(F.col(f"{later}_last_time") > F.col(f"{earlier}_first_time"), found)

    both = F.array_compact(F.array(match("a", "b"), match("b", "a")))
    best = strong.select(F.inline(both)).groupBy("short_id", "account_id").agg(F.min("match").alias("m"))
    return best.select("short_id", "account_id", F.col("m.short_id").alias("match_short_id"),
                       F.col("m.account_id").alias("match_account_id"),
                       (-F.col("m.below")).alias("score"))


def registration_bursts(clean: DataFrame, scoring: Scoring, gap: int = 3600) -> DataFrame:
    """Runs of registrations with one block key, each at most ``gap`` seconds after
    the one before, that hold two or more accounts.

    Times are first cut into slots of ``gap`` seconds. Rows of one slot always
    belong to one run, so runs are found over slots, whose number per key depends
    on the time covered and not on the number of registrations.
    """
    key = ["key_type", "key"]
    timed = (explode_keys(pairing_rows(clean, scoring, "reg_time"), scoring, ["account_id", "reg_time"])
             .where("reg_time is not null")
             .withColumn("slot", F.col("reg_time") - F.pmod("reg_time", F.lit(gap))))
    slots = timed.groupBy(*key, "slot").agg(F.min("reg_time").alias("first"), F.max("reg_time").alias("last"))
    in_order = Window.partitionBy(*key).orderBy("slot")
    before = F.lag("last").over(in_order)
    starts = slots.withColumn("start", F.when(before.isNull() | (F.col("first") - before > gap), F.col("first")))
    runs = starts.withColumn("first_reg_time", F.last("start", ignorenulls=True).over(in_order))
    members = timed.select(*key, "slot", "account_id").distinct()
    return (members.join(runs.select(*key, "slot", "first_reg_time", "last"), [*key, "slot"])
            .groupBy(*key, "first_reg_time", "account_id").agg(F.max("last").alias("last"))
            .groupBy(*key, "first_reg_time")
            .agg(F.max("last").alias("last_reg_time"), F.count(F.lit(1)).alias("n_accounts"))
            .where("n_accounts > 1"))
