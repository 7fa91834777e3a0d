"""Count pairs of registrations by the attributes they agree on, without forming many pairs.

With seven attributes there are at most 128 sets of agreeing ones. Rows with equal values
in a set are found by grouping, and a group of ``n`` rows holds ``n(n-1)/2`` pairs that
agree on at least that set. Adding and subtracting these counts over larger sets leaves the
pairs that agree on exactly one set. The work grows with the rows, not with their pairs,
so a value that a third of all rows share costs no more than others.

Pairs of one account never count. Pairs that share a block can be left out the same way.
Where only pairs that share a block count, those of small blocks are formed and counted where
they meet, which moves less data than 128 sets for each row.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlink.functions.cleaning import ip_prefix
from acctlink.functions.schema import SCORED_ATTRIBUTES
from acctlink.operators import linkage
from acctlink.sources.tables import Scoring

SETS = 1 << len(SCORED_ATTRIBUTES)
_COUNT = "decimal(38,0)"


def _set_weights(scoring: Scoring) -> list[float]:
    """The score of each set of attributes; bit ``i`` stands for the ``i``-th attribute."""
    weights = [scoring.weights.get(a, 0.0) for a in SCORED_ATTRIBUTES]
    return [sum(w for i, w in enumerate(weights) if s >> i & 1) for s in range(SETS)]


def set_scores(scoring: Scoring) -> Column:
    """The score of each set of agreeing attributes, as an array."""
    return F.array(*map(F.lit, map(float, _set_weights(scoring))))


def _bits(flags: list[Column]) -> Column:
    total = F.lit(0)
    for i, flag in enumerate(flags):
        total = total + F.when(flag, F.lit(1 << i)).otherwise(F.lit(0))
    return total


def _exactly(pairs: DataFrame) -> DataFrame:
    """From pairs that agree on at least ``agreeing`` to those that agree on just that set."""
    part = F.explode(F.filter(F.sequence(F.lit(0), F.lit(SETS - 1)), lambda s: s.bitwiseAND(F.col("agreeing")) == s))
    more = F.bit_count(F.col("agreeing")) - F.bit_count(F.col("part"))
    signed = F.when(more % 2 == 0, F.col("n_pairs")).otherwise(-F.col("n_pairs"))
    return (pairs.withColumn("part", part).groupBy(F.col("part").alias("agreeing"))
            .agg(F.sum(signed).cast(_COUNT).alias("n_pairs")).where("n_pairs > 0"))


def agreement_counts(clean: DataFrame, scoring: Scoring, outside: Collection[str] = (),
                     above: float | None = None, within: str | None = None) -> DataFrame:
    """``(agreeing, n_pairs)``: pairs of rows of different accounts per exact set of
    agreeing attributes, as bits in the order of ``SCORED_ATTRIBUTES``.

    Repeated rows count each; a column ``copies`` says how many rows one stands for.
    ``outside`` names key types: pairs that share such a block are left out. ``within`` names
    a column in which both rows of a pair must be equal.
    ``above`` keeps only sets that score more, which saves the work for the others.
    """
    if above is not None and min(scoring.weights.values(), default=0) < 0:
        raise ValueError("attribute weights must not be negative")
    known = list(scoring.placeholders)
    block_of = {a: kt for kt, a in scoring.blocks.items() if kt in outside}
    keys, can, blocks = [], [], []
    for a in SCORED_ATTRIBUTES:
        value, block, usable = F.col(a), F.lit(False), F.lit(a in scoring.weights)
        if a in scoring.skip_placeholders and a != "client_version":
            usable = usable & ~value.isin(known)
        if a in block_of:
            # Outside of blocks two rows can agree only on a placeholder.
            shared = ip_prefix(value) if block_of[a] == "ip_prefix" else value
            block = ~shared.isin(known)
            value = F.when(block, shared).otherwise(value)
        keys += [F.xxhash64(F.lit(n), value).alias(f"{a}_{n}") for n in (0, 1)]
        can.append(usable | block)
        blocks.append(block)
    place = [F.xxhash64(F.lit(n), within or F.lit(0)).alias(f"within_{n}") for n in (0, 1)]
    copies = F.col("copies") if "copies" in clean.columns else F.lit(1)
    rows = (clean.select("account_id", *keys, *place, _bits(can).alias("can"), _bits(blocks).alias("blocks"), copies.alias("copies"))
            .groupBy("account_id", "can", "blocks", *[f"{a}_{n}" for a in (*SCORED_ATTRIBUTES, "within") for n in (0, 1)])
            .agg(F.sum("copies").alias("copies")))

    free = F.bitwise_not(F.col("blocks"))
    weights = set_scores(scoring)

    def wanted(s: Column) -> Column:
        met = s.bitwiseAND(F.col("can")) == s
        return met if above is None else met & (weights[s.bitwiseAND(free)] > F.lit(above))

    # Two 64-bit hashes stand for the values of a set, which is itself part of the key.
    chosen = [F.xxhash64(F.lit(n), f"within_{n}", *[F.when(F.col("set").bitwiseAND(F.lit(1 << i)) != 0, F.col(f"{a}_{n}"))
                                     for i, a in enumerate(SCORED_ATTRIBUTES)]).alias(f"key_{n}") for n in (0, 1)]
    group = ["agreeing", "shared", "key_0", "key_1"]
    sets = rows.withColumn("set", F.explode(F.filter(F.sequence(F.lit(0), F.lit(SETS - 1)), wanted)))
    per_account = (sets.select("account_id", "copies", F.col("set").bitwiseAND(free).alias("agreeing"),
                               F.col("set").bitwiseAND(F.col("blocks")).alias("shared"), *chosen)
                   .groupBy(*group, "account_id").agg(F.sum("copies").cast("decimal(18,0)").alias("m")))
    groups = per_account.groupBy(*group).agg(F.sum("m").cast("decimal(18,0)").alias("n"),
                                             F.sum(F.col("m") * F.col("m")).cast(_COUNT).alias("own"))
    pairs = ((F.col("n") * F.col("n")).cast(_COUNT) - F.col("own")) / 2
    signed = F.when(F.bit_count("shared") % 2 == 0, pairs).otherwise(-pairs)
    found = _exactly(groups.where("n * n > own").groupBy("agreeing").agg(F.sum(signed).cast(_COUNT).alias("n_pairs")))
    return found if above is None else found.where(weights[F.col("agreeing")] > F.lit(above))


def compared_counts(clean: DataFrame, scoring: Scoring, most_rows: int = linkage.DEFAULT_TILE_ROWS) -> DataFrame:
    """``agreement_counts`` of the pairs that share a block. In blocks of more than
    ``most_rows`` no pairs are formed."""
    every = linkage.pairing_rows(clean, scoring).drop("short_id")
    rows = every.groupBy(*every.columns).agg(F.count(F.lit(1)).alias("copies"))
    return count_compared(rows, every, scoring, most_rows)


def count_compared(rows: DataFrame, every: DataFrame, scoring: Scoring, most_rows: int) -> DataFrame:
    """``compared_counts`` of pairing rows with their number of ``copies``. Block sizes are
    counted in ``every``, which holds these rows and may hold more."""
    keyed, sized = (linkage.hashed_keys(x, scoring, keep) for x, keep in ((rows, rows.columns), (every, [])))
    small, large = linkage.split_blocks(keyed, sized, most_rows)
    pairs = linkage.small_block_pairs(small, rows.columns, linkage.first_shared_key(scoring))
    agreeing = _bits([linkage.agree(a, scoring) if a in scoring.weights else F.lit(False) for a in SCORED_ATTRIBUTES])
    met = F.col("a_copies").cast("decimal(18,0)") * F.col("b_copies").cast("decimal(18,0)")
    found = [pairs.groupBy(agreeing.alias("agreeing")).agg(F.sum(met).cast(_COUNT).alias("n_pairs"))]
    if large is not None:
        # A pair counts in the first block that it shares.
        types = linkage.block_types(scoring)
        found += [agreement_counts(large.where(F.col("key_type") == kt), scoring, types[:n], within="key")
                  for n, kt in enumerate(types)]
    return reduce(DataFrame.unionByName, found).groupBy("agreeing").agg(F.sum("n_pairs").cast(_COUNT).alias("n_pairs"))


def missed_links(clean: DataFrame, scoring: Scoring) -> DataFrame:
    """Pairs that score above the threshold but share no block, so that they are never
    compared: ``(attributes, score, n_pairs)`` per set of agreeing attributes."""
    found = agreement_counts(clean, scoring, scoring.blocks, above=scoring.threshold)
    names = F.array_compact(F.array(*[F.when(F.col("agreeing").bitwiseAND(F.lit(1 << i)) != 0, F.lit(a))
                                      for i, a in sorted(enumerate(SCORED_ATTRIBUTES), key=lambda x: x[1])]))
    score = F.array(*map(F.lit, _set_weights(scoring)))[F.col("agreeing")]
    return found.select(F.array_join(names, ",").alias("attributes"), score.cast("double").alias("score"),
                        F.col("n_pairs").cast("bigint").alias("n_pairs"))


def fit_weights(clean: DataFrame, scoring: Scoring, rounds: int = 100) -> DataFrame:
    """Learn what agreement on each attribute says about two registrations.

    Compared pairs are taken for a mixture of matching and other pairs, in which each
    attribute agrees with probability ``m`` and ``u``. Expectation maximisation finds both,
    starting from 0.9 and 0.1 and a tenth of matching pairs. ``weight`` is log2(m/u), which
    can replace a weight set by hand. Without pairs there are no rows.

    Only the counts of the at most 128 sets of agreeing attributes reach the driver.
    """
    compared = compared_counts(clean, scoring).orderBy("agreeing")
    counts = [(r["agreeing"], int(r["n_pairs"])) for r in compared.collect()]
    bits = {a: 1 << i for i, a in enumerate(SCORED_ATTRIBUTES) if a in scoring.weights}
    total = sum(n for _, n in counts)
    p, m, u = 0.1, dict.fromkeys(bits, 0.9), dict.fromkeys(bits, 0.1)
    for _ in range(rounds if total else 0):
        matching = []
        for agreeing, n in counts:
            yes, no = p, 1 - p
            for a, bit in bits.items():
                yes *= m[a] if agreeing & bit else 1 - m[a]
                no *= u[a] if agreeing & bit else 1 - u[a]
            matching.append((agreeing, n * yes / (yes + no), n * no / (yes + no)))
        all_yes, all_no = (sum(x[k] for x in matching) for k in (1, 2))
        p = all_yes / total
        for a, bit in bits.items():
            m[a] = (1 + sum(x[1] for x in matching if x[0] & bit)) / (2 + all_yes)
            u[a] = (1 + sum(x[2] for x in matching if x[0] & bit)) / (2 + all_no)
    rows = [(a, m[a], u[a], log2(m[a] / u[a])) for a in sorted(bits)] if total else []
    return clean.sparkSession.createDataFrame(rows, "attribute string, m double, u double, weight double")
