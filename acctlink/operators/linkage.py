"""Blocking, pairing and scoring of registrations.

Registrations that share a block (a network prefix, device id, Wi-Fi MAC or
nickname that is not a placeholder) become candidate pairs; each pair is
scored on seven attributes, and pairs scoring above the threshold become the
weighted edges of the account similarity graph.

Scale notes. Pairing is a self-join on the block key, for which each row is
shuffled once per block. A block of ``n`` rows yields ``n(n-1)/2`` pairs, and one block
may hold a large share of all rows. Large blocks are therefore cut into tiles: each row of a block with
``t`` tiles gets a bucket ``b`` from a hash of its content and is replicated
``t`` times, so that every pair of buckets meets in exactly one join key
``(key_type, key, lo, hi)``. Every tile holds about ``tile_rows`` rows from
each side, so no task sees a whole hot block. Exact repeat rows are removed
first (they score identically), and a pair shared by several blocks is
emitted only by the first of them, so each row pair leaves the join once.
The list of tiled blocks is broadcast; it holds only the largest ones where
it would grow too long.

Edges need only the pairs above the threshold. In blocks of more than ``DIRECT_ROWS``
these are joined on what they must agree on beside their block (``edge_rules``), which
follows from the weights, so a large block whose rows have little else in common forms
few pairs. In smaller blocks all pairs are formed: that moves less data than a copy of
each row for every rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlink.functions.cleaning import ip_prefix
from acctlink.functions.schema import SCORED_ATTRIBUTES
from acctlink.operators.skew import find_hot_keys, lookup_join
from acctlink.sources.tables import BLOCK_ORDER, Scoring

# Blocks larger than this are cut into tiles of about this many rows.
DEFAULT_TILE_ROWS = 2_000
# Blocks with more rows than this form only the pairs that can become edges.
DIRECT_ROWS = 200
# Where more blocks than this are larger, only the largest are tiled. Any other then
# holds less than this fraction of all rows.
MAX_TILED_BLOCKS = 200_000

_STRING_ATTRIBUTES = frozenset(SCORED_ATTRIBUTES) - {"client_version"}


def block_types(scoring: Scoring) -> list[str]:
    return [kt for kt in BLOCK_ORDER if kt in scoring.blocks]


def _key_column(key_type: str, scoring: Scoring) -> str:
    """The pairing column that holds a block's key."""
    return "k_ip_prefix" if key_type == "ip_prefix" else scoring.blocks[key_type]


def pairing_rows(clean: DataFrame, scoring: Scoring, *more: str) -> DataFrame:
    """Identity, scored attributes, network prefix and ``more`` columns of each cleaned row."""
    prefix = [ip_prefix(F.col(scoring.blocks[kt])).alias("k_ip_prefix")
              for kt in block_types(scoring) if kt == "ip_prefix"]
    return clean.select("short_id", "account_id", *SCORED_ATTRIBUTES, *more, *prefix)


def explode_keys(rows: DataFrame, scoring: Scoring, keep: list[str]) -> DataFrame:
    """One row per input row and block key type whose key is not a placeholder."""
    keys = F.array(*[
        F.struct(F.lit(kt).alias("key_type"), F.col(_key_column(kt, scoring)).alias("key"))
        for kt in block_types(scoring)
    ])
    return (rows.select(*keep, F.inline(keys))
            .where(~F.col("key").isin(list(scoring.placeholders))))


def blocking_keys(clean: DataFrame, scoring: Scoring) -> DataFrame:
    """``(short_id, account_id, key_type, key)`` for every row and informative key.

    Repeated input rows give repeated output rows.
    """
    return explode_keys(pairing_rows(clean, scoring), scoring, ["short_id", "account_id"])


def block_sizes(clean: DataFrame, scoring: Scoring) -> DataFrame:
    """Rows, accounts and candidate pairs of every block.

    ``n_pairs`` counts unordered row pairs with different accounts: all pairs
    minus, per account, the pairs among its own rows. Two aggregation steps
    with map-side combining, so a hot block costs no more than a cold one.
    """
    per_account = (blocking_keys(clean, scoring)
                   .groupBy("key_type", "key", "account_id")
                   .agg(F.count(F.lit(1)).alias("m")))
    return (per_account.groupBy("key_type", "key")
            .agg(F.sum("m").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_accounts"),
                 F.sum(F.expr("m * (m - 1) div 2")).alias("same"))
            .select("key_type", "key", F.col("n_rows").cast("bigint").alias("n_rows"),
                    F.col("n_accounts").cast("bigint").alias("n_accounts"),
                    F.expr("n_rows * (n_rows - 1) div 2 - same").alias("n_pairs")))


def _shared(a: str, b: str, placeholders, check_placeholder: bool) -> Column:
    eq = F.col(a) == F.col(b)
    return eq & ~F.col(a).isin(list(placeholders)) if check_placeholder else eq


def agree(attribute: str, scoring: Scoring, left: str = "a_", right: str = "b_") -> Column:
    """Whether two rows agree on an attribute in a way that scores."""
    check = attribute in scoring.skip_placeholders and attribute in _STRING_ATTRIBUTES
    return _shared(left + attribute, right + attribute, scoring.placeholders, check)


def score_expr(scoring: Scoring, left: str = "a_", right: str = "b_") -> Column:
    """Sum of the weights of the attributes on which two rows agree."""
    total = F.lit(0.0)
    for attr in SCORED_ATTRIBUTES:
        w = scoring.weights.get(attr, 0.0)
        if not w:
            continue
        total = total + F.when(agree(attr, scoring, left, right), F.lit(float(w))).otherwise(F.lit(0.0))
    return total


def _shared_block(kt: str, scoring: Scoring, left: str = "a_", right: str = "b_") -> Column:
    key = _key_column(kt, scoring)
    return _shared(left + key, right + key, scoring.placeholders, True)


def _n_key_types(scoring: Scoring) -> Column:
    total = F.lit(0)
    for kt in block_types(scoring):
        total = total + F.when(_shared_block(kt, scoring), 1).otherwise(0)
    return total


def first_shared_key(scoring: Scoring, order: list[str] | None = None) -> Column:
    """The first key type (in ``BLOCK_ORDER``, or in ``order``) whose block both rows share."""
    return F.coalesce(*[F.when(_shared_block(kt, scoring), F.lit(kt))
                        for kt in order or block_types(scoring)])


def _with_tiles(keyed: DataFrame, tile_rows: int) -> DataFrame:
    """Attach ``tiles`` (1 for small blocks) and a content-hash ``bucket``."""
    sizes = keyed.groupBy("key_type", "key").agg(F.count(F.lit(1)).alias("n"))
    hot = (sizes.where(F.col("n") > tile_rows)
           .select("key_type", "key",
                   F.ceil(F.col("n") / F.lit(tile_rows)).cast("int").alias("tiles")))
    found = hot.agg(F.count(F.lit(1)).alias("blocks"), F.sum("tiles").alias("tiles")).first()
    if found["blocks"] == 0:
        with_t = keyed.withColumn("tiles", F.lit(1))
    else:
        large = F.broadcast(hot.where(F.col("tiles") > found["tiles"] // MAX_TILED_BLOCKS))
        with_t = (keyed.join(large, ["key_type", "key"], "left")
                  .withColumn("tiles", F.coalesce(F.col("tiles"), F.lit(1))))
    content = F.xxhash64("short_id", "account_id", *SCORED_ATTRIBUTES)
    return with_t.withColumn(
        "bucket",
        F.when(F.col("tiles") > 1, F.pmod(content, F.col("tiles")).cast("int")).otherwise(F.lit(0)),
    )


def hashed_keys(rows: DataFrame, scoring: Scoring, keep: list[str]) -> DataFrame:
    """``explode_keys`` with a hash for the key. Rows that meet are compared on the
    attributes themselves."""
    return explode_keys(rows, scoring, keep).withColumn("key", F.xxhash64("key"))


def split_blocks(keyed: DataFrame, every: DataFrame, most_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """``keyed`` rows of blocks with up to ``most_rows`` rows and those of larger blocks,
    None when there are none. Sizes are counted in ``every``, which may hold repeats."""
    sizes = every.groupBy("key_type", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_rows)
    found = sizes.agg(F.count(F.lit(1)).alias("blocks"), F.sum("n").alias("n")).first()
    if not found["blocks"]:
        return keyed, None
    large = F.broadcast(sizes.where(F.col("n") > found["n"] // MAX_TILED_BLOCKS).select("key_type", "key"))
    return keyed.join(large, ["key_type", "key"], "left_anti"), keyed.join(large, ["key_type", "key"], "left_semi")


def small_block_pairs(keyed: DataFrame, cols: list[str], first: Column) -> DataFrame:
    """Row pairs of blocks that need no tiles. Both sides of the join read the same shuffle."""
    left, right = (keyed.select(*[F.col(c).alias(f"{side}_{c}") for c in ["key_type", "key", *cols]]) for side in "ab")
    cond = [F.col("a_key_type") == F.col("b_key_type"), F.col("a_key") == F.col("b_key"),
            F.col("a_account_id") < F.col("b_account_id")]
    return left.join(right, cond).where(first == F.col("a_key_type"))


def candidate_row_pairs(clean: DataFrame, scoring: Scoring,
                        tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Every pair of distinct rows that share a block and differ in account.

    Returns ``a_*`` and ``b_*`` copies of the pairing columns, with ``a`` the
    smaller identity ``(short_id, account_id)``, plus ``score`` and
    ``n_key_types``. Exact repeat rows are paired once.
    """
    return pair_rows(pairing_rows(clean, scoring).distinct(), scoring, tile_rows, pairing_rows(clean, scoring))


def pair_rows(rows: DataFrame, scoring: Scoring, tile_rows: int = DEFAULT_TILE_ROWS,
              every: DataFrame | None = None) -> DataFrame:
    """``candidate_row_pairs`` on distinct pairing rows, all their columns kept. Block sizes
    are counted in ``every``: the same rows, where repeats may not be removed yet."""
    sized = hashed_keys(rows if every is None else every, scoring, [])
    return _pair_keyed(hashed_keys(rows, scoring, rows.columns), sized, rows.columns, scoring, tile_rows)


def _pair_keyed(keyed: DataFrame, sized: DataFrame, cols: list[str], scoring: Scoring, tile_rows: int) -> DataFrame:
    first = first_shared_key(scoring)
    small, large = split_blocks(keyed, sized, tile_rows)
    pairs = ordered_pairs(small_block_pairs(small, cols, first), cols, scoring)
    return pairs if large is None else pairs.unionByName(_pairs_by_key(large, cols, first, scoring, tile_rows))


def _pairs_by_key(keyed: DataFrame, cols: list[str], first: Column, scoring: Scoring,
                  tile_rows: int) -> DataFrame:
    """Pairs of rows with the same ``key_type`` and ``key``. A pair that has several in
    common is formed once, for the key type that ``first`` gives."""
    keyed = _with_tiles(keyed, tile_rows)
    left = keyed.select(
        *[F.col(c).alias("a_" + c) for c in cols],
        F.col("key_type").alias("a_key_type"), F.col("key").alias("a_key"),
        F.col("bucket").alias("a_lo"),
        F.explode(F.sequence(F.col("bucket"), F.col("tiles") - 1)).alias("a_hi"),
    )
    right = keyed.select(
        *[F.col(c).alias("b_" + c) for c in cols],
        F.col("key_type").alias("b_key_type"), F.col("key").alias("b_key"),
        F.explode(F.sequence(F.lit(0), F.col("bucket"))).alias("b_lo"),
        F.col("bucket").alias("b_hi"),
    )
    a_id = F.struct("a_short_id", "a_account_id")
    b_id = F.struct("b_short_id", "b_account_id")
    cond = [
        F.col("a_key_type") == F.col("b_key_type"),
        F.col("a_key") == F.col("b_key"),
        F.col("a_lo") == F.col("b_lo"),
        F.col("a_hi") == F.col("b_hi"),
        F.col("a_account_id") != F.col("b_account_id"),
        (F.col("a_lo") < F.col("a_hi")) | (a_id < b_id),
    ]
    return ordered_pairs(left.join(right, cond, "inner").where(first == F.col("a_key_type")), cols, scoring)


@dataclass(frozen=True)
class EdgeRule:
    """Rows that share the block ``key_type`` and agree on ``attributes`` score above the
    threshold. Those in ``empty`` count only where both are the same placeholder: another
    common value would be a block that comes first."""

    key_type: str
    attributes: tuple[str, ...]
    empty: frozenset[str]


def _added_by_block(scoring: Scoring) -> dict[str, float]:
    """What sharing each block adds to a score by itself, in the order of the rules: nothing
    for a network, whose addresses may differ."""
    adds = {kt: scoring.weights.get(scoring.blocks[kt], 0.0) if kt != "ip_prefix" else 0.0 for kt in block_types(scoring)}
    return {kt: adds[kt] for kt in sorted(adds, key=lambda k: -adds[k])}


def edge_rules(scoring: Scoring) -> list[EdgeRule]:
    """What two rows of a block must agree on to become an edge, in the smallest sets.

    A pair above the threshold meets at least one rule of the first block it shares, in the
    order of the rules, and a pair that meets a rule is above the threshold.
    """
    if min(scoring.weights.values(), default=0) < 0:
        raise ValueError("attribute weights must not be negative")
    adds = _added_by_block(scoring)
    rules: list[EdgeRule] = []
    earlier: set[str] = set()
    for kt in adds:
        own = {scoring.blocks[kt]} if kt != "ip_prefix" else set()
        free = [a for a in SCORED_ATTRIBUTES if scoring.weights.get(a) and a not in own
                and not (a in earlier and a in scoring.skip_placeholders)]
        smallest: list[tuple[str, ...]] = []
        for size in range(len(free) + 1):
            for some in combinations(free, size):
                enough = adds[kt] + sum(scoring.weights[a] for a in some) > scoring.threshold
                if enough and not any(set(x) <= set(some) for x in smallest):
                    smallest.append(some)
        rules += [EdgeRule(kt, some, frozenset(earlier.intersection(some))) for some in smallest]
        earlier |= own
    return rules


def _rule_key(number: int, rule: EdgeRule, scoring: Scoring) -> Column:
    """A row's key under one rule; null where the row cannot meet it."""
    known = list(scoring.placeholders)
    block = _key_column(rule.key_type, scoring)
    can = ~F.col(block).isin(known)
    for a in rule.attributes:
        if a in rule.empty:
            can = can & F.col(a).isin(known)
        elif a in scoring.skip_placeholders and a in _STRING_ATTRIBUTES:
            can = can & ~F.col(a).isin(known)
    return F.when(can, F.struct(F.lit(number).alias("key_type"),
                                F.xxhash64(block, *rule.attributes).alias("key")))


def explode_rule_keys(rows: DataFrame, scoring: Scoring, block: str | None = None,
                      rules: list[EdgeRule] | None = None) -> DataFrame:
    """One row per input row and rule it can meet, with ``key_type`` (the rule's number)
    and ``key``: rows that meet a rule together have the same key. Where the column ``block``
    names a key type, only the rules of that one count. ``rules`` replace those of the threshold."""
    keys = [_rule_key(n, rule, scoring) if block is None else
            F.when(F.col(block) == rule.key_type, _rule_key(n, rule, scoring))
            for n, rule in enumerate(edge_rules(scoring) if rules is None else rules)]
    none = "array<struct<key_type: int, key: bigint>>"
    return rows.select("*", F.inline(F.array_compact(F.array(*keys)) if keys else F.array().cast(none)))


def first_rule_met(scoring: Scoring) -> Column:
    """The number of the first rule that both rows of a pair meet."""
    met = [F.lit(None).cast("int")]
    for n, rule in enumerate(edge_rules(scoring)):
        both = _shared_block(rule.key_type, scoring)
        for a in rule.attributes:
            both = both & agree(a, scoring)
            if a in rule.empty:
                both = both & F.col(f"a_{a}").isin(list(scoring.placeholders))
        met.append(F.when(both, F.lit(n)))
    return F.coalesce(*met)


def strong_row_pairs(clean: DataFrame, scoring: Scoring,
                     tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """The pairs of ``candidate_row_pairs`` that score above the threshold, formed
    without the others."""
    if min(scoring.weights.values(), default=0) < 0:
        raise ValueError("attribute weights must not be negative")
    rows = pairing_rows(clean, scoring).distinct()
    cols, above = rows.columns, F.col("score") > F.lit(scoring.threshold)
    small, large = split_blocks(hashed_keys(rows, scoring, cols), hashed_keys(pairing_rows(clean, scoring), scoring, []),
                                min(tile_rows, DIRECT_ROWS))
    # A pair belongs to the first block it shares in the order of the rules, small or large.
    first = first_shared_key(scoring, list(_added_by_block(scoring)))
    pairs = ordered_pairs(small_block_pairs(small, cols, first), cols, scoring).where(above)
    if large is None:
        return pairs
    ruled = explode_rule_keys(large.drop("key").withColumnRenamed("key_type", "block"), scoring, "block")
    return pairs.unionByName(_pairs_by_key(ruled, cols, first_rule_met(scoring), scoring, tile_rows).where(above))


def ordered_pairs(joined: DataFrame, cols: list[str], scoring: Scoring) -> DataFrame:
    """Put the smaller identity of each joined row pair on the ``a_`` side and
    add ``score`` and ``n_key_types``."""
    a_id = F.struct("a_short_id", "a_account_id")
    b_id = F.struct("b_short_id", "b_account_id")
    swap = a_id > b_id
    out = []
    for c in cols:
        out.append(F.when(swap, F.col("b_" + c)).otherwise(F.col("a_" + c)).alias("a_" + c))
    for c in cols:
        out.append(F.when(swap, F.col("a_" + c)).otherwise(F.col("b_" + c)).alias("b_" + c))
    return joined.select(*out, score_expr(scoring).alias("score"),
                         _n_key_types(scoring).alias("n_key_types"))


def flagged_pairs(rows: DataFrame, flag: str, every: DataFrame, scoring: Scoring,
                  tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """The pairs of ``pair_rows`` with the ``flag`` on at least one side, each once or more.

    Only flagged rows look for others, so few of them cost little in blocks of any size.
    """
    block = F.xxhash64("key_type", "key").alias("block")
    hot = find_hot_keys(hashed_keys(every, scoring, []).select(block), "block", tile_rows)
    keyed = hashed_keys(rows, scoring, rows.columns)
    left, right = (keyed.select(block, *[F.col(c).alias(f"{side}_{c}") for c in rows.columns]) for side in "ab")
    met = lookup_join(right, left.where(f"a_{flag}"), "block", hot)
    return ordered_pairs(met.where(first_shared_key(scoring).isNotNull() & (F.col("a_account_id") != F.col("b_account_id"))),
                         rows.columns, scoring)


_PAIR_KEY = ["a_short_id", "a_account_id", "b_short_id", "b_account_id"]


def _identity_pairs(clean: DataFrame, scoring: Scoring, tile_rows: int, value: str) -> DataFrame:
    """One row per candidate identity pair with its largest ``value``.

    Nearly all identities have one distinct row, so their pairs are final as they are
    formed. Only pairs with an identity of several rows are grouped.
    """
    identity = ["short_id", "account_id"]
    rows = pairing_rows(clean, scoring).repartition(*identity).distinct()
    rows = rows.withColumn("several", F.count(F.lit(1)).over(Window.partitionBy(*identity)) > 1)
    keyed, sized = hashed_keys(rows, scoring, rows.columns), hashed_keys(pairing_rows(clean, scoring), scoring, [])
    final = _pair_keyed(keyed.where("not several"), sized, rows.columns, scoring, tile_rows)
    grouped = (flagged_pairs(rows, "several", pairing_rows(clean, scoring), scoring, tile_rows)
               .groupBy(*_PAIR_KEY).agg(F.max(value).alias(value)))
    return final.select(*_PAIR_KEY, value).unionByName(grouped)


def candidate_pairs(clean: DataFrame, scoring: Scoring,
                    tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """One row per identity pair sharing a block, with the number of key types shared."""
    return (_identity_pairs(clean, scoring, tile_rows, "n_key_types")
            .select(*_PAIR_KEY, F.col("n_key_types").cast("int").alias("n_key_types")))


def score_pairs(clean: DataFrame, scoring: Scoring,
                tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """One row per candidate identity pair with its highest score (0 to 13)."""
    return (_identity_pairs(clean, scoring, tile_rows, "score")
            .select(*_PAIR_KEY, F.col("score").cast("int").alias("score")))


def score_distribution(scored: DataFrame) -> DataFrame:
    """Number of identity pairs per score value."""
    return scored.groupBy("score").agg(F.count(F.lit(1)).cast("bigint").alias("n_pairs"))


def threshold_edges(clean: DataFrame, scoring: Scoring,
                    tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Identity pairs scoring above the threshold, as edges from the smaller
    identity to the larger, before edges between the same vertices merge."""
    scored = (strong_row_pairs(clean, scoring, tile_rows)
              .groupBy(*_PAIR_KEY).agg(F.max("score").alias("weight")))
    return scored.select(
        F.col("a_short_id").alias("src"), F.col("a_account_id").alias("src_account_id"),
        F.col("b_short_id").alias("dst"), F.col("b_account_id").alias("dst_account_id"),
        F.col("weight").cast("double").alias("weight"),
    )


def similarity_graph(clean: DataFrame, scoring: Scoring,
                     tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """The weighted account graph: one edge per vertex pair scoring above the
    threshold, weighted by its highest score (never a sum).

    ``src`` is the smaller ``short_id``; equal ids give a self-loop.
    Weak pairs are never formed, and the final aggregation combines map-side.
    """
    pairs = strong_row_pairs(clean, scoring, tile_rows)
    return (pairs.select(F.least("a_short_id", "b_short_id").alias("src"),
                         F.greatest("a_short_id", "b_short_id").alias("dst"),
                         F.col("score"))
            .groupBy("src", "dst")
            .agg(F.max("score").cast("double").alias("weight")))
