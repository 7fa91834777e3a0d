"""Group near copies by SimHash fingerprints, compared bit plane by bit plane.

Two fingerprints within the radius agree on most of their bit blocks, so those that
agree on the same blocks are compared, and no others. Inside such a group the
fingerprints stand vertically: one word holds the same bit of 64 of them. A few word
operations then update 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlink.llm.tables import appended, stored
from acctlink.operators.components import connected_components
from acctlink.sources.tables import read_table

#: Hashes whose bits are counted at a time.
HASHES_HELD = 100_000
#: Comparisons of a fingerprint with 64 others that are made at a time.
COMPARED = 200_000
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority of the hash bits of all word shingles; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    parts = map(b" ".join, zip(*(words[k : len(words) - size + 1 + k] for k in range(size)), strict=True))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(part, 42) for part in parts], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_HELD):
        bits = np.unpackbits(hashes[at : at + HASHES_HELD].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def block_masks(radius: int) -> list[int]:
    """Bit masks, one of which any two fingerprints within the radius agree on.

    With four blocks more than the radius, at least four blocks are untouched. What a
    mask leaves free bounds how many distinct fingerprints can agree on it.
    """
    edges = np.linspace(0, 64, radius + 5).astype(int)
    blocks = [sum(1 << k for k in range(a, b)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(blocks, 4)]


def near_pairs(values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of pairs in the same group that differ in at most ``radius`` bits.

    ``group`` is sorted. Distances are counted in ``radius.bit_length()`` bit planes
    with carries; what passes the radius is marked, and a block of 64 is abandoned
    once all its members are.
    """
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size = np.diff(np.append(first, len(group)))
    blocks = -(-size // 64)
    start = np.concatenate([np.arange(f, f + n, 64) for f, n in zip(first.tolist(), size.tolist(), strict=True)])
    end = np.minimum(start + 64, np.repeat(first + size, blocks))
    members = np.minimum(start[:, None] + np.arange(64), len(values) - 1)
    valid = start[:, None] + np.arange(64) < end[:, None]
    place = np.uint64(1) << np.arange(64, dtype=np.uint64)
    planes = np.stack([np.where(valid & ((values[members] >> np.uint64(b)) & np.uint64(1)).astype(bool), place, np.uint64(0)).sum(1, dtype=np.uint64) for b in range(64)])
    present = np.where(valid, place, np.uint64(0)).sum(1, dtype=np.uint64)

    # Each fingerprint meets the blocks of its group from its own on.
    number = np.repeat(np.arange(len(first)), size)
    first_block = np.concatenate(([0], np.cumsum(blocks)))
    own = first_block[number] + (np.arange(len(values)) - first[number]) // 64
    meets = first_block[number + 1] - own
    left, right = [], []
    ends = np.cumsum(meets)
    at = 0
    while at < len(values):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + COMPARED)))
        who = np.repeat(np.arange(at, stop), meets[at:stop])
        block = np.arange(len(who)) - np.repeat(np.cumsum(meets[at:stop]) - meets[at:stop], meets[at:stop]) + own[who]
        far = ~present[block]
        counter = [np.zeros(len(who), np.uint64) for _ in range((radius + 1).bit_length())]
        for b in range(64):
            carry = planes[b][block] ^ np.where((values[who] >> np.uint64(b)) & np.uint64(1), ALL, np.uint64(0))
            for k, digit in enumerate(counter):
                counter[k], carry = digit ^ carry, digit & carry
            above, equal = carry, np.full(len(who), ALL)
            for k in reversed(range(len(counter))):
                if radius >> k & 1:
                    equal = equal & counter[k]
                else:
                    above = above | (equal & counter[k])
                    equal = equal & ~counter[k]
            far |= above
            if b % 8 == 7:
                alive = far != ALL
                who, block, far, counter = who[alive], block[alive], far[alive], [c[alive] for c in counter]
        near = np.unpackbits((~far).view(np.uint8), bitorder="little").reshape(-1, 64)
        row, bit = np.nonzero(near)
        a, b = who[row], start[block[row]] + bit
        left.append(a[a < b])
        right.append(b[a < b])
        at = stop
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``) within the radius.

    A fingerprint has few possible neighbours, at most 2,080 for a radius of 2, so the
    links grow with the fingerprints and not with the square of a group.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(radius)]
    keyed = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "shared"))
    keyed = keyed.repartition("mask", "shared").sortWithinPartitions("mask", "shared")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(held: pa.Table) -> pa.RecordBatch:
            mask, shared, values = (held[k].to_numpy() for k in ("mask", "shared", "print"))
            new = np.append(True, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1]))
            group = np.cumsum(new)
            several = np.append(group[1:] == group[:-1], False) | ~new
            values, group = values[several].view(np.uint64), group[several]
            a, b = near_pairs(values, group, radius) if len(values) else (np.zeros(0, int),) * 2
            return pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))], ["a", "b"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            if not table.num_rows:
                continue
            mask, shared = table["mask"].to_numpy(), table["shared"].to_numpy()
            last = int(np.argmax((mask == mask[-1]) & (shared == shared[-1])))  # its group may go on
            yield pairs(table.slice(0, last)) if last else pairs(table.slice(0, 0))
            rest = table.slice(last)
        if rest:
            yield pairs(rest)

    return keyed.mapInArrow(compare, "a long, b long").distinct()


def group_near_copies(docs: DataFrame, keep: list[str], shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint every whole text and join those that links of at most ``radius``
    differing bits connect, directly or through others.

    Returns ``doc`` (the ``keep`` columns), ``print`` (64 bits) and ``component``, the
    smallest fingerprint of the group in signed order. Null and empty texts have
    fingerprint zero and are linked like any other.
    """

    def add(texts: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(text.as_py(), shingle) for text in texts], np.uint64)
        return [pa.array(found.view(np.int64))]

    marked = stored(appended(docs, keep, add, "print long"), "fingerprints")
    links = near_links(marked.select("print").distinct(), radius)
    joined = connected_components(links).select(F.col("vertex").alias("print"), "component")
    return marked.join(joined, "print", "left").select("doc", "print", F.coalesce("component", "print").alias("component"))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and the smallest doc_id among its near copies."""
    found = stored(group_near_copies(read_table(spark, tables, "documents"), ["doc_id"]).select("doc.doc_id", "print", "component"), "groups")
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
