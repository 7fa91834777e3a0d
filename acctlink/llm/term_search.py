"""Rank documents for many short queries in one scan of the texts, without an index.

One Aho-Corasick automaton holds every term of the queries (items), each between two
spaces, so that it matches whole terms only. It counts how often each document has each
term straight from the text. Once the corpus totals are known, these counts are scored:
a term's weight falls with the number of documents that hold it, and its repeats count
less and less, the more so in long documents. All of it is whole-number arithmetic, so
the ranks do not depend on how the corpus is split.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctlink.llm.tables import stored, text_bytes, with_row
from acctlink.sources.tables import read_table

#: ASCII letters and digits stay, capitals become small, other ASCII becomes a space.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Item text that one automaton serves. More items are searched in further scans.
MAX_ITEM_BYTES = 4_000_000
#: What an item counts besides its text.
ITEM_BYTES = 50
#: Pairs of a document's term and an item that are scored at a time.
PAIRS_HELD = 2_000_000
#: Groups in which documents first compete for the places of an item.
HEATS = 64


def _groups(items: DataFrame) -> Iterator[list[tuple]]:
    """Items (id, terms) in groups of bounded size. Rows that share an id are one item."""
    rows = items.select("item_id", text_bytes()).distinct().orderBy("item_id", "text").toLocalIterator()
    held: dict = {}
    size = 0
    for name, text in rows:
        if name not in held and size > MAX_ITEM_BYTES:
            yield list(held.items())
            held, size = {}, 0
        held.setdefault(name, []).extend(bytes(text).translate(PLAIN).split())
        size += len(text) + ITEM_BYTES
    yield list(held.items())


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``row``, ``n_terms`` (all terms, repeats included), and for each of ``terms`` that
    the document holds its number in ``terms`` and its count in ``counts``.

    ``docs``: row, text (null: no terms). Documents without any term are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for k, term in enumerate(terms):
            automaton.add_word(f" {term.decode('latin-1')} ", k)
        if terms:
            automaton.make_automaton()
        for batch in batches:
            rows, sizes, found = [], [], []
            for row, text in zip(batch["row"].to_pylist(), batch["text"], strict=True):
                plain = text.as_py().translate(PLAIN)
                if n := len(plain.split()):
                    rows.append(row)
                    sizes.append(n)
                    matches = automaton.iter(f" {plain.decode('latin-1')} ") if terms else ()
                    found.append(Counter(map(itemgetter(1), matches)))
            whole = pa.list_(pa.int32())
            columns = [pa.array(rows, pa.int64()), pa.array(sizes, pa.int64()), pa.array([list(c) for c in found], whole), pa.array([list(c.values()) for c in found], whole)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_terms", "terms", "counts"])

    return docs.select("row", text_bytes()).mapInArrow(scan, "row long, n_terms long, terms array<int>, counts array<int>")


def best_rows(items: np.ndarray, scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each item, equal ones by ascending row."""
    order = np.lexsort((rows, -scores, items))
    owner = items[order]
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, int)
    place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
    return order[place < k]


def score_counts(counted: DataFrame, items: list[list[int]], weights: list[int], n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``item`` (its number), ``row`` and ``score`` of the ``k`` best documents of each task.

    ``items``: the terms of each item, repeats included. ``weights``: one for each term.
    """
    uses = sorted((term, item, times) for item, terms in enumerate(items) for term, times in Counter(terms).items())
    term_of, item_of, times = np.array(uses, np.int64).reshape(-1, 3).T
    start = np.searchsorted(term_of, np.arange(len(weights) + 1))
    worth = times * np.array(weights, np.int64)[term_of]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = [np.zeros(0, np.int64)] * 3, np.ones(len(items), np.int64)
        for batch in batches:
            rows, sizes = batch["row"].to_numpy(), batch["n_terms"].to_numpy()
            terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(rows)), batch["terms"].value_lengths().to_numpy())
            damping = 25 + 75 * sizes * n_docs // n_terms
            share = 1_000_000_000 * counts // (1000 * counts + 8 * damping[owner])
            pairs = start[terms + 1] - start[terms]
            # Whole documents at a time, as many as the limits on pairs and sums allow.
            load = np.cumsum(np.bincount(owner, pairs, len(rows)) + len(items)) // PAIRS_HELD
            for part in np.unique(load):
                own = load[owner] == part
                n, first = pairs[own], int(np.searchsorted(load, part))
                at = np.repeat(start[terms[own]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                cell = np.repeat(owner[own] - first, n) * len(items) + item_of[at]
                added = np.repeat(share[own], n) * worth[at]
                # Sums of doubles are exact below 2**53, so high and low digits are summed apart.
                width = int((load == part).sum()) * len(items)
                high, low = (np.bincount(cell, x, width).astype(np.int64) for x in (added >> 26, added & (1 << 26) - 1))
                total = (high << 26) + low
                some = np.flatnonzero(total.reshape(-1, len(items)) >= least)
                new = (some % len(items), total[some], rows[first + some // len(items)])
                best = [np.concatenate(x) for x in zip(best, new, strict=True)]
                top = best_rows(*best, k)
                best = [x[top] for x in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(items)) == k)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item", "score", "row"])

    return counted.mapInArrow(score, "item long, score long, row long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    ``docs``: doc_id, text; ``items``: item_id, text. Returns item_id, rank (from 1),
    doc_id and score; equal scores rank by ascending doc_id. Items that share an id are
    one item. Items without terms, and terms that no document holds, find nothing.
    """
    spark, documents = docs.sparkSession, with_row(docs, "text")
    found = []
    for group in _groups(items):
        terms = sorted({term for _, words in group for term in words})
        number = {term: n for n, term in enumerate(terms)}
        counted = stored(count_terms(documents, terms), "term-counts")
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row for each term of the group
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(n, 0) + 1))) for n in range(len(terms))]
        scored = score_counts(counted, [[number[t] for t in words] for _, words in group], weights, n_docs, max(1, n_terms), k)
        names = spark.createDataFrame([(n, name) for n, (name, _) in enumerate(group)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(scored.join(F.broadcast(names), "item").drop("item"))
    best = reduce(DataFrame.union, found).withColumn("heat", F.pmod(F.hash("row"), F.lit(HEATS)))
    order = [F.desc("score"), "row"]
    for places in (["item_id", "heat"], ["item_id"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*places).orderBy(*order))).where(F.col("rank") <= k)
    return best.join(documents.select("row", "doc_id"), "row").select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
