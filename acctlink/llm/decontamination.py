"""Find benchmark passages in documents, in one scan with an Aho-Corasick automaton.

Each distinct benchmark word becomes one character, so a window of words is a short
string and a document is matched as fast as plain text. Normalising changes no
byte's position, so word numbers lead back to offsets in the original.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlink.llm.tables import stored, text_bytes
from acctlink.sources.tables import read_table

#: Bytes of benchmark text in one automaton; a larger benchmark takes several scans.
MAX_BENCHMARK_BYTES = 2_000_000
SPANS = "array<struct<first:long,last:long,start:long,end:long>>"
APART = bytes(c for c in range(128) if not chr(c).isalnum())
NORMAL = bytes.maketrans(APART + bytes(range(65, 91)), b" " * len(APART) + bytes(range(97, 123)))
WORD = re.compile(rb"[^ ]+")


class WindowIndex:
    """Word windows of benchmark items: ``window`` words each, or a shorter item whole."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.names = sorted({name for name, _ in items})
        number = {name: k for k, name in enumerate(self.names)}
        self.letters: dict[bytes, str] = {}
        owners = defaultdict(set)
        for name, text in items:
            words = text.translate(NORMAL).split()
            for word in words:
                # Surrogates cannot stand in a string, and 0 means any other word.
                n = len(self.letters) + 1
                self.letters.setdefault(word, chr(n if n < 0xD800 else n + 0x800))
            coded = "".join(map(self.letters.__getitem__, words))
            for at in range(max(1, len(coded) - window + 1) if coded else 0):
                owners[coded[at : at + window]].add(number[name])
        self.automaton = ahocorasick.Automaton()
        for coded, whose in owners.items():
            self.automaton.add_word(coded, (len(coded), tuple(whose)))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: bytes) -> tuple[int, list[dict], list[str]]:
        """Number of words, hit stretches and item names."""
        plain = text.translate(NORMAL)
        words = plain.split()
        if self.empty:
            return len(words), [], []
        get = self.letters.get
        coded = "".join([get(word, "\0") for word in words])
        stretches, items = [], set()
        for last, (length, whose) in self.automaton.iter(coded):
            items.update(whose)
            first = last - length + 1
            while stretches and stretches[-1][0] >= first:
                stretches.pop()
            if stretches and first <= stretches[-1][1]:
                stretches[-1][1] = last + 1
            else:
                stretches.append([first, last + 1])
        if not stretches:
            return len(words), [], []
        at = [m.span() for m in WORD.finditer(plain)]
        spans = [{"first": a, "last": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in stretches]
        return len(words), spans, [self.names[k] for k in sorted(items)]


def _shards(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """Items in groups of bounded size, at least one group."""
    held, size = [], 0
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    for name, text in items.where("text is not null").toLocalIterator():
        if held and size + len(text) > MAX_BENCHMARK_BYTES:
            yield held
            held, size = [], 0
        held.append((name, bytes(text)))
        size += len(text)
    yield held


def _scanner(items: list[tuple[str, bytes]], window: int, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One scan, whose finds join those that the rows already carry."""
    marks = pa.list_(pa.struct([(k, pa.int64()) for k in ("first", "last", "start", "end")]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = WindowIndex(items, window)
        for batch in batches:
            counts, spans, owners = [], [], []
            for text, had, whose in zip(batch["text"], batch["spans"].to_pylist(), batch["items"].to_pylist(), strict=True):
                n, found, new = index.scan(text.as_py())
                counts.append(n)
                spans.append(merged(had + found) if had else found)
                owners.append(sorted({*whose, *new}))
            columns = {"doc": batch["doc"], "text": batch["text"], "n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, marks), "items": pa.array(owners, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([columns[k] for k in names], names)

    return scan


def merged(spans: list[dict]) -> list[dict]:
    """Overlapping and adjacent spans joined, in order."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: x["first"]):
        if out and span["first"] <= out[-1]["last"]:
            if span["last"] > out[-1]["last"]:
                out[-1] = out[-1] | {"last": span["last"], "end": span["end"]}
        else:
            out.append(span)
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = 13) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    ``docs`` needs text and the ``keep`` columns; ``benchmark`` item_id and text.
    Returns ``doc`` (the ``keep`` columns), n_words, ``spans`` (word numbers first
    and last, and byte offsets start and end, ends exclusive), ``items``, n_hit and
    ``contaminated``: at least one word in twenty is hit. A null text has no words.
    Items that share an id are one item; a null id reads as an empty one.
    """
    found = docs.select(F.struct(*keep).alias("doc"), text_bytes(), F.expr(f"cast(array() as {SPANS})").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    kind = found.schema["doc"].dataType.simpleString()
    shards = _shards(benchmark)
    items = next(shards)
    while items is not None:
        following = next(shards, None)
        names = ["doc", "n_words", "spans", "items"] + ["text"] * (following is not None)
        schema = f"doc {kind}, n_words long, spans {SPANS}, items array<string>" + ", text binary" * (following is not None)
        found = found.mapInArrow(_scanner(items, window, names), schema)
        if following is not None:
            found = stored(found, "benchmark")  # so that one automaton is in memory at a time
        items = following
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first)")
    return found.withColumn("n_hit", hit).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = find_benchmark(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), ["doc_id"])
    names = F.array_join(F.array_sort("items"), ",")
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated")
