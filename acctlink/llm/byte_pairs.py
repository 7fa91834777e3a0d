"""Byte-level BPE as a tree reduction: encode halves, join them, halve again.

The ids of a text form a monoid: ``join(ids(a), ids(b)) == ids(a + b)``. A text is
therefore encoded in halves down to short leaves, in one task or in many, and
neighbours are joined up the tree. A join encodes a window around the seam again and
widens it until nothing outside can change. That holds at each end of the window if

- the end is the start or end of the joined ids, or
- white space follows a printed character there: a piece of the split pattern ends in
  front of it whatever surrounds it, and pieces are encoded apart, or
- the end lies inside a run of letters, digits, marks or white space, so within one
  piece, and the tokens on both sides fit: merging their bytes gives the same two tokens.

The last rule rests on a property of merging by rank. Were a merge to cross a token
border of the joined ids, it would cross it too when only the two tokens beside it are
merged, since merges inside a token do not depend on its neighbours. The vocabulary
must hold no token that merging its own bytes does not give.

Decoding is the plain homomorphism: the bytes of halves, one after the other.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlink.llm.tables import text_bytes, with_row
from acctlink.sources.tables import read_table

#: How texts are split into pieces that are encoded apart.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest text that is encoded without halving it.
LEAF_CHARACTERS = 1_024
#: Longer texts are cut into segments of this length, which separate tasks encode.
SEGMENT_CHARACTERS = 100_000
#: Documents whose ids are in memory at a time.
BATCH_ROWS = 500
#: Tokens on each side of a seam that are encoded again at first.
REACH = 4
#: Tokens of one kind needed on each side of a border to know that it lies inside a run:
#: more than the letters of an English contraction, which end a piece early.
RUN = 3


def kind_of(token: bytes) -> str:
    """``L``, ``N``, ``O`` or ``S`` if all of a token is letters, digits, marks or white
    space; empty for a mixture or a part of a character."""
    try:
        text = token.decode()
    except UnicodeDecodeError:
        return ""
    kinds = {"S" if c.isspace() and not "\x1c" <= c <= "\x1f" else k if (k := unicodedata.category(c)[0]) in "LN" else "O" for c in text}
    return kinds.pop() if len(kinds) == 1 else ""


class TokenTree:
    """Ids of whole texts under a vocabulary of byte sequences and their ranks."""

    def __init__(self, ranks: str, leaf: int = LEAF_CHARACTERS):
        numbers = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=numbers, special_tokens={})
        self.leaf, self.bytes_of = leaf, {k: token for token, k in numbers.items()}
        self.kind = {k: kind_of(token) for token, k in numbers.items()}
        self.opens = {k for token, k in numbers.items() if token[0] in b" \t\n\v\f\r"}
        self.printed = {k for token, k in numbers.items() if 0x20 < token[-1] < 0x7F}

    def encode(self, text: str) -> list[int]:
        """Ids of a text, from those of its halves."""
        if len(text) <= self.leaf:
            return self.encoding.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two texts written one after the other, from the ids of each."""
        reach = REACH
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            while a and not self._border(left, a):
                a -= 1
            while b < len(right) and not self._border(right, b):
                b += 1
            again = self.encoding.encode_ordinary(self.decode(left[a:] + right[:b]).decode())
            stable = not again or (
                (not a or self._apart(left, a) or self._fit(left[a - 1], again[0]))
                and (b == len(right) or self._apart(right, b) or self._fit(again[-1], right[b]))
            )
            if stable:
                return left[:a] + again + right[b:]
            reach *= 2

    def _apart(self, ids: list[int], at: int) -> bool:
        """Whether a piece ends in front of the token ``at`` whatever surrounds it."""
        return ids[at] in self.opens and ids[at - 1] in self.printed

    def _border(self, ids: list[int], at: int) -> bool:
        """Whether a window may end in front of the token ``at``."""
        if self._apart(ids, at):
            return True
        around = {self.kind[k] for k in ids[max(0, at - RUN) : at + RUN]}
        return RUN <= at <= len(ids) - RUN and len(around) == 1 and "" not in around

    def _fit(self, first: int, second: int) -> bool:
        """Whether merging the bytes of two tokens gives these two tokens."""
        both = self.bytes_of[first] + self.bytes_of[second]
        return self.encoding._encode_single_piece(both) == [first, second]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a text, from those of its halves."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, as ids take more memory than their text."""
    for batch in batches:
        yield from (batch.slice(k, BATCH_ROWS) for k in range(0, batch.num_rows, BATCH_ROWS))


@cache
def _tree(ranks: str) -> TokenTree:
    return TokenTree(ranks)


def encode_texts(docs: DataFrame, ranks: str, segment: int = SEGMENT_CHARACTERS) -> DataFrame:
    """``doc`` and ``ids`` (unsigned 32-bit integers, little-endian) of whole texts.

    ``docs``: doc (unique, of any type that can be grouped) and text. A null or empty text
    has no ids. ``ranks`` holds the vocabulary, a line for each token: its bytes in base 64
    and its rank. Tasks encode the segments of a very long text apart; its ids are then
    joined up the same tree.
    """
    kind = docs.schema["doc"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _tree(ranks)
        for batch in few_rows(batches):
            ids = [np.array(tree.encode(t.as_py().decode("utf-8", "replace")), "<u4").tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], [*batch.schema.names[:-1], "ids"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _tree(ranks)
        for batch in batches:
            joined = []
            for parts in batch["parts"].to_pylist():
                level = [np.frombuffer(part["ids"], "<u4").tolist() for part in parts]
                while len(level) > 1:
                    level = [reduce(tree.join, level[k : k + 2]) for k in range(0, len(level), 2)]
                joined.append(np.array(level[0], "<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(joined, pa.binary())], ["doc", "ids"])

    length = F.coalesce(F.length("text"), F.lit(0))
    short = docs.where(length <= segment).select("doc", text_bytes()).mapInArrow(encode, f"doc {kind}, ids binary")
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{segment}}}"), F.lit(0))
    long = docs.where(length > segment).select("doc", F.posexplode(pieces).alias("part", "text")).repartition("doc", "part")
    coded = long.select("doc", "part", text_bytes()).mapInArrow(encode, f"doc {kind}, part int, ids binary")
    parts = coded.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    return short.union(parts.mapInArrow(join, f"doc {kind}, ids binary"))


def decode_ids(coded: DataFrame, ranks: str) -> DataFrame:
    """``coded`` (doc, ids) with the bytes that the ids stand for, as ``decoded``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _tree(ranks)
        for batch in few_rows(batches):
            texts = [tree.decode(np.frombuffer(ids.as_py(), "<u4").tolist()) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["ids"], pa.array(texts, pa.binary())], ["doc", "ids", "decoded"])

    kind = coded.schema["doc"].dataType.simpleString()
    return coded.select("doc", "ids").mapInArrow(decode, f"doc {kind}, ids binary, decoded binary")


def rank_text(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Contents of a vocabulary file, from ``folder`` or the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as file:
        return file.read()


def encoded_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of each document (doc_id, text).

    Documents that share an id, or have none, each give a row. Other columns are ignored.
    """
    documents = with_row(docs, "text").select(F.struct("row", "doc_id").alias("doc"), "text")
    return decode_ids(encode_texts(documents, ranks), ranks).select("doc.doc_id", "ids", "decoded")


def text_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's ids and of the text decoded from them."""
    coded = encoded_documents(read_table(spark, tables, "documents"), rank_text())
    count = (F.octet_length("ids") / 4).cast("long")
    return coded.select("doc_id", count.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
