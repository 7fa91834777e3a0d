"""Write a corpus as flat token files that training jobs can map into memory.

A folder holds, for each part, ``<name>.ids`` (unsigned integers of 2 or 4 bytes),
``<name>.offsets`` (64-bit: where each document's ids start in the whole corpus, and
where the last one ends) and ``<name>.rows`` (64-bit document keys). Parts hold
ascending document keys. Where a part starts is the sum of the sizes before it.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import batched, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctlink.llm.tables import stored, text_bytes, with_row
from acctlink.session import new_scratch_dir
from acctlink.sources.tables import read_table

#: Distinct pieces of text whose ids a task remembers.
PIECES_HELD = 900_000
#: New pieces that are encoded in one call.
PIECES_JOINED = 2_000
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: Bytes of text that are cut into pieces at a time.
BYTES_HELD = 8_000_000
#: Ids that are read back at a time.
IDS_HELD = 4_000_000
#: A single space between two other characters: the byte-level split pattern
#: always starts a new piece there, so pieces can be encoded apart.
CUT = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Encodes texts piece by piece, each distinct piece once."""

    def __init__(self, tokenizer_json: str, dtype: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype(dtype)
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[k for token, k in vocabulary.items() if token.startswith(SPACE)]] = True
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def ids(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of pieces that follow a space; none for pieces that are empty
        or begin or end with white space.

        Many are encoded as one text: each begins at the only token with a space. A letter
        is never joined to punctuation after it, and most new pieces are a word and a mark,
        so these are put together from both.
        """
        odd = {p for p in pieces if p.strip() != p or not p}
        stems = {p: s for p in pieces if (s := p.rstrip(string.punctuation)) is not p and s[-1:].isalpha() and p not in odd}
        words = set(pieces).difference(stems, odd).union(set(stems.values()).difference(self.known))
        width = self.dtype.itemsize
        for some in batched(words, PIECES_JOINED):
            coded = self.ids([" " + " ".join(some)])[0]
            edges = (np.flatnonzero(self.after_space[np.frombuffer(coded, self.dtype)]) * width).tolist()
            self.known.update(zip(some, map(coded.__getitem__, map(slice, edges, [*edges[1:], len(coded)])), strict=True))
        marks = list({p[len(s) :] for p, s in stems.items()})
        after = dict(zip(marks, self.ids(marks), strict=True))
        self.known.update({p: self.known[s] + after[p[len(s) :]] for p, s in stems.items()})
        self.known.update(dict.fromkeys(odd, b""))

    def after_spaces(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces that follow a space, as ``learn`` finds them."""
        if len(self.known) > PIECES_HELD:
            self.known.clear()
        self.learn(list(filterfalse(self.known.__contains__, pieces)))
        return list(map(self.known.__getitem__, pieces))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as bytes."""
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // BYTES_HELD
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for a, b in pairwise(edges):
            if a < b:
                yield from self._encode(texts[a:b])

    def _encode(self, texts: pa.Array) -> Iterator[bytes]:
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([t.as_py().decode("utf-8", "replace") for t in texts], pa.large_string())
        split = pc.split_pattern(texts, " ")
        pieces = split.flatten().dictionary_encode()
        number, distinct = pieces.indices.to_numpy(), pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ends = np.cumsum(split.value_lengths().to_numpy())
        starts = np.r_[0, ends[:-1]]
        first = self.ids([distinct[k] for k in number[starts]])
        coded = self.after_spaces(distinct)
        size = np.fromiter(map(len, coded), np.int64, len(coded)) // self.dtype.itemsize
        # Texts with white space beside a space or the name of a special token are cut with more care.
        odd = size[number] == 0
        odd[starts] = False
        careful = np.logical_or.reduceat(odd, starts)
        for name in self.special:
            careful |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        taken = size[number]
        taken[starts] = 0
        until = np.cumsum(taken)
        at = np.repeat((np.cumsum(size) - size)[number] - until + taken, taken) + np.arange(until[-1])
        ids, bounds = np.frombuffer(b"".join(coded), self.dtype)[at], np.r_[0, until[ends - 1]].tolist()
        for k, opening in enumerate(first):
            if careful[k]:
                text = texts[k].as_py()
                start, *others = [text] if any(name in text for name in self.special) else CUT.split(text)
                yield b"".join(self.ids([start, *[" " + p for p in others]]))
            else:
                yield opening + ids[bounds[k] : bounds[k + 1]].tobytes()


@cache
def _encoder(tokenizer_json: str, dtype: str) -> Encoder:
    return Encoder(tokenizer_json, dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 2) -> DataFrame:
    """Encode whole texts into token files in ``folder``, which all executors share.

    ``docs``: row (unique), text (bytes). Each document ends with ``end_id``. Ids
    take 2 bytes where the vocabulary allows it. Returns one row for each part:
    part, path (without ending), dtype, n_docs, n_ids and ``base``, the ids before
    it. Only files named there count: a task that ran twice leaves a second copy
    that nothing refers to.
    """
    dtype = "<u2" if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_json, dtype), TaskContext.get().partitionId()
        end = np.array([end_id], dtype).tobytes()
        store, root = fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
        store.create_dir(root, recursive=True)
        name, sizes, rows, files = f"part-{part:06d}-{uuid.uuid4().hex[:12]}", [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            files = files or store.open_output_stream(f"{root}/{name}.ids")
            for coded in encoder.encode(batch["text"]):
                files.write(coded + end)
                sizes.append(len(coded) // encoder.dtype.itemsize + 1)
            rows.append(batch["row"].to_numpy())
        if files:
            files.close()
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype("<i8")
            for ending, values in (("offsets", offsets), ("rows", np.concatenate(rows).astype("<i8"))):
                with store.open_output_stream(f"{root}/{name}.{ending}") as out:
                    out.write(values.tobytes())
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "dtype": [dtype], "n_docs": [len(sizes)], "n_ids": [int(offsets[-1])]})

    ordered = docs.select("row", "text").repartitionByRange("row").sortWithinPartitions("row")
    parts = stored(ordered.mapInArrow(write, "part long, path string, dtype string, n_docs long, n_ids long"), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    return stored(parts.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))), "token-index")


def _mapped(path: str, dtype: str) -> np.ndarray:
    """A file's values, mapped into memory where the file is local."""
    store, at = fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(at, dtype, "r")
    with store.open_input_file(at) as source:
        return np.frombuffer(source.read_buffer(), dtype)


def read_token_files(parts: DataFrame) -> DataFrame:
    """Each document as written: row, start (ids before it), n_tokens and ids_crc32,
    the CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids, offsets, rows = (_mapped(f"{part['path']}.{k}", t) for k, t in (("ids", part["dtype"]), ("offsets", "<i8"), ("rows", "<i8")))
                sums = []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    crc = 0
                    for at in range(a, b, IDS_HELD):
                        crc = zlib.crc32(ids[at : min(b, at + IDS_HELD)].astype("<u4"), crc)
                    sums.append(crc)
                yield pa.RecordBatch.from_arrays([pa.array(np.array(rows)), pa.array(offsets[:-1] + part["base"]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())], ["row", "start", "n_tokens", "ids_crc32"])

    return parts.repartition(max(1, parts.count()), "part").mapInArrow(read, "row long, start long, n_tokens long, ids_crc32 long")


def tokenizer_text(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Contents of a tokenizer file, from ``folder`` or the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenized(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files and report each document as read back.

    Order is by doc_id, null ids last. Documents that share an id are all written,
    one after the other. A null text is empty and has the end id alone. The name of a
    special token in a text becomes that token, as the tokenizer reads it.
    """
    documents = with_row(docs, text_bytes())
    found = read_token_files(write_token_files(documents, folder, tokenizer_json, end_id))
    # A row for each document comes from few parts: without the hint it would be broadcast.
    return documents.select("row", "doc_id").join(found.hint("merge"), "row").drop("row")


def token_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's ids stand in the corpus's token files."""
    return tokenized(read_table(spark, tables, "documents"), new_scratch_dir(spark, "tokens"), tokenizer_text())
