"""Score texts for toxicity, learned from confirmed toxic examples and texts that
nobody has judged.

Texts without a label are a mix of toxic and clean ones, so calling them all clean
would teach the wrong thing. The risk of calling a clean text toxic is instead
estimated from the unlabelled texts less their expected toxic share, and is not
allowed to fall below zero (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlink.llm.tables import appended, text_bytes
from acctlink.sources.tables import read_table

FEATURE_BITS = 20
#: Least evidence that makes a feature count, as the logarithm of a ratio.
LEAST_VALUE = 0.7
#: Most examples of each kind that are fitted on; every text is scored.
MAX_TOXIC = 4_000
MAX_UNLABELLED = 8_000
#: Distinct words whose scores a task remembers.
WORDS_HELD = 400_000
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TO_SPACES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def word_features(word: bytes) -> list[int]:
    """A word and its beginnings, which inflected forms share, as feature numbers."""
    parts = {word + b"$", *(word[:n] for n in (4, 5, 6, 7))}
    return [zlib.crc32(p) >> (32 - FEATURE_BITS) for p in parts]


def distinct_words(text: bytes) -> set[bytes]:
    return set(text.lower().translate(TO_SPACES).split())


def text_features(text: bytes) -> np.ndarray:
    """Feature numbers of all distinct words of a text."""
    found = [f for word in distinct_words(text) for f in word_features(word)]
    return np.array(found, np.int32)


class Model(NamedTuple):
    """Weight of each feature, and the score of a text that has none."""

    weights: np.ndarray
    bias: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, epochs: int = 30, rate: float = 0.5, decay: float = 1e-5, prudence: float = 5.0, seed: int = 5) -> Model:
    """Fit a linear model under the non-negative risk estimator.

    ``prior`` is the share of toxic texts among all. The loss is logistic, over
    batches that hold both kinds in proportion, with adaptive steps. A feature
    counts by how much more common it is in toxic texts, as a logarithm; ``prudence``
    imagined occurrences on both sides keep rare ones from mattering.
    """
    rng = np.random.default_rng(seed)
    size = 1 << FEATURE_BITS
    weights, bias = np.zeros(size), 0.0
    if not toxic or not unlabelled:
        return Model(weights.astype(np.float32), -5.0)
    in_toxic, in_rest = (np.bincount(np.concatenate([np.unique(t) for t in x]), minlength=size) for x in (toxic, unlabelled))
    value = np.log((in_toxic + prudence) / (in_rest * len(toxic) / len(unlabelled) + prudence))
    value[value < LEAST_VALUE] = 0
    toxic, unlabelled = ([x[value[x] > 0] for x in kind] for kind in (toxic, unlabelled))
    squares, bias_square = np.full(size, 1e-8), 1e-8
    batches = max(1, len(unlabelled) // 200)
    for _ in range(epochs):
        mine, theirs = rng.permutation(len(toxic)), rng.permutation(len(unlabelled))
        for k, u in enumerate(np.array_split(theirs, batches)):
            p = mine[k % len(mine) :: batches]
            batch = [toxic[i] for i in p] + [unlabelled[i] for i in u]
            score = np.array([weights[x] @ value[x] for x in batch]) + bias
            s, n = _sigmoid(score), len(p)
            as_clean = np.logaddexp(0, score)  # the loss of calling it clean
            if as_clean[n:].mean() >= prior * as_clean[:n].mean():
                push = np.concatenate((np.full(n, -prior / n), s[n:] / len(u)))
            else:
                push = np.concatenate((prior * (s[:n] - 1) / n, np.zeros(len(u))))
            slope = value * np.bincount(np.concatenate(batch), np.repeat(push, [len(x) for x in batch]), size)
            used = np.flatnonzero(slope)
            step = slope[used] + decay * weights[used]
            squares[used] += step**2
            weights[used] -= rate * step / np.sqrt(squares[used])
            bias_square += push.sum() ** 2
            bias -= rate * push.sum() / np.sqrt(bias_square)
    return Model((weights * value).astype(np.float32), float(bias))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, whose labels only serve to measure; null ids are not among them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on labelled toxic texts and on unlabelled ones.

    ``docs``: doc_id, text. ``labels``: doc_id, toxic (1 or 0); only those outside
    the held-out third are read. At most ``MAX_TOXIC`` and ``MAX_UNLABELLED`` texts
    are taken, by a hash of their ids, so what reaches the driver is bounded. The
    toxic share comes from all labels that may be read.
    """
    marks = labels.where(~is_held_out()).where("doc_id is not null and toxic is not null")
    share = marks.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = marks.where("toxic = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TOXIC)
    others = docs.where(~is_held_out()).where("doc_id is not null").select("doc_id").distinct()
    others = others.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(MAX_UNLABELLED)
    wanted = toxic.withColumn("is_toxic", F.lit(True)).union(others.withColumn("is_toxic", F.lit(False)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["is_toxic"], pa.array(found, pa.list_(pa.int32()))], ["doc_id", "is_toxic", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    examples = docs.select("doc_id", text_bytes()).join(F.broadcast(wanted), "doc_id")
    found = examples.mapInArrow(features, f"doc_id {kind}, is_toxic boolean, features array<int>")
    table = found.dropDuplicates(["doc_id", "is_toxic"]).orderBy("doc_id", "is_toxic").toArrow()
    sides: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for flag, values in zip(table["is_toxic"].to_pylist(), table["features"], strict=True):
        sides[flag].append(values.values.to_numpy())
    return fit(sides[True], sides[False], min(max(share, 1e-3), 0.5))


def score_texts(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """``doc`` (the ``keep`` columns) and ``score`` from 0 to 1, higher for toxic.

    Whole texts are read; a null or empty one gets the score of no evidence.
    """
    telling = np.flatnonzero(model.weights)
    weights = dict(zip(telling.tolist(), model.weights[telling].tolist(), strict=True))
    bias, known = model.bias, {}

    def add(texts: pa.Array) -> list[pa.Array]:
        sums = []
        for text in texts:
            total = bias
            for word in distinct_words(text.as_py()):
                value = known.get(word)
                if value is None:
                    if len(known) >= WORDS_HELD:
                        known.clear()
                    value = known[word] = sum(weights.get(f, 0.0) for f in word_features(word))
                total += value
            sums.append(total)
        return [pa.array(_sigmoid(np.array(sums, np.float64)), pa.float64())]

    return appended(docs, keep, add, "score double")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with a mark on those kept out of learning."""
    docs = read_table(spark, tables, "documents")
    scored = score_texts(docs, learn(docs, read_table(spark, tables, "labels")), ["doc_id"])
    return scored.select("doc.doc_id", is_held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
