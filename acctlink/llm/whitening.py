"""Whiten embeddings: directions without correlation, each of variance 1.

The centred vectors are never multiplied into a covariance matrix, which would lose half
the digits. Blocks of rows are reduced by QR factorization, and their triangles again,
until one triangle R is left for the whole table. Its singular values and right singular
vectors give the directions:

1. Householder reflections turn R into a bidiagonal matrix.
2. The shifted quotient-difference algorithm (dqds) finds all singular values, small ones
   as accurately as large ones.
3. For each of the largest, a twisted factorization of the squared bidiagonal matrix gives
   its direction, which the reflections carry back.

Only R, whose size is that of one vector squared, is ever on one machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlink.llm.tables import stored
from acctlink.sources.tables import read_table

#: Triangles that one task reduces to one.
TRIANGLES = 32
#: Part of the largest value under which a squared entry counts as this part.
NEGLIGIBLE = 1e-36
EPSILON = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right reflections V, so that U' A V is bidiagonal."""
    a, size = matrix.copy(), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 1:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(q: list[float], e: list[float]) -> np.ndarray:
    """All eigenvalues of B'B by dqds, falling; ``q`` and ``e`` are the squared diagonal
    and superdiagonal of B, all above 0.

    A shift that is too large shows as a negative value and is tried again smaller. The
    last value is done once its coupling to the others is below rounding.
    """
    q, e, taken, found = list(q), list(e), 0.0, []

    def transformed(shift: float) -> tuple[list[float], list[float], float]:
        new_q, new_e, d = [], [], q[0] - shift
        for k, coupling in enumerate(e):
            if d < 0:
                break
            new_q.append(d + coupling)
            ratio = q[k + 1] / new_q[-1]
            new_e.append(coupling * ratio)
            d = d * ratio - shift
        return [*new_q, d], new_e, d

    while q:
        if len(q) == 1 or e[-1] <= EPSILON**2 * (taken + q[-1]):
            found.append(taken + q.pop())
            e = e[:-1]
            continue
        # Smaller eigenvalue of the last two rows, a little lowered.
        a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
        middle = (a + b) / 2
        shift = max(0.0, (a * b - c) / (middle + np.hypot((a - b) / 2, c**0.5)) * (1 - 1e-8))
        new_q, new_e, last = transformed(shift)
        while last < 0:
            # A shift that fails only in the last place, lowered by what it lacks, is nearly exact.
            shift = max(0.0, shift + last if len(new_q) == len(q) and shift + last < shift else shift / 4)
            shift = 0.0 if shift < NEGLIGIBLE * taken else shift
            new_q, new_e, last = transformed(shift)
        q, e, taken = new_q, new_e, taken + shift
    return np.sort(found)[::-1]


def twisted_vectors(q: np.ndarray, e: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit eigenvectors of B'B for one eigenvalue, the most certain first.

    B'B less the eigenvalue is factorized from the top and from the bottom; where the two
    meet with the smallest remainder, the eigenvector follows without cancellation.
    """
    size, tiny = len(q), NEGLIGIBLE * max(q.max(), value)
    top, down, bottom, up = np.zeros(size), np.zeros(size - 1), np.zeros(size), np.zeros(size - 1)
    top[0], bottom[-1] = -value, q[-1] - value
    root = np.sqrt(q[:-1] * e)  # off-diagonal entries
    root[root <= 4 * size * EPSILON * value] = 0.0  # blocks that rounding separates
    for k in range(size - 1):
        pivot = top[k] + q[k] or tiny
        down[k] = root[k] / pivot
        top[k + 1] = e[k] * (top[k] / pivot if root[k] else 1.0) - value
    for k in range(size - 2, -1, -1):
        pivot = e[k] + bottom[k + 1] or tiny
        up[k] = root[k] / pivot
        bottom[k] = q[k] * (bottom[k + 1] / pivot if root[k] else 1.0) - value
    for twist in np.argsort(np.abs(top + bottom + value), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1.0
        for k in range(twist - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(twist, size - 1):
            z[k + 1] = -up[k] * z[k]
        yield z / np.linalg.norm(z)


def principal_directions(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``triangle``, at most ``most``, and their
    right singular vectors as columns. Values that are 0 to rounding are left out."""
    diagonal, above, right = bidiagonal(triangle)
    largest = max((diagonal**2).max(initial=0.0), (above**2).max(initial=0.0))
    if not largest:
        return np.zeros(0), np.zeros((len(triangle), 0))
    q, e = (np.maximum(x**2, NEGLIGIBLE * largest) for x in (diagonal, above))
    values = squared_singular_values(q.tolist(), e.tolist())
    values = values[values > values[0] * (len(q) * EPSILON) ** 2][:most]
    found: list[np.ndarray] = []
    middle, beside = q + np.r_[0.0, e], np.sqrt(q[:-1] * e)  # B'B

    def solves(z: np.ndarray, value: float) -> bool:
        rest = (middle - value) * z + np.r_[beside * z[1:], 0.0] + np.r_[0.0, beside * z[:-1]]
        return np.linalg.norm(rest) < 1e-10 * values[0]

    for value in values:
        # Equal eigenvalues share a plane: take what other twists add to the vectors so far.
        for z in twisted_vectors(q, e, value):
            for _ in range(2):
                z = z - sum((np.dot(z, y) * y for y in found), np.zeros(len(q)))
            if (length := np.linalg.norm(z)) > 1e-3 and solves(z / length, value):
                found.append(z / length)
                break
    # B'B was taken with positive off-diagonal entries; signs of B come back here.
    signs = np.cumprod(np.r_[1.0, np.where(diagonal[:-1] * above < 0, -1.0, 1.0)])
    vectors = right @ (signs[:, None] * np.array(found).T)
    return values[: len(found)], vectors * np.sign(vectors[np.abs(vectors).argmax(0), range(len(found))])


def fixed_point(vectors: pa.Array, width: int) -> np.ndarray:
    """Entries in steps of 1/1024, moved up by 100000, as whole numbers."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(1024 * entries).astype(np.int64).reshape(-1, width) + 100_000


def _triangle(blocks: Iterator[np.ndarray], width: int) -> np.ndarray:
    """The triangle of all rows of the blocks, which are reduced one after another."""
    return reduce(lambda r, block: np.linalg.qr(np.vstack((r, block)), mode="r"), blocks, np.zeros((0, width)))


def _reduced(source: DataFrame, blocks: Callable[[pa.RecordBatch], np.ndarray], width: int) -> DataFrame:
    """One triangle for each partition of ``source``, as ``entries``."""

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = _triangle((blocks(b) for b in batches if b.num_rows), width)
        if len(triangle):
            yield pa.RecordBatch.from_arrays([pa.array([triangle.ravel()], pa.list_(pa.float64()))], ["entries"])

    return source.mapInArrow(reduce_rows, "entries array<double>")


def whiten(vectors: DataFrame, width: int, most: int = 8) -> DataFrame:
    """``vectors`` (vec_id, embedding of ``width`` finite entries) along their ``most``
    strongest directions, scaled to variance 1.

    Entries count in steps of 1/1024. Returns vec_id, ``component`` (from 1), ``n`` (all
    vectors), ``deviation`` (sum of (n * entry - total of the entry)^2, exact; null beyond
    a long), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the results' covariance is from the identity). Vectors
    that vary in fewer directions, as one vector alone, have fewer components or none.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            x = fixed_point(batch["embedding"], width)
            n, total = n + len(x), total + x.sum(0)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n] * width, "place": range(width), "total": total})

    parts = vectors.select("embedding").mapInArrow(sums, "n long, place long, total long")
    by_place = parts.groupBy("place").agg(F.sum("n"), F.count("*"), F.sum("total")).orderBy("place").collect()  # one row an entry
    if not by_place:
        return _no_rows(vectors)
    n, tasks, total = by_place[0][1], by_place[0][2], np.array([r[3] for r in by_place])

    def apart(batch: pa.RecordBatch) -> np.ndarray:
        """``n`` times the centred entries, without rounding."""
        return n * fixed_point(batch["embedding"], width) - total

    triangles = _reduced(vectors.select("embedding"), lambda batch: apart(batch) / n, width)
    while tasks > 1:
        tasks = -(-tasks // TRIANGLES)
        triangles = _reduced(triangles.repartition(tasks), lambda b: b["entries"].flatten().to_numpy().reshape(-1, width), width)
    last = np.array(triangles.first()[0]).reshape(-1, width)
    square = np.vstack((last, np.zeros((width - len(last), width)))) / n**0.5
    values, directions = principal_directions(square, most)
    if not len(values):
        return _no_rows(vectors)
    scaled, shares = directions / np.sqrt(values), (values / (square**2).sum()).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = apart(batch)
            exact = (centred**2).sum(1)
            fits = (centred.astype(float) ** 2).sum(1) < 2.0**63
            white = pa.array((centred / n @ scaled).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(exact, mask=~fits), white], ["vec_id", "deviation", "white"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    projected = stored(vectors.select("vec_id", "embedding").mapInArrow(project, f"vec_id {kind}, deviation long, white array<double>"), "whitened")
    rows = range(len(values))
    centre = projected.agg(*[F.avg(F.col("white")[i]) for i in rows]).first()
    products = [F.avg((F.col("white")[i] - centre[i]) * (F.col("white")[j] - centre[j])) - float(i == j) for i in rows for j in range(i + 1)]
    error = float(np.abs(projected.agg(*products).first()).max())
    shares_of = F.array(*map(F.lit, shares))
    return projected.select("vec_id", "deviation", F.posexplode("white").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares_of[F.col("k")].alias("explained"), F.lit(error).alias("identity_error")
    )


def _no_rows(vectors: DataFrame) -> DataFrame:
    return vectors.limit(0).selectExpr("vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors whose entries are all finite numbers."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.select("vec_id", "embedding").where(F.coalesce((F.size("embedding") > 0) & finite, F.lit(False)))


def whiten_all(vectors: DataFrame, most: int = 8) -> DataFrame:
    """``whiten`` for the usable vectors of a table, those of each length apart.

    Null and empty vectors, and those with null or non-finite entries, are left out.
    Vectors may share an id; each has its rows.
    """
    usable = usable_vectors(vectors)
    widths = [r[0] for r in usable.select(F.size("embedding").alias("width")).distinct().orderBy("width").collect()]
    parts = [whiten(usable.where(F.size("embedding") == width), width, most) for width in widths]
    return reduce(DataFrame.unionByName, parts) if parts else _no_rows(usable)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings along their eight strongest directions, without correlation."""
    return whiten_all(read_table(spark, tables, "embeddings"))
