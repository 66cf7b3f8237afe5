"""Whitening of embeddings by a singular value decomposition of the centred rows themselves.

The covariance matrix is never formed, as squaring would cost half of the digits. Tasks reduce their
centred rows block by block to one triangular factor each (QR), and the factors are reduced together,
a few at a time, until one stands for all rows. Householder reflections bring it to bidiagonal
form, the differential qd algorithm finds its singular values to full relative accuracy, and
twisted factorizations give the direction of each. Projecting the rows on them and dividing by
the spread gives whitened components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vector_search import vectors_of
from .words import saved

FAN_IN = 32
BLOCK_ROWS = 4096
EPS = np.finfo(float).eps
# Scaled components from here on are not whole numbers that doubles tell apart.
LARGEST = 2**52


def bidiagonalize(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, v) with r = u B v.T, where B has the diagonal a and b beside it, and u and v are orthogonal."""
    work, n = r.astype(float), r.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for i in range(n):
        w = reflector(work[i:, i])
        work[i:, i:] -= 2 * np.outer(w, w @ work[i:, i:])
        if i < n - 2:
            w = reflector(work[i, i + 1:])
            work[i:, i + 1:] -= 2 * np.outer(work[i:, i + 1:] @ w, w)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ w, w)
    return np.diag(work).copy(), np.diag(work, 1).copy(), v


def qd_eigenvalues(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values, falling, of the bidiagonal matrix with diagonal ``a`` and ``b`` beside it.

    Each sweep shifts the spectrum towards its smallest value, which then settles at the lower end.
    A shift that proves too large is given up for a quarter of it, and at last for none."""
    found, blocks = [], [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            small = [i for i, x in enumerate(e) if x <= EPS**2 * (moved + min(q[i], q[i + 1])) or x < 1e-300]
            if small:
                i = small[-1] + 1
                if i < len(q) - 1:
                    blocks.append((q[:i], e[:i - 1], moved))
                    q, e = q[i:], e[i:]
                    continue
            if len(q) == 1 or small:
                found.append(moved + q.pop())
                e = e[:len(q) - 1] if q else []
                continue
            # Near its end, the smallest eigenvalue is that of the last two rows.
            up = e[-2] if len(e) > 1 else 0.0
            x, y = q[-2] + up, q[-1] + e[-1]
            shift = (q[-2] * q[-1] + up * y) / ((x + y) / 2 + np.hypot((x - y) / 2, np.sqrt(q[-2] * e[-1])))
            while True:
                new_q, new_e, d = [], [], q[0] - shift
                for i, x in enumerate(e):
                    total = d + x
                    ratio = q[i + 1] / total if total > 0 else 0.0
                    new_q.append(total)
                    new_e.append(x * ratio)
                    d = (d * ratio if total > 0 else q[i + 1]) - shift
                    if d < 0:
                        break
                if d >= 0 or shift == 0:
                    break
                shift = shift / 4 if shift > EPS * (moved + q[-1]) else 0.0
            q, e, moved = [*new_q, max(d, 0.0)], new_e, moved + shift
    return np.array(sorted(found, reverse=True))


def singular_directions(a: np.ndarray, b: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit vectors (columns) that the bidiagonal matrix stretches by the roots of ``squares``, which fall.

    The matrix less a square is factored from both ends; the row where the two meet with the least
    remainder starts the vector. Where squares are so close that vectors would lean on each other, they are
    set at right angles, and a vector that adds nothing new starts from the next best row."""
    n, scale = len(a), max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) or 1.0
    a = np.where(np.abs(a) < EPS**2 * scale, EPS**2 * scale, a)
    least = EPS**3 * scale * scale
    nonzero = lambda x: x if abs(x) > least else least
    out = np.zeros((n, len(squares)))
    for k, square in enumerate(squares):
        down, up = np.zeros(n), np.zeros(n)  # the factors' entries beside the diagonal, from above and from below
        rest = np.full(n, square)
        s, p = -square, a[-1]**2 - square
        for i in range(n - 1):
            rest[i] += s
            pivot = nonzero(s + a[i]**2)
            down[i] = a[i] * b[i] / pivot
            s = down[i] * (b[i] / a[i]) * s - square
        rest[-1] += s
        for i in range(n - 1, 0, -1):
            rest[i] += p
            pivot = nonzero(b[i - 1]**2 + p)
            up[i - 1] = a[i - 1] * b[i - 1] / pivot
            p = p * a[i - 1]**2 / pivot - square
        rest[0] += p
        close = [j for j in range(k) if squares[j] - square <= 1e-3 * squares[j]]
        best = -1.0
        for start in np.argsort(np.abs(rest), kind="stable"):
            z = np.zeros(n)
            z[start] = 1.0
            for i in range(start - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(start, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out[:, close] @ (out[:, close].T @ z)
            new = np.linalg.norm(z)
            if new > best:
                best, out[:, k] = new, z / (new or 1.0)
            if new > 0.1:
                break
    return out


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(squares, directions): all squared singular values of the triangular factor ``r``, falling, and the unit
    vectors (columns) of the first ``most``."""
    a, b, v = bidiagonalize(r)
    squares = qd_eigenvalues(a, b)
    return squares, v @ singular_directions(a, b, squares[:most])


def _triangle(rows: np.ndarray) -> np.ndarray:
    """Triangular factor of ``rows``, square whatever their number."""
    dim = rows.shape[1]
    return np.linalg.qr(np.vstack([rows, np.zeros((max(0, dim - len(rows)), dim))]), "r")


def _factors_together(factors: DataFrame) -> DataFrame:
    def reduce(key: tuple, table: pa.Table) -> pa.Table:
        dim, group = (k.as_py() for k in key)
        r = np.zeros((0, dim))
        for cells in table["r"]:
            r = _triangle(np.vstack([r, np.frombuffer(cells.as_py()).reshape(dim, dim)]))
        return pa.table({"dim": [dim], "part": [group], "r": [r.tobytes()]})

    return factors.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("dim", "part").applyInArrow(reduce, factors.schema)


def whitened_vectors(vectors: DataFrame, components: int = 8, scale: float = 1024, shift: int = 100_000,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The first ``components`` whitened components of every vector, fitted on all of them.

    Components count as floor(scale * x) + shift. Returns one row per vector and component (fewer if
    vectors are shorter): vec_id, component (from 1, by falling variance), n (vectors in the fit),
    deviation (n times the vector less the sum of all, squared and summed; NULL if a long cannot hold it), whitened,
    explained (share of the total variance) and identity_error (how far the covariance of whitened is from the
    identity, at most). A component in which nothing varies has whitened NULL. Vectors that are NULL, hold NULL or a
    number that is not finite, or one too large to count exactly, are left out; repeated rows count each time.
    Vectors of different length are fitted apart. The driver holds sums and one triangular factor per length.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector_column)

    def counted(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for dim, (rows, cells) in vectors_of(batch[1]).items():
            x = np.floor(cells * scale) + shift
            fits = (np.abs(x) < LARGEST).all(1)
            if dim and fits.any():
                yield dim, rows[fits], x[fits].astype(np.int64)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, rows, x in counted(batch):
                # Added in two halves, which no batch can overflow.
                sums = [len(rows), *(int(high) * 2**26 + int(low) for high, low in zip((x >> 26).sum(0), (x & (2**26 - 1)).sum(0)))]
                yield pa.RecordBatch.from_pydict({"dim": [dim] * (dim + 1), "at": list(range(dim + 1)), "total": list(map(str, sums))})

    sums = named.mapInArrow(add_up, "dim long, at long, total string").groupBy("dim", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals: dict[int, list[int]] = {}
    for r in sums.orderBy("dim", "at").collect():
        totals.setdefault(r["dim"], []).append(int(r["total"]))

    def centred(dim: int, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n * x - sums as whole numbers, and x less the mean."""
        n, *total = totals[dim]
        far = n * (int(np.abs(x).max(initial=0)) + max(map(abs, total)) // n + 1) >= 2**62
        whole = n * x.astype(object if far else np.int64) - np.array(total, object if far else np.int64)
        return whole, (whole / n).astype(float)

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for dim, _, x in counted(batch):
                for i in range(0, len(x), BLOCK_ROWS):
                    rows = centred(dim, x[i:i + BLOCK_ROWS])[1]
                    held[dim] = _triangle(np.vstack([held[dim], rows]) if dim in held else rows)
        for dim, r in held.items():
            yield pa.RecordBatch.from_pydict({"dim": [dim], "r": [r.tobytes()]})

    factors = named.mapInArrow(factor, "dim long, r binary").withColumn("part", F.spark_partition_id().cast("long"))
    factors = saved(factors.select("dim", "part", "r"), "factors")
    parts = (factors.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        factors, parts = saved(_factors_together(factors), "factors"), -(-parts // FAN_IN)
    fits = {}
    for r in factors.collect():
        dim, n = r["dim"], totals[r["dim"]][0]
        squares, directions = principal_directions(np.frombuffer(r["r"]).reshape(dim, dim), components)
        spread = np.sqrt(squares[:components] / n)
        varies = spread > EPS * max(dim, 8) * spread[0]
        fits[dim] = directions[:, varies] / spread[varies], (squares[:components] / (squares.sum() or 1.0)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, rows, x in counted(batch):
                whole, rest = centred(dim, x)
                if whole.dtype == object or float(np.square(whole.astype(float)).sum(1).max(initial=0)) >= 2**62:
                    squares = [sum(int(v)**2 for v in row) for row in whole]
                    squares = [s if s < 2**63 else None for s in squares]
                else:
                    squares = np.square(whole).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch[0].take(pa.array(rows)), pa.array([dim] * len(rows), pa.int64()), pa.array(squares, pa.int64()),
                     pa.array(list(rest @ fits[dim][0]), pa.list_(pa.float64()))], ["vec_id", "dim", "deviation", "whitened"])

    rows = saved(named.mapInArrow(project, "vec_id long, dim long, deviation long, whitened array<double>"), "whitened")
    wide = range(components)
    moments = rows.groupBy("dim").agg(*[F.avg(F.get("whitened", F.lit(i))).alias(f"m{i}") for i in wide],
                                      *[F.avg(F.get("whitened", F.lit(i)) * F.get("whitened", F.lit(j))).alias(f"m{i}_{j}") for i in wide for j in range(i + 1)])
    off = {r["dim"]: max([abs(r[f"m{i}_{j}"] - r[f"m{i}"] * r[f"m{j}"] - (i == j)) for i in wide for j in range(i + 1) if r[f"m{i}_{j}"] is not None], default=0.0)
           for r in moments.collect()}
    table = spark.createDataFrame([(dim, totals[dim][0], explained, off.get(dim, 0.0)) for dim, (_, explained) in fits.items()],
                                  "dim long, n long, shares array<double>, identity_error double")
    out = rows.join(F.broadcast(table), "dim").select("vec_id", "n", "deviation", "whitened", "identity_error", F.posexplode("shares").alias("at", "explained"))
    return out.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.get("whitened", "at").alias("whitened"), "explained", "identity_error")
