"""Whitening of embedding vectors by an incrementally kept eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of the scatter of the vectors
it has seen.  New vectors enter as centred rank-one updates: the new eigenvalues
are the roots of a secular equation, and directions that an update does not touch
are left out of it (deflation).  A batch of vectors is first reduced to a triangle
with the same scatter, so that it costs as many updates as there are dimensions.
The spectra of the tasks are combined by rank-one updates too, a few at a time in
several levels.  They span the space for a last pass over all vectors, which
projects the covariance on them and solves what is left (Rayleigh-Ritz): the
result is exact to double precision, whatever the updates have rounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus

#: Partial results combined by one task, and levels of that: enough for a million tasks.
FAN_IN, LEVELS = 32, 4

_EPS = np.finfo(float).eps
_PART = "dims int, node long, n long, sums array<double>, values array<double>, matrix array<double>"


class Spectrum(NamedTuple):
    """Scatter of ``n`` vectors around their mean, as eigenvalues and eigenvectors (columns)."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


class Whitening(NamedTuple):
    """What :func:`fit_whitening` learns."""

    n: int                  #: vectors
    sums: np.ndarray        #: their sum in each dimension
    components: np.ndarray  #: unit eigenvectors of the covariance as columns, largest first
    variances: np.ndarray   #: eigenvalue of each component
    total: float            #: sum of all eigenvalues
    error: float            #: largest entry of the whitened vectors' covariance minus the identity


def finite(vector: Column) -> Column:
    """The array is not null and holds neither nulls nor NaN or infinite entries."""
    return vector.isNotNull() & ~F.exists(
        vector, lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v.cast("double")) == float("inf")))


def fit_whitening(vectors: DataFrame, count: int = 8) -> Whitening | None:
    """Learn the ``count`` components with the largest variance from all ``vectors``.

    Needs a column ``vector``, an array of numbers; other columns are ignored.
    Vectors that are null, empty or hold null, NaN or infinite entries are left
    out, and so are those of another length than most (of two equally frequent
    lengths the larger counts).  Directions without variance are no components, so
    there can be fewer than ``count``, and none for vectors that are all equal.
    Without any vector the result is null.
    """
    vectors = vectors.select(F.col("vector").cast("array<double>").alias("vector")).where(
        finite(F.col("vector")) & (F.size("vector") > 0))
    spectra = _combined(vectors.mapInArrow(_spectra, _PART), _merge_spectra)
    best = spectra.orderBy(F.desc("n"), F.desc("dims")).first()
    if best is None:
        return None
    n, sums = best.n, np.array(best.sums)
    basis = np.linalg.qr(np.array(best.matrix).reshape(best.dims, best.dims))[0]
    inner = _scatter(vectors, sums / n, basis) / n
    values, turn = np.linalg.eigh(inner)
    order = np.argsort(-values, kind="stable")[:count]
    order = order[values[order] > 64 * best.dims * _EPS * max(values.max(), (sums / n).dot(sums / n) * _EPS)]
    components, variances = basis @ turn[:, order], values[order]
    components *= np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(order))])
    error = 0.0
    if len(order):
        white = _scatter(vectors, sums / n, components / np.sqrt(variances)) / n
        error = float(np.abs(white - np.eye(len(order))).max())
    return Whitening(n, sums, components, variances, float(np.trace(inner)), error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Project every vector on the components, each scaled to variance one.

    ``vectors`` needs ``vec_id`` and ``vector``.  Returns ``vec_id``, ``vector`` and
    ``whitened`` (array of double, one for each component) for the rows that
    :func:`fit_whitening` takes; repeated rows stay repeated.
    """
    mean, scaled = model.sums / model.n, model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = (_rows(batch["doubles"], len(mean)) - mean) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], _lists(white)], ["vec_id", "vector", "whitened"])

    taken = vectors.select("vec_id", "vector", F.col("vector").cast("array<double>").alias("doubles")).where(
        finite(F.col("vector")) & (F.size("vector") == len(mean)))
    kinds = {f.name: f.dataType.simpleString() for f in taken.schema}
    return taken.mapInArrow(
        project, f"vec_id {kinds['vec_id']}, vector {kinds['vector']}, whitened array<double>")


def updated(spectrum: Spectrum, row: np.ndarray) -> Spectrum:
    """The spectrum after adding the outer product of ``row`` with itself."""
    values, vectors = spectrum.values, spectrum.vectors
    z = row @ vectors
    order = np.argsort(values, kind="stable")
    values, vectors, z = values[order], vectors[:, order], z[order]
    size = max(values[-1], z @ z)
    if size == 0:
        return spectrum
    # Equal eigenvalues: turn their directions so that the update touches only the last one.
    start = np.flatnonzero(np.diff(values, prepend=-np.inf) > 8 * _EPS * size)
    for a, b in zip(start, np.append(start[1:], len(values))):
        if b - a > 1 and np.any(z[a:b - 1]):
            mirror, length = z[a:b].copy(), np.linalg.norm(z[a:b])
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
            z[a:b - 1], z[b - 1] = 0, -np.copysign(length, z[b - 1])
    touched = np.flatnonzero(np.abs(z) > _EPS * np.sqrt(size))
    if len(touched):
        d = values[touched]
        from_pole, pole = secular_roots(d, z[touched] ** 2)
        gaps = (d[:, None] - d[pole]) - from_pole  # pole i minus root j, without cancellation
        # The update whose exact roots these are: its eigenvectors are orthogonal.
        ratio = -gaps / np.where(np.eye(len(d), dtype=bool), 1, d[:, None] - d)
        exact = np.sqrt(np.abs(ratio.prod(axis=1)))
        turn = np.copysign(exact, z[touched])[:, None] / gaps
        turn /= np.linalg.norm(turn, axis=0)
        values[touched] = d[pole] + from_pole
        vectors[:, touched] = vectors[:, touched] @ turn
    return spectrum._replace(values=values, vectors=vectors)


def secular_roots(d: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weight / (d - x))``, one above each of the ascending poles ``d``.

    Each is returned as its distance from the nearer pole and that pole's number,
    since the root itself can round to the pole.
    """
    k = np.arange(len(d))
    upper = np.append(d[1:], d[-1] + weight.sum())
    half = (upper - d) / 2
    at_middle = 1 + (weight / ((d - d[:, None]) - half[:, None])).sum(axis=1)
    pole = np.where((at_middle >= 0) | (k == len(d) - 1), k, np.minimum(k + 1, len(d) - 1))
    poles = d - d[pole][:, None]  # one row for each root, seen from its own pole
    low = np.where(pole > k, -half, np.where(at_middle >= 0, 0, half))
    high = np.where(pole > k, 0, np.where(at_middle >= 0, half, upper - d))
    left = k <= k[:, None]
    near, far = poles[k, k], poles[k, np.minimum(k + 1, len(d) - 1)]
    far = np.where(k == len(d) - 1, np.inf, far)
    x = (low + high) / 2
    for _ in range(80):
        part = weight / (poles - x[:, None])
        f = 1 + part.sum(axis=1)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        # Replace the sums on either side by one term each that has their value and slope.
        slope = part / (poles - x[:, None])
        a, b = near - x, far - x
        s = (slope * left).sum(axis=1)
        t = (slope * ~left).sum(axis=1)
        with np.errstate(all="ignore"):
            c = f - a * s - np.where(np.isinf(b), 0, b * t)
            # c + a*a*s / (a - step) + b*b*t / (b - step) = 0, or without the second term
            p, q = a * a * s, np.where(np.isinf(b), 0, b * b * t)
            b = np.where(np.isinf(b), 0, b)
            lin, const = c * (a + b) + p + q, c * a * b + p * b + q * a
            root = np.sqrt(np.maximum(lin * lin - 4 * c * const, 0))
            step = np.where(lin > 0, 2 * const / (lin + root), (lin - root) / (2 * c))
            step = np.where(q == 0, a + p / c, step)
        new = x + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = np.abs(new - x) <= 4 * _EPS * np.abs(new)
        x = new
        if done.all():
            break
    return x, pole


def _added(spectrum: Spectrum, n: int, sums: np.ndarray, triangle: np.ndarray) -> Spectrum:
    """Add ``n`` vectors with this sum whose scatter is that of the rows of ``triangle``."""
    if spectrum.n:
        apart = sums / n - spectrum.sums / spectrum.n
        triangle = np.vstack([triangle, apart * np.sqrt(n * (spectrum.n / (n + spectrum.n)))])
    for row in triangle:
        spectrum = updated(spectrum, row)
    return spectrum._replace(n=spectrum.n + n, sums=spectrum.sums + sums)


def _empty(dims: int) -> Spectrum:
    return Spectrum(0, np.zeros(dims), np.zeros(dims), np.eye(dims))


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spectrum of a task's vectors, one for each length."""
    found: dict[int, Spectrum] = {}
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
        for dims in np.unique(lengths).tolist():
            rows = _rows(batch["vector"].filter(pa.array(lengths == dims)), dims)
            triangle = np.linalg.qr(rows - rows.mean(axis=0), mode="r")
            found[dims] = _added(found.get(dims) or _empty(dims), len(rows), rows.sum(axis=0), triangle)
    yield from _parts(TaskContext.get().partitionId(), found)


def _merge_spectra(parts: pa.Table) -> Spectrum:
    merged = None
    for part in parts.to_pylist():
        dims = part["dims"]
        one = Spectrum(part["n"], np.array(part["sums"]), np.array(part["values"]),
                       np.array(part["matrix"]).reshape(dims, dims))
        merged = one if merged is None else _added(
            merged, one.n, one.sums, (one.vectors * np.sqrt(np.maximum(one.values, 0))).T)
    return merged


def _parts(node: int, found: dict[int, Spectrum]) -> Iterator[pa.RecordBatch]:
    for dims, part in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([dims], pa.int32()), pa.array([node]), pa.array([part.n]),
             _lists(part.sums[None]), _lists(part.values[None]), _lists(part.vectors.reshape(1, -1))],
            ["dims", "node", "n", "sums", "values", "matrix"])


def _combined(parts: DataFrame, merge: Callable[[pa.Table], Spectrum]) -> DataFrame:
    """Merge the tasks' parts of each length, a few at a time, until one is left."""
    def few(group: pa.Table) -> pa.Table:
        node, dims = group["node"][0].as_py() // FAN_IN, group["dims"][0].as_py()
        return pa.Table.from_batches(_parts(node, {dims: merge(group)}))

    for _ in range(LEVELS):
        parts = parts.groupBy("dims", F.expr(f"node div {FAN_IN}")).applyInArrow(few, _PART)
    return parts


def _scatter(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum over all vectors of their centred projection's outer product with itself."""
    dims, width = basis.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = (_rows(batch["vector"], dims) - mean) @ basis
            total += part.T @ part
        yield from _parts(TaskContext.get().partitionId(), {width: Spectrum(0, mean[:0], mean[:0], total)})

    def add(parts: pa.Table) -> Spectrum:
        sums = sum(np.array(part) for part in parts["matrix"].to_pylist())
        return Spectrum(0, mean[:0], mean[:0], sums)

    parts = vectors.where(F.size("vector") == dims).mapInArrow(project, _PART)
    return np.array(_combined(parts, add).first().matrix).reshape(width, width)


def _rows(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(rows, float).ravel())


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Whitened components of the whole table ``embeddings``, in whole steps of 1/1024.

    The whole numbers make sums exact: ``deviation`` is the squared distance from
    the mean times the squared number of vectors (null where 64 bits cannot hold it).
    """
    steps = read_corpus(spark, root, "embeddings").where(finite(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.try_add(
            F.floor(c.cast("double") * 1024), F.lit(100_000))).alias("vector"))
    model = fit_whitening(steps)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    sums = F.lit([int(s) for s in model.sums]).cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n), x), s))
    shares = F.lit((model.variances / model.total).tolist())
    return whiten(steps, model).select(
        "vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda a, v: F.try_add(a, F.try_multiply(v, v)))
        .alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.error).alias("identity_error"))
