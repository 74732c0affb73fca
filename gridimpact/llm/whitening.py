"""Whitening of embeddings: their leading components, each scaled to variance 1.

Tasks add up the sums of all vectors, then the products of the centred vectors; only these sums,
whose size depends on the number of dimensions alone, reach the driver. There the components of the
covariance are found, and every task projects its own vectors on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridimpact.llm.eigen import leading_components
from gridimpact.session import cut_lineage

SCALE, SHIFT = 1024, 100_000
"""Entries become whole numbers: floor(entry * SCALE) + SHIFT. Sums of them are exact."""

LARGEST = 2.0**40
"""Scaled entries from here on count as not finite."""

LEAST_SHARE = 1e-12
"""A component with less than this share of the variance is noise and is left out."""


def _usable(batch: pa.RecordBatch, dims: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and whole numbers of the usable vectors, for each length (or only for ``dims``)."""
    lists = batch.column(batch.num_columns - 1)
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE  # null becomes NaN
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]) if dims is None else [dims]:
        rows = np.flatnonzero(lengths == size)
        found = values[starts[rows][:, None] + np.arange(size)]
        good = (np.abs(found) < LARGEST).all(axis=1)
        yield rows[good], np.floor(found[good]).astype(np.int64) + SHIFT


def _lengths_and_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for rows, x in _usable(batch):
            if len(rows):
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + np.append(len(rows), x.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))], ["dims", "sums"])


def _covariance(vectors: DataFrame, dims: int, transform: Callable[[np.ndarray], np.ndarray], size: int, n: int) -> np.ndarray:
    """Covariance of the transformed vectors, whose mean is zero."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, x in _usable(batch, dims):
                centred = transform(x)
                total += centred.T @ centred
        row, column = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], ["i", "j", "total"])

    found = vectors.mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    i, j, total = (found[c].to_numpy() for c in ("i", "j", "total"))
    out = np.zeros((size, size))
    out[i, j] = out[j, i] = total / n
    return out


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """Project all vectors on their leading components and scale these to variance 1.

    Returns one row per vector and component (at most ``components``, numbered from 1 by falling
    variance): the id, ``component``, ``n`` (number of vectors), ``deviation`` (exact squared distance
    from the mean, times n squared; null where it exceeds a long), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the covariance of all whitened
    values is from the identity).

    Left out are vectors that are null, empty, or hold null or non-finite entries, and those of
    another length than most. Without any variance there are no components and no rows. Repeated
    vectors and ids count each time; other columns are ignored.
    """
    only = vectors.select(F.col(id_col), F.col(vector_col))
    sums = cut_lineage(only.select(vector_col).mapInArrow(_lengths_and_sums, "dims int, sums array<long>").select(
        "dims", F.posexplode("sums").alias("place", "value")).groupBy("dims", "place").agg(F.sum("value").alias("value")))
    schema = f"`{id_col}` {only.schema[0].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    most = sums.where("place = 0").orderBy(F.desc("value"), F.desc("dims")).first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dims, n = most.dims, most.value
    total = np.array([r.value for r in sums.where((F.col("dims") == dims) & (F.col("place") > 0)).orderBy("place").collect()])
    whole, part = total // n, total % n / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - part

    covariance = _covariance(only.select(vector_col), dims, centred, dims, n)
    variance = np.trace(covariance)
    values, axes = leading_components(covariance, components)
    kept = values > LEAST_SHARE * variance
    if not kept.any():
        return vectors.sparkSession.createDataFrame([], schema)
    values, scaled = values[kept], axes[:, kept] / np.sqrt(values[kept])
    k = len(values)
    identity_error = float(np.abs(_covariance(only.select(vector_col), dims, lambda x: centred(x) @ scaled, k, n) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _usable(batch, dims):
                away = (x - whole) * n - total % n
                rough = (away.astype(float) ** 2).sum(axis=1)
                deviation = pa.array((away**2).sum(axis=1), mask=rough > 9.2e18)
                again = np.repeat(np.arange(len(rows)), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows[again])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))), pa.array(np.full(len(again), n)),
                    deviation.take(pa.array(again)), pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(values / variance, len(rows))), pa.array(np.full(len(again), identity_error)),
                ], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return only.mapInArrow(project, schema)
