"""Whitening of embeddings with an exact covariance from bit-sliced cross-products.

1. Entries become integers. Every block of vectors is shifted to start at
   zero in each dimension and cut into bit planes, and the bits of 64 vectors
   are packed into one word. The cross-product of two dimensions is then a
   weighted sum of bit counts: planes a and b contribute 2^(a+b) times the
   bits that both have set.
2. The shift is undone in whole numbers, and Spark adds up the blocks.
3. The covariance is centred as an integer matrix, so nothing cancels, and
   only then handed to the eigenvalue solver.

What reaches the driver is one square matrix of the dimensions, whatever the
number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
LARGEST = 2**50
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What was learned: ``n`` vectors, their sums, and the components (columns) with their eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly: ``n`` times each vector's distance from the mean."""
        room = self.n * max(int(np.abs(x).max(initial=0)), 1) * 2
        return x * self.n - self.sums.astype(np.int64) if room < 2**62 else x.astype(object) * self.n - self.sums

    def project(self, deviations: np.ndarray) -> np.ndarray:
        """Whitened coordinates; 0 on components without variance."""
        spread = np.sqrt(self.variances)
        return (deviations.astype(float) / self.n) @ np.divide(self.components, spread, out=np.zeros_like(self.components), where=spread > 0)


def integers(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and their entries as integers, one row each."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(sizes)), sizes)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False)
    usable[row[~np.isfinite(flat)]] = False
    out = np.zeros((len(sizes), dims))
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.where(np.isfinite(flat), flat, 0)
    kept = np.flatnonzero(usable)
    return kept, np.clip(np.floor(out[kept] * SCALE), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact ``x.T @ x`` of an integer matrix, from bit counts; entries are Python integers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = np.zeros((dims, -(-rows // 64) * 64), np.int64)
    shifted[:, :rows] = (x - low).T
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.concatenate([np.packbits((shifted >> b & 1).astype(bool), axis=1).view(np.uint64) for b in range(bits)])
    counts = np.zeros((len(planes), len(planes)), np.int64)
    for p, plane in enumerate(planes):
        counts[p, p:] = np.bitwise_count(planes[p:] & plane).sum(axis=1, dtype=np.int64)
    counts = np.triu(counts) + np.triu(counts, 1).T
    number = np.int64 if 2 * bits + rows.bit_length() < 62 else object
    weights = np.array([1 << b for b in range(bits)], number)
    counts = counts.reshape(bits, dims, bits, dims).astype(number)
    products = (counts * weights[:, None, None, None] * weights[:, None]).sum(axis=(0, 2)).astype(object)
    low, sums = low.astype(object), shifted.astype(number).sum(axis=1).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _scatter(dims: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per dimension and task: vectors, sum, and cross-products with every dimension."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                _, x = integers(batch.column(0).slice(at, BLOCK_ROWS), dims)
                if len(x):
                    n, sums, products = n + len(x), sums + x.sum(axis=0).astype(object), products + cross_products(x)
        if n:
            number = pa.decimal128(38, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(dims), pa.int32()),
                    pa.array([n] * dims, pa.int64()),
                    pa.array([Decimal(s) for s in sums], number),
                    pa.array([[Decimal(p) for p in line] for line in products], pa.list_(number)),
                ],
                ["dim", "n", "total", "products"],
            )

    return scatter


def fit(embeddings: DataFrame, components: int = 8) -> Whitening | None:
    """Learn a whitening from all usable vectors, or None if there are none or they have no entries."""
    dims = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0
    if dims < 1:
        return None
    blocks = embeddings.select("embedding").mapInArrow(_scatter(dims), "dim int, n long, total decimal(38,0), products array<decimal(38,0)>")
    cells = blocks.select("dim", "n", "total", F.posexplode("products").alias("other", "product"))
    found = cells.groupBy("dim", "other").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("product").alias("product")).toPandas()
    if found.empty:
        return None
    n, sums, products = int(found.n[0]), np.zeros(dims, object), np.zeros((dims, dims), object)
    for dim, other, total, product in zip(found.dim, found.other, found.total, found["product"]):
        sums[dim], products[dim, other] = int(total), int(product)
    centred = (n * products - np.outer(sums, sums)).astype(float) / n / n
    values, vectors = np.linalg.eigh(centred)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    noise = dims * np.finfo(float).eps * max(values[0], 0)
    return Whitening(n, sums, vectors, np.where(values > noise, values, 0), float(np.trace(centred)))


def identity_error(embeddings: DataFrame, learned: Whitening) -> float:
    """Largest difference between the covariance of all whitened vectors and the identity.

    Components without variance cannot be whitened and are left out.
    """
    size, dims = len(learned.variances), len(learned.sums)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = learned.project(learned.deviations(integers(batch.column(0), dims)[1]))
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["cell", "part"])

    cells = embeddings.select("embedding").mapInArrow(spread, "cell int, part double").groupBy("cell").agg(F.sum("part")).collect()
    covariance = np.zeros(size * size)
    for cell, total in cells:
        covariance[cell] = total / learned.n
    return float(np.abs(covariance.reshape(size, size) - np.diag(learned.variances > 0)).max())


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of every usable vector on the leading ``components``.

    ``embeddings`` has ``vec_id`` and ``embedding`` (an array of numbers);
    other columns are ignored. Vectors that are null or hold a null or
    non-finite entry are left out. Where lengths differ, missing entries
    count as 0. Entries become ``floor(1024 * entry) + 100000``; beyond
    2^40 in size they count as 2^40.

    Returns one row per vector and component, numbered from 1 by falling
    variance: ``vec_id``, ``component``, ``n`` (vectors learned from),
    ``deviation`` (the exact sum of squares of n times the distance from the
    mean; null from 10^38 on), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (of the function of that name). On a component without
    variance, as when all vectors are equal, ``whitened`` and ``explained``
    are 0. No usable vectors give an empty result.
    """
    rows = embeddings.select("embedding", "vec_id")
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    learned = fit(rows, components)
    if learned is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(rows, learned)
    size, dims = len(learned.variances), len(learned.sums)
    explained = learned.variances / (learned.total_variance or 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                kept, x = integers(batch.column(0), dims)
                apart = learned.deviations(x)
                exact = apart if int(np.abs(apart).max(initial=0)) ** 2 * dims < 2**62 else apart.astype(object)
                squares = [Decimal(int(s)) if s < 10**38 else None for s in (exact * exact).sum(axis=1)]
                each = np.repeat(np.arange(len(kept)), size)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).take(pa.array(kept[each])),
                        pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(kept))),
                        pa.array(np.full(len(each), learned.n)),
                        pa.array(squares, pa.decimal128(38, 0)).take(pa.array(each)),
                        pa.array(learned.project(apart).ravel()),
                        pa.array(np.tile(explained, len(kept))),
                        pa.array(np.full(len(each), error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(project, schema)
