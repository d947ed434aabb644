"""Whiten embeddings: uncorrelated components of variance one, from the widest spread down.

The covariance is summed where the vectors lie. Its eigenvectors are found in single precision and
then corrected by matrix multiplications in extended precision, each of which about doubles the
number of right digits. Eigenvectors whose eigenvalues lie too close together for that are set
apart by solving the small problem that they span, shifted to the middle of their eigenvalues.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import store, table
from tessera.llm.vectors import block_vectors, vector_blocks

COMPONENTS = 32
#: Entries are counted in steps of 1/64.
STEPS = 64
BLOCK = 8192
#: Corrections of the eigenvectors; five are usual.
CORRECTIONS = 30
#: Eigenvalues that differ by less, as a share of the largest, are always set apart together.
CLUSTER = 1e-8


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns.

    The sign of each eigenvector makes its largest entry positive.
    """
    scale = max(float(np.abs(matrix).max(initial=0)), np.finfo(float).tiny)
    exact = matrix.astype(np.longdouble) / scale
    _, start = np.linalg.eigh(exact.astype(np.float32))
    vectors = start[:, ::-1].astype(np.longdouble)
    unit, size = np.eye(len(matrix), dtype=np.longdouble), float(np.linalg.norm(exact.astype(float), 2))
    for _ in range(CORRECTIONS):
        skew = unit - vectors.T @ vectors
        seen = vectors.T @ exact @ vectors
        values = np.diag(seen) / (1 - np.diag(skew))
        # Eigenvalues closer than this cannot be told apart yet, or only by solving for them alone.
        blur = CLUSTER * size + 2 * (np.linalg.norm((seen - np.diag(values)).astype(float), 2)
                    + size * np.linalg.norm(skew.astype(float), 2))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > blur
        middle = (values[None, :] + values[:, None]) / 2
        change = skew / 2 + np.where(apart, (seen + middle * skew) / np.where(apart, gaps, 1), 0)
        vectors = vectors + vectors @ change
        turned = _set_apart(exact, vectors, values, blur)
        if max(np.abs(change).max(), turned) < 1e-17:
            break
    values = np.einsum("ij,ij->j", vectors, exact @ vectors)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    top = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))]
    return (values * scale).astype(float), (vectors * np.where(top < 0, -1, 1)).astype(float)


def _set_apart(exact: np.ndarray, vectors: np.ndarray, values: np.ndarray, blur: float) -> float:
    """Turn the vectors of each cluster of eigenvalues within their span; returns the widest turn."""
    order = np.argsort(-values, kind="stable")
    ends = np.flatnonzero(np.r_[-np.diff(values[order]) > blur, True]) + 1
    widest = 0.0
    for first, end in zip(np.r_[0, ends[:-1]], ends):
        if end - first < 2:
            continue
        own = order[first:end]
        span = vectors[:, own]
        part = span.T @ exact @ span
        part = (part + part.T) / 2 - np.eye(len(own)) * values[own].mean()
        spread = np.abs(part).max()
        # Below this, the eigenvalues are equal as far as the matrix can tell.
        if spread > 1e-18:
            _, turn = np.linalg.eigh((part / spread).astype(float))
            turn = turn[:, ::-1]
            # Keep each vector near the one it comes from where that is possible.
            turn = turn * np.where(np.diag(turn) < 0, -1, 1)
            vectors[:, own] = span @ turn
            off = np.abs(part - np.diag(np.diag(part))).max()
            widest = max(widest, float(off))
    return widest


def _sum_parts(parts: DataFrame) -> np.ndarray:
    """Add up arrays entry by entry; only the sums reach the driver."""
    sums = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("sum")).toPandas()
    return sums.sort_values("pos")["sum"].to_numpy()


def _sum_over(blocks: DataFrame, measure) -> np.ndarray:
    """The sum of ``measure(steps)`` over all blocks of vectors."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for block in batch.to_dict("records"):
                part = measure(_steps(block)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"part": [total]})

    return _sum_parts(blocks.mapInPandas(add, "part array<double>"))


def _steps(block) -> np.ndarray:
    return np.floor(block_vectors(block).astype(float) * STEPS)


def squared_deviation(steps: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """Per row, the exact sum of (count * entry - sum)**2; None if it passes 64 bits."""
    most = count * np.abs(steps).max(initial=0) + np.abs(sums).max(initial=0)
    exact = most ** 2 * max(1, steps.shape[1]) < 2 ** 62
    kind = np.int64 if exact else object
    whole = [[int(x) for x in row] for row in steps] if not exact else steps
    away = np.array(whole, kind).reshape(steps.shape) * count - np.array([int(s) for s in sums], kind)
    return [int(d) if d < 2 ** 63 else None for d in (away * away).sum(axis=1)]


def whiten(frame: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Whiten all vectors; one row per vector, without vectors that are unusable.

    Returns the id column, ``n`` (vectors used), ``deviation`` (squared distance from the mean in
    steps, times ``n`` squared; NULL beyond 64 bits), ``whitened`` (an array of at most
    ``components`` numbers), ``explained`` (each component's share of the variance) and
    ``identity_error`` (the largest difference between the covariance of ``whitened`` and the
    identity). Entries are rounded down to steps of 1/64, so that sums are exact in any order.
    Vectors that are NULL or empty or hold NULL or non-finite entries are left out, as are those of
    another length than most. Repeated rows and NULL ids count like others, other columns are not
    read. Components without variance are left out; an empty table stays empty.
    """
    blocks = store(vector_blocks(frame, id_column, vector_column, BLOCK))
    id_type = frame.schema[id_column].dataType.simpleString()
    schema = (f"`{id_column}` {id_type}, n long, deviation long, whitened array<double>, "
              "explained array<double>, identity_error double")
    widths = blocks.groupBy("width").agg(F.sum(F.size("ids")).alias("n")) \
        .orderBy(F.desc("n"), F.desc("width")).first()
    if widths is None:
        return frame.sparkSession.createDataFrame([], schema)
    width, count = widths
    blocks = blocks.where(F.col("width") == width)
    sums = _sum_over(blocks, lambda steps: steps.sum(axis=0))
    mean = sums / count

    def products(steps: np.ndarray) -> np.ndarray:
        centred = steps - mean
        return centred.T @ centred

    covariance = _sum_over(blocks, products).reshape(width, width) / count
    values, vectors = eigenvectors(covariance)
    real = values[:components] > np.trace(covariance) * 1e-13
    axes = vectors[:, :components][:, real] / np.sqrt(values[:components][real])
    explained = values[:components][real] / (np.trace(covariance) or 1.0)

    def whitened_products(steps: np.ndarray) -> np.ndarray:
        white = (steps - mean) @ axes
        return white.T @ white

    kept = len(explained)
    error = float(np.abs(_sum_over(blocks, whitened_products).reshape(kept, kept) / count
                         - np.eye(kept)).max()) if kept else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in enumerate(batch.to_pylist()):
                steps = _steps(block)
                rows = len(steps)
                white = (steps - mean) @ axes
                ends = pa.array(np.arange(rows + 1, dtype=np.int32) * kept)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[at].values, pa.array(np.full(rows, count)),
                     pa.array(squared_deviation(steps, count, sums), pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(white.ravel())),
                     pa.ListArray.from_arrays(ends, pa.array(np.tile(explained, rows))),
                     pa.array(np.full(rows, error))],
                    names=[id_column, "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each."""
    white = whiten(table(spark, data_dir, "embeddings"))
    return white.select(
        "vec_id", "n", "deviation", "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "entry")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation",
        F.col("entry.whitened"), F.col("entry.explained"), "identity_error")
