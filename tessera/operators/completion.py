"""Fill in missing numbers with their expected values under a joint normal distribution.

Rows with the same columns missing form a pattern. All that the estimation needs of a pattern are
its sums and products of present values, so the rows are read once for these. The expectation
maximisation then only reads the patterns, of which there are few compared to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import finite_or_null
from tessera.operators.arrays import sum_arrays
from tessera.session import ensure_checkpoint_dir

#: Steps after which an estimate that still moves is taken as it is.
STEPS = 1000
#: Largest move of a mean or covariance, in deviations, at which the estimation ends.
TOLERANCE = 1e-11


@dataclass(frozen=True)
class JointNormal:
    """Means and covariances of the columns, and the log likelihood after each step."""

    columns: tuple[str, ...]
    mean: np.ndarray
    covariance: np.ndarray
    likelihoods: tuple[float, ...] = ()


def _regression(missing: np.ndarray, mean: np.ndarray, covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of present values for all columns (present ones stay), and what remains uncertain."""
    known, wanted = ~missing, missing
    inverse = np.linalg.pinv(covariance[np.ix_(known, known)], hermitian=True)
    weights = np.eye(len(mean))[:, known]
    weights[wanted] = covariance[np.ix_(wanted, known)] @ inverse
    rest = np.zeros_like(covariance)
    rest[np.ix_(wanted, wanted)] = (covariance[np.ix_(wanted, wanted)]
                                    - weights[wanted] @ covariance[np.ix_(known, wanted)])
    return weights, rest


def _patterns(values: DataFrame, columns: Sequence[str], centre: np.ndarray, scale: np.ndarray) -> DataFrame:
    """Per pattern of missing columns, as ``mask`` bits: row count, sums and products in one array."""
    width = len(columns)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = (batch[list(columns)].to_numpy(float) - centre) / scale
            masks = np.isnan(rows) @ (1 << np.arange(width))
            rows = np.nan_to_num(rows)
            found = [(int(mask), rows[masks == mask]) for mask in np.unique(masks)]
            yield pd.DataFrame({"mask": [mask for mask, _ in found], "part": [
                np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()]) for _, own in found]})

    ensure_checkpoint_dir(values.sparkSession)
    return (values.mapInPandas(measure, "mask long, part array<double>")
            .select("mask", F.posexplode("part")).groupBy("mask", "pos").agg(F.sum("col").alias("sum"))
            .groupBy("mask").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "sum"))),
                                             lambda entry: entry["sum"]).alias("sums")).checkpoint())


def fit_joint_normal(frame: DataFrame, columns: Sequence[str]) -> JointNormal:
    """Maximum-likelihood means and covariances from every present value of all rows.

    NULL, NaN and infinite values are missing. A column without present values gets mean 0 and
    variance 1; columns that do not vary keep a variance near 0. At most 62 columns.
    """
    columns, width = tuple(columns), len(columns)
    values = frame.select(*[finite_or_null(c).alias(c) for c in columns])
    row = values.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    centre = np.array([v or 0.0 for v in row[:width]])
    scale = np.array([v or 1.0 for v in row[width:]])
    patterns = _patterns(values, columns, centre, scale)
    mean, covariance, likelihoods = np.zeros(width), np.eye(width), []
    for _ in range(STEPS):
        def expect(batches: Iterator[pd.DataFrame], mean=mean, covariance=covariance) -> Iterator[pd.DataFrame]:
            total = np.zeros(2 + width + width * width)
            for batch in batches:
                for mask, sums in zip(batch["mask"], batch["sums"]):
                    missing = (mask >> np.arange(width) & 1).astype(bool)
                    known, count = ~missing, sums[0]
                    away = sums[1:width + 1][known] - count * mean[known]
                    crossed = np.outer(sums[1:width + 1][known], mean[known])
                    products = (sums[width + 1:].reshape(width, width)[np.ix_(known, known)]
                                - crossed - crossed.T + count * np.outer(mean[known], mean[known]))
                    weights, rest = _regression(missing, mean, covariance)
                    spread = covariance[np.ix_(known, known)]
                    size = np.linalg.slogdet(spread)[1] if known.any() else 0.0
                    fit = (np.linalg.pinv(spread, hermitian=True) * products).sum()
                    total += np.concatenate([
                        [count, -(count * (known.sum() * np.log(2 * np.pi) + size) + fit) / 2], weights @ away,
                        (weights @ products @ weights.T + count * rest).ravel()])
            yield pd.DataFrame({"part": [total]})

        found = sum_arrays(patterns.mapInPandas(expect, "part array<double>"))
        if not len(found) or not found[0]:
            break
        count, likelihood, moved = found[0], found[1], found[2:width + 2] / found[0]
        likelihoods.append(float(likelihood))
        fresh = found[width + 2:].reshape(width, width) / count - np.outer(moved, moved)
        change = max(np.abs(moved).max(), np.abs(fresh - covariance).max())
        mean, covariance = mean + moved, (fresh + fresh.T) / 2
        if change < TOLERANCE:
            break
    return JointNormal(columns, mean * scale + centre, covariance * np.outer(scale, scale), tuple(likelihoods))


def complete_values(frame: DataFrame, model: JointNormal, keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, ``n_filled`` and the model's columns as doubles without missing values.

    Present values stay as they are. Missing ones become what the model expects given the row's
    present values; a row without any gets the means.
    """
    columns, width = list(model.columns), len(model.columns)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known_weights: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = batch[columns].to_numpy(float).copy()
            lacking = np.isnan(rows)
            masks = lacking @ (1 << np.arange(width))
            for mask in np.unique(masks[masks > 0]).tolist():
                own = masks == mask
                missing = lacking[own][0]
                if mask not in known_weights:
                    known_weights[mask] = _regression(missing, model.mean, model.covariance)[0][missing]
                away = rows[own][:, ~missing] - model.mean[~missing]
                rows[np.ix_(own, missing)] = model.mean[missing] + away @ known_weights[mask].T
            result = batch[list(keep)].assign(n_filled=lacking.sum(axis=1).astype(np.int32))
            yield pd.concat([result, pd.DataFrame(rows, columns=columns, index=batch.index)], axis=1)

    kept = ", ".join(f"`{c}` {frame.schema[c].dataType.simpleString()}" for c in keep)
    schema = ", ".join([*filter(None, [kept]), "n_filled int", *[f"`{c}` double" for c in columns]])
    return frame.select(*keep, *[finite_or_null(c).alias(c) for c in columns]).mapInPandas(fill, schema)
