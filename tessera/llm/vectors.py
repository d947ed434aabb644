"""Blocks of vectors: how the vector operators hand rows to NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_vectors(block) -> np.ndarray:
    """The vectors of a block, one per line, as they were stored."""
    width = block["width"]
    kind = np.float32 if len(block["vectors"]) == 4 * width * len(block["ids"]) else np.float64
    return np.frombuffer(block["vectors"], kind).reshape(-1, width)


def usable_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of equal length; without NULL, empty and non-finite ones."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    # NULL entries become NaN.
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for width in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == width)
        found = entries[starts[rows][:, None] + np.arange(width)]
        finite = np.isfinite(found).all(axis=1)
        yield rows[finite], found[finite]


def vector_blocks(frame: DataFrame, id_column: str, vector_column: str, size: int) -> DataFrame:
    """Gather vectors where they lie into blocks of ``size`` rows or a few more.

    Returns ``ids``, ``width`` (the vectors' length) and ``vectors`` (packed as they came, 32- or
    64-bit). Vectors that are NULL or empty or hold a NULL or non-finite entry are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, vectors = zip(*waiting.pop(width))
            joined = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(joined)], pa.int32()), joined),
                 pa.array([width], pa.int32()),
                 pa.array([np.concatenate(vectors).tobytes()], pa.binary())],
                names=["ids", "width", "vectors"])

        for batch in batches:
            for rows, vectors in usable_vectors(batch.column(1)):
                if len(rows):
                    width = vectors.shape[1]
                    waiting.setdefault(width, []).append((batch.column(0).take(pa.array(rows)), vectors))
                    if sum(len(ids) for ids, _ in waiting[width]) >= size:
                        yield block(width)
        for width in list(waiting):
            yield block(width)

    id_type = frame.schema[id_column].dataType.simpleString()
    return frame.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).mapInArrow(
        pack, f"ids array<{id_type}>, width int, vectors binary")
