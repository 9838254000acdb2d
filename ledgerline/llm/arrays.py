"""Adding up arrays of fixed size over all tasks of a table.

Corpus statistics such as word contexts or seen-once filters are arrays whose
size a parameter fixes, whatever the corpus holds. Each task fills one for its
rows; the pieces then meet in two shuffles keyed by position, so neither a task
nor the driver ever holds more than a few copies of the array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 18
LANES = 16


def combine_arrays(
    rows: DataFrame,
    fill: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Merge the one-dimensional arrays that ``fill`` makes of each task's rows.

    ``merge`` works element by element and must be associative and commutative,
    with zeros as its neutral element: pieces that hold only zeros are not sent.
    A table without rows gives zeros.
    """
    step = PIECE_BYTES // np.dtype(dtype).itemsize

    def sent(at: int, part: np.ndarray) -> pa.RecordBatch:
        packed = pa.compress(part.tobytes(), codec="zstd", asbytes=True)
        return pa.RecordBatch.from_pydict({"at": pa.array([at], pa.int64()), "part": pa.array([packed], pa.binary())})

    def unpacked(at: int, part: bytes) -> np.ndarray:
        length = min(step, size - at) * np.dtype(dtype).itemsize
        return np.frombuffer(pa.decompress(part, length, codec="zstd"), dtype)

    def pieces(batches):
        array = fill(batches).astype(dtype, copy=False)
        for at in range(0, size, step):
            if (part := array[at : at + step]).any():
                yield sent(at, part)

    def merged(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch["at"].to_pylist(), batch["part"].to_pylist()):
                part = unpacked(at, part)
                sums[at] = merge(sums[at], part) if at in sums else part.copy()
        for at, part in sums.items():
            yield sent(at, part)

    schema = "at bigint, part binary"
    parts = rows.mapInArrow(pieces, schema).withColumn("lane", F.spark_partition_id() % LANES)
    parts = parts.repartition("at", "lane").mapInArrow(merged, schema)
    out = np.zeros(size, dtype)
    for row in parts.repartition("at").mapInArrow(merged, schema).toLocalIterator():
        part = unpacked(row["at"], row["part"])
        out[row["at"] : row["at"] + len(part)] = part
    return out
