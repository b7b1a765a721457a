"""Pack feature vectors into compressed blocks, which take a fraction of the space of individual rows."""

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

_SIZE_DTYPE = np.dtype("<i4")


def compress(matrix: np.ndarray) -> bytes:
    """Losslessly compress a non-empty matrix one byte plane at a time, since bytes within a plane are similar."""
    codec = pa.Codec("zstd")
    planes = np.ascontiguousarray(matrix).view(np.uint8).T
    compressed_planes = [
        codec.compress(plane.tobytes(), asbytes=True) for plane in planes
    ]
    return b"".join(
        [
            np.array(
                [*planes.shape, *map(len, compressed_planes)], _SIZE_DTYPE
            ).tobytes(),
            *compressed_planes,
        ]
    )


def decompress(
    block: bytes | pa.Buffer, dtype: type, rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Decompress a block produced by :func:`compress` and return the selected ``rows`` as a matrix of ``dtype``."""
    codec, (num_planes, num_rows) = (
        pa.Codec("zstd"),
        np.frombuffer(block, _SIZE_DTYPE, 2).tolist(),
    )
    header = np.frombuffer(block, _SIZE_DTYPE, 2 + num_planes)
    bounds = pairwise(accumulate(header[2:].tolist(), initial=header.nbytes))
    planes = [
        np.frombuffer(codec.decompress(block[start:end], num_rows), np.uint8)[rows]
        for start, end in bounds
    ]
    return np.array(planes).T.copy().view(dtype)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches of any size into batches of ``batch_size`` rows. The last batch may be smaller."""
    buffer, rows_needed = [], batch_size
    for batch in batches:
        while len(batch):
            buffer.append(batch[:rows_needed])
            batch = batch[rows_needed:]
            rows_needed = rows_needed - len(buffer[-1])
            if not rows_needed:
                yield pa.concat_batches(buffer)
                buffer, rows_needed = [], batch_size
    if buffer:
        yield pa.concat_batches(buffer)
