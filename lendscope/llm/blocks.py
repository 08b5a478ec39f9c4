"""Pack many small records into compressed shuffle blocks, one row per sender and receiver."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from lendscope.llm.arrays import is_run_start

# is_passing marks a block whose receiver is an intermediate hop that only forwards it.
BLOCK_SCHEMA = "receiver int, is_passing boolean, is_compressed boolean, records binary"
_COLUMNS = ["receiver", "is_passing", "is_compressed", "records"]

# With very many receivers, blocks become too small to be worth compressing individually.
_MIN_COMPRESSION_BYTES = 512


def pack(
    records: np.ndarray, receivers: np.ndarray, is_passing: bool = False
) -> pa.Table:
    """Serialize records into one ``BLOCK_SCHEMA`` row per receiver."""
    order = np.argsort(receivers, kind="stable")
    bounds = np.append(np.flatnonzero(is_run_start(receivers[order])), len(order))
    num_blocks = len(bounds) - 1
    is_compressed = records.nbytes >= num_blocks * _MIN_COMPRESSION_BYTES
    if is_compressed:
        compress = zstandard.ZstdCompressor(level=1).compress
        parts = (
            _to_columnar_bytes(records[order[start:end]])
            for start, end in pairwise(bounds)
        )
        blocks = pa.array(map(compress, parts), pa.binary())
    else:
        buffers = [
            (bounds * records.itemsize).astype(np.int32),
            records[order].tobytes(),
        ]
        blocks = pa.Array.from_buffers(
            pa.binary(), num_blocks, [None, *map(pa.py_buffer, buffers)]
        )
    block_receivers = receivers[order[bounds[:-1]]].astype(np.int32)
    flags = (np.full(num_blocks, flag) for flag in (is_passing, is_compressed))
    return pa.table([block_receivers, *flags, blocks], names=_COLUMNS)


def unpack(blocks: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize all records in ``blocks``. Record order is not guaranteed."""
    decompress = zstandard.ZstdDecompressor().decompress
    is_compressed = blocks["is_compressed"]
    compressed = blocks["records"].filter(is_compressed).to_pylist()
    parts = [_from_columnar_bytes(decompress(block), dtype) for block in compressed]
    parts += blocks["records"].filter(pc.invert(is_compressed)).to_pylist()
    return np.frombuffer(b"".join(parts), dtype)


def _to_columnar_bytes(records: np.ndarray) -> bytes:
    """Serialize records in a columnar layout, which compresses far better than a row layout."""
    return b"".join(records[name].tobytes() for name in records.dtype.names)


def _from_columnar_bytes(data: bytes, dtype: np.dtype) -> np.ndarray:
    records = np.empty(len(data) // dtype.itemsize, dtype)
    for name, (field_dtype, offset) in dtype.fields.items():
        records[name] = np.frombuffer(
            data, field_dtype, len(records), offset * len(records)
        )
    return records
