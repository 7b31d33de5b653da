"""Reading text columns inside Arrow tasks, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def small_batches(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` of text in each;
    a longer text is a batch of its own. Empty batches are left out."""
    for batch in batches:
        ends = np.cumsum(byte_lengths(batch[column]))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Bytes of each text in UTF-8; NULL counts as empty."""
    lengths = pc.binary_length(texts)
    return pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False).astype(np.int64)


def strings(texts: pa.Array) -> list[str]:
    """The texts as Python strings; NULL becomes an empty text."""
    return pc.fill_null(texts, "").to_pylist()


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the n + 1 offsets that separate them."""
    lengths = byte_lengths(texts)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    joined = "".join(strings(texts)).encode()
    return np.frombuffer(joined, np.uint8), offsets


def id_lists(ids: list[bytes]) -> pa.Array:
    """Little-endian unsigned 32-bit ids, one byte string per row, as an array of int lists."""
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
    flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
