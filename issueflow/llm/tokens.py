"""Lists of token ids as Arrow columns, and what shows that they are right."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

_ROWS_AT_ONCE = 500

SUMMARY = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"


def portions(column: pa.Array) -> Iterator[pa.Array]:
    """The same rows in smaller arrays, since a worker keeps the memory that its largest list of texts took."""
    for first in range(0, len(column), _ROWS_AT_ONCE):
        yield column[first : first + _ROWS_AT_ONCE]


def id_lists(column: pa.Array) -> list[np.ndarray]:
    """The ids of each row; null is empty."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    empty = column.is_null().to_numpy(zero_copy_only=False)
    return [values[a:b] if not e else values[:0] for a, b, e in zip(offsets[:-1], offsets[1:], empty)]


def id_column(rows: list[np.ndarray]) -> pa.Array:
    """An array<int> column of one id list for each row."""
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *rows]))


def summaries(
    texts: pa.Array,
    encode: Callable[[list[str]], Iterable[np.ndarray]],
    decode: Callable[[np.ndarray], bytes],
    written: Callable[[np.ndarray], bytes],
) -> pa.Array:
    """The SUMMARY of each text: its number of ids, and digests of the ids as written and of what they decode to."""
    digest = lambda data: hashlib.sha256(data).hexdigest()
    counts, of_ids, of_texts = [], [], []
    for portion in portions(texts):
        for ids in encode([x or "" for x in portion.to_pylist()]):
            counts.append(len(ids))
            of_ids.append(digest(written(ids)))
            of_texts.append(digest(decode(ids)))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
        ["n_tokens", "ids_sha256", "decoded_sha256"],
    )
