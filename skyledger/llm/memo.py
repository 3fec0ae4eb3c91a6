"""Memoization of expensive per-word computations, since most words repeat often in a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.tasks import unflatten_bytes


class MemoCache:
    """Memoize a function from byte strings to Arrow values, computing results only for cache misses.

    Lookups are vectorised. The whole cache is cleared once it exceeds ``capacity_bytes``, which
    affects performance but not results.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        capacity_bytes: int = 48 * 1024 * 1024,
    ) -> None:
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._forget()

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > self._capacity_bytes:
            self._forget()
        encoded = strings.dictionary_encode()
        # Build the hash table from the smaller side: the distinct strings in this call.
        codes = (
            pc.index_in(self._keys, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = encoded.dictionary.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        return self._values.take(cache_indices).take(encoded.indices)

    def _forget(self) -> None:
        self._keys = pa.array([], pa.large_binary())
        self._values = self._compute(self._keys)


def encode_by_segment(
    data: np.ndarray, bounds: np.ndarray, can_split: np.ndarray, encode: MemoCache
) -> pa.ListArray:
    """Encode each text segment by segment and return its concatenated token IDs.

    ``can_split`` marks the bytes before which a text can be split without changing its encoding.
    """
    is_boundary = np.append(can_split, True)
    is_boundary[bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    token_ids = encode(unflatten_bytes(data, segment_bounds))
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(np.searchsorted(segment_bounds, bounds)),
        token_ids.values,
    )


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into an index for a flattened 256 x 256 table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]
