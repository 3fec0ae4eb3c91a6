"""Write a corpus as packed token id matrices that a trainer can load with NumPy.

Each task encodes its input documents, packs them using best-fit decreasing and writes its own
shards, so tokens are never shuffled. A shard is an ``.npz`` file with these arrays:

``input_ids``
    One row per sequence, padded with the padding id. Stored uncompressed as unsigned 16-bit
    integers if all ids fit, otherwise as 32-bit integers.
``position_ids``
    Same shape as ``input_ids``. Positions reset to 0 at the start of each segment.
``cu_seqlens``
    The start offset of each segment in the flattened matrix, followed by the final end offset.
    A segment is either a document piece or the padding at the end of a row.
``doc_ids``, ``starts``, ``has_doc_id``
    Each segment's document id and token offset within that document (-1 for padding).
    ``has_doc_id`` is false for padding and for a null ``doc_id``.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.tasks import (
    Columns,
    lengths_to_bounds,
    unflatten_bytes,
    map_batches,
    flatten_utf8,
)
from skyledger.llm.tokens import ID_TYPE, DocumentEncoder, Pieces, encoder_input
from skyledger.session import repartition_for_parallelism
from skyledger.sources.folder_scan import resolve_arrow_uri

_MANIFEST_SCHEMA = (
    "shard string, file string, n_sequences long, n_pieces long, n_tokens long"
)
_SEQUENCES_SCHEMA = (
    "shard string, row int, n_tokens int, id_bytes int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, starts array<long>"
)


class _GapTree:
    """Finds the sequence with the smallest gap (remaining capacity) that fits a piece in O(log max_tokens).

    This is a segment tree indexed by gap size rather than by sequence (Ding et al., 2024). A leaf stores
    its size if any sequence has that gap, and an internal node stores the maximum of its subtree.
    """

    def __init__(self, max_tokens: int) -> None:
        self._leaves = 1 << max_tokens.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = {}

    def add(self, sequence_id: int, gap: int) -> None:
        """Register a sequence with ``gap`` tokens of remaining capacity."""
        self._sequences.setdefault(gap, []).append(sequence_id)
        self._set_leaf(gap, gap)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the best-fitting sequence with its gap, or None if no gap is large enough."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        gap = node - self._leaves
        sequence_id = self._sequences[gap].pop()
        if not self._sequences[gap]:
            self._set_leaf(gap, 0)
        return sequence_id, gap

    def _set_leaf(self, gap: int, value: int) -> None:
        node = self._leaves + gap
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(lengths: np.ndarray, max_tokens: int) -> np.ndarray:
    """Pack pieces into sequences of ``max_tokens`` and return their flattened offsets. Input order breaks ties."""
    tree, num_sequences = _GapTree(max_tokens), 0
    offsets = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for piece_index, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, gap = tree.take(length) or (num_sequences, max_tokens)
        num_sequences = max(num_sequences, sequence_id + 1)
        offsets[piece_index] = (sequence_id + 1) * max_tokens - gap
        if gap > length:
            tree.add(sequence_id, gap - length)
    return offsets


def write_shards(
    docs: DataFrame,
    base_dir: str,
    max_tokens: int = 2048,
    encoder: DocumentEncoder | None = None,
    padding_id: int = 0,
    shard_tokens: int = 2**22,
) -> DataFrame:
    """Write documents as shards of about ``shard_tokens`` tokens under ``base_dir`` and return the manifest.

    See `tokens.cut_into_pieces` for how documents are split and how nulls, empty texts, duplicate rows
    and other columns are handled. No tokens are dropped. Empty input produces an empty manifest.

    The manifest at ``base_dir/manifest`` is the source of truth for which files belong to the corpus.
    Spark commits it, and each task attempt writes uniquely named files, so a lost executor can only
    leave unlisted orphan files. The write fails if a manifest already exists.
    """
    if not 1 <= max_tokens <= 2**16:
        raise ValueError(
            "max_tokens must lie between 1 and 65,536, since positions have 16 bits."
        )
    spark = docs.sparkSession
    encoder_bc = spark.sparkContext.broadcast(encoder or DocumentEncoder())
    uri = resolve_arrow_uri(spark, base_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        id_type = (
            np.dtype("<u2")
            if max(encoder_bc.value.largest_id, padding_id) < 2**16
            else ID_TYPE
        )
        for shard_index, pieces in enumerate(
            _fill_shards(encoder_bc.value.pieces(batches, max_tokens), shard_tokens)
        ):
            shard_id = f"{TaskContext.get().partitionId():06d}-{shard_index:04d}"
            path = f"shards/{shard_id}-{uuid.uuid4().hex}.npz"
            arrays = _pack(pieces, max_tokens, id_type, padding_id)
            _save(uri, path, arrays)
            yield [shard_id], [path], [len(arrays["input_ids"])], [len(pieces)], [
                pieces["length"].to_numpy().sum()
            ]

    map_batches(encoder_input(docs), _MANIFEST_SCHEMA, write_partition).write.parquet(
        f"{base_dir}/manifest"
    )
    return read_manifest(spark, base_dir)


def read_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read one row per shard: its name, ``file`` relative to ``base_dir``, and sequence, piece and token counts."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{base_dir}/manifest")


def read_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read shards into a DataFrame with one row per sequence.

    ``input_ids`` (``id_bytes`` bytes per value) and ``position_ids`` (two bytes) are little-endian matrix
    rows. ``cu_seqlens`` ranges from 0 to ``n_tokens`` and, like ``doc_ids`` and ``starts``, excludes padding.
    """
    shards_df = repartition_for_parallelism(
        read_manifest(spark, base_dir).select("shard", "file"), "shard"
    )
    return map_batches(
        shards_df,
        _SEQUENCES_SCHEMA,
        partial(_load_sequences, resolve_arrow_uri(spark, base_dir)),
    )


def _fill_shards(batches: Iterable[Pieces], shard_tokens: int) -> Iterator[pa.Table]:
    """Group pieces into shards, flushing each shard once it has at least ``shard_tokens`` tokens."""
    pending: list[pa.Table] = []
    for pieces in batches:
        table = pa.concat_tables([*pending, pa.table(pieces._asdict())])
        while (
            last_index := np.searchsorted(
                np.cumsum(table["length"].to_numpy()), shard_tokens
            )
        ) < len(table):
            yield table.slice(0, last_index + 1)
            table = table.slice(last_index + 1)
        pending = [table] if len(table) else []
    yield from pending


def _pack(
    pieces: pa.Table, max_tokens: int, id_type: np.dtype, padding_id: int
) -> dict[str, np.ndarray]:
    lengths = pieces["length"].to_numpy()
    offsets = best_fit_decreasing(lengths, max_tokens)
    padded_size = (offsets.max() // max_tokens + 1) * max_tokens
    cu_seqlens = np.unique(np.concatenate([offsets, offsets + lengths, [padded_size]]))

    ids = flatten_utf8(pieces["ids"].combine_chunks())[0].view(ID_TYPE)
    input_ids = np.full(padded_size, padding_id, id_type)
    for dst_offset, src_offset, length in zip(
        offsets.tolist(), lengths_to_bounds(lengths).tolist(), lengths.tolist()
    ):
        input_ids[dst_offset : dst_offset + length] = ids[
            src_offset : src_offset + length
        ]
    positions = np.arange(max_tokens).astype("<u2")
    position_ids = np.concatenate(
        [positions[:length] for length in np.diff(cu_seqlens).tolist()]
    )

    segment_indices = np.searchsorted(cu_seqlens, offsets)

    def scatter_to_segments(
        values: pa.ChunkedArray, fill_value: int | bool
    ) -> np.ndarray:
        result = np.full(len(cu_seqlens) - 1, fill_value)
        result[segment_indices] = values.to_numpy()
        return result

    return {
        "input_ids": input_ids.reshape(-1, max_tokens),
        "position_ids": position_ids.reshape(-1, max_tokens),
        "cu_seqlens": cu_seqlens,
        "doc_ids": scatter_to_segments(pieces["doc_id"].fill_null(-1), -1),
        "starts": scatter_to_segments(pieces["start"], -1),
        "has_doc_id": scatter_to_segments(pieces["doc_id"].is_valid(), False),
    }


def _save(uri: str, relative_path: str, arrays: dict[str, np.ndarray]) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, array in arrays.items():
            # Token ids compress poorly; a default ZipInfo stores the member uncompressed.
            member = (
                zipfile.ZipInfo(f"{name}.npy") if name == "input_ids" else f"{name}.npy"
            )
            with archive.open(member, "w", force_zip64=True) as stream:
                np.save(stream, array)
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(f"{base_path}/shards")
    with filesystem.open_output_stream(f"{base_path}/{relative_path}") as stream:
        stream.write(buffer.getbuffer())


def _load_sequences(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_stream(
            f"{base_path}/{manifest_row['file']}"
        ) as stream:
            shard = dict(np.load(io.BytesIO(stream.read())))
        num_rows, max_tokens = shard["input_ids"].shape
        is_piece = shard["starts"] >= 0
        piece_rows, last_columns = np.divmod(
            shard["cu_seqlens"][1:][is_piece] - 1, max_tokens
        )
        bounds = np.searchsorted(piece_rows, np.arange(num_rows + 1))
        doc_ids = pa.array(
            shard["doc_ids"][is_piece], mask=~shard["has_doc_id"][is_piece]
        )
        yield (
            [manifest_row["shard"]] * num_rows,
            np.arange(num_rows),
            last_columns[bounds[1:] - 1] + 1,
            np.full(num_rows, shard["input_ids"].itemsize),
            *(
                unflatten_bytes(
                    shard[name], np.arange(num_rows + 1) * shard[name][0].nbytes
                )
                for name in ("input_ids", "position_ids")
            ),
            pa.ListArray.from_arrays(
                bounds + np.arange(num_rows + 1),
                np.insert(last_columns + 1, bounds[:-1], 0),
            ),
            pa.ListArray.from_arrays(bounds, doc_ids),
            pa.ListArray.from_arrays(bounds, shard["starts"][is_piece]),
        )
