"""Utilities for masking detected text spans and formatting them for reports.

A span is a struct with at least ``kind``, ``start`` and ``end``. Offsets are in code points, and the
end is exclusive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_spans(
    texts: pa.Array,
    spans: Sequence[Sequence[Mapping[str, Any]]],
    start_field: str = "start",
) -> pa.Array:
    """Replace each span with ``[KIND]``, returning null for texts with no spans.

    Overlapping spans are merged and labelled with the kind of the earliest span.
    """
    masked_texts: list[str | None] = [None] * len(texts)
    for row, row_spans in enumerate(spans):
        if row_spans:
            text, parts, cursor = texts[row].as_py(), [], 0
            for span in sorted(
                row_spans, key=lambda span: (span[start_field], -span["end"])
            ):
                if span[start_field] >= cursor:
                    parts += [
                        text[cursor : span[start_field]],
                        f"[{span['kind'].upper()}]",
                    ]
                cursor = max(cursor, span["end"])
            masked_texts[row] = "".join(parts) + text[cursor:]
    return pa.array(masked_texts, pa.string())


def rows_matching(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return the indices of rows containing an RE2 match, in linear time and without creating Python strings."""
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted_spans, ",")
