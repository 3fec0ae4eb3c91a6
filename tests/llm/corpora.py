"""Synthetic test corpora and brute-force reference helpers."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya ze".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text. Different seeds share almost no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "1234 -- 5678 !!",
    "  two  spaces   and\ttabs\n\nand lines \n",
    "nul \x00 byte, no-break\xa0space, line separator, wide　space   and \x85 too",
    "Ünïcödé İstanbul ǅ ß 😀🎉 漢字かな交じり文。 עברית العربية é \U00020000",
    "it's we'll they'VE don't <|endoftext|> <s> </s> <unk>  <|endoftext|>x",
    "a" * 5_000,
    " " * 300 + "end",
]
LONG_TEXT = generate_text(99, 120_000)


def make_documents_df(
    spark,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    **columns: list,
):
    """Create a DataFrame with ``doc_id``, ``text`` and any extra columns."""
    texts = list(texts)
    doc_ids = pa.array(range(len(texts)) if ids is None else list(ids), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **columns})
    )


def collect_by_id(df, id_column: str = "doc_id") -> dict:
    """Collect a DataFrame into a dict of rows keyed by ID."""
    return {row[id_column]: row for row in df.collect()}


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def find_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
