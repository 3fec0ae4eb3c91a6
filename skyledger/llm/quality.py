"""Judging documents by rules and by how much they resemble trusted text, in built-in functions alone.

Three n-grams start at each word: the word, the pair with the next word, and its last two characters,
in which stray punctuation shows. They are hashed into buckets. The trusted documents give one
multinomial over the buckets and the raw corpus another (Xie et al., 2023). A document's score is the
log-likelihood ratio of the two, divided by its number of n-grams: a little above zero for text like
the trusted one, and far below for text that only the raw corpus has. Nothing is resampled; the score
is summed in integers and held against a threshold, so a document's verdict is the same in every run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tasks import add_fields, normalized_text
from skyledger.session import side_by_side

_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
_GRAMS_PER_WORD = 3
_UNITS_PER_NAT = 1000
_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "log_ratio",
)


@dataclass(frozen=True)
class QualityRules:
    """What a document needs to be kept. ``min_log_ratio`` is in nats per n-gram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.5


@dataclass(frozen=True)
class QualityModel:
    """The log-likelihood ratio of each bucket, in thousandths of a nat."""

    weights: tuple[int, ...]


def fit(
    trusted: DataFrame, raw: DataFrame, bucket_bits: int = 14, smoothing: float = 2.0
) -> QualityModel:
    """Count the n-grams of every ``text`` of both tables. Only the totals of the buckets are collected.

    Both multinomials get the same share of uniform mass, ``smoothing`` counts per bucket of the
    smaller table, so a bucket that is rare in both weighs little. Null texts have no n-grams, and
    repeated rows count as often as they occur. If either table has none, all weights are 0.
    """
    buckets = 2**bucket_bits
    counting = (partial(_bucket_counts, docs, buckets) for docs in (trusted, raw))
    in_trusted, in_raw = side_by_side(raw.sparkSession, *counting)
    smaller = min(in_trusted.sum(), in_raw.sum())
    if not smaller:
        return QualityModel((0,) * buckets)
    trusted_mass, raw_mass = (
        counts / counts.sum() * smaller + smoothing for counts in (in_trusted, in_raw)
    )
    return QualityModel(
        tuple(
            np.rint(_UNITS_PER_NAT * np.log(trusted_mass / raw_mass))
            .astype(int)
            .tolist()
        )
    )


def judge(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add these columns from each whole ``text``, in which words are parted by ASCII white space.

    * ``n_words``, and ``word_chars``: the code points in them
    * ``n_symbols``: the characters among ``#*$%&|<>``
    * ``n_dup_lines``: the lines with a word that equal an earlier line
    * ``n_repeat_words``: the words in three-word windows that occur more than once
    * ``log_ratio``: the model's score, 0 without words
    * ``base_failed``: too few words, or too many of them repeated
    * ``kept``: not ``base_failed``, and ``log_ratio`` reaches the threshold; a tie is kept

    A null text counts as empty, and so fails. Each row is judged on its own, whatever its other
    columns hold. Columns of these names are replaced, and an empty table stays empty.
    """
    text = normalized_text()
    judged = add_fields(
        docs,
        _evaluate_once(
            _words(text), lambda words: _compute_metrics(text, words, model)
        ),
        _METRICS,
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    kept = ~base_failed & (F.col("log_ratio") >= rules.min_log_ratio)
    return judged.drop("base_failed", "kept").withColumns(
        {"base_failed": base_failed, "kept": kept}
    )


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Named inside a lambda, it would be computed for every element."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """Splitting at one fixed character is several times faster than matching a pattern for every word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _shift_array(items: Column, places: int = 1) -> Column:
    """The array without its first elements. Zipped with the whole, it pairs each element with a later one or null."""
    return F.slice(items, places + 1, F.size(items))


def _compute_metrics(text: Column, words: Column, model: QualityModel) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = (
        F.size(words),
        F.length(F.concat_ws("", words)),
        F.regexp_count(text, F.lit(_SYMBOL)),
        _evaluate_once(
            lines,
            lambda with_words: F.size(with_words)
            - F.size(F.array_distinct(with_words)),
        ),
        _count_repeated_words(words),
    )
    values = [*(count.cast("long") for count in counts), _log_ratio(words, model)]
    return F.struct(*(value.alias(name) for name, value in zip(_METRICS, values)))


def _count_repeated_words(words: Column) -> Column:
    """Sorting makes equal windows neighbours, in O(n log n).

    Plain numbers sort fastest, so a window is first one long: a 32-bit hash above its start. Only
    the few windows that share a hash are then sorted by their very words.
    """

    def spelled_out(number: Column) -> Column:
        start = number.bitwiseAND(2**31 - 1).cast("int")
        window = F.concat_ws(
            " ", *(words[start + step] for step in range(_REPEAT_WINDOW))
        )
        return F.struct(window.alias("words"), start.alias("start"))

    def numbered(last_word: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(words[start], words[start + 1], last_word), 32
        ).bitwiseOR(start)

    numbers = F.transform(_shift_array(words, _REPEAT_WINDOW - 1), numbered)
    suspects = _find_duplicate_items(
        numbers, lambda one, other: F.shiftright(one.bitwiseXOR(other), 32) == 0
    )
    spelled = F.transform(F.array_distinct(suspects), spelled_out)
    repeated = _find_duplicate_items(
        spelled, lambda one, other: one["words"] == other["words"]
    )
    covered = F.transform(
        repeated["start"], lambda start: F.sequence(start, start + (_REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _find_duplicate_items(
    items: Column, are_alike: Callable[[Column, Column], Column]
) -> Column:
    """The items that are like a neighbour once they are sorted. One between two such neighbours comes twice."""

    def both_if_alike(one: Column, other: Column) -> Column:
        return F.when(are_alike(one, other), F.array(one, other))

    pairs = _evaluate_once(
        F.sort_array(items),
        lambda ordered: F.zip_with(ordered, _shift_array(ordered), both_if_alike),
    )
    return F.flatten(F.array_compact(pairs))


def _ngram_buckets(word: Column, following: Column, buckets: int) -> list[Column]:
    """Those of the n-grams that start at ``word``. The last word is followed by null."""
    grams = (
        F.hash(word),
        F.hash(following, word, F.lit(0)),
        F.hash(F.substring(word, -2, 2), F.lit(1)),
    )
    return [digest.bitwiseAND(buckets - 1) for digest in grams]


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    following = _shift_array(F.col("word")).alias("following")
    pairs = docs.select(_words(normalized_text()).alias("word")).select(
        F.inline(F.arrays_zip("word", following))
    )
    grams = pairs.select(
        F.explode(
            F.array(*_ngram_buckets(F.col("word"), F.col("following"), buckets))
        ).alias("bucket")
    )
    totals = grams.groupBy("bucket").count().toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), minlength=buckets
    )


def _log_ratio(words: Column, model: QualityModel) -> Column:
    def total(weights: Column) -> Column:
        def weigh(word: Column, following: Column) -> Column:
            unigram, bigram, ending = _ngram_buckets(
                word, following, len(model.weights)
            )
            return weights[unigram] + weights[bigram] + weights[ending]

        weighed = F.zip_with(words, _shift_array(words), weigh)
        return F.aggregate(
            weighed, F.lit(0).cast("long"), lambda so_far, weight: so_far + weight
        )

    # One string literal that Catalyst folds into an array; a list would be sent element by element.
    table = F.split(F.lit(",".join(map(str, model.weights))), ",").cast("array<long>")
    return _evaluate_once(table, total) / (
        float(_GRAMS_PER_WORD * _UNITS_PER_NAT) * F.greatest(F.size(words), F.lit(1))
    )
