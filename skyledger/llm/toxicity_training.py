"""Train a toxicity lexicon, term weights and score calibration on labelled documents in any language."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import toxicity
from skyledger.llm.calibration import fit_logistic
from skyledger.llm.frames import bounded_sample
from skyledger.llm.lexicon import MAX_TERM_LENGTH, LexiconTrie, Term
from skyledger.llm.tasks import (
    Columns,
    add_columns,
    map_batches,
    iter_slices,
    normalized_text,
)
from skyledger.llm.toxicity import ToxicityModel
from skyledger.sources.scratch import ScratchSpace

_MIN_STEM_LENGTH = 3
_MIN_DOCUMENTS = 2
_MIN_PRECISION = 0.8
# Log-likelihood ratio threshold in nats. About one stem in a million reaches it by chance.
_MIN_SIGNIFICANCE = 12.0
_MIN_WEIGHT = 0.4
_CALIBRATION_REGULARIZATION = 0.5
# Fibonacci hashing: multiplying by an odd number near 2**64 / golden ratio mixes the high bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 500,
    seed_words: Sequence[str] = toxicity.SEED_WORDS,
    max_ordinary_words: int = 100_000,
) -> ToxicityModel:
    """Train a model on the documents in ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) columns.

    Uses a hash-based sample of at most ``max_examples`` documents. Up to ``max_terms`` words and stems
    that occur almost only in toxic documents are added to ``seed_words``. The labels are then used to
    fit a weight per term and edit distance, build an allowlist of benign words that must not match as
    misspellings (the ``max_ordinary_words`` most frequent), and calibrate the score.

    Null ids and labels are ignored, texts are deduplicated, and a text with conflicting labels counts as
    toxic. Without toxic examples, no terms are added and the prior calibration is kept.
    """
    valid_labels = labels.filter(F.col("toxic").isNotNull()).select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = bounded_sample(matched_labels, max_examples, "doc_id", "toxic")
        labelled = docs.select("doc_id", normalized_text().alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = scratch.store(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        vocabulary = scratch.store(_build_vocabulary(examples))
        learned_terms = _select_discriminative_terms(vocabulary, max_terms)
        remaining_seeds = set(seed_words) - {term.text for term in learned_terms}
        terms = [*learned_terms, *map(toxicity.prior_term, sorted(remaining_seeds))]
        return _calibrate_model(
            _fit_term_weights(terms, vocabulary, max_ordinary_words, scratch), examples
        )


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Return each word with its ``toxic`` and ``clean`` document frequencies.

    ``documents`` is a 64-bit bitmap sketch of the toxic documents containing the word; ``before`` and ``after``
    sketch its neighbours in those documents. Near-duplicates repeat the same neighbours, so they add few bits there.
    """
    hashed_examples = examples.select(
        "text", "toxic", F.xxhash64("text").alias("digest")
    )
    schema = (
        "word string, toxic long, clean long, documents long, before long, after long"
    )
    counts = map_batches(hashed_examples, schema, _count_words)
    return counts.groupBy("word").agg(*_count_aggregations())


def _count_aggregations() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    return sums + [
        F.bit_or(name).alias(name) for name in ("documents", "before", "after")
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in iter_slices(batch["text"])
    ):
        words = toxicity.split_words(chunk["text"])
        encoded = words.spellings.dictionary_encode()
        codes, n_vocab = encoded.indices.to_numpy(), len(encoded.dictionary)
        rows = np.repeat(np.arange(len(chunk)), np.diff(words.first_word))
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        pair_rows, pair_codes = np.divmod(
            pa.array(rows * n_vocab + codes).unique().to_numpy(), max(n_vocab, 1)
        )
        counts = [
            np.bincount(pair_codes[is_toxic[pair_rows] == label], minlength=n_vocab)
            for label in (True, False)
        ]

        # Length plus first and last byte is a sufficient fingerprint for a neighbouring word.
        first_bytes = words.data[words.starts].astype(int)
        last_bytes = words.data[words.ends - 1]
        fingerprints = (words.ends - words.starts) << 16 | first_bytes << 8 | last_bytes
        sketches = []
        for digests in (
            chunk["digest"].to_numpy()[rows],
            np.roll(fingerprints, 1),
            np.roll(fingerprints, -1),
        ):
            bitmaps = np.zeros(n_vocab, np.uint64)
            bit_positions = digests[is_toxic[rows]].view(
                np.uint64
            ) * _HASH_MULTIPLIER >> np.uint64(58)
            np.bitwise_or.at(
                bitmaps, codes[is_toxic[rows]], np.uint64(1) << bit_positions
            )
            sketches.append(bitmaps.view(np.int64))
        yield encoded.dictionary, *counts, *sketches


def _select_discriminative_terms(vocabulary: DataFrame, max_terms: int) -> list[Term]:
    """Select word prefixes significantly overrepresented in toxic documents, highest log-likelihood ratio first."""
    toxic_total, clean_total = vocabulary.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return []
    base_rate = toxic_total / (toxic_total + clean_total)
    prefix_lengths = F.explode(
        F.sequence(
            F.lit(_MIN_STEM_LENGTH), F.least(F.length("word"), F.lit(MAX_TERM_LENGTH))
        )
    )
    stems = (
        vocabulary.filter(F.length("word") >= _MIN_STEM_LENGTH)
        .withColumn("letters", prefix_lengths)
        .groupBy(F.left("word", "letters").alias("stem"))
        .agg(
            *_count_aggregations(),
            F.max(F.length("word") > F.col("letters")).alias("is_stem"),
        )
    )
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    clean_llr = F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    llr = F.col("toxic") * F.log(precision / base_rate) + clean_llr
    independent_fraction = F.try_divide(
        F.least(F.bit_count("before"), F.bit_count("after"), "toxic"), "toxic"
    )
    significant_stems = stems.filter(
        (precision >= max(_MIN_PRECISION, base_rate))
        & (F.bit_count("documents") >= _MIN_DOCUMENTS)
        & (llr * independent_fraction >= _MIN_SIGNIFICANCE)
    )
    ranked = significant_stems.orderBy(
        llr.desc(), F.length("stem").desc(), "stem"
    ).limit(max_terms * MAX_TERM_LENGTH)

    terms: list[Term] = []
    for row in ranked.collect():
        is_new = not any(
            row.stem.startswith(term.text) or term.text.startswith(row.stem)
            for term in terms
        )
        if is_new and len(terms) < max_terms:
            terms.append(toxicity.prior_term(row.stem, row.is_stem))
    return terms


def _fit_term_weights(
    terms: Sequence[Term],
    vocabulary: DataFrame,
    max_ordinary_words: int,
    scratch: ScratchSpace,
) -> ToxicityModel:
    """Weight each term and edit distance by the smoothed fraction of its matches that occur in toxic documents.

    Allowlisted words are excluded from that fraction because the model filters them explicitly. The
    remaining rare words act as a proxy for benign near-matches not seen in training.
    """
    trie = LexiconTrie(terms)
    matched = add_columns(
        vocabulary,
        "term int, edits int",
        lambda words: trie.match(words.to_pylist()),
        "word",
    )
    matched = scratch.store(matched.filter(F.col("term") >= 0))
    allowlist = matched.filter(
        (F.col("clean") >= 2) & (F.col("clean") > F.col("toxic"))
    )
    allowlist = (
        allowlist.orderBy(F.desc("clean"), "word")
        .limit(max_ordinary_words)
        .select("word")
    )
    remaining_matches = matched.join(F.broadcast(allowlist), "word", "left_anti")
    totals = (
        remaining_matches.groupBy("term", "edits")
        .agg(F.sum("toxic"), F.sum("clean"))
        .collect()
    )
    match_counts = {
        (term_idx, edits): (n_toxic, n_clean)
        for term_idx, edits, n_toxic, n_clean in totals
    }

    fitted_terms = []
    for term_idx, term in enumerate(terms):
        weights: list[float] = []
        for edits, prior in enumerate(term.weights):
            n_toxic, n_clean = match_counts.get((term_idx, edits), (0, 0))
            weight = min([(n_toxic + prior) / (n_toxic + n_clean + 1), *weights])
            if weight < _MIN_WEIGHT:
                break
            weights.append(weight)
        if weights:
            fitted_terms.append(term._replace(weights=tuple(weights)))
    return ToxicityModel(
        tuple(fitted_terms), frozenset(row.word for row in allowlist.collect())
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    scored = (
        toxicity.score(examples, model).select("evidence", "n_words", "toxic").toArrow()
    )
    ordered = scored.sort_by([(name, "ascending") for name in scored.column_names])
    evidence, n_words, is_toxic = (column.to_numpy() for column in ordered.columns)
    if is_toxic.all() or not is_toxic.any():
        return model
    coefs = fit_logistic(
        toxicity.calibration_features(evidence, n_words),
        is_toxic,
        model.curve,
        _CALIBRATION_REGULARIZATION,
    )
    return replace(model, curve=tuple(coefs.tolist()))
