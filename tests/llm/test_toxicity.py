"""Tests for toxicity scoring. All insults and conversations are synthetic."""

from __future__ import annotations

import random
import zlib

import pytest

from skyledger.llm import queries, toxicity, toxicity_training
from skyledger.llm.lexicon import LexiconTrie, Term
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_table,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def prefix_edit_distances(term: str, word: str) -> list[int]:
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def test_trie_matches_agree_with_reference_edit_distance():
    rng = random.Random(0)

    def generate_word(*length_bounds):
        return "".join(rng.choices("abcé", k=rng.randint(*length_bounds)))

    terms = [
        Term(generate_word(4, 8), rng.random() < 0.3, (1.0,) * rng.randint(1, 3))
        for _ in range(12)
    ]
    terms.append(Term("ab" * 12, False, (1.0, 1.0, 1.0)))
    words = [generate_word(1, 10) for _ in range(1500)] + [
        "ab" * 12 + "c" * extra for extra in (0, 2, 3, 40)
    ]
    term_ids, edits = LexiconTrie(terms).match(words)
    for text, term_id, distance in zip(words, term_ids, edits):
        tables = [prefix_edit_distances(term.text, text) for term in terms]
        term_distances = [
            min(table) if term.is_stem else table[-1]
            for term, table in zip(terms, tables)
        ]
        candidates = [
            (n_edits, i)
            for i, n_edits in enumerate(term_distances)
            if n_edits < len(terms[i].weights)
        ]
        assert ((distance, term_id) if term_id >= 0 else None) == min(
            candidates, default=None
        )


def test_flags_misspelled_insults_but_not_quotations(spark):
    abusive = [
        "You are an idiot.",
        "you stupiid morron",
        "what a 1d10t, what an imbecille",
        "you id!ot",
        'He said "hello". You idiot, you loser, "bye"',
        f"{LONG_TEXT}\nyou stupid idiot, you moron",
    ]
    harmless = [
        'The sign read "you are a stupid idiot" in red.',
        "Im Brief stand „you stupid idiot“ und sonst nichts.",
        "> you stupid idiot\nPlease keep this forum friendly.",
        "The word idiot comes from Greek.",
        "You are not stupid.",
        "An idiom is no scrum, and a scuba class is neither.",
        "",
    ]
    scored_df = toxicity.score(
        make_documents_df(spark, abusive + harmless), toxicity.ToxicityModel()
    )
    assert {row.text[-50:] for row in scored_df.collect() if row.score >= 0.7} == {
        text[-50:] for text in abusive
    }


def test_match_offsets_use_code_points(spark):
    texts = ["é 😀 idiot", "İß… “x” MORRON!"]
    rows = collect_by_id(
        toxicity.score(
            make_documents_df(spark, texts).coalesce(1), toxicity.ToxicityModel()
        )
    )
    matches = [
        (row.text[hit.start : hit.end], hit.term, hit.edits)
        for row in rows.values()
        for hit in row.matches
    ]
    assert sorted(matches) == [("MORRON", "moron", 1), ("idiot", "idiot", 0)]


def test_training_learns_stems_and_ignores_words_unique_to_near_duplicates(spark):
    rng = random.Random(0)
    suffixes = ["", "en", "ig", "os"]

    def generate_toxic_text(seed):
        return " ".join(
            f"{generate_text(seed * 10 + part, 15)} grolx{rng.choice(suffixes)}"
            for part in range(3)
        )

    duplicated_text = f"{generate_toxic_text(500)} beside quexotl here"
    toxic = [generate_toxic_text(seed) for seed in range(15)] + [
        f"{duplicated_text} {generate_text(seed, 3)}" for seed in range(25)
    ]
    clean = [
        f"{generate_text(1000 + seed, 50)} closer idiom" for seed in range(150)
    ] + [None]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ] + [(None, 1), (60, None)]
    docs = make_documents_df(
        spark, toxic + clean, toxic=["clashing"] * len(toxic + clean)
    )
    model = toxicity_training.fit(
        docs, spark.createDataFrame(labels + labels[:5], LABELS_SCHEMA)
    )

    assert {term.text for term in model.terms} - set(toxicity.SEED_WORDS) == {"grolx"}
    assert {"closer", "idiom"} <= model.ordinary_words
    unseen = [
        f"{generate_text(7000, 40)} grolxer {generate_text(7001, 9)} grollxig",
        f"{generate_text(7002, 40)} quexotl closer idiom closer",
    ]
    scores = collect_by_id(toxicity.score(make_documents_df(spark, unseen), model))
    assert scores[0].score > 0.7 > 0.1 > scores[1].score


def test_empty_training_set_falls_back_to_seed_words(spark):
    model = toxicity_training.fit(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert sorted(model.terms) == sorted(toxicity.ToxicityModel().terms)
    assert model.curve == toxicity.PRIOR_CALIBRATION_WEIGHTS


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    rows = collect_by_id(queries.toxicity_scores(spark, medium_dir))
    assert len(rows) == len(read_sample_table(medium_dir, "documents"))
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held_out = [
        label
        for label in read_sample_table(medium_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    toxic_preds, clean_preds = (
        [rows[row["doc_id"]].predicted for row in held_out if row["toxic"] == target]
        for target in (1, 0)
    )
    assert sum(toxic_preds) / len(toxic_preds) >= 0.85
    assert sum(clean_preds) / len(clean_preds) == pytest.approx(0, abs=0.02)
