import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    index_by_id,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    records,
    with_conflicting_columns,
)
from tillstar.llm.lm_scoring import fit_language_model, score_documents
from tillstar.llm.log_bilinear import ModelSettings
from tillstar.llm.words import Words

SMALL_MODEL_SETTINGS = ModelSettings(classes=6, batch=256)


def make_sequential_text(seed):
    """Generate text in which most words are determined by the previous word."""
    rng, words = random.Random(seed), [0]
    for _ in range(300):
        words.append((words[-1] + 1) % 20 if rng.random() < 0.9 else rng.randrange(400))
    return " ".join(f"{word}N" for word in words)


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.fixture(scope="module")
def training():
    return [(n, make_sequential_text(n)) for n in range(200)] + [
        (None, "once"),
        (7, make_sequential_text(7)),
        (900, None),
    ]


@pytest.fixture(scope="module")
def model(cluster, training):
    return fit_language_model(
        make_documents_df(cluster, training),
        SMALL_MODEL_SETTINGS,
        max_common_words=2000,
    )


def test_model_outperforms_unigram_baseline_on_held_out_text(cluster, model):
    shuffled_words = make_sequential_text(501).split()
    random.Random(0).shuffle(shuffled_words)
    rows = [(1, make_sequential_text(501)), (2, " ".join(shuffled_words))]
    actual = index_by_id(score_documents(make_documents_df(cluster, rows), model))
    assert actual[1]["score"] > 0.6 * actual[1]["base_score"]
    assert (
        actual[2]["score"]
        < actual[2]["base_score"]
        == pytest.approx(actual[1]["base_score"])
    )


def test_token_probabilities_sum_to_one(model, training):
    units = np.arange(SMALL_MODEL_SETTINGS.classes**2)
    probs = np.exp(
        model.network.log_probabilities(np.tile([3, 9], (len(units), 1)), units)
    )
    counts = Counter(token for _, text in training for token in tokens(text))
    words = [word for word in counts if word]
    lexicon = model.lexicon.value
    scaled_probs = probs / model.unit_masses
    known_units, _, _ = lexicon.read(Words.of([b" ".join(words)]))
    in_vocab_prob = scaled_probs[known_units] @ [
        counts[word] + 0.5 for word in [*words, b""]
    ]
    assert in_vocab_prob + 0.5 * scaled_probs[lexicon.listed :].sum() == pytest.approx(
        1, abs=1e-5
    )


def test_scores_match_per_token_reference(cluster, model, training):
    rows = [
        *make_edge_case_rows(0),
        (20, make_sequential_text(3)),
        (20, make_sequential_text(3)),
        (None, f"ONCE {random_text(0, 50_000)}"),
    ]
    counts = Counter(token for _, text in training for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    actual = records(
        score_documents(
            with_conflicting_columns(make_documents_df(cluster, rows)), model
        )
    )
    assert len(actual) == len(rows) and model.tokens == counts.total()
    for row in actual:
        doc_tokens = tokens(dict(rows)[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"]) == (
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
        )
        log_count_sum = sum(math.log10(counts[token] + 0.5) for token in doc_tokens)
        assert row["base_score"] == pytest.approx(
            log_count_sum - len(doc_tokens) * math.log10(smoothed_total), rel=1e-9
        )
        units, offsets, _ = model.lexicon.value.read(Words.of([b" ".join(doc_tokens)]))
        contexts = model.network.contexts(units, offsets)
        probs = np.exp(model.network.log_probabilities(contexts, units))
        log_scaled_prob_sum = np.log10(probs / model.unit_masses[units]).sum()
        assert row["score"] == pytest.approx(
            log_count_sum + log_scaled_prob_sum, rel=1e-5
        )


def test_handles_empty_tables(spark):
    model = fit_language_model(make_documents_df(spark, []), SMALL_MODEL_SETTINGS)
    assert not records(score_documents(make_documents_df(spark, []), model))
    [row] = records(score_documents(make_documents_df(spark, [(1, "a b")]), model))
    assert (row["n_known"], row["base_score"]) == (0, pytest.approx(0)) and row[
        "score"
    ] < 0
