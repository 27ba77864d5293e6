"""Tests for the Katz backoff language model against a dict-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tallyhouse.errors import InvalidOption
from tallyhouse.llm import jobs, katz
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_dirty,
    words_of,
)

START = "a start"
END = "an end"
UNKNOWN = "an unknown word"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][token] += 1
        self.unigrams = self.followers[()]
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = [
            katz.good_turing_discounts(counts, 5) for counts in counts_of_counts
        ]
        self.shares = cache(self.shares)

    def events(self, text):
        tokens = [START] * (self.order - 1) + words_of(text) + [END]
        positions = range(self.order - 1, len(tokens))
        return [
            (tuple(tokens[pos - self.order + 1 : pos]), tokens[pos])
            for pos in positions
        ]

    def shares(self, context):
        """Return the probabilities of the tokens seen after ``context`` and its backoff weight."""
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        discounted_counts = {
            token: count - discounts[min(count, 6)] for token, count in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        seen_probs = {token: mass / total for token, mass in discounted_counts.items()}
        lower_order_mass = (
            sum(self.probability(context[1:], token) for token in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, token):
        seen_probs, backoff_weight = self.shares(context)
        if not context:
            return seen_probs.get(token, 0) + backoff_weight / (len(seen_probs) + 1)
        return seen_probs.get(token) or backoff_weight * self.probability(
            context[1:], token
        )

    def row(self, text):
        ngrams = self.events(text)
        counts = [self.unigrams[token] for _, token in ngrams]
        total = self.unigrams.total() + 0.1 * (len(self.unigrams) + 1)
        base_score = sum(math.log10((count + 0.1) / total) for count in counts)
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return len(ngrams), sum(map(bool, counts)), base_score, score


def random_markov_text(seed, length):
    """Generate Markov chain text with a heavy-tailed word frequency distribution."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(length):
        word_id = word_id + 1 if rng.random() < 0.5 else int(rng.paretovariate(0.5))
        words.append(f"W{word_id}")
    return " ".join(words)


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_markov_text(seed, seed) for seed in range(90)),
    *["only ever this"] * 9,
]
UNSEEN_TEXTS = [
    random_markov_text(1000, 20_000),
    "only ever that",
    "never seen at all",
    "w1 w2 w3",
]


def assert_scores(result, reference_model, texts):
    rows = collect_by_id(result)
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        assert tuple(rows[doc_id])[1:] == pytest.approx(
            reference_model.row(text), rel=1e-9
        )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    model = katz.fit(make_documents(spark, TRAINING_TEXTS), order)
    scored = katz.score(make_documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS), model)
    assert_scores(
        scored, ReferenceKatzModel(TRAINING_TEXTS, order), TRAINING_TEXTS + UNSEEN_TEXTS
    )


def test_scores_are_independent_of_block_size_sharding_and_encoding(
    spark, monkeypatch, many_slices
):
    monkeypatch.setattr(katz, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(katz, "SHORT_CODES", 5)
    model = katz.fit(make_dirty(make_documents(spark, TRAINING_TEXTS)), 3)
    scored = katz.score(
        make_dirty(make_documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS)), model
    )
    assert_scores(
        scored, ReferenceKatzModel(TRAINING_TEXTS, 3), TRAINING_TEXTS + UNSEEN_TEXTS
    )


@pytest.mark.parametrize(
    "context",
    [(START, START), ("w1", "w2"), ("only", "ever"), ("w9", "w1"), (UNKNOWN, UNKNOWN)],
)
def test_reference_model_probabilities_sum_to_one(context):
    model = ReferenceKatzModel(TRAINING_TEXTS, 3)
    tokens = [*model.unigrams, UNKNOWN]
    assert sum(model.probability(context, token) for token in tokens) == pytest.approx(
        1, abs=1e-12
    )


def test_total_discount_equals_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    discounts = katz.good_turing_discounts(counts_of_counts, 5)
    assert sum(
        counts_of_counts[count] * discounts[count] for count in counts_of_counts
    ) == pytest.approx(1000)
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21))


def test_irregular_counts_fall_back_to_conservative_discounts():
    discounts = katz.good_turing_discounts(
        {1: 1000, 2: 300, 3: 140, 4: 200, 5: 50, 6: 35}, 5
    )
    assert (discounts > 0).tolist() == [False, True, True, False, False, False, False]
    assert katz.good_turing_discounts({2: 10}, 2).tolist() == [0, 0.5, 0.5, 0]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    rows = jobs.language_model_scores(spark, f"{data_root}/sf0.01").collect()
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    num_train_tokens = sum(row.n_tokens for row in rows if not row.held_out)
    assert {row.train_tokens for row in rows} == {num_train_tokens}


def test_handles_empty_input_and_rejects_invalid_order(spark):
    model = katz.fit(make_documents(spark, []))
    assert_scores(
        katz.score(make_documents(spark, EDGE_CASE_TEXTS), model),
        ReferenceKatzModel([], 2),
        EDGE_CASE_TEXTS,
    )
    assert katz.score(make_documents(spark, []), model).collect() == []
    with pytest.raises(InvalidOption):
        katz.fit(make_documents(spark, []), order=0)
