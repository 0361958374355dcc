from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from gradeloom.llm import queries, shards
from gradeloom.llm.pitman_yor import PitmanYorModel, SamplingConfig
from gradeloom.llm.seating import PitmanYorParams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    tokenize_whitespace,
    read_stored_rows,
    with_clashing_columns,
)

END = None


def pairs(text):
    words = tokenize_whitespace(text)
    return list(zip([END, *words], [*words, END]))


def generate_markov_texts(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic texts in which each word depends strongly on the previous one."""
    texts = []
    for _ in range(count):
        word_ids = [rng.randrange(5)]
        while len(word_ids) < 25:
            word_ids.append(
                (3 * word_ids[-1] + 1) % 60 if rng.random() < 0.6 else rng.randrange(60)
            )
        texts.append(" ".join(f"W{word_id}" for word_id in word_ids))
    return texts


class ReferenceRestaurant:
    """Reference Chinese restaurant process that adds and removes one customer at a time."""

    def __init__(self, params, parent, rng):
        self.process = params
        self.parent = parent
        self.rng = rng
        self.tables = {}
        self.customers = 0
        self.all_tables = 0

    def _inherited(self, word):
        parent_prob = (
            self.parent if isinstance(self.parent, float) else self.parent.chance(word)
        )
        return (
            self.process.strength + self.process.discount * self.all_tables
        ) * parent_prob

    def chance(self, word):
        discounted_count = sum(
            size - self.process.discount for size in self.tables.get(word, [])
        )
        return (discounted_count + self._inherited(word)) / (
            self.process.strength + self.customers
        )

    def seat(self, word):
        tables = self.tables.setdefault(word, [])
        weights = [size - self.process.discount for size in tables] + [
            self._inherited(word)
        ]
        (table_index,) = self.rng.choices(range(len(weights)), weights)
        if table_index == len(tables):
            tables.append(0)
            self.all_tables += 1
            if not isinstance(self.parent, float):
                self.parent.seat(word)
        tables[table_index] += 1
        self.customers += 1

    def unseat(self, word):
        tables = self.tables[word]
        (table_index,) = self.rng.choices(range(len(tables)), tables)
        tables[table_index] -= 1
        self.customers -= 1
        if not tables[table_index]:
            del tables[table_index]
            self.all_tables -= 1
            if not isinstance(self.parent, float):
                self.parent.unseat(word)


def sequential_gibbs_scores(train_texts, texts, sampling):
    """Return log probabilities from a standard Gibbs sampler that resamples one customer at a time."""
    rng = random.Random(0)
    bigrams = [pair for text in train_texts for pair in pairs(text)]
    root = ReferenceRestaurant(
        sampling.root, 1 / (len({word for _, word in bigrams}) + 1), rng
    )
    contexts = {
        context: ReferenceRestaurant(sampling.contexts, root, rng)
        for context, _ in bigrams
    }
    probs = dict.fromkeys((pair for text in texts for pair in pairs(text)), 0.0)
    for sweep in range(50):
        for context, word in bigrams:
            if sweep:
                contexts[context].unseat(word)
            contexts[context].seat(word)
        for context, word in probs if sweep >= 20 else ():
            probs[context, word] += contexts.get(context, root).chance(word) / 30
    return [sum(math.log10(probs[pair]) for pair in pairs(text)) for text in texts]


def add_one_scores(train_texts, texts):
    counts = Counter(word for text in train_texts for _, word in pairs(text))
    denominator = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[word] for _, word in pairs(text)]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            base_score, rel=1e-9, abs=1e-9
        )


@pytest.mark.parametrize("customers", [2, 9, 64, 65, 256, 257, 900])
@pytest.mark.parametrize("pull", [0.05, 3.0, 200.0])
def test_sampled_table_counts_match_conditional_distribution(customers, pull):
    discount, log_stirling = 0.8, np.zeros(1)
    for seated in range(1, customers):
        log_existing = log_stirling + np.log(
            seated - discount * np.arange(1, seated + 1)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
        )
    table_counts = np.arange(1, customers + 1)
    log_weights = log_stirling + table_counts * np.log(pull)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    std = np.sqrt(probs @ (table_counts - mean) ** 2)

    customer_counts = np.full(20_000, customers)
    weights = np.full(20_000, pull)
    samples = PitmanYorParams(discount, 1.0).draw_tables(
        customer_counts, weights, np.random.default_rng(0)
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(std, rel=0.1)


def test_scores_match_sequential_gibbs_sampler(spark, configure):
    configure({shards.SHARD_ENTRIES_SETTING: 300})
    rng = random.Random(3)
    train_texts = generate_markov_texts(rng, 100)
    texts = [*generate_markov_texts(rng, 400), "unseen W1 words"]
    sampling = SamplingConfig(
        PitmanYorParams(0.7, 2.0), PitmanYorParams(0.5, 5.0), burn_in=3, samples=4
    )
    model = PitmanYorModel.fit(
        documents(spark, enumerate(train_texts)), sampling=sampling
    )
    actual = collect_by_id(model.score(documents(spark, enumerate(texts))))
    scores = [actual[doc_id].score for doc_id in range(len(texts))]
    expected = sequential_gibbs_scores(train_texts, texts, sampling)
    assert scores == pytest.approx(expected, rel=0.03)
    assert sum(scores) == pytest.approx(sum(expected), rel=0.003)
    assert sum(scores) > 0.75 * sum(row.base_score for row in actual.values())


def test_edge_case_rows_are_counted_and_scores_are_independent_of_partitioning(
    spark, configure
):
    texts = [
        *generate_markov_texts(random.Random(4), 20),
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
    ]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    sampling = SamplingConfig(burn_in=1, samples=1)
    scored = collect_by_id(
        PitmanYorModel.fit(docs.filter("doc_id > 5"), sampling=sampling).score(docs)
    )
    for doc_id, expected in enumerate(add_one_scores(texts[6:], texts)):
        assert scored[doc_id][1:4] == expected

    configure({shards.FAN_OUT_SETTING: 3})
    model = PitmanYorModel.fit(
        docs.filter("doc_id > 5").repartition(3), sampling=sampling
    )
    edge_case_docs = documents(
        spark, [(None, texts[0]), (1, texts[1]), (1, texts[1]), (1, None)]
    )
    assert Counter(map(tuple, model.score(edge_case_docs).collect())) == Counter(
        [
            (None, *scored[0][1:]),
            tuple(scored[1]),
            tuple(scored[1]),
            (1, *scored[20][1:]),
        ]
    )


def test_empty_tables(spark):
    model = PitmanYorModel.fit(
        documents(spark, []), sampling=SamplingConfig(burn_in=1, samples=1)
    )
    assert model.score(documents(spark, [])).count() == 0
    assert tuple(model.score(documents(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0,
        0,
        1,
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, medium_dir
):
    docs = read_stored_rows(medium_dir, "documents")
    train_texts = [
        doc["text"] for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 7 != 2
    ]
    actual = collect_by_id(queries.language_model_scores(spark, medium_dir))
    for doc, expected in zip(
        docs, add_one_scores(train_texts, [doc["text"] for doc in docs])
    ):
        row = actual[doc["doc_id"]]
        assert (row.n_tokens, row.n_known, row.base_score) == expected
    assert {row.train_tokens for row in actual.values()} == {
        sum(map(len, map(pairs, train_texts)))
    }
    held_out = [row for row in actual.values() if row.held_out]
    assert len(held_out) == len(docs) - len(train_texts)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
