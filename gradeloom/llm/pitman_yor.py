"""Distributed training and scoring for a hierarchical Pitman-Yor language model.

Implements a bigram version of Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor
Processes" (2006). In Chinese restaurant process terms, each context (preceding word) is a
restaurant whose dishes are the words that follow it. Each table contributes one customer to the
shared parent restaurant, the root, whose base distribution is uniform over the vocabulary plus one
unknown word.

Bigrams are sharded by context and the root's dishes by word. A Gibbs sweep resamples the context
seatings given the root, then the root seating given the context tables. To mitigate skew, the most
frequent contexts are split by word across all shards. Scores average the predictive probabilities
of the sweeps after burn-in. Counts are not pruned, and words are identified by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.distributed.frames import union_by_name
from gradeloom.llm import arrays
from gradeloom.llm.arrays import find, pick, sum_by_keys
from gradeloom.llm.seating import PitmanYorParams
from gradeloom.llm.shards import (
    BLOCK_SCHEMA,
    Shard,
    ShardPartitioner,
    build_partial_sums_batch,
    apply_per_shard,
)
from gradeloom.llm.tables import (
    limit_arrow_batch_size,
    select_keyed_texts,
    checkpoint_to_scratch,
)
from gradeloom.llm.text import utf8

Batches = Iterator[pa.RecordBatch]

# End-of-text token, also used as the context of a text's first word.
_END_TOKEN = 0
# Up to this many of the most frequent words get small ids, which compress far better than hashes.
_MAX_INDEXED_WORDS = 1 << 19
# Log probabilities are summed in fixed point so that results do not depend on summation order.
_LOG_PROB_RESOLUTION = 2.0**-34
# Sample one in this many texts before scoring to estimate which shards will be skewed.
_LOAD_SAMPLE_INTERVAL = 16
_SUM_COLUMNS = ("n_tokens", "n_unknown", "base_score", "score")


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampler settings: priors, discarded burn-in sweeps and sweeps to average."""

    contexts: PitmanYorParams = PitmanYorParams(discount=0.85, strength=10.0)
    root: PitmanYorParams = PitmanYorParams(discount=0.7, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0


@dataclass(frozen=True)
class _ShardLayout:
    """Word id encoding and bigram partitioning. Context ids below ``split`` span all shards."""

    commonest: Broadcast
    shards: ShardPartitioner
    split: int

    def pairs(self, batches: Batches) -> Iterator[list[np.ndarray]]:
        """Tokenize batches of (row, text) and yield chunks of (context, word, row) arrays."""
        frequent_word_index = pd.Index(self.commonest.value)

        def iter_chunks() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for rows, texts in arrays.iter_text_chunks(batch["text"]):
                    words = texts.words(arrays.WHITESPACE_TRANSLATION)
                    hashes = _hash_words(words)
                    rank = frequent_word_index.get_indexer(hashes)
                    word = np.insert(
                        np.where(rank < 0, hashes, rank + 1),
                        words.bounds[1:],
                        _END_TOKEN,
                    )
                    row = np.repeat(
                        batch["row"][rows].to_numpy(), np.diff(words.bounds) + 1
                    )
                    yield np.roll(word, 1), word, row

        return arrays.rebatch_columns(iter_chunks(), self.shards.capacity)

    def home(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return self.shards.of(context + word * self.split * (context < self.split))


@dataclass(frozen=True)
class _GlobalTotals:
    """Customer and table counts of one seating, aggregated across all shards."""

    root_customers: int
    root_tables: int
    split_tables: np.ndarray


@dataclass(frozen=True)
class _GibbsChain:
    """Executor-side steps for counting bigrams and Gibbs sampling."""

    layout: _ShardLayout
    sampling: SamplingConfig
    tokens: int
    vocabulary: int

    def send_pairs(self, batches: Batches) -> Batches:
        for context, word, _ in self.layout.pairs(batches):
            context, word, count = sum_by_keys([context, word], np.ones_like(word))
            dest = self.layout.home(context, word)
            yield self.layout.shards.send(
                "seen", dest, context=context, word=word, count=count
            )

    def open_restaurants(self, shard: Shard) -> Batches:
        """Aggregate a shard's bigram counts and initialize the seating.

        Only bigrams that occur more than once can have multiple tables.
        """
        context, word, count = shard.read("seen", "context", "word", "count")
        context, word, count = sum_by_keys([context, word], count)
        yield shard.keep("pairs", context=context, word=word, count=count)

        dish, dish_count, n_contexts = sum_by_keys([word], count, np.ones_like(count))
        dest = self.layout.shards.of(dish)
        yield self.layout.shards.send(
            "uses", dest, word=dish, count=dish_count, contexts=n_contexts
        )

        restaurant, customers, n_dishes = sum_by_keys(
            [context], count, np.ones_like(count)
        )
        is_split = restaurant < self.layout.split
        yield build_partial_sums_batch(
            "split_customers", restaurant[is_split], customers[is_split]
        )
        yield build_partial_sums_batch(
            "split_dishes", restaurant[is_split], n_dishes[is_split]
        )

        is_repeated = count > 1
        context = context[is_repeated]
        word = word[is_repeated]
        count = count[is_repeated]
        n_dishes = np.repeat(n_dishes, n_dishes)[is_repeated]
        yield shard.keep(
            "repeated", context=context, word=word, count=count, dishes=n_dishes
        )
        yield from self._seated(
            shard, context, word, self.sampling.contexts.first_tables(count)
        )

    def open_root(self, shard: Shard) -> Batches:
        word, count, n_contexts = shard.read("uses", "word", "count", "contexts")
        word, count, n_contexts = sum_by_keys([word], count, n_contexts)
        yield shard.keep("words", word=word, count=count, contexts=n_contexts)

    def reseat_contexts(
        self, sweep: int, totals: _GlobalTotals, shard: Shard
    ) -> Batches:
        prior = self.sampling.contexts
        context, word, count, n_dishes = shard.read(
            "repeated", "context", "word", "count", "dishes"
        )
        (tables,) = shard.read("tables", "tables")
        request_idx, weight = shard.read("weights", "place", "weight")
        weight = (
            weight[np.argsort(request_idx)]
            .astype(np.int32)
            .view(np.float32)
            .astype(float)
        )
        parent_prob = self.root_chance(weight, 0, totals)[
            pd.factorize(word, sort=True)[0]
        ]

        rng = self._random(sweep, 0, shard.number)
        restaurant, extra_tables, n_repeated = sum_by_keys(
            [context], tables - 1, np.ones_like(tables)
        )
        new_table_weight = prior.draw_openness(
            n_dishes[arrays.run_starts(context)] + extra_tables, rng
        )
        # Use the same seed on every shard so that split restaurants get identical draws.
        shared_weight = prior.draw_openness(
            totals.split_tables, self._random(sweep, 1, 0)
        )
        is_split = restaurant < self.layout.split
        new_table_weight[is_split] = shared_weight[restaurant[is_split]]
        tables = prior.draw_tables(
            count, np.repeat(new_table_weight, n_repeated) * parent_prob, rng
        )
        yield from self._seated(shard, context, word, tables)

    def reseat_root(
        self, sweep: int, totals: _GlobalTotals | None, shard: Shard
    ) -> Batches:
        """Resample the root seating, with one customer per context table, and draw word weights."""
        prior = self.sampling.root
        rng = self._random(sweep, 2, shard.number)
        word, customers = shard.read("words", "word", "contexts")
        requested_word, extra_tables, requester, request_idx = shard.read(
            "further", "word", "tables", "asker", "place"
        )
        word_idx = word.searchsorted(requested_word)
        np.add.at(customers, word_idx, extra_tables)
        if totals:
            new_table_weight = prior.draw_openness(
                totals.root_tables, self._random(sweep, 3, 0)
            )
            concentration = np.full(len(word), new_table_weight / (self.vocabulary + 1))
            tables = prior.draw_tables(customers, concentration, rng)
        else:
            tables = prior.first_tables(customers)
        yield shard.keep("root", customers=customers, tables=tables)
        yield build_partial_sums_batch(
            "root_totals", [0, 1], [customers.sum(), tables.sum()]
        )

        weight = rng.gamma(customers - prior.discount * tables).astype(np.float32)
        weight_bits = weight.view(np.int32).astype(np.int64)
        yield self.layout.shards.send(
            "weights", requester, place=request_idx, weight=weight_bits[word_idx]
        )

    def root_chance(
        self, customers: np.ndarray, tables: np.ndarray, totals: _GlobalTotals
    ) -> np.ndarray:
        uniform_prob = 1 / (self.vocabulary + 1)
        return self.sampling.root.predict(
            customers, tables, totals.root_customers, totals.root_tables, uniform_prob
        )

    def _seated(
        self, shard: Shard, context: np.ndarray, word: np.ndarray, tables: np.ndarray
    ) -> Batches:
        """Store a seating and emit the counts of extra tables beyond each bigram's first."""
        yield shard.keep("tables", tables=tables)
        is_split = context < self.layout.split
        yield build_partial_sums_batch(
            "split_further", *sum_by_keys([context[is_split]], tables[is_split] - 1)
        )
        dish, extra_tables = sum_by_keys([word], tables - 1)
        dest = self.layout.shards.of(dish)
        reply_routing = _reply_routing_columns(shard, dish)
        yield self.layout.shards.send(
            "further", dest, word=dish, tables=extra_tables, **reply_routing
        )

    def _random(self, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng([self.sampling.seed, *stream_ids])


@dataclass(frozen=True)
class _Scorer:
    """Executor-side steps for scoring.

    Skewed shards, such as one holding a bigram that occurs in a third of all texts, are salted:
    the shard is replicated and its tokens are distributed across the replicas. ``lanes`` holds the
    number of replicas per shard.
    """

    chain: _GibbsChain
    split_customers: np.ndarray
    samples: Sequence[_GlobalTotals]
    lanes: Broadcast

    def send_tokens(self, batches: Batches) -> Batches:
        layout = self.chain.layout
        for context, word, row in layout.pairs(batches):
            # Give adjacent rows the same salt to keep the blocks large.
            dest = self._address(
                layout.home(context, word), arrays.splitmix64(row >> 8)
            )
            yield layout.shards.send(
                "tokens", dest, context=context, word=word, row=row
            )

    def ask_root(self, shard: Shard) -> Batches:
        word = arrays.count_values(shard.read("tokens", "word")[0])[0]
        yield self._send_by(
            shard, "asked", word, word=word, **_reply_routing_columns(shard, word)
        )

    def answer(self, shard: Shard) -> Batches:
        requested_word, requester, request_idx = shard.read(
            "asked", "word", "asker", "place"
        )
        word, count = shard.read("words", "word", "count")
        word_idx = find(word, requested_word)
        response = {"place": request_idx, "count": pick(count, word_idx)}
        for sample in range(len(self.samples)):
            customers, tables = shard.read(f"root{sample}", "customers", "tables")
            response[f"customers{sample}"] = pick(customers, word_idx)
            response[f"tables{sample}"] = pick(tables, word_idx)
        yield self.chain.layout.shards.send("answers", requester, **response)

    def score_tokens(self, shard: Shard) -> Batches:
        """Score this shard's tokens and emit partial sums per document."""
        context, word, row = shard.read("tokens", "context", "word", "row")
        word, unique_words = pd.factorize(word, sort=True)
        response_order = np.argsort(shard.read("answers", "place")[0])
        count = shard.read("answers", "count")[0][response_order]
        unigram_probs = (count + 1) / (self.chain.tokens + self.chain.vocabulary + 1)
        probs = self._chances(shard, context, word, unique_words, response_order)
        token_stats = (
            np.ones_like(row),
            (count == 0).astype(np.int64)[word],
            _quantize_log_probs(unigram_probs)[word],
        )
        row, *sums = sum_by_keys([row], *token_stats, _quantize_log_probs(probs))
        yield self._send_by(
            shard, "sums", row, row=row, **dict(zip(_SUM_COLUMNS, sums))
        )

    def _chances(
        self,
        shard: Shard,
        context: np.ndarray,
        word: np.ndarray,
        unique_words: np.ndarray,
        response_order: np.ndarray,
    ) -> np.ndarray:
        """Return each token's predictive probability, averaged over the Gibbs samples."""
        train_context, train_word, count = shard.read(
            "pairs", "context", "word", "count"
        )
        context, unique_contexts = pd.factorize(context)
        context_idx = find(unique_contexts, train_context)
        word_idx = find(unique_words, train_word)
        matched = np.flatnonzero((context_idx >= 0) & (word_idx >= 0))
        bigram_idx = find(
            context_idx[matched] * len(unique_words) + word_idx[matched],
            context * len(unique_words) + word,
        )
        is_split = unique_contexts < self.chain.layout.split

        def sum_by_context(values: np.ndarray, split_totals: np.ndarray) -> np.ndarray:
            sums = np.bincount(context_idx + 1, values, len(unique_contexts) + 1)[1:]
            sums[is_split] = split_totals[unique_contexts[is_split]]
            return sums[context]

        customers = pick(count[matched], bigram_idx)
        total_customers = sum_by_context(count, self.split_customers)
        prob_sum = np.zeros(len(word))
        for sample, totals in enumerate(self.samples):
            tables = np.ones_like(count)
            tables[count > 1] = shard.read(f"tables{sample}", "tables")[0]
            root_counts = shard.read("answers", f"customers{sample}", f"tables{sample}")
            parent_prob = self.chain.root_chance(*root_counts, totals)[response_order]
            total_tables = sum_by_context(tables, totals.split_tables)
            prob_sum += self.chain.sampling.contexts.predict(
                customers,
                pick(tables[matched], bigram_idx),
                total_customers,
                total_tables,
                parent_prob[word],
            )
        return prob_sum / len(self.samples)

    def _send_by(
        self, shard: Shard, kind: str, key: np.ndarray, **columns
    ) -> pa.RecordBatch:
        shards = self.chain.layout.shards
        dest = self._address(shards.of(key), shard.number // shards.count)
        return shards.send(kind, dest, **columns)

    def _address(self, base_shard: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
        return base_shard + self.chain.layout.shards.count * (
            salt % self.lanes.value[base_shard]
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model that can score any corpus, with its samples in the shared scratch directory.

    Each full text is split on ASCII whitespace, A to Z are lowercased, and an end token is
    appended. A null or blank text yields only the end token. Rows are not deduplicated, and columns
    other than the id and the text are ignored.
    """

    _chain: _GibbsChain
    _blocks: DataFrame
    _split_customers: np.ndarray
    _samples: Sequence[_GlobalTotals]

    @property
    def training_tokens(self) -> int:
        return self._chain.tokens

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        sampling: SamplingConfig = SamplingConfig(),
    ) -> PitmanYorModel:
        """Fit the model on all texts with Gibbs sampling.

        If the corpus is empty, every token is unknown and has probability 1.
        """
        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(F.lit(0).cast("long"), utf8(text_column)).toDF(
            "row", "text"
        )
        chain = _plan_chain(texts, sampling)
        shuffle = chain.layout.shards.delivered
        split_threshold = chain.layout.split

        bigram_counts = shuffle(texts.mapInArrow(chain.send_pairs, BLOCK_SCHEMA))
        initial_state = checkpoint_to_scratch(
            apply_per_shard(chain.open_restaurants, bigram_counts), partition_by="kind"
        )
        words = checkpoint_to_scratch(
            apply_per_shard(
                chain.open_root, shuffle(_filter_by_kind(initial_state, "uses"))
            )
        )
        split_dishes = _collect_sums(initial_state, "split_dishes", split_threshold)

        seating = initial_state
        totals = None
        samples = []
        model_blocks = [_filter_by_kind(initial_state, "pairs"), words]
        for sweep in range(sampling.burn_in + sampling.samples):
            if sweep:
                state = [
                    _filter_by_kind(initial_state, "repeated"),
                    _filter_by_kind(seating, "tables"),
                    shuffle(weights),
                ]
                seating = checkpoint_to_scratch(
                    apply_per_shard(
                        partial(chain.reseat_contexts, sweep, totals),
                        union_by_name(state),
                    )
                )
            root_inputs = union_by_name(
                [words, shuffle(_filter_by_kind(seating, "further"))]
            )
            root = checkpoint_to_scratch(
                apply_per_shard(partial(chain.reseat_root, sweep, totals), root_inputs)
            )
            weights = _filter_by_kind(root, "weights")
            split_tables = split_dishes + _collect_sums(
                seating, "split_further", split_threshold
            )
            totals = _GlobalTotals(
                *_collect_sums(root, "root_totals", 2).tolist(), split_tables
            )
            if sweep >= sampling.burn_in:
                tables = union_by_name(
                    [_filter_by_kind(seating, "tables"), _filter_by_kind(root, "root")]
                )
                model_blocks.append(
                    tables.withColumn("kind", F.concat("kind", F.lit(len(samples))))
                )
                samples.append(totals)
        return cls(
            chain,
            union_by_name(model_blocks),
            _collect_sums(initial_state, "split_customers", split_threshold),
            samples,
        )

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score each input row, regardless of its id. Empty input produces empty output.

        Returns the id; ``n_tokens``; ``n_known``, the number of tokens seen in training; ``score``,
        the text's log10 probability; its ``perplexity``; and ``base_score``, the log10 probability
        under a unigram baseline with add-one smoothing.
        """
        keyed = select_keyed_texts(docs, id_column, text_column)
        texts = keyed.select("row", utf8("text").alias("text"))
        shards = self._chain.layout.shards
        replica_counts, model = self._in_lanes(texts)
        scorer = _Scorer(
            self._chain, self._split_customers, self._samples, replica_counts
        )
        is_root_block = F.col("kind").rlike("^(words|root)")

        tokens = shards.delivered(texts.mapInArrow(scorer.send_tokens, BLOCK_SCHEMA))
        requests = shards.delivered(apply_per_shard(scorer.ask_root, tokens))
        responses = shards.delivered(
            apply_per_shard(
                scorer.answer, union_by_name([model.where(is_root_block), requests])
            )
        )
        partial_sums = apply_per_shard(
            scorer.score_tokens,
            tokens,
            union_by_name([model.where(~is_root_block), responses]),
        )
        schema = ", ".join(f"{name} long" for name in ("row", *_SUM_COLUMNS))
        totals = (
            apply_per_shard(
                _sum_by_document, shards.delivered(partial_sums), schema=schema
            )
            .groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
        score = F.col("score") * _LOG_PROB_RESOLUTION
        return (
            keyed.drop("text")
            .join(totals, "row")
            .select(
                F.col("id").alias(id_column),
                "n_tokens",
                F.expr("n_tokens - n_unknown AS n_known"),
                (F.col("base_score") * _LOG_PROB_RESOLUTION).alias("base_score"),
                score.alias("score"),
                F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
            )
        )

    def _in_lanes(self, texts: DataFrame) -> tuple[Broadcast, DataFrame]:
        """Return the replica count each shard needs for these texts, and the replicated model."""
        layout = self._chain.layout
        spark = texts.sparkSession
        shards = layout.shards

        def count_tokens_per_shard(batches: Batches) -> Batches:
            for context, word, _ in layout.pairs(batches):
                yield build_partial_sums_batch(
                    "load", *arrays.count_values(layout.home(context, word))
                )

        sample_counts = texts.sample(1 / _LOAD_SAMPLE_INTERVAL, seed=0).mapInArrow(
            count_tokens_per_shard, BLOCK_SCHEMA
        )
        estimated_load = (
            _collect_sums(sample_counts, "load", shards.count) * _LOAD_SAMPLE_INTERVAL
        )
        replica_counts = np.maximum(estimated_load // shards.capacity, 1)
        skewed_shards = np.flatnonzero(replica_counts > 1)
        model = self._blocks
        if len(skewed_shards):
            replica_counts_df = spark.createDataFrame(
                pa.table(
                    {"shard": skewed_shards, "lanes": replica_counts[skewed_shards]}
                )
            )
            replicas = model.join(replica_counts_df, "shard").withColumn(
                "lane", F.explode(F.expr("sequence(1, lanes - 1)"))
            )
            salted = replicas.withColumn(
                "shard", F.col("shard") + F.col("lane") * shards.count
            )
            model = union_by_name([model, salted.drop("lanes", "lane")])
        return spark.sparkContext.broadcast(replica_counts.astype(np.int32)), model


def _hash_words(words: arrays.TokenizedTexts) -> np.ndarray:
    """Return positive word hashes that cannot collide with the ids reserved for frequent words."""
    return np.maximum(words.hashes() & np.iinfo(np.int64).max, _MAX_INDEXED_WORDS + 1)


def _count_words(batches: Batches) -> Batches:
    def iter_chunks() -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for _, texts in arrays.iter_text_chunks(batch["text"]):
                hashes = _hash_words(texts.words(arrays.WHITESPACE_TRANSLATION))
                yield [np.append(hashes, np.full(len(texts), _END_TOKEN))]

    for (tokens,) in arrays.rebatch_columns(iter_chunks(), 1 << 22):
        yield pa.record_batch(
            list(arrays.count_values(tokens)), names=["word", "count"]
        )


def _plan_chain(texts: DataFrame, sampling: SamplingConfig) -> _GibbsChain:
    """Build the chain, using word counts to size the shards and index the most frequent words."""
    spark = texts.sparkSession
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    counts = checkpoint_to_scratch(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    frequent = counts.where(
        f"word <> {_END_TOKEN} AND count > {n_tokens // (64 * _MAX_INDEXED_WORDS)}"
    )
    ranked = frequent.orderBy(F.desc("count"), "word").limit(_MAX_INDEXED_WORDS)
    top_words = ranked.toArrow()["word"].to_numpy()
    shards = ShardPartitioner.holding(spark, n_tokens)
    # Words ranked beyond this threshold cannot fill more than half a shard, so need no splitting.
    split_threshold = min(2 * shards.count, len(top_words)) + 1
    layout = _ShardLayout(
        spark.sparkContext.broadcast(top_words), shards, split_threshold
    )
    return _GibbsChain(layout, sampling, n_tokens, vocab_size)


def _reply_routing_columns(shard: Shard, entries: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "asker": np.full(len(entries), shard.number),
        "place": np.arange(len(entries)),
    }


def _quantize_log_probs(probs: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probs) / _LOG_PROB_RESOLUTION).astype(np.int64)


def _sum_by_document(shard: Shard) -> Batches:
    row, *sums = shard.read("sums", "row", *_SUM_COLUMNS)
    yield pa.record_batch(sum_by_keys([row], *sums), names=["row", *_SUM_COLUMNS])


def _filter_by_kind(blocks: DataFrame, kind: str) -> DataFrame:
    return blocks.where(F.col("kind") == kind)


def _collect_sums(blocks: DataFrame, kind: str, n_keys: int) -> np.ndarray:
    """Aggregate the partial sums of the given kind into a dense array indexed by key."""
    sums = (
        _filter_by_kind(blocks, kind)
        .groupBy("shard")
        .agg(F.sum("entries").alias("amount"))
        .toArrow()
    )
    totals = np.zeros(n_keys, np.int64)
    totals[sums["shard"].to_numpy()] = sums["amount"].to_numpy()
    return totals
