"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

The method follows Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data
Analytics" (2017). N-grams are globally ordered by ascending document frequency, and the ordering
is split into fragments wherever the frequency doubles. This splits every document into segments.
A pair's overlap is computed per fragment, and the partial counts are summed.

Three optimizations reduce the work without introducing false negatives:

* An n-gram unique to one document only contributes to that document's size. N-grams with identical
  posting lists are adjacent in the ordering and are stored as one weighted *run*.
* A pair is a candidate only if it shares a run after which both documents have enough n-grams left
  to meet the threshold (prefix filtering).
* To find groups, documents are first compared with the most representative document of each such
  run. Only pairs that are not yet connected are verified after that, which avoids an all-pairs
  comparison of near duplicates.

N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.distributed.components import connected_components
from gradeloom.distributed.frames import skew_aware_join
from gradeloom.llm import arrays
from gradeloom.llm.shards import BLOCK_SCHEMA, Shard, ShardPartitioner, apply_per_shard
from gradeloom.llm.tables import (
    limit_arrow_batch_size,
    unique_column_name,
    select_keyed_texts,
    checkpoint_to_scratch,
    with_row_key,
    exclude_keys,
)
from gradeloom.llm.text import utf8

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 75

# N-grams found in about this many documents or more are salted across all shards to avoid skew.
# Hot n-grams are detected by sampling, which affects only partitioning, never the result.
HOT_NGRAM_DOC_THRESHOLD = 16_384
MAX_HOT_NGRAMS = 1 << 20
_HOT_NGRAM_SAMPLE_HITS = 16

_RUN_WEIGHTS_SCHEMA = "row long, frequency long, run long, weight long"


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for a Jaccard similarity self-join.

    Each document is represented by its set of distinct word n-grams, after splitting on ASCII
    whitespace and lowercasing A-Z. A text shorter than the n-gram width is a single n-gram; a null
    or blank text has none and links to nothing. Every row is a separate document, so repeated rows
    count as duplicates; null ids sort last. Columns other than the id and the text are ignored, and
    empty input produces empty output.

    Attributes:
        members: ``row``, ``id``, ``size`` and ``original``, the first row with the same set.
        runs: The shared runs of each original that could have a link: ``row``, ``size``,
            ``fragment``, ``run``, ``weight`` and ``rest``, the n-gram count from that run onward.
    """

    id_column: str
    percent: int
    members: DataFrame
    runs: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        width: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_THRESHOLD_PERCENT,
        hot_documents: int = HOT_NGRAM_DOC_THRESHOLD,
    ) -> JaccardJoin:
        """Index the corpus to link documents with a Jaccard similarity of at least ``percent``%."""
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100"
            )
        limit_arrow_batch_size(docs.sparkSession)
        texts = select_keyed_texts(docs, id_column, text_column).withColumn(
            "text", utf8("text")
        )
        summary = _shingle_set_summary(
            F.col("text"), width, max(1, hot_documents // _HOT_NGRAM_SAMPLE_HITS)
        )
        sets = checkpoint_to_scratch(
            texts.select("row", "id", summary.alias("set")).select("row", "id", "set.*")
        )

        first_rows = (
            sets.filter("size > 0").groupBy("digest").agg(F.min("row").alias("first"))
        )
        members = skew_aware_join(sets.drop("sample"), first_rows, ["digest"])
        members = checkpoint_to_scratch(
            members.selectExpr("row", "id", "size", "nvl(first, row) AS original")
        )

        shards = ShardPartitioner.holding(
            docs.sparkSession, sets.agg(F.sum("size")).first()[0] or 0
        )
        hot = _find_hot_ngrams(sets, min(hot_documents, _HOT_NGRAM_SAMPLE_HITS))
        postings = texts.select("row", "text").mapInArrow(
            partial(_emit_postings, width, shards, hot), BLOCK_SCHEMA
        )
        partial_weights = apply_per_shard(
            partial(_compute_run_weights, hot),
            shards.delivered(postings),
            schema=_RUN_WEIGHTS_SCHEMA,
        )
        originals = members.filter("row = original").select("row", "size")
        return cls(
            id_column,
            percent,
            members,
            checkpoint_to_scratch(_order_runs(partial_weights, originals, percent)),
        )

    def groups(self) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``, its component's smallest id."""
        prefixes = self._prefixes()
        center_pairs = prefixes.filter("row <> centre").selectExpr(
            "centre AS one", "row AS other"
        )
        initial_roots = checkpoint_to_scratch(
            _find_component_roots(self._linked(center_pairs))
        )

        labeled_prefixes = _map_to_roots(
            _map_to_roots(prefixes, "row", initial_roots, "part"),
            "centre",
            initial_roots,
            "main_part",
        )
        cross_links = self._linked(self._pairs_across_parts(labeled_prefixes))
        merged_roots = _find_component_roots(
            _map_to_roots(
                _map_to_roots(cross_links, "one", initial_roots), "other", initial_roots
            )
        )

        with_roots = _map_to_roots(
            _map_to_roots(self.members, "original", initial_roots, "root"),
            "root",
            merged_roots,
        )
        return self._with_id(with_roots, "root", "component_id").select(
            F.col("id").alias(self.id_column),
            F.col("size").alias("n_shingles"),
            "component_id",
        )

    def links(self) -> DataFrame:
        """Return links between distinct sets: ``left_id``, ``right_id``, ``overlap``, ``jaccard``.

        Rows with identical sets are represented by their smallest id; see :meth:`copies`. The output
        can be quadratic in the size of a near-duplicate group, a cost that :meth:`groups` avoids.
        """
        links = self._all_links()
        with_ids = self._with_id(
            self._with_id(links, "one", "left_id"), "other", "right_id"
        )
        return with_ids.selectExpr(
            "left_id", "right_id", "overlap", "overlap / united AS jaccard"
        )

    def copies(self) -> DataFrame:
        """Return each row's id and ``original_id``, the smallest id with the same n-gram set."""
        with_ids = self._with_id(self.members, "original", "original_id")
        return with_ids.select(F.col("id").alias(self.id_column), "original_id")

    def link_counts(self) -> DataFrame:
        """Return each row's id and ``n_links``, the number of other rows it is linked to.

        Identical sets are counted without generating pairs. Distinct sets cost as much as in
        :meth:`links`.
        """
        copy_counts = self.members.filter("size > 0").groupBy("original").count()
        directed_edges = self._all_links().selectExpr(
            "stack(2, one, other, other, one) AS (near, original)"
        )
        neighbor_counts = skew_aware_join(
            directed_edges, copy_counts, ["original"], "inner"
        ).select("near", "count")
        partial_counts = copy_counts.selectExpr("original", "count - 1 AS count").union(
            neighbor_counts
        )
        totals = partial_counts.groupBy("original").agg(F.sum("count").alias("n_links"))
        return skew_aware_join(self.members, totals, ["original"]).select(
            F.col("id").alias(self.id_column), F.zeroifnull("n_links").alias("n_links")
        )

    def _all_links(self) -> DataFrame:
        singleton_prefixes = self._prefixes().selectExpr(
            "*", "row AS part", "centre AS main_part"
        )
        return self._linked(self._pairs_across_parts(singleton_prefixes))

    def _reaches(self, overlap: str, size: str, other_size: str) -> Column:
        total_size = f"{size} + {other_size}"
        return F.expr(
            f"{100 + self.percent} * {overlap} >= {self.percent} * ({total_size})"
        )

    def _prefixes(self) -> DataFrame:
        """Return the runs that pass each document's prefix filter, with each run's ``centre``.

        The center is the document in the run with the smallest fraction of rarer n-grams, such as
        the source text from which the others were derived.
        """
        prefix_runs = self.runs.filter(f"100 * rest >= {self.percent} * size")
        run_stats = prefix_runs.groupBy("run").agg(
            F.expr("min_by(row, struct(size / rest, row)) AS centre"),
            F.min("size").alias("smallest"),
            F.count("*").alias("holders"),
        )
        shared_runs = skew_aware_join(
            prefix_runs, run_stats.filter("holders > 1"), ["run"], "inner"
        )
        candidates = shared_runs.filter(self._reaches("rest", "size", "smallest"))
        return checkpoint_to_scratch(
            candidates.select("run", "row", "size", "rest", "centre")
        )

    def _pairs_across_parts(self, prefixes: DataFrame) -> DataFrame:
        """Return cross-component pairs that pass the prefix, length and positional filters.

        The join key prevents documents in the same component as a run's center from being paired
        with each other.
        """
        in_center_component = F.expr("part = main_part")
        smaller = prefixes.filter(self._reaches("rest", "size", "size")).select(
            "run",
            in_center_component.alias("main"),
            F.struct("size", "row", "rest", "part").alias("a"),
        )
        larger = prefixes.select(
            "run",
            F.explode(
                F.when(in_center_component, F.lit([False])).otherwise(
                    F.lit([False, True])
                )
            ).alias("main"),
            F.struct("size", "row", "rest", "part").alias("b"),
        )
        return (
            skew_aware_join(smaller, larger, ["run", "main"], "inner")
            .filter(
                "a.part <> b.part AND (a.size < b.size OR a.size = b.size AND a.row < b.row)"
            )
            .filter(self._reaches("least(a.rest, b.rest)", "a.size", "b.size"))
            .selectExpr("a.row AS one", "b.row AS other")
        )

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep pairs that meet the threshold."""
        segments = self.runs.groupBy("row", "size", "fragment").agg(
            F.map_from_entries(F.collect_list(F.struct("run", "weight")))
        )
        left = segments.toDF("one", "size", "fragment", "segment")
        right = segments.toDF("other", "other_size", "fragment", "other_segment")
        ordered_pairs = pairs.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        joined = skew_aware_join(ordered_pairs.distinct(), left, ["one"], "inner")
        joined = skew_aware_join(joined, right, ["other", "fragment"], "inner")
        intersection_sql = "map_zip_with(segment, other_segment, (run, x, y) -> least(nvl(x, 0), nvl(y, 0)))"
        partial_overlap = F.expr(
            f"aggregate(map_values({intersection_sql}), 0L, (total, x) -> total + x)"
        )
        return (
            joined.groupBy("one", "other", "size", "other_size")
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(self._reaches("overlap", "size", "other_size"))
            .selectExpr(
                "one", "other", "overlap", "size + other_size - overlap AS united"
            )
        )

    def _with_id(self, df: DataFrame, join_key: str, output_column: str) -> DataFrame:
        return skew_aware_join(
            df,
            self.members.select("row", "id").toDF(join_key, output_column),
            [join_key],
        )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each :class:`JaccardJoin` group, preserving the schema."""
    key_column = unique_column_name(docs, "row_key")
    keyed_docs = with_row_key(docs, id_column, key_column)
    groups = JaccardJoin.of(keyed_docs, key_column, text_column, **options).groups()
    duplicate_keys = groups.filter(F.col(key_column) != F.col("component_id")).select(
        key_column
    )
    return exclude_keys(keyed_docs, key_column, duplicate_keys).drop(key_column)


def _iter_shingle_sets(
    batch: pa.Array, width: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each chunk's row slice, the sorted distinct n-grams of each row, and their offsets."""
    for rows, texts in arrays.iter_text_chunks(batch):
        words = texts.words(arrays.WHITESPACE_TRANSLATION)
        ngrams, counts = arrays.hash_word_ngrams(words.hashes(), words.bounds, width)
        bounds = arrays.sizes_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            ngrams[start:end].sort()
        is_first = np.zeros(len(ngrams) + 1, bool)
        is_first[arrays.run_starts(ngrams)] = is_first[bounds] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        yield rows, ngrams[unique_indices], np.searchsorted(unique_indices, bounds)


def _shingle_set_summary(text: Column, width: int, sample_stride: int) -> Column:
    """Return a shingle set's ``size``, 128-bit ``digest`` and 1-in-``sample_stride`` ``sample``."""

    @F.arrow_udf("size long, digest binary, sample array<long>")
    def set_summary(batch: pa.Array, sample_offsets: pa.Array) -> pa.Array:
        sizes, digests, samples = [], [], []
        for rows, ngrams, bounds in _iter_shingle_sets(batch, width):
            for (start, end), offset in zip(
                pairwise(bounds.tolist()), sample_offsets[rows].to_pylist()
            ):
                sizes.append(end - start)
                digests.append(xxhash.xxh3_128_digest(ngrams[start:end].tobytes()))
                samples.append(ngrams[start + offset : end : sample_stride].tolist())
        fields = {
            "size": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "sample": pa.array(samples, pa.list_(pa.int64())),
        }
        return pa.record_batch(fields).to_struct_array()

    return set_summary(text, F.pmod(F.xxhash64("row"), F.lit(sample_stride)))


def _find_hot_ngrams(sets: DataFrame, min_count: int) -> Broadcast:
    """Broadcast the most frequent sampled n-grams, in ascending order of frequency."""
    sample_counts = (
        sets.select(F.explode("sample").alias("ngram")).groupBy("ngram").count()
    )
    top = sample_counts.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "ngram"
    )
    ngrams = top.limit(MAX_HOT_NGRAMS).toArrow()["ngram"].to_numpy()
    return sets.sparkSession.sparkContext.broadcast(ngrams[::-1].copy())


def _emit_postings(
    width: int,
    shards: ShardPartitioner,
    hot: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Shard (n-gram, document) postings by n-gram, salting hot n-grams by document."""

    def iter_postings() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows, ngrams, bounds in _iter_shingle_sets(batch["text"], width):
                yield ngrams, np.repeat(batch["row"][rows].to_numpy(), np.diff(bounds))

    for ngram, row in arrays.rebatch_columns(iter_postings(), shards.capacity):
        salt = row * (arrays.find(hot.value, ngram) >= 0)
        yield shards.send("postings", shards.of(ngram + salt), ngram=ngram, row=row)


def _compute_run_weights(hot: Broadcast, shard: Shard) -> Iterator[pa.RecordBatch]:
    """Count the n-grams per document and run in this shard.

    A run's id is a hash of its posting list, so it is consistent across shards. No shard sees the
    full posting list of a hot n-gram, so each one forms its own run at the end of the ordering.
    """
    ngram, row = shard.read("postings", "ngram", "row")
    order = np.argsort(ngram)
    ngram, row = ngram[order], row[order]
    starts = arrays.run_starts(ngram)
    doc_counts = np.diff(starts, append=len(ngram))
    hot_rank = arrays.find(hot.value, ngram[starts]) + 1

    is_shared = (doc_counts > 1) | (hot_rank > 0)
    row = row[np.repeat(is_shared, doc_counts)]
    ngram = ngram[starts[is_shared]]
    doc_counts = doc_counts[is_shared]
    hot_rank = hot_rank[is_shared]
    postings_hash = np.add.reduceat(
        arrays.splitmix64(row), arrays.sizes_to_offsets(doc_counts)[:-1]
    )
    run = np.repeat(np.where(hot_rank > 0, ngram, postings_hash), doc_counts)
    frequency = np.repeat(
        np.where(hot_rank > 0, (1 << 40) + hot_rank, doc_counts), doc_counts
    )
    columns = arrays.sum_by_keys([row, frequency, run], np.ones_like(row))
    yield pa.record_batch(columns, names=["row", "frequency", "run", "weight"])


def _order_runs(
    partial_weights: DataFrame, originals: DataFrame, percent: int
) -> DataFrame:
    run_weights = partial_weights.groupBy("row", "frequency", "run").agg(
        F.sum("weight").alias("weight")
    )
    doc_window = Window.partitionBy("row")
    suffix_window = doc_window.orderBy(F.desc("frequency"), F.desc("run"))
    return (
        run_weights.join(originals, "row")
        .withColumn("rest", F.sum("weight").over(suffix_window))
        .withColumn("shared", F.sum("weight").over(doc_window))
        .filter(f"100 * shared >= {percent} * size")
        .selectExpr(
            "row", "size", "int(log2(frequency)) AS fragment", "run", "weight", "rest"
        )
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.select("one", "other")).select("node", "root")


def _map_to_roots(
    df: DataFrame, column: str, roots: DataFrame, output_column: str | None = None
) -> DataFrame:
    """Map each node in ``column`` to its component root, in place or as ``output_column``.

    An isolated node is its own root.
    """
    joined = skew_aware_join(df, roots.toDF(column, "_root"), [column])
    return joined.withColumn(output_column or column, F.coalesce("_root", column)).drop(
        "_root"
    )
