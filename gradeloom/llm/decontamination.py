"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Test questions and answers are normalized to lowercase words without punctuation, and every
sliding window of words is added to the automaton. Each document is normalized the same way and
scanned once, regardless of the number of windows, and its matches are mapped back to offsets in
the original text. The corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gradeloom.distributed.frames import prevent_inlining
from gradeloom.llm.arrays import (
    ALPHANUMERIC_TRANSLATION,
    SPACE,
    TextBuffer,
    TokenizedTexts,
    sizes_to_offsets,
    iter_text_chunks,
)
from gradeloom.llm.tables import (
    limit_arrow_batch_size,
    unique_column_name,
    checkpoint_to_scratch,
)
from gradeloom.llm.text import tokenize_words, utf8

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# The automaton uses about 80 bytes of Python worker memory per byte of window text.
MAX_WINDOW_BYTES = 8 << 20
# Items are assigned to automata in chunks of this many windows, so a long item cannot overload one.
_WINDOWS_PER_CHUNK = 256
# Maps each byte to one character, so even malformed text round-trips unchanged.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "n_words", "start", "end")]
)
_OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_window_bytes: int = MAX_WINDOW_BYTES,
    output: str = "overlap",
) -> DataFrame:
    """Add a struct column describing each document's overlap with the benchmark.

    Its fields are ``n_words``; ``n_hit``, the number of words covered by any matched window;
    ``item_ids``, sorted as strings; and ``spans``, the contiguous ranges of matched words, each
    with a ``start`` and exclusive ``end`` as zero-based character offsets into the original text.

    Each of ``item_text_columns``, such as a question and its answer, is windowed separately. A text
    shorter than ``window`` is a single window; a null text or one without words has none. Items
    that share an id are listed once, and items with a null id match words but are not listed.
    Every document row is preserved and evaluated independently on its full text; a null text has
    no words. An existing ``output`` column is replaced.

    The benchmark's size is estimated before it is broadcast. If its windows exceed
    ``max_window_bytes``, it is split into partitions of about that size, splitting long items if
    needed. The corpus is then scanned once per partition, with the same result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = F.explode(F.array(*map(utf8, item_text_columns)))
    item_texts = benchmark.select(F.col(item_id_column).cast("string"), texts).toDF(
        "id", "text"
    )
    items = _split_into_chunks(item_texts, window)
    item_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_partitions = -(-item_bytes * window // max_window_bytes)

    temp_column = unique_column_name(docs, "found")
    annotated = docs.withColumn(
        temp_column, F.lit(None).cast(from_arrow_type(_OVERLAP_TYPE))
    )
    for partition_id in range(num_partitions):
        if partition_id:
            annotated = checkpoint_to_scratch(annotated)
        partition_items = items.where(
            F.pmod(F.xxhash64("id", "text"), F.lit(num_partitions)) == partition_id
        ).distinct()
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            list(map(tuple, partition_items.collect()))
        )
        annotated = annotated.withColumn(
            temp_column,
            _scan(broadcast_items, window, utf8(text_column), F.col(temp_column)),
        )
    return (
        annotated
        if temp_column == output
        else annotated.drop(output).withColumnRenamed(temp_column, output)
    )


def is_contaminated(
    overlap: Column, percent: int = CONTAMINATION_THRESHOLD_PERCENT
) -> Column:
    """Return whether at least one word, and at least ``percent`` percent of all words, matched."""
    return (overlap.n_hit > 0) & (100 * overlap.n_hit >= percent * overlap.n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop contaminated rows, preserving the input schema. See :func:`with_benchmark_overlap`."""
    overlap_column = unique_column_name(docs, "overlap")
    annotated = with_benchmark_overlap(
        docs, benchmark, output=overlap_column, **options
    )
    return annotated.where(~is_contaminated(F.col(overlap_column))).drop(overlap_column)


def _split_into_chunks(items: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window falls in exactly one chunk."""

    def build_chunk(start: Column) -> Column:
        words = F.slice("words", start + 1, _WINDOWS_PER_CHUNK + window - 1)
        return F.encode(F.array_join(words, " "), _SINGLE_BYTE_ENCODING)

    tokenized = items.withColumn(
        "words",
        prevent_inlining(tokenize_words(F.decode("text", _SINGLE_BYTE_ENCODING))),
    )
    last_window_start = F.greatest(F.size("words") - window, F.lit(0))
    chunk_starts = F.sequence(F.lit(0), last_window_start, F.lit(_WINDOWS_PER_CHUNK))
    return tokenized.select(
        "id", F.explode(F.transform(chunk_starts, build_chunk)).alias("text")
    )


def _scan(items: Broadcast, window: int, text: Column, earlier: Column) -> Column:
    """Compute a text's overlap with the items and merge it with the results of earlier scans."""

    @F.arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def benchmark_overlap(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = _build_automaton(items.value, window)
        for batch, previous_overlaps in batches:
            overlaps = []
            for rows, texts in iter_text_chunks(batch):
                overlaps += _find_overlaps(
                    automaton, texts, previous_overlaps[rows].to_pylist()
                )
            yield pa.array(overlaps, _OVERLAP_TYPE)

    return benchmark_overlap(text, earlier)


def _build_automaton(
    items: Sequence[tuple[str | None, bytes]], window: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each space-padded window to its word count and item ids."""
    ids_by_pattern = defaultdict(set)
    for item_id, text in items:
        words = bytes(text).translate(ALPHANUMERIC_TRANSLATION).split()
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            ids_by_pattern[b" ".join([b"", *words[start : start + window], b""])].add(
                item_id
            )
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(
            pattern.decode("latin-1"), (pattern.count(b" ") - 1, item_ids - {None})
        )
    automaton.make_automaton()
    return automaton


def _find_overlaps(
    automaton: ahocorasick.Automaton, texts: TextBuffer, earlier: list
) -> Iterator[dict]:
    words = texts.words(ALPHANUMERIC_TRANSLATION)
    normalized, space_offsets = _join_words(words)
    bounds = words.bounds.tolist()
    for index, previous in enumerate(earlier):
        start_word = bounds[index]
        end_word = bounds[index + 1]
        item_ids = set(previous["item_ids"]) if previous else set()
        hits = (
            [(span["first_word"], span["n_words"]) for span in previous["spans"]]
            if previous
            else []
        )
        if len(automaton):
            for end, (length, matched_ids) in automaton.iter(
                normalized[space_offsets[start_word] : space_offsets[end_word] + 1]
            ):
                next_word = int(
                    space_offsets.searchsorted(space_offsets[start_word] + end)
                )
                hits.append((next_word - length - start_word, length))
                item_ids |= matched_ids
        spans = list(_to_original_spans(texts, words, index, _merge_intervals(hits)))
        n_hit = sum(span["n_words"] for span in spans)
        yield dict(
            n_words=end_word - start_word,
            n_hit=n_hit,
            item_ids=sorted(item_ids),
            spans=spans,
        )


def _join_words(words: TokenizedTexts) -> tuple[str, np.ndarray]:
    """Return all words as one space-delimited, space-padded Latin-1 string and its space offsets."""
    normalized = np.frombuffer(words.folded, np.uint8)
    keep_mask = normalized != SPACE
    keep_mask[words.ends] = True
    return " " + normalized[keep_mask].tobytes().decode("latin-1"), sizes_to_offsets(
        words.ends - words.starts + 1
    )


def _merge_intervals(hits: list[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent (first word, length) pairs into half-open word ranges."""
    ranges = []
    for start, length in sorted(hits):
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], start + length)
        else:
            ranges.append([start, start + length])
    return ranges


def _to_original_spans(
    texts: TextBuffer, words: TokenizedTexts, index: int, ranges: list
) -> Iterator[dict]:
    def count_chars(start: int, end: int) -> int:
        return len(texts.data[start:end].decode(errors="replace"))

    word_offset, byte_offset, end = words.bounds[index], texts.bounds[index], 0
    for start_word, end_word in ranges:
        start = end + count_chars(byte_offset, words.starts[word_offset + start_word])
        byte_offset = words.ends[word_offset + end_word - 1]
        end = start + count_chars(words.starts[word_offset + start_word], byte_offset)
        yield dict(
            first_word=start_word, n_words=end_word - start_word, start=start, end=end
        )
