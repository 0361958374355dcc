"""Language identification using rank-order n-gram profiles.

The method follows Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists
the top character n-grams of a text or language in descending order of frequency. A text is assigned
the language whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.llm import arrays
from gradeloom.llm.tables import limit_arrow_batch_size
from gradeloom.llm.text import utf8

PROFILE_SIZE = 400
MAX_NGRAM_LENGTH = 4
UNDETERMINED = "und"
# Profiles are sent to every task, so a label column with higher cardinality is rejected.
MAX_LANGUAGES = 1_000
# Each language's n-grams are first ranked in this many hash buckets to limit the data per task.
_FREQUENCY_LEVELS = 32
# N-grams of very long texts are counted in chunks of this many code points.
_CHUNK_CODE_POINTS = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """The hashes of each language's most frequent n-grams, in rank order."""

    profiles: dict[str, np.ndarray]
    size: int
    longest: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        size: int = PROFILE_SIZE,
        longest: int = MAX_NGRAM_LENGTH,
    ) -> LanguageProfiles:
        """Count n-grams over the full texts of each language and keep the ``size`` most frequent.

        Rows with a null language or no letters are skipped, duplicate rows are counted each time,
        ties are broken by hash, and other columns are ignored.
        """
        limit_arrow_batch_size(docs.sparkSession)
        labeled = docs.select(F.col(language_column).cast("string"), utf8(text_column))
        counts = (
            labeled.toDF("language", "text")
            .where("language IS NOT NULL")
            .mapInArrow(
                partial(_count_language_ngrams, longest),
                "language string, ngram long, count long",
            )
            .groupBy("language", "ngram")
            .agg(F.sum("count").alias("count"))
        )

        def select_top_ngrams(
            ngrams: DataFrame, *partition_columns: Column
        ) -> DataFrame:
            rank_window = Window.partitionBy("language", *partition_columns).orderBy(
                F.desc("count"), "ngram"
            )
            return ngrams.withColumn("rank", F.row_number().over(rank_window)).where(
                f"rank <= {size}"
            )

        candidates = select_top_ngrams(counts, F.col("ngram") % _FREQUENCY_LEVELS)
        top = select_top_ngrams(candidates).limit(MAX_LANGUAGES * size + 1).toArrow()
        by_language = top.to_pandas().sort_values("rank").groupby("language")["ngram"]
        if by_language.ngroups > MAX_LANGUAGES:
            raise ValueError(
                f"{language_column} names more than {MAX_LANGUAGES} languages"
            )
        return cls(
            {name: ngrams.to_numpy() for name, ngrams in by_language}, size, longest
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the nearest ``language`` and its ``score`` (1 - normalized distance).

        Ties are broken by language name. Returns ``und`` with a score of 0 if the text is null or
        has no letters, or if no profiles were fitted.
        """
        names = pa.array([*sorted(self.profiles), UNDETERMINED])

        @F.arrow_udf("language string, score double")
        def nearest_language(batch: pa.Array) -> pa.Array:
            language_idx = np.full(len(batch), len(names) - 1)
            score = np.zeros(len(batch))
            for rows, similarity in self._likeness(batch) if self.profiles else ():
                language_idx[rows], score[rows] = similarity.argmax(0), similarity.max(
                    0
                )
            columns = [names.take(language_idx), pa.array(score)]
            return pa.StructArray.from_arrays(columns, ["language", "score"])

        return nearest_language(utf8(text))

    def _likeness(self, batch: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of rows that contain letters and a language-by-row similarity matrix.

        An n-gram missing from a language's profile gets the maximum penalty, ``size``, which exceeds
        that of any n-gram in the profile.
        """
        vocabulary = pd.Index(np.unique(np.concatenate(list(self.profiles.values()))))
        profile_indices = [
            vocabulary.get_indexer(self.profiles[name])
            for name in sorted(self.profiles)
        ]
        for rows, texts in arrays.iter_text_chunks(batch):
            text_idx, ngram, rank = _build_text_profiles(texts, self.longest, self.size)
            lengths = np.bincount(text_idx, minlength=len(texts))
            valid_rows = np.flatnonzero(lengths)
            vocab_idx = vocabulary.get_indexer(ngram)
            distances = []
            for indices in profile_indices:
                language_rank = np.full(len(vocabulary) + 1, 2 * self.size)
                language_rank[indices] = np.arange(len(indices))
                rank_distance = np.minimum(
                    np.abs(language_rank[vocab_idx] - rank), self.size
                )
                distances.append(
                    np.bincount(text_idx, rank_distance, len(texts))[valid_rows]
                )
            yield rows.start + valid_rows, 1 - np.array(distances) / (
                lengths[valid_rows] * self.size
            )


def _letter_code_points(texts: arrays.TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with 0 for non-letters, and the code point count per text."""
    decoded = [
        " " + texts.data[start:end].decode(errors="replace")
        for start, end in zip(texts.bounds, texts.bounds[1:])
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.int32)
    lowercase_table = np.bincount(code_points)
    for code_point in np.flatnonzero(lowercase_table).tolist():
        lowercase_table[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    return lowercase_table[code_points], np.array([len(text) for text in decoded])


def _count_ngrams(
    texts: arrays.TextBuffer, group_ids: np.ndarray, longest: int
) -> tuple[np.ndarray, ...]:
    """Count character n-grams per group of texts, padding each word with a blank at both ends."""
    code_points, lengths = _letter_code_points(texts)
    group_id, code_points = np.repeat(group_ids, lengths), np.pad(
        code_points, (0, longest)
    )
    chunk_counts = [
        _count_chunk_ngrams(
            code_points[start:], group_id[start : start + _CHUNK_CODE_POINTS], longest
        )
        for start in range(0, len(group_id), _CHUNK_CODE_POINTS)
    ]
    group_id, ngram, count = map(np.concatenate, zip(*chunk_counts))
    return (
        arrays.sum_by_keys([group_id, ngram], count)
        if len(chunk_counts) > 1
        else (group_id, ngram, count)
    )


def _count_chunk_ngrams(
    code_points: np.ndarray, group_ids: np.ndarray, longest: int
) -> tuple[np.ndarray, ...]:
    """Count, per group, the n-grams that start in the first ``len(group_ids)`` code points."""
    shifted = [
        code_points[offset : offset + len(group_ids)] for offset in range(longest)
    ]
    hashes = arrays.splitmix64(shifted[0])
    is_valid = shifted[0] > 0
    occurrences = [(group_ids[is_valid], hashes[is_valid])]
    for offset in range(1, longest):
        hashes = arrays.splitmix64(hashes + shifted[offset])
        is_valid = (
            is_valid | (shifted[1] > 0)
            if offset == 1
            else is_valid & (shifted[offset - 1] > 0)
        )
        starts = np.flatnonzero(is_valid)
        occurrences.append((group_ids[starts], hashes[starts]))
    return arrays.count_hashes_by_group(*map(np.concatenate, zip(*occurrences)))


def _build_text_profiles(
    texts: arrays.TextBuffer, longest: int, size: int
) -> tuple[np.ndarray, ...]:
    """Return each text's top n-grams as arrays of text index, n-gram hash and zero-based rank."""
    text_idx, ngram, count = _count_ngrams(texts, np.arange(len(texts)), longest)
    order = np.argsort(text_idx * (count.max(initial=0) + 1) - count, kind="stable")
    _, rank = arrays.members(np.bincount(text_idx))
    in_profile = rank < size
    return text_idx[in_profile], ngram[order[in_profile]], rank[in_profile]


def _count_language_ngrams(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["language"].dictionary_encode()
        language_ids = languages.indices.to_numpy().astype(np.int64)
        chunk_counts = (
            _count_ngrams(texts, language_ids[rows], longest)
            for rows, texts in arrays.iter_text_chunks(batch["text"])
        )
        for language_id, ngram, count in arrays.rebatch_columns(chunk_counts):
            language_id, ngram, count = arrays.sum_by_keys([language_id, ngram], count)
            language = languages.dictionary.take(language_id)
            yield pa.record_batch(
                {"language": language, "ngram": ngram, "count": count}
            )
