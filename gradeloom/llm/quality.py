"""Score text quality with an additive model over language-agnostic features."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.llm import arrays
from gradeloom.llm.additive_model import AdditiveModel, BoostingConfig
from gradeloom.llm.tables import limit_arrow_batch_size
from gradeloom.llm.text import utf8

MAX_TRAINING_ROWS = 200_000
ACCEPTANCE_THRESHOLD = 0.3

# Byte classes whose ratios are used as features. Unlisted bytes are classified as symbols.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower_case": ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "space": b" \t\r\v\f",
    "line_break": b"\n",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

FEATURE_NAMES = (
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "symbol_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
)


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier that predicts document quality from the full text alone."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        max_training_rows: int = MAX_TRAINING_ROWS,
        config: BoostingConfig = BoostingConfig(),
    ) -> QualityClassifier:
        """Train on at most ``max_training_rows`` labelled documents, sampled by a hash of the id.

        Labels are 1 for high quality and 0 for low quality; other values and null ids are ignored.
        Multiple labels for the same id are averaged, and documents are deduplicated. Without
        training data, every text scores 0.5. Other columns are ignored.
        """
        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(id_column, text_column).toDF("id", "text")
        raw_labels = labels.select(id_column, F.col(label_column).cast("double")).toDF(
            "id", "label"
        )
        sampled_labels = (
            raw_labels.filter("label IN (0, 1)")
            .groupBy("id")
            .agg(F.avg("label").alias("label"))
            .join(texts.select("id").distinct(), "id", "left_semi")
            .orderBy(F.xxhash64("id"), "id")
            .limit(max_training_rows)
        )
        examples = (
            texts.join(F.broadcast(sampled_labels), "id")
            .select("id", "label", extract_text_features("text").alias("signals"))
            .distinct()
            .orderBy(F.xxhash64("id"), "signals")
            .limit(max_training_rows)
            .toArrow()
        )
        features = examples["signals"].combine_chunks().flatten().to_numpy()
        features = np.asfortranarray(features.reshape(-1, len(FEATURE_NAMES)))
        return cls(AdditiveModel.fit(features, examples["label"].to_numpy(), config))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality. Null is scored as empty text."""
        model = self.model

        @F.arrow_udf("double")
        def quality_score(batch: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(_extract_batch_features(batch)))

        return quality_score(utf8(text))

    def influence(self) -> dict[tuple[str, ...], float]:
        """Return the importance of each feature or feature pair as its range in log-odds."""
        return {
            tuple(FEATURE_NAMES[feature] for feature in term.features): float(
                np.ptp(term.table)
            )
            for term in self.model.terms
        }


def extract_text_features(text: Column | str) -> Column:
    """Return the feature array in :data:`FEATURE_NAMES` order; all zeros for null or empty text."""

    @F.arrow_udf("array<double>")
    def quality_signals(batch: pa.Array) -> pa.Array:
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(FEATURE_NAMES)
        return pa.ListArray.from_arrays(offsets, _extract_batch_features(batch).ravel())

    return quality_signals(utf8(text))


def _extract_batch_features(batch: pa.Array) -> np.ndarray:
    features = np.zeros((len(batch), len(FEATURE_NAMES)))
    for rows, texts in arrays.iter_text_chunks(batch):
        class_ids = np.frombuffer(texts.data.translate(_BYTE_CLASS_TABLE), np.uint8)
        features[rows] = np.column_stack(
            [_byte_class_ratios(texts, class_ids), *_word_features(texts, class_ids)]
        )
    return features


def _byte_class_ratios(texts: arrays.TextBuffer, class_ids: np.ndarray) -> np.ndarray:
    sizes = np.diff(texts.bounds)
    n_classes = len(_BYTE_CLASSES)
    flat_indices = np.repeat(np.arange(len(texts)) * n_classes, sizes) + class_ids
    counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    # Exclude the newline terminator that the buffer appends to each text.
    counts[:, _BYTE_CLASS_TABLE[ord("\n")]] -= 1
    return counts / np.maximum(sizes - 1, 1)[:, None]


def _word_features(texts: arrays.TextBuffer, class_ids: np.ndarray) -> list[np.ndarray]:
    words = texts.words(arrays.WHITESPACE_TRANSLATION)
    counts = np.diff(words.bounds)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    totals = [
        np.diff(arrays.sizes_to_offsets(word_values)[words.bounds])
        for word_values in (
            lengths,
            lengths <= 3,
            lengths >= 12,
            class_ids[words.ends - 1] == 0,
        )
    ]
    totals += _repetition_stats(hashes, counts)
    totals.append(
        _repetition_stats(*arrays.hash_word_ngrams(hashes, words.bounds, 3))[1]
    )
    return [counts, *(total / np.maximum(counts, 1) for total in totals)]


def _repetition_stats(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the count of the most frequent item and the number of duplicate items."""
    text_idx, _, occurrences = arrays.count_hashes_by_group(
        np.repeat(np.arange(len(counts)), counts), hashes
    )
    max_occurrences = np.zeros_like(counts)
    np.maximum.at(max_occurrences, text_idx, occurrences)
    return max_occurrences, counts - np.bincount(text_idx, minlength=len(counts))
