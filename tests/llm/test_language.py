from __future__ import annotations

import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest

from gradeloom.llm import arrays, language, queries
from gradeloom.llm.language import LanguageProfiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_stored_rows,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SAMPLES = {
    "en": "The weather is rather nice, and the children think that they should go there.",
    "de": "Über den schönen Wäldern scheint die Sonne, und die Kinder spielen draußen.",
    "ru": "Сегодня хорошая погода, и дети играют во дворе около старого дома.",
}


@cache
def tie_breaker(ngram: str) -> int:
    hash_value = np.zeros(1, np.int64)
    for character in ngram:
        hash_value = arrays.splitmix64(
            hash_value + (ord(character) if character != " " else 0)
        )
    return int(hash_value[0]) % 2**40


def profile(text: str, size: int) -> dict[str, int]:
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text).split()
    counts = Counter(
        f" {word} "[pos : pos + n]
        for word in words
        for n in (1, 2, 3)
        for pos in range(len(word) + 3 - n)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], tie_breaker(ngram)))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def identify_languages(profiles, docs):
    return collect_by_id(
        docs.withColumn("best", profiles.identify("text")).select("doc_id", "best.*")
    )


def test_distances_match_reference_implementation(spark):
    size = 60
    train_data = [(1, text, lang) for lang, text in SAMPLES.items()]
    train_data += [(None, "zzz zzz", None), (2, None, "xx"), (3, "123", "yy")]
    train_data = with_clashing_columns(documents(spark, train_data, LABELLED_SCHEMA))
    profiles = LanguageProfiles.fit(train_data, size=size, longest=3)
    assert sorted(profiles.profiles) == sorted(SAMPLES)

    texts = [
        "they think THAT",
        "schöne Kinder",
        "старая погода",
        "qqq",
        *EDGE_CASE_TEXTS,
    ]
    predictions = identify_languages(profiles, documents(spark, enumerate(texts)))
    assert [predictions[doc_id].language for doc_id in range(4)] == [
        "en",
        "de",
        "ru",
        "de",
    ]
    for doc_id, text in enumerate(texts):
        doc_profile = profile(text or "", size)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - rank) if g in ranks else size
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in (
                (lang, profile(sample, size)) for lang, sample in SAMPLES.items()
            )
        )
        expected = (
            (lang, pytest.approx(1 - distance / len(doc_profile) / size))
            if doc_profile
            else ("und", 0)
        )
        assert predictions[doc_id][1:] == expected


def test_empty_training_set_predicts_undetermined(spark):
    profiles = LanguageProfiles.fit(documents(spark, [], LABELLED_SCHEMA))
    assert identify_languages(profiles, documents(spark, [(1, "words")]))[1][1:] == (
        "und",
        0,
    )
    assert identify_languages(profiles, documents(spark, [])) == {}


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    train_df = documents(
        spark, [(1, text, lang) for lang, text in SAMPLES.items()], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageProfiles.fit(train_df, size=5)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_id(queries.document_languages(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % key) % 4 == 2)
        for key, row in predictions.items()
    )
    docs = read_stored_rows(medium_dir, "documents")
    held_out = [doc for doc in docs if predictions[doc["doc_id"]].held_out]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.95
    )
