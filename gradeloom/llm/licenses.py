"""Detect licence notices with an exact set-similarity join, using only built-in functions.

Texts are split into overlapping blocks of words. Blocks and templates are represented as sets of
word bigrams (tokens), and a block matches if it contains enough of a template's tokens. Following
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), tokens are ordered by
corpus frequency, and the overlap is computed only for candidate pairs that pass the prefix, length
and positional filters. The filters produce no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.distributed.frames import prevent_inlining
from gradeloom.llm.tables import select_keyed_texts, checkpoint_to_scratch
from gradeloom.llm.text import tokenize_words

CONTAINMENT_THRESHOLD_PERCENT = 80
# Templates are broadcast, so their size is capped. All common licences fit well within this limit.
MAX_TEMPLATE_WORDS = 2_000_000

# (label, standard notice text) pairs.
LICENSE_NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    ("gpl-2", "GNU General Public License, version 2 (GPL)"),
    ("gpl-3", "GNU General Public License, version 3 (GPL)"),
    ("gpl", "the GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc0", "CC0 1.0 Universal"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("all-rights-reserved", "All rights reserved"),
)

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = LICENSE_NOTICES,
    phrases: LabelledTexts = (),
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = CONTAINMENT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return the id, ``n_words``, licence ``matches`` and phrase ``places`` for each input row.

    ``matches`` lists every block that contains at least ``percent`` percent of a template's tokens,
    with the block's ``first_word``, the template's ``label`` and index (``template``), and the
    ``containment``. Blocks are twice as long as the longest template and overlap by half, so no
    notice is missed at a block boundary. ``places`` lists ``first_word`` and ``label`` for every
    exact match of one of ``phrases``. Both ``templates`` and ``phrases`` take (label, text) pairs,
    and matching ignores ASCII case and punctuation.

    Word positions are zero-based. Null or empty texts yield empty lists. Empty phrases and
    templates with fewer than two words never match. Rows are processed independently, regardless
    of their ids or other columns.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    tokenized = texts.select(
        "row", "id", prevent_inlining(tokenize_words("text")).alias("words")
    )
    matches = (
        _find_matching_blocks(
            tokenized, _tokenize_labelled_texts(docs, templates), percent
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )
    phrase_matches = tokenized.select(
        "row",
        "id",
        F.size("words").cast("long").alias("n_words"),
        _find_phrase_positions(_tokenize_labelled_texts(docs, phrases).collect()).alias(
            "places"
        ),
    )
    return phrase_matches.join(matches, "row", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.expr("nvl(matches, array()) AS matches"),
        "places",
    )


def _tokenize_labelled_texts(
    docs: DataFrame, labelled_texts: LabelledTexts
) -> DataFrame:
    if sum(len(text.split()) for _, text in labelled_texts) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
        )
    pairs_array = F.lit([list(pair) for pair in labelled_texts]).cast(
        "array<array<string>>"
    )
    pairs = docs.sparkSession.tvf.posexplode(pairs_array).toDF("template", "pair")
    label, text = F.col("pair")[0], F.col("pair")[1]
    return pairs.select(
        "template", label.alias("label"), tokenize_words(text).alias("words")
    )


def _explode_bigrams(tokenized: DataFrame, *keys: str) -> DataFrame:
    """Return one row per word bigram, with the ``position`` of its first word."""
    bigrams = F.arrays_zip(
        "words", F.expr("slice(words, 2, size(words))").alias("next")
    )
    pairs = tokenized.select(*keys, F.posexplode(bigrams).alias("position", "pair"))
    token = F.expr("concat(pair.words, ' ', pair.next) AS token")
    return pairs.filter("pair.next IS NOT NULL").select(*keys, "position", token)


def _find_matching_blocks(
    tokenized: DataFrame, templates: DataFrame, percent: int
) -> DataFrame:
    stride = templates.agg(F.max(F.size("words"))).first()[0] or 1
    template_tokens = _explode_bigrams(templates, "template", "label")
    vocabulary = template_tokens.select("token").distinct()

    # Drop tokens that appear in no template, since they cannot contribute to an overlap.
    doc_tokens = checkpoint_to_scratch(
        _explode_bigrams(tokenized, "row").join(F.broadcast(vocabulary), "token")
    )
    counts = vocabulary.join(doc_tokens.groupBy("token").count(), "token", "left")
    frequencies = F.broadcast(
        checkpoint_to_scratch(counts.selectExpr("token", "nvl(count, 0) AS frequency"))
    )
    tokens_by_frequency = F.sort_array(F.collect_set(F.struct("frequency", "token")))[
        "token"
    ]

    template_sets = (
        template_tokens.join(frequencies, "token")
        .groupBy("template", "label")
        .agg(tokens_by_frequency.alias("wanted"))
        .withColumn("needed", F.expr(f"int(({percent} * size(wanted) + 99) div 100)"))
    )
    template_sets = checkpoint_to_scratch(template_sets)
    min_overlap = template_sets.agg(F.min("needed")).first()[0] or 1

    # A bigram that crosses the end of a block belongs only to the next block.
    first_block = F.greatest(F.expr(f"(position + 1) div {stride} - 1"), F.lit(0))
    block_ids = F.sequence(first_block, F.expr(f"position div {stride}"))
    blocks = (
        doc_tokens.join(frequencies, "token")
        .withColumn("block", F.explode(block_ids))
        .groupBy("row", "block")
        .agg(tokens_by_frequency.alias("held"))
        .filter(F.size("held") >= min_overlap)
    )
    candidates = (
        _explode_prefix_tokens(blocks, "held", F.lit(min_overlap))
        .join(
            F.broadcast(
                _explode_prefix_tokens(template_sets, "wanted", F.col("needed"))
            ),
            "token",
        )
        .filter("size(held) >= needed")
        .filter("least(size(held) - held_place, size(wanted) - wanted_place) >= needed")
    )
    return (
        candidates.withColumn("overlap", F.size(F.array_intersect("held", "wanted")))
        .filter("overlap >= needed")
        .select(
            "row",
            F.struct(
                (F.col("block") * stride).alias("first_word"),
                "label",
                "template",
                F.expr("overlap / size(wanted) AS containment"),
            ).alias("match"),
        )
        .distinct()
    )


def _explode_prefix_tokens(
    token_sets: DataFrame, tokens_column: str, min_overlap: Column
) -> DataFrame:
    """Return one row per prefix token. Any overlap of at least ``min_overlap`` includes one."""
    prefix = F.slice(tokens_column, 1, F.size(tokens_column) - min_overlap + 1)
    return token_sets.select(
        "*", F.posexplode(prefix).alias(f"{tokens_column}_place", "token")
    )


def _find_phrase_positions(phrases: Sequence) -> Column:
    """Find exact phrase matches in ``words``, skipping texts without the phrase's longest word."""
    words = F.col("words")
    no_matches = F.array().cast("array<struct<first_word: bigint, label: string>>")

    def find_phrase(label: str, phrase: list[str]) -> Column:
        def matches_at(start: Column) -> Column:
            ngram = (F.get(words, start + offset) for offset in range(len(phrase)))
            return (F.get(words, start) == phrase[0]) & (
                F.array(*ngram) == F.lit(phrase)
            )

        def build_match(start: Column) -> Column:
            return F.struct(
                start.cast("long").alias("first_word"), F.lit(label).alias("label")
            )

        starts = F.filter(F.sequence(F.lit(0), F.size(words)), matches_at)
        is_candidate = F.array_contains(words, max(phrase, key=len))
        return F.when(is_candidate, F.transform(starts, build_match)).otherwise(
            no_matches
        )

    matches = [
        find_phrase(phrase.label, phrase.words) for phrase in phrases if phrase.words
    ]
    return F.sort_array(F.concat(no_matches, *matches))
