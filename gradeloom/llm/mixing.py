"""Mix sources to target weights with Pareto order sampling, using only built-in functions.

Sampling follows Rosén, "On Sampling with Probability Proportional to Size" (1997). A source's
target is first filled with full copies of all its documents. The remainder is allocated to them as
unequal inclusion probabilities, and a document whose probability reaches 1 always gets an extra
copy. The others are ranked by random odds divided by their inclusion odds, and selected in that
order until the sample reaches its fixed size, measured in words.

Each source gets a sampling rule: the number of full copies, a probability scale factor and a cutoff
rank. A document's copy count depends only on that rule and the document itself, so texts are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.distributed.frames import prevent_inlining, skew_aware_join
from gradeloom.distributed.windows import SkewAwareWindow, running_count
from gradeloom.llm.tables import unique_column_name, checkpoint_to_scratch, with_row_key
from gradeloom.llm.text import word_count

# Bins per doubling of the sort key. Binning avoids sorting an entire source in a single task.
_BINS_PER_DOUBLING = 128

WeightFunction = Callable[[DataFrame], DataFrame]


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources, ascending with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.selectExpr(
            "source", "0 AS everything", "source IS NULL AS unnamed"
        )
        window = SkewAwareWindow.sized_for(keyed, ["everything"], ["unnamed", "source"])
        numbered = window.apply(keyed, place=running_count())
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.select(
            "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    The budget is ``budget_share`` times the corpus word count. It is divided among the sources by
    ``weights``: a DataFrame of source and weight, or a function that builds one from the distinct
    sources. Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed by weight. A source's sampled word count differs from its target by at most half
    its longest document. Inclusion probabilities are proportional to ``importance_column``, or to
    the word count if it is unset; values that are not positive and finite are treated as 1. The
    result depends on the rows and the seed, but not on row order.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null
    or blank texts have size 0 and are never sampled. Duplicate rows, and rows with null or
    duplicate ids, are sampled independently. Other columns do not affect sampling, and empty input
    produces empty output.
    """

    weights: DataFrame | WeightFunction
    budget_share: float = 1.0
    max_copies: int = 2
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"
    importance_column: str | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each row in the mix.

    Returns the id, ``size``, ``source_size``, ``target``, ``taken`` (sampled words), ``copies``
    and ``inclusion``, the probability of one extra copy beyond the source's full copies.
    """
    with_attributes = docs.select(
        F.col(config.id_column).alias("id"), _document_attributes(config).alias("doc")
    )
    checkpointed = checkpoint_to_scratch(with_attributes.select("id", "doc.*"))
    doc_stats = with_row_key(
        checkpointed, "id", ties=F.struct(*checkpointed.columns[1:])
    )
    with_rules = skew_aware_join(
        doc_stats, _compute_sampling_rules(doc_stats, config), ["source"]
    )
    doc = F.struct("size", "importance")
    rule = F.col("rule")
    return with_rules.withColumn(
        "copies", _copy_count(doc, F.col("row"), rule, config.seed)
    ).select(
        F.col("id").alias(config.id_column),
        "size",
        "rule.source_size",
        "rule.target",
        F.expr("copies * size AS taken"),
        "copies",
        _inclusion_probability(doc, rule.level).alias("inclusion"),
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, repeating each row by its copy count from :func:`plan_mix`.

    Appends a ``copy`` column that numbers the copies from 1. Underscores are added to the name if
    it collides with an existing column.
    """
    key_col, doc_col, source_col, rule_col, copy_col = (
        unique_column_name(docs, name)
        for name in ("row_key", "doc", "source_key", "rule", "copy")
    )
    keyed = with_row_key(
        docs, config.id_column, key_col, ties=_document_attributes(config)
    )
    with_attributes = keyed.withColumn(
        doc_col, prevent_inlining(_document_attributes(config))
    )
    rules = _compute_sampling_rules(
        checkpoint_to_scratch(
            with_attributes.select(F.col(key_col).alias("row"), f"{doc_col}.*")
        ),
        config,
    )
    with_rules = with_attributes.withColumn(source_col, F.col(doc_col).source).join(
        rules.toDF(source_col, rule_col), source_col
    )
    copies = _copy_count(F.col(doc_col), F.col(key_col), F.col(rule_col), config.seed)
    copy_numbers = F.slice(F.sequence(F.lit(0), copies), 2, config.max_copies)
    return with_rules.withColumn(copy_col, F.explode(copy_numbers)).drop(
        key_col, doc_col, source_col, rule_col
    )


def _document_attributes(config: MixConfig) -> Column:
    """Return a struct of the document's ``source``, ``size`` and explicit ``importance``."""
    importance = F.lit(None).cast("double")
    if config.importance_column:
        raw_value = F.col(config.importance_column).cast("double")
        importance = F.when(
            (raw_value > 0) & (raw_value < float("inf")), raw_value
        ).otherwise(1.0)
    return F.struct(
        # Wrap the source in a struct to make it a null-safe join key.
        F.struct(F.col(config.source_column).alias("name")).alias("source"),
        word_count(config.text_column).alias("size"),
        importance.alias("importance"),
    )


def _effective_importance(doc: Column) -> Column:
    return F.coalesce(doc["importance"], doc["size"])


def _inclusion_probability(doc: Column, level: Column) -> Column:
    probability = F.least(F.lit(1.0), F.zeroifnull(level) * _effective_importance(doc))
    return F.when(doc["size"] > 0, probability).otherwise(0.0)


def _place(inclusion_prob: Column, row_key: Column, seed: int) -> Column:
    """Return the Pareto sort key: random odds over inclusion odds, with ties broken by row key."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key), 12) + 0.5
    ) / 2.0**52
    rank = uniform / (1 - uniform) * F.try_divide(1 - inclusion_prob, inclusion_prob)
    return F.struct(rank.alias("rank"), row_key.alias("row"))


def _copy_count(doc: Column, row_key: Column, rule: Column, seed: int) -> Column:
    inclusion_prob = _inclusion_probability(doc, rule.level)
    is_sampled = (inclusion_prob > 0) & (
        _place(inclusion_prob, row_key, seed) <= rule.last
    )
    extra_copy = F.when((inclusion_prob >= 1) | is_sampled, 1).otherwise(0)
    return F.when(doc["size"] > 0, rule.whole + extra_copy).otherwise(0).cast("int")


def _compute_sampling_rules(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``rule``: target, probability scale (``level``), cutoff (``last``)."""
    targets = checkpoint_to_scratch(_compute_source_targets(doc_stats, config))
    doc = F.struct("size", "importance")
    demands = skew_aware_join(doc_stats, targets, ["source"]).select(
        "source",
        F.expr("target - whole * source_size AS amount"),
        F.expr("double(size) AS cap"),
        (F.col("size") * _effective_importance(doc)).alias("weight"),
    )
    levels = checkpoint_to_scratch(_water_filling_levels(demands, "source"))

    inclusion_prob = _inclusion_probability(doc, F.col("level"))
    candidates = skew_aware_join(doc_stats, levels, ["source"]).filter(
        (inclusion_prob > 0) & (inclusion_prob < 1)
    )
    ranked = candidates.withColumns(
        {
            "rank": _place(inclusion_prob, F.col("row"), config.seed)["rank"],
            # Sum as decimals so that the sample size does not depend on row order.
            "expected": (F.col("size") * inclusion_prob).cast("decimal(18, 6)"),
        }
    )
    cumulative = _with_prefix_sums(
        ranked, "source", "rank", ["row"], ["size", "expected"]
    )
    selected = cumulative.filter("2 * size_before + size < 2 * expected_total")
    cutoffs = selected.groupBy("source").agg(
        F.max(F.struct("rank", "row")).alias("last")
    )

    rules = targets.join(levels, "source", "left").join(cutoffs, "source", "left")
    return checkpoint_to_scratch(
        rules.select("source", F.struct(*rules.columns[1:]).alias("rule"))
    )


def _compute_source_targets(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target and number of full copies in the target (``whole``)."""
    totals = checkpoint_to_scratch(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    budget = config.budget_share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    weights = config.weights
    if not isinstance(weights, DataFrame):
        weights = weights(totals.selectExpr("source.name AS source"))
    positive_weights = (
        weights.toDF("name", "weight")
        .filter("weight > 0")
        .groupBy(F.struct("name").alias("source"))
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    demand_columns = {
        "pool": F.lit(0),
        "amount": F.lit(float(budget)),
        "cap": F.col("source_size") * float(config.max_copies),
    }
    sources = checkpoint_to_scratch(
        totals.join(positive_weights, "source", "left").withColumns(demand_columns)
    )
    level = _water_filling_levels(sources, "pool").agg(F.max("level")).first()[0] or 0.0
    return (
        sources.withColumn("target", F.least("cap", level * F.zeroifnull("weight")))
        .withColumn("whole", F.expr("nvl(floor(try_divide(target, source_size)), 0)"))
        .select("source", "source_size", "target", "whole")
    )


def _water_filling_levels(demands: DataFrame, group_col: str) -> DataFrame:
    """Find the ``level`` per group at which ``least(cap, level * weight)`` sums to ``amount``.

    Demands saturate in order of ``cap / weight``. Assuming that all preceding demands are saturated
    never overestimates the level, and gives the exact level at the first unsaturated demand.
    """
    grouped = (
        demands.filter("cap > 0 AND weight > 0")
        .groupBy(group_col, "amount", F.expr("cap / weight AS full_at"))
        .agg(F.sum("cap").alias("cap"), F.sum("weight").alias("weight"))
    )
    cumulative = _with_prefix_sums(grouped, group_col, "full_at", [], ["cap", "weight"])
    level = F.expr(
        "(amount - cap_before) / greatest(weight, weight_total - weight_before)"
    )
    return cumulative.groupBy(group_col).agg(F.max(level).alias("level"))


def _with_prefix_sums(
    df: DataFrame,
    group_col: str,
    sort_col: str,
    tiebreakers: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the group total (``_total``) and exclusive prefix sum (``_before``) of each value column.

    Values of ``sort_col`` must be positive. Rows are sorted only within their bin, then offset by
    the sum of the preceding bins.
    """
    binned = df.withColumn("bin", F.floor(F.log2(sort_col) * _BINS_PER_DOUBLING))
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(group_col)
    preceding_bins = group_window.orderBy("bin").rowsBetween(*preceding_frame)
    preceding_rows = (
        Window.partitionBy(group_col, "bin")
        .orderBy(sort_col, *tiebreakers)
        .rowsBetween(*preceding_frame)
    )
    bin_sums = binned.groupBy(group_col, "bin").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    bin_sums = bin_sums.select(
        group_col,
        "bin",
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
        *(
            F.sum(name).over(preceding_bins).alias(f"{name}_before")
            for name in value_cols
        ),
    )
    prefix_sums = {
        f"{name}_before": F.zeroifnull(f"{name}_before")
        + F.zeroifnull(F.sum(name).over(preceding_rows))
        for name in value_cols
    }
    return (
        binned.join(bin_sums, [group_col, "bin"]).withColumns(prefix_sums).drop("bin")
    )
