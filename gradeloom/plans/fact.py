"""Queries that build the feedback fact table and its derived views."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gradeloom.distributed.frames import union_by_name
from gradeloom.distributed.numbering import with_sequential_ids
from gradeloom.operators import fact
from gradeloom.plans.gradebook import Gradebook
from gradeloom.rules import REVISED_ACTIVITY_CODES, ActivityCodes
from gradeloom.sources import reports

log = logging.getLogger(__name__)


def grades_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both grade sheets, cleaned and unpivoted to one row per student and activity."""
    return Gradebook(spark, data_dir).grades


def feedback_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    activity_codes: ActivityCodes | None = None,
) -> DataFrame:
    """Run the main job: publish each grade with its session, activity, impact and candidate codes."""
    return publish_fact(Gradebook(spark, data_dir, activity_codes).fact, output_dir)


def custom_mapping_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    activity_codes: ActivityCodes = REVISED_ACTIVITY_CODES,
) -> DataFrame:
    """Publish the fact table for the sheets and all re-sent files using a custom activity mapping.

    Each row records its source file (null for the original sheets) and source column. No source
    overwrites another, and two columns mapped to the same code produce separate rows.
    """
    mapping = Gradebook(spark, data_dir, activity_codes).activity_codes
    # Unpivot by column name first so that columns sharing a code remain distinguishable.
    identity_mapping = {
        modality: {name: name.upper() for name in columns}
        for modality, columns in mapping.items()
    }
    book = Gradebook(spark, data_dir, identity_mapping)
    codes = {
        modality + name.upper(): code
        for modality, columns in mapping.items()
        for name, code in columns.items()
    }
    code_map = F.map_from_arrays(F.lit(list(codes)), F.lit(list(codes.values())))
    code_col = code_map.cast("map<string, string>")[F.concat("modalidad", "columna")]
    grades_df = union_by_name([book.grades, book.resent_grades]).withColumnRenamed(
        "actividad", "columna"
    )
    fact_df = book.fact_of(grades_df.withColumn("actividad", code_col))
    return reports.MAPPED_FACT.publish(fact_df, output_dir)


def publish_fact(fact_df: DataFrame, output_dir: str | None) -> DataFrame:
    """Write the fact report and log the row counts observed during the write."""
    observation = Observation()
    observed_df = fact_df.observe(observation, *fact.summary_aggregates())
    published_df = reports.FEEDBACK_FACT.publish(observed_df, output_dir)
    metrics = observation.get
    log.info(
        "%s: %d rows, of which %d (%.1f%%) are GEN_OK",
        reports.FEEDBACK_FACT.name,
        *(
            metrics.get(name) or 0
            for name in ("total_filas", "filas_gen_ok", "pct_gen_ok")
        ),
    )
    return published_df


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count and the share of grades that need no teacher review."""
    return Gradebook(spark, data_dir).fact.agg(*fact.summary_aggregates())


def fact_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with the surrogate keys (1 to N) that its warehouse schema declares."""
    return with_sequential_ids(Gradebook(spark, data_dir).fact)


def fact_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact table with subject, modality, period, student name and session time."""
    book = Gradebook(spark, data_dir)
    return fact.build_denormalized_fact(
        book.spread_sheet_rows, book.activities, book.students, book.sessions
    )


def grade_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each sheet row's final grade and flag mismatches with the reported grade."""
    book = Gradebook(spark, data_dir)
    return fact.build_final_grade_audit(book.sheet_rows, book.activities, book.sessions)
