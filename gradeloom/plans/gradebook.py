"""Access to the input tables and the intermediate DataFrames shared by most queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gradeloom import schema
from gradeloom.distributed.frames import union_by_name
from gradeloom.distributed.sizing import repartition_small_scan
from gradeloom.functions.text import normalize_column_name
from gradeloom.operators import (
    attendance,
    correlation,
    fact,
    feedback,
    quality,
    resent,
    sheets,
)
from gradeloom.rules import ACTIVITY_CODES, ActivityCodes
from gradeloom.sources import inputs
from gradeloom.sources.columns import get_unparseable_columns
from gradeloom.sources.scratch import materialize


class Gradebook:
    """Lazily built, memoized DataFrames for one data directory.

    ``activity_codes`` maps sheet headers to activity codes for each modality. Headers are
    normalized before matching, and omitted modalities use the default mapping.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        activity_codes: ActivityCodes | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        if unknown_modalities := sorted(
            set(activity_codes or ()) - set(ACTIVITY_CODES)
        ):
            raise ValueError(
                f"Activities are mapped for unknown modalities: {', '.join(unknown_modalities)}"
            )
        self.activity_codes = {
            modality: {
                normalize_column_name(header): code for header, code in mapping.items()
            }
            for modality, mapping in {
                **ACTIVITY_CODES,
                **(activity_codes or {}),
            }.items()
        }
        self._as_read: dict[schema.Table, DataFrame] = {}

    def as_read(self, table: schema.Table) -> DataFrame:
        """Read an input table, keeping the raw text of values that fail type conversion."""
        if table not in self._as_read:
            df = inputs.read_table(
                self.spark, self.data_dir, table, keep_unreadable=True
            )
            self._as_read[table] = df
        return self._as_read[table]

    def table(self, table: schema.Table) -> DataFrame:
        """Return an input table with only the columns of its source schema."""
        df = self.as_read(table)
        return (
            df.selectExpr(*table.delivered_types) if get_unparseable_columns(df) else df
        )

    def require(self, *tables: schema.Table) -> None:
        """Fail fast with ``FileNotFoundError`` if an input is missing, before any write."""
        for table in tables:
            inputs.resolve_table_path(self.spark, self.data_dir, table)

    def warehouse_inputs(self, *tables: schema.Table) -> dict[schema.Table, DataFrame]:
        """Return the source DataFrame for each warehouse table, for auditing or loading."""

        def get_source_df(table: schema.Table) -> DataFrame:
            if table is schema.FEEDBACK_FACT:
                return self.fact
            df = self.as_read(table)
            return sheets.nullify_missing_tokens(df) if table.is_sheet else df

        return {table: get_source_df(table) for table in tables}

    def fact_of(self, grades_df: DataFrame) -> DataFrame:
        """Enrich long-format grades with their activity, session, impact and candidate codes."""
        resolved_df = fact.add_weighted_grades(
            fact.resolve_ids(grades_df, self.activities, self.sessions)
        )
        return fact.add_feedback_candidates(resolved_df, self.dictionary)

    @cached_property
    def students(self) -> DataFrame:
        return self.table(schema.STUDENTS)

    @cached_property
    def sessions(self) -> DataFrame:
        return self.table(schema.SESSIONS)

    @cached_property
    def activities(self) -> DataFrame:
        return self.table(schema.ACTIVITIES)

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.table(schema.DICTIONARY)

    @cached_property
    def log(self) -> DataFrame:
        return self.table(schema.ATTENDANCE_LOG)

    @cached_property
    def resent_files(self) -> DataFrame:
        return inputs.read_resent_files(self.spark, self.data_dir)

    @cached_property
    def decisions(self) -> DataFrame:
        """Validated teacher decisions, with a rejection reason on invalid rows."""
        return feedback.validate_decisions(
            self.table(schema.DECISIONS), self.dictionary
        )

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """The union of both cleaned grade sheets, with one row per group and student."""
        return union_by_name(
            self._cleaned(df, modality) for modality, df in self._sheets
        )

    @cached_property
    def spread_sheet_rows(self) -> DataFrame:
        """Sheet rows repartitioned for the fact build, as two files would yield only two tasks."""
        return union_by_name(
            self._cleaned(repartition_small_scan(df), modality)
            for modality, df in self._sheets
        )

    @cached_property
    def graded_rows(self) -> DataFrame:
        """Sheet rows with at least one activity column, which therefore appear in ``grades``."""
        return self.sheet_rows.filter("size(actividades) > 0")

    @cached_property
    def grades(self) -> DataFrame:
        """Long-format grades, with one row per sheet row and activity."""
        return sheets.unpivot_grades(self.sheet_rows)

    @cached_property
    def resent_grades(self) -> DataFrame:
        """Long-format grades from the re-sent files that pass header validation."""
        validated_df = resent.validate_file_headers(
            repartition_small_scan(self.resent_files), self.activity_codes
        )
        return resent.parse_file_grades(validated_df, self.activity_codes)

    @cached_property
    def current_grades(self) -> DataFrame:
        """Long-format grades after the re-sent files overwrite the grades they cover."""
        return resent.current_grades(self.grades, self.resent_grades)

    @cached_property
    def resolved_grades(self) -> DataFrame:
        """Fact rows before feedback estimation, which do not depend on the dictionary."""
        resolved_df = fact.resolve_grades(
            self.spread_sheet_rows, self.activities, self.sessions
        )
        return fact.add_weighted_grades(resolved_df)

    @cached_property
    def screened_rows(self) -> DataFrame:
        """Sheet rows with validation results, materialized for reuse by the quality jobs."""
        return materialize(quality.validate_sheet_rows(self.sheet_rows, self.students))

    @cached_property
    def duplicate_grades(self) -> DataFrame:
        """Duplicate grades, materialized for reuse by the integrity flags and the findings."""
        return materialize(quality.exact_duplicates(self.screened_rows))

    @cached_property
    def flagged_grades(self) -> DataFrame:
        """The resolved grades with their integrity flags."""
        validation_dfs = self.screened_rows, self.duplicate_grades
        return fact.add_weighted_grades(
            quality.flag_fact_rows(*validation_dfs, self.activities, self.sessions)
        )

    @cached_property
    def detailed_fact(self) -> DataFrame:
        """The fact table with its intermediate columns, such as subject and band."""
        return fact.add_feedback_candidates(self.resolved_grades, self.dictionary)

    @cached_property
    def flagged_fact(self) -> DataFrame:
        """The detailed fact table with its integrity flags."""
        return fact.add_feedback_candidates(self.flagged_grades, self.dictionary)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table with only its published columns."""
        return self.detailed_fact.select(*fact.FACT_COLUMNS)

    @cached_property
    def decided_fact(self) -> DataFrame:
        """The detailed fact table with the teachers' final codes."""
        return feedback.apply_decisions(self.detailed_fact, self.decisions)

    @cached_property
    def current_fact(self) -> DataFrame:
        """The detailed fact table built from the current grades, with the teachers' final codes."""
        return feedback.apply_decisions(
            self.fact_of(self.current_grades), self.decisions
        )

    @cached_property
    def marks(self) -> DataFrame:
        """The latest attendance record for each session and student."""
        return attendance.get_latest_marks(self.log)

    @cached_property
    def session_rates(self) -> DataFrame:
        return attendance.session_rates(self.marks)

    @cached_property
    def student_rates(self) -> DataFrame:
        return attendance.student_rates(self.marks, self.students)

    @cached_property
    def pairs(self) -> DataFrame:
        """Student attendance rates joined with each student's mean grade."""
        return correlation.join_attendance_with_grades(
            self.student_rates, self.resolved_grades
        )

    @cached_property
    def _sheets(self) -> list[tuple[str, DataFrame]]:
        return [
            (modality, sheet_df)
            for modality, table in schema.SHEETS.items()
            for sheet_df in inputs.read_sheet(
                self.spark, self.data_dir, table, self.activity_codes[modality]
            )
        ]

    def _cleaned(self, sheet_df: DataFrame, modality: str) -> DataFrame:
        return sheets.clean_sheet(sheet_df, modality, self.activity_codes[modality])
