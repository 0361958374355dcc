"""Streaming jobs on grade sheets, re-sent files and teachers' decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.distributed.parallel import concurrently
from gradeloom.distributed.sizing import prefilter_rows
from gradeloom.operators import fact, feedback, resent, sheets
from gradeloom.schema import DECISIONS, GRADE_COLUMN, RESENT_FILES, STUDENT_KEY, to_ddl
from gradeloom.sources import reports
from gradeloom.streaming.job import StreamJob

_REJECTED_FILE_SCHEMA = f"{to_ddl(RESENT_FILES.delivered_types)}, motivo string"

# The original sheets are loaded before the stream's micro-batches, whose ids start at 0.
_INITIAL_LOAD_BATCH_ID = -1


class FactAppendJob(StreamJob):
    """Appends to the feedback fact table as rows from :func:`sheets.clean_sheet` arrive."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        activities: DataFrame,
        sessions_df: DataFrame,
        dictionary_df: DataFrame,
    ):
        super().__init__(spark, folder)
        report = reports.FEEDBACK_FACT
        self.fact = self._append_table(report.name.lower(), report.schema)
        self._activities = activities
        self._sessions = sessions_df
        self._dictionary = dictionary_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*sheets.ENROLMENT_COLUMNS, "actividades", "notas")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions_df = prefilter_rows(
            self._sessions, "uid_grupo", batch_df.select("uid_grupo")
        )
        resolved_df = fact.resolve_grades(batch_df, self._activities, sessions_df)
        fact_df = fact.add_feedback_candidates(
            fact.add_weighted_grades(resolved_df), self._dictionary
        )
        self.fact.append(fact_df, batch_id)

    def result(self) -> DataFrame:
        return self.fact.read()


class FileIngestionJob(StreamJob):
    """Ingests grades from re-sent files as they arrive and writes a receipt for each file."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.grades = self._append_table(
            "calificaciones_reenviadas",
            "id_hoja bigint, registro int, actividad string, modalidad string, uid_grupo string, "
            f"materia string, {STUDENT_KEY} string, {GRADE_COLUMN} double",
        )
        self.quarantine = self._append_table("cuarentena", _REJECTED_FILE_SCHEMA)
        self.receipts = self._append_table(
            "recibos",
            "id_hoja bigint, aceptada boolean, "
            "estudiantes bigint, notas bigint, notas_nulas bigint, fuera_de_rango bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return resent.validate_file_headers(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        grades_df, _ = concurrently(
            self.spark,
            lambda: self.grades.append(resent.parse_file_grades(batch_df), batch_id),
            lambda: self.quarantine.append(
                resent.get_rejected_files(batch_df), batch_id
            ),
        )
        self.receipts.append(resent.build_file_receipts(batch_df, grades_df), batch_id)

    def result(self) -> DataFrame:
        return self.receipts.read()


class GradeUpsertJob(StreamJob):
    """Upserts grades from re-sent files, taking each cell from the most recently saved file."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.grades = self._keyed_table(
            "calificaciones",
            f"modalidad string, uid_grupo string, {STUDENT_KEY} string, actividad string, "
            f"{GRADE_COLUMN} double, id_hoja bigint, guardado_en timestamp_ntz",
            resent.CELL_KEY,
            version=[*resent.SOURCE_ORDER, GRADE_COLUMN],
        )
        self.quarantine = self._append_table("cuarentena", _REJECTED_FILE_SCHEMA)

    def store_originals(self, grades_df: DataFrame) -> None:
        """Load the original sheets' long-format grades. On restart, the stored data is kept."""
        self.grades.upsert(resent.select_cell_grades(grades_df), _INITIAL_LOAD_BATCH_ID)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return resent.validate_file_headers(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        concurrently(
            self.spark,
            lambda: self.grades.upsert(
                resent.select_cell_grades(resent.parse_file_grades(batch_df)), batch_id
            ),
            lambda: self.quarantine.append(
                resent.get_rejected_files(batch_df), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.grades.read().drop("guardado_en")


class TeacherCodesJob(StreamJob):
    """Maintains the current feedback code per student and activity; quarantines invalid decisions.

    A withdrawal is stored as a timestamped tombstone, so an older decision that arrives out of
    order cannot restore the code.
    """

    def __init__(self, spark: SparkSession, folder: str, dictionary_df: DataFrame):
        super().__init__(spark, folder)
        self.codes = self._keyed_table(
            "codigos",
            f"{STUDENT_KEY} string, uid_actividad string, cod_feedback string, "
            "decidido_en timestamp_ntz, id_decision bigint",
            feedback.DECISION_KEY,
            version=["decidido_en", "id_decision"],
        )
        self.quarantine = self._append_table(
            "cuarentena", f"{to_ddl(DECISIONS.delivered_types)}, motivo string"
        )
        self._dictionary = dictionary_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = feedback.validate_decisions(batch_df, self._dictionary)
        valid_df = validated_df.filter("motivo IS NULL")
        concurrently(
            self.spark,
            lambda: self.codes.upsert(
                valid_df, batch_id, remove_where="cod_feedback IS NULL"
            ),
            lambda: self.quarantine.append(
                validated_df.filter("motivo IS NOT NULL"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.codes.read()
