"""Streaming jobs on the attendance log."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.distributed.frames import row_count
from gradeloom.distributed.parallel import concurrently
from gradeloom.distributed.sizing import prefilter_rows
from gradeloom.operators import attendance, timelines
from gradeloom.operators.attendance import MARK_KEY
from gradeloom.schema import ATTENDANCE_LOG, STUDENT_KEY, to_ddl
from gradeloom.sources import reports
from gradeloom.streaming.job import StatefulJob, StreamJob

_LOG_TYPES = ATTENDANCE_LOG.delivered_types
_LOG_SCHEMA = to_ddl(_LOG_TYPES)
_FULL_MARK_SCHEMA = to_ddl(
    {name: _LOG_TYPES[name] for name in (*MARK_KEY, *_LOG_TYPES)}
)
_MINIMAL_MARK_SCHEMA = to_ddl(
    {n: _LOG_TYPES[n] for n in (*MARK_KEY, "id", "fecha", "asistencia_bool")}
)


class CurrentMarksJob(StreamJob):
    """Upserts the latest full log row per session and student, and quarantines incomplete rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.marks = self._keyed_table(
            "marcas", _FULL_MARK_SCHEMA, MARK_KEY, version=["id"]
        )
        self.quarantine = self._append_table("cuarentena", _LOG_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_complete = attendance.has_required_fields()
        concurrently(
            self.spark,
            lambda: self.marks.upsert(batch_df.filter(is_complete), batch_id),
            lambda: self.quarantine.append(batch_df.filter(~is_complete), batch_id),
        )

    def result(self) -> DataFrame:
        return self.marks.read()


class _MarkSummaryJob(StreamJob):
    """Maintains a summary per session or student, recomputing the keys affected by each batch.

    Affected keys are recomputed from all their stored marks with the batch operators, so late rows
    and corrections need no special handling and the stream cannot drift from the batch report.
    Marks are clustered by the summary key, so a batch's cost is proportional to the number of
    affected keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: str, key: str
    ):
        super().__init__(spark, folder)
        self.marks = self._keyed_table(
            "marcas", _MINIMAL_MARK_SCHEMA, MARK_KEY, version=["id"], cluster_by=key
        )
        self.summary = self._keyed_table(name, schema, [key])
        self._key = key

    @abstractmethod
    def summarise(self, affected_keys_df: DataFrame, log_df: DataFrame) -> DataFrame:
        """Summarise a log that has all rows for the affected keys and may include other keys."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self.marks.upsert(
            batch_df.filter(attendance.has_required_fields()), batch_id
        )
        affected_keys_df = upserted_df.select(self._key)
        history_df = prefilter_rows(
            self.marks.versions(affected_keys_df), self._key, affected_keys_df
        )
        self.summary.replace(
            affected_keys_df.distinct(),
            self.summarise(affected_keys_df, history_df),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class SessionRatesJob(_MarkSummaryJob):
    """Maintains the attendance rate of each session."""

    def __init__(self, spark: SparkSession, folder: str):
        report = reports.SESSION_RATES
        super().__init__(spark, folder, report.name, report.schema, "uid_sesion")

    def summarise(self, affected_keys_df: DataFrame, log_df: DataFrame) -> DataFrame:
        return attendance.session_rates(attendance.get_latest_marks(log_df))


class RiskListJob(_MarkSummaryJob):
    """Maintains the list of registered students at risk, removing those no longer at risk."""

    def __init__(self, spark: SparkSession, folder: str, students_df: DataFrame):
        super().__init__(
            spark, folder, reports.AT_RISK.name, reports.AT_RISK.schema, STUDENT_KEY
        )
        self._students = students_df

    def summarise(self, affected_keys_df: DataFrame, log_df: DataFrame) -> DataFrame:
        students_df = prefilter_rows(self._students, "clave_unica", affected_keys_df)
        return attendance.filter_at_risk(
            attendance.student_rates(attendance.get_latest_marks(log_df), students_df)
        )


class AbsenceAlertsJob(_MarkSummaryJob):
    """Maintains an open alert for each student with an ongoing absence streak."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{STUDENT_KEY} string, ausencias bigint, desde date, hasta date"
        super().__init__(spark, folder, "alertas", schema, STUDENT_KEY)

    def summarise(self, affected_keys_df: DataFrame, log_df: DataFrame) -> DataFrame:
        return timelines.find_absence_streaks(log_df).filter("abierta")


class DailyCountsJob(StatefulJob):
    """Counts log rows per class date and data source, deduplicated by id."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self._keyed_table(
            "marcas_diarias",
            "fecha date, origen_dato string, "
            "registros bigint, presentes bigint, ausentes bigint, sin_valor bigint",
            ["fecha", "origen_dato"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter("fecha IS NOT NULL")
            .dropDuplicates(["id"])
            .groupBy("fecha", "origen_dato")
            .agg(
                row_count("registros"),
                F.expr("count_if(asistencia_bool) AS presentes"),
                F.expr("count_if(NOT asistencia_bool) AS ausentes"),
                F.expr("count_if(asistencia_bool IS NULL) AS sin_valor"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class MarkValidationJob(StatefulJob):
    """Deduplicates log rows, accepts valid ones and quarantines the rest with failure reasons."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sessions_df: DataFrame,
        students_df: DataFrame,
    ):
        super().__init__(spark, folder)
        self.accepted = self._append_table("aceptadas", _LOG_SCHEMA)
        self.quarantine = self._append_table(
            "cuarentena", f"{_LOG_SCHEMA}, motivos string"
        )
        self._sessions = sessions_df
        self._students = students_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions_df = prefilter_rows(
            self._sessions, "uid_sesion", batch_df.select("uid_sesion")
        )
        students_df = prefilter_rows(
            self._students, "clave_unica", batch_df.select(STUDENT_KEY)
        )
        validated_df = attendance.validate_rows(
            batch_df, sessions_df, students_df
        ).persist()
        try:
            self.quarantine.append(validated_df.filter("motivos <> ''"), batch_id)
            self.accepted.append(validated_df.filter("motivos = ''"), batch_id)
        finally:
            validated_df.unpersist()

    def result(self) -> DataFrame:
        return self.quarantine.read().select("id", *MARK_KEY, "motivos")
