"""Detect overlapping class sessions in each person's timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.distributed.frames import skew_aware_join
from gradeloom.distributed.sizing import prefilter_rows
from gradeloom.distributed.windows import (
    SkewAwareWindow,
    preceding_max,
    lead_struct,
    running_sum,
)
from gradeloom.operators.attendance import MARK_KEY, get_latest_marks
from gradeloom.schema import STUDENT_KEY
from gradeloom.sources.scratch import materialize

_PERSON_ID_COLUMN = "id_estudiante"
_CLASS_KEY = ["materia", "grupo"]


def timetable_clashes(
    students: DataFrame, sessions: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each person's overlapping session pairs, with the overlap and their attendance at both.

    A person is scheduled for every session of the classes they are enrolled in. A session runs from
    the earliest start to the latest end of its rows with a positive duration; back-to-back sessions
    do not overlap. A person counts as present if any of their student keys is marked present, and
    attendance is null if there is no mark.
    """
    overlapping = materialize(
        _find_overlapping_sessions(_get_scheduled_sessions(students, sessions))
    )
    with_attendance = skew_aware_join(
        overlapping,
        _get_session_attendance(overlapping, students, log),
        [_PERSON_ID_COLUMN, "uid_sesion"],
    )
    session_struct = F.struct("uid_sesion", "inicio", "fin", "presente")
    left, right = (
        with_attendance.select(_PERSON_ID_COLUMN, "stretch", session_struct.alias(name))
        for name in "ab"
    )
    return (
        skew_aware_join(left, right, [_PERSON_ID_COLUMN, "stretch"], "inner")
        .filter("a.uid_sesion < b.uid_sesion AND a.inicio < b.fin AND b.inicio < a.fin")
        .selectExpr(
            _PERSON_ID_COLUMN,
            "a.uid_sesion AS sesion_a",
            "b.uid_sesion AS sesion_b",
            "greatest(a.inicio, b.inicio) AS desde",
            "least(a.fin, b.fin) AS hasta",
            "a.presente AS presente_a",
            "b.presente AS presente_b",
        )
    )


def _get_scheduled_sessions(students: DataFrame, sessions: DataFrame) -> DataFrame:
    intervals = (
        sessions.filter("timestamp_fin > timestamp_inicio")
        .groupBy("uid_sesion")
        .agg(
            F.min("timestamp_inicio").alias("inicio"),
            F.max("timestamp_fin").alias("fin"),
        )
    )
    class_sessions = skew_aware_join(
        sessions.select(*_CLASS_KEY, "uid_sesion").distinct(),
        intervals,
        ["uid_sesion"],
        "inner",
    )
    enrolments = (
        students.dropna(subset=[_PERSON_ID_COLUMN, "clave_unica"])
        .select(_PERSON_ID_COLUMN, *_CLASS_KEY)
        .distinct()
    )
    return materialize(
        skew_aware_join(enrolments, class_sessions, _CLASS_KEY, "inner")
        .drop(*_CLASS_KEY)
        .distinct()
    )


def _find_overlapping_sessions(scheduled: DataFrame) -> DataFrame:
    """Find the sessions that overlap another, using a sweep line over each person's timetable.

    ``stretch`` identifies each run of overlapping sessions (gaps and islands), so the later
    self-join pairs sessions only within an island rather than across a person's whole timetable.
    """
    timetable_window = SkewAwareWindow.sized_for(
        scheduled, [_PERSON_ID_COLUMN], ["inicio", "uid_sesion"]
    )
    with_neighbours = timetable_window.apply(
        scheduled, busy_until=preceding_max("fin"), following=lead_struct("inicio")
    )
    overlaps_previous = F.expr("(inicio < busy_until) IS TRUE")
    overlapping = with_neighbours.filter(
        overlaps_previous | F.expr("following.inicio < fin")
    )
    islands = timetable_window.apply(
        overlapping, stretch=running_sum((~overlaps_previous).cast("int"))
    )
    return islands.drop("busy_until", "following")


def _get_session_attendance(
    overlapping: DataFrame, students: DataFrame, log: DataFrame
) -> DataFrame:
    student_keys = (
        students.selectExpr(_PERSON_ID_COLUMN, f"clave_unica AS {STUDENT_KEY}")
        .dropna()
        .distinct()
    )
    marks = get_latest_marks(
        prefilter_rows(log, "uid_sesion", overlapping.select("uid_sesion"))
    )
    affected_keys = skew_aware_join(
        student_keys,
        overlapping.select(_PERSON_ID_COLUMN).distinct(),
        [_PERSON_ID_COLUMN],
        "left_semi",
    )
    affected_marks = skew_aware_join(
        marks.select(*MARK_KEY, "asistencia_bool"),
        affected_keys,
        [STUDENT_KEY],
        "inner",
    )
    return affected_marks.groupBy(_PERSON_ID_COLUMN, "uid_sesion").agg(
        F.bool_or("asistencia_bool").alias("presente")
    )
