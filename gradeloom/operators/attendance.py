"""Compute attendance rates and risk from a log in which later rows supersede earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import (
    count_by,
    with_membership_flag,
    skew_aware_join,
    row_count,
    union_by_name,
)
from gradeloom.distributed.parallel import concurrently
from gradeloom.distributed.sizing import split_by_prefilter
from gradeloom.functions.grading import risk_level, parse_session_number
from gradeloom.operators.fact import deduplicate_dimension
from gradeloom.schema import ATTENDANCE_LOG, STUDENT_KEY
from gradeloom.sources.scratch import checkpoint

MARK_KEY = ["uid_sesion", STUDENT_KEY]

# Sketches of 2^15 registers have a standard error of 0.6% and take 16 kB.
SKETCH_REGISTER_BITS = 15

_COURSE_KEY = ["materia", "modalidad"]


def has_required_fields() -> Column:
    """Return whether a log row has a non-null session, student and attendance flag."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in [*MARK_KEY, "asistencia_bool"])
    )


def get_latest_marks(log: DataFrame) -> DataFrame:
    """Deduplicate the log, keeping the complete row with the highest id per session and student.

    Each column is aggregated separately so that unused columns are pruned before the shuffle.
    Rows with the same id are exact duplicates, so the columns of a mark stay consistent.
    """
    value_columns = [name for name in log.columns if name not in (*MARK_KEY, "id")]
    return (
        log.filter(has_required_fields())
        .groupBy(*MARK_KEY)
        .agg(
            F.expr("max(id) AS id"),
            *(F.expr(f"max_by({name}, id) AS {name}") for name in value_columns),
        )
    )


def validate_rows(
    log: DataFrame, sessions: DataFrame, students: DataFrame
) -> DataFrame:
    """Check log rows for missing required values and unregistered sessions or students.

    Adds ``motivos``, the failed checks separated by ``|``; it is empty for a valid row.

    Only the log's distinct keys are joined to the dimension tables. Full rows are shuffled only if
    the prefilter indicates that they may have an orphan key.
    """
    required_columns = (field.name for field in ATTENDANCE_LOG.fields if field.required)
    checks = {
        "CAMPO_NULO": " OR ".join(f"{name} IS NULL" for name in required_columns),
        "SESION_INEXISTENTE": "unheld",
        "ESTUDIANTE_INEXISTENTE": "unenrolled",
    }
    failed_checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )

    def find_orphan_keys(column: str, dimension: DataFrame) -> DataFrame:
        log_keys = log.select(column).dropna().distinct()
        return checkpoint(
            log_keys.join(dimension.toDF(column).distinct(), column, "left_anti")
        )

    orphan_sessions, orphan_students = concurrently(
        log.sparkSession,
        lambda: find_orphan_keys("uid_sesion", sessions.select("uid_sesion")),
        lambda: find_orphan_keys(STUDENT_KEY, students.select("clave_unica")),
    )
    session_candidates, remaining = split_by_prefilter(
        log, "uid_sesion", orphan_sessions
    )
    student_candidates, remaining = split_by_prefilter(
        remaining, STUDENT_KEY, orphan_students
    )
    candidates = with_membership_flag(
        session_candidates.union(student_candidates),
        "uid_sesion",
        orphan_sessions,
        "unheld",
    )
    candidates = with_membership_flag(
        candidates, STUDENT_KEY, orphan_students, "unenrolled"
    )
    flagged_df = union_by_name([candidates, remaining])
    return flagged_df.selectExpr(
        *log.columns, f"concat_ws('|', {failed_checks_sql}) AS motivos"
    )


def corrections_by_source(log: DataFrame) -> DataFrame:
    """Count re-entered and corrected marks, grouped by the source that first recorded them."""
    histories = (
        log.filter(has_required_fields())
        .groupBy(*MARK_KEY)
        .agg(
            F.expr("min_by(origen_dato, id) AS origen_dato"),
            F.expr("min_by(asistencia_bool, id) AS at_first"),
            F.expr("max_by(asistencia_bool, id) AS at_last"),
            F.expr("max(id) > min(id) AS entered_again"),
        )
    )
    return histories.groupBy("origen_dato").agg(
        row_count("marcas"),
        F.expr("count_if(entered_again) AS reemplazadas"),
        F.expr("count_if(at_last AND NOT at_first) AS a_presente"),
        F.expr("count_if(at_first AND NOT at_last) AS a_ausente"),
        F.expr("count_if(at_first <> at_last) / count(*) AS tasa_correccion"),
    )


def student_profiles(students: DataFrame) -> DataFrame:
    """Return one row per registered student key, with its modality, subject, group and student id."""
    students_with_key = students.filter("clave_unica IS NOT NULL")
    key = F.expr(f"clave_unica AS {STUDENT_KEY}")
    return deduplicate_dimension(
        students_with_key, key, "modalidad", "materia", "grupo", "id_estudiante"
    )


def session_rates(marks: DataFrame) -> DataFrame:
    """Return each session's attendee count, number of marked students and attendance rate."""
    return _count_marks(marks, "uid_sesion").selectExpr(
        "uid_sesion",
        "presentes AS asistentes",
        "marcas AS inscritos",
        "presentes / marcas AS tasa_asistencia",
    )


def student_rates(marks: DataFrame, students: DataFrame) -> DataFrame:
    """Return each registered student's attendance rate and risk level, joined to their profile.

    Online rates are reported as recorded; use the modality to separate them from in-person rates.
    """
    return (
        _with_attendance_rate(_count_marks(marks, STUDENT_KEY))
        .join(student_profiles(students), STUDENT_KEY)
        .withColumn("riesgo", risk_level("tasa_asistencia"))
    )


def filter_at_risk(rates: DataFrame) -> DataFrame:
    """Return the students whose risk is not low. This is the canonical definition of "at risk"."""
    return rates.filter(F.col("riesgo") != rules.LOW)


def risk_rollup(rates: DataFrame) -> DataFrame:
    """Count students per risk level by institution (``nivel`` 0), modality, subject and group."""
    rollup_columns = ["modalidad", "materia", "grupo"]
    risk_by_column = dict(zip(("critico", "moderado", "bajo"), rules.RISK_LEVELS))
    return (
        rates.rollup(*rollup_columns)
        .agg(
            F.expr(f"{len(rollup_columns)} - bit_count(grouping_id()) AS nivel"),
            row_count("estudiantes"),
            *(
                F.expr(f"count_if(riesgo = '{risk}') AS {name}")
                for name, risk in risk_by_column.items()
            ),
            F.expr("avg(tasa_asistencia) AS tasa_media"),
        )
        .select("nivel", *rollup_columns, "estudiantes", *risk_by_column, "tasa_media")
    )


def rates_by_source(marks: DataFrame, students: DataFrame) -> DataFrame:
    """Aggregate attendance by modality and data source; unregistered keys get a null modality."""
    return _with_attendance_rate(
        skew_aware_join(marks, student_profiles(students), [STUDENT_KEY])
        .groupBy("modalidad", "origen_dato")
        .agg(
            *_mark_count_aggs(),
            F.count_distinct(STUDENT_KEY).alias("estudiantes"),
            F.count_distinct("uid_sesion").alias("sesiones"),
        )
    )


def weekly_rates(marks: DataFrame, students: DataFrame) -> DataFrame:
    """Return weekly, previous-week and rolling four-week attendance per subject and modality."""
    week_start = F.expr("date_sub(fecha, weekday(fecha)) AS semana")
    weekly_counts = (
        _with_course(
            _count_marks(marks.filter("fecha IS NOT NULL"), STUDENT_KEY, week_start),
            students,
        )
        .groupBy(*_COURSE_KEY, "semana")
        .agg(*_summed_count_aggs())
    )
    # Each window partition has one row per calendar week.
    course_window = Window.partitionBy(*_COURSE_KEY).orderBy(F.unix_date("semana"))

    def rate_between(start_offset_days: int, end_offset_days: int) -> Column:
        frame = course_window.rangeBetween(start_offset_days, end_offset_days)
        return F.sum("presentes").over(frame) / F.sum("marcas").over(frame)

    return _with_attendance_rate(weekly_counts).withColumns(
        {"tasa_anterior": rate_between(-7, -7), "tasa_4_semanas": rate_between(-21, 0)}
    )


def session_dropoff(
    marks: DataFrame, students: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return attendance and drop-off per subject, modality and session number.

    ``ultima_presencia`` counts the students for whom that session was the last one attended.
    """
    session_numbers = (
        deduplicate_dimension(sessions, "uid_sesion", "sesion")
        .withColumn("sesion", parse_session_number().cast("bigint"))
        .filter("sesion IS NOT NULL")
    )
    mark_counts = _count_marks(
        skew_aware_join(marks, session_numbers, ["uid_sesion"], "inner"),
        STUDENT_KEY,
        "sesion",
    )
    # Compute the counts per session number and each student's last attended session in one pass.
    totals = (
        _with_course(mark_counts, students)
        .groupingSets(
            [[*_COURSE_KEY, "sesion"], [*_COURSE_KEY, STUDENT_KEY]],
            *_COURSE_KEY,
            "sesion",
            STUDENT_KEY,
        )
        .agg(
            *_summed_count_aggs(),
            F.expr("max(IF(presentes > 0, sesion, NULL)) AS ultima"),
        )
        .withColumn("sesion", F.coalesce("sesion", "ultima"))
        .filter("sesion IS NOT NULL")
    )
    session_filter = f"FILTER (WHERE {STUDENT_KEY} IS NULL)"
    return totals.groupBy(*_COURSE_KEY, "sesion").agg(
        F.expr(f"sum(marcas) {session_filter} AS marcas"),
        F.expr(f"sum(presentes) {session_filter} AS presentes"),
        F.expr(
            f"sum(presentes) {session_filter} / sum(marcas) {session_filter} AS tasa_asistencia"
        ),
        F.expr(f"count({STUDENT_KEY}) AS ultima_presencia"),
    )


def estimate_distinct_attendees(log: DataFrame, students: DataFrame) -> DataFrame:
    """Estimate the distinct people recorded present per subject and month, with all subtotals.

    One HyperLogLog sketch is built per subject and month; subtotals merge those sketches.
    """
    present_df = log.filter("asistencia_bool AND fecha IS NOT NULL")
    monthly_counts = count_by(
        present_df, STUDENT_KEY, F.trunc("fecha", "month").alias("mes")
    )
    profiles = student_profiles(students).dropna(subset=["id_estudiante", "materia"])
    # Hash the ids first, because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id_estudiante"), SKETCH_REGISTER_BITS)
    return (
        monthly_counts.join(profiles, STUDENT_KEY)
        .groupBy("materia", "mes")
        .agg(sketch.alias("sketch"))
        .cube("materia", "mes")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("personas"))
    )


def _mark_count_aggs() -> list[Column]:
    return [row_count("marcas"), F.expr("count_if(asistencia_bool) AS presentes")]


def _summed_count_aggs() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in ("marcas", "presentes")]


def _count_marks(marks: DataFrame, *keys: str | Column) -> DataFrame:
    return marks.groupBy(*keys).agg(*_mark_count_aggs())


def _with_attendance_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("tasa_asistencia", F.expr("presentes / marcas"))


def _with_course(marks: DataFrame, students: DataFrame) -> DataFrame:
    return skew_aware_join(
        marks,
        student_profiles(students).dropna(subset=_COURSE_KEY),
        [STUDENT_KEY],
        "inner",
    )
