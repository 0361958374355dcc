"""Cross-checks between the registers, the grade sheets and the attendance log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.components import connected_components
from gradeloom.distributed.frames import (
    count_by,
    with_membership_flag,
    skew_aware_join,
    union_by_name,
)
from gradeloom.operators.attendance import MARK_KEY, has_required_fields
from gradeloom.operators.fact import (
    ACTIVITY_KEY,
    SESSION_KEY,
    deduplicate_dimension,
    build_session_lookup,
)
from gradeloom.schema import GRADE_COLUMN, STUDENT_KEY
from gradeloom.sources.scratch import materialize

_CLASS_KEY = ["materia", "grupo"]


def find_session_group_mismatches(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions that the log has under one group and the register under another."""
    logged = log.select("uid_sesion", "uid_grupo").distinct()
    registered = sessions.selectExpr(
        "uid_sesion", "uid_grupo AS uid_grupo_registrado"
    ).distinct()
    paired = skew_aware_join(logged, registered, ["uid_sesion"], "inner")
    return paired.filter("uid_grupo <> uid_grupo_registrado")


def miscoded_groups(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per pair of confused group codes, the sessions and students involved."""
    # Once stored, these few sessions have a known size, which usually spares shuffling the log.
    misfiled = materialize(find_session_group_mismatches(log, sessions))
    evidence = skew_aware_join(log, misfiled, ["uid_sesion", "uid_grupo"], "inner")
    return evidence.groupBy("uid_grupo", "uid_grupo_registrado").agg(
        F.count_distinct("uid_sesion").alias("sesiones"),
        F.count_distinct(STUDENT_KEY).alias("estudiantes"),
    )


def group_alias_clusters(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Gather the group codes that chains of misfiled sessions tie together."""
    links = find_session_group_mismatches(log, sessions).select(
        "uid_grupo", "uid_grupo_registrado"
    )
    return connected_components(links).toDF("uid_grupo", "representante", "grupos")


def orphan_session_candidates(
    orphans: DataFrame, sessions: DataFrame, log: DataFrame
) -> DataFrame:
    """For each orphan group and number, the session of that number most of its students were in."""
    wanted = orphans.filter("num_sesion IS NOT NULL").select(*SESSION_KEY).distinct()
    support = (
        skew_aware_join(
            log, wanted.select("uid_grupo").distinct(), ["uid_grupo"], "left_semi"
        )
        .groupBy("uid_grupo", "uid_sesion")
        .agg(F.count_distinct(STUDENT_KEY).alias("apoyo"))
    )
    numbers = build_session_lookup(sessions).drop("uid_grupo").distinct()
    candidates = skew_aware_join(support, numbers, ["uid_sesion"], "inner")
    best = candidates.groupBy(*SESSION_KEY).agg(
        F.expr("count(*) AS candidatas"),
        F.expr(
            "min_by(uid_sesion, struct(-apoyo, uid_sesion)) AS uid_sesion_propuesta"
        ),
        F.expr("max(apoyo) AS estudiantes"),
    )
    return wanted.join(best, SESSION_KEY, "left").fillna(
        0, ["candidatas", "estudiantes"]
    )


def recover_orphan_grades(
    resolved: DataFrame, sessions: DataFrame, log: DataFrame
) -> DataFrame:
    """The grades without a session, each with the session proposed for it, if there is one.

    ``con_marca`` says that this very student was on that session's roll, which backs the proposal.
    Orphans and proposals are stored, so that the log is narrowed to them before it is shuffled.
    """
    unplaced = resolved.filter("uid_actividad IS NOT NULL AND uid_sesion IS NULL")
    orphans = materialize(
        unplaced.select(*SESSION_KEY, STUDENT_KEY, "uid_actividad", GRADE_COLUMN)
    )
    proposals = orphan_session_candidates(orphans, sessions, log)
    proposed = materialize(
        proposals.selectExpr(*SESSION_KEY, "uid_sesion_propuesta AS uid_sesion")
    )
    held = proposed.select("uid_sesion").distinct()
    rolls = skew_aware_join(
        log.filter(has_required_fields()), held, ["uid_sesion"], "left_semi"
    )
    on_roll = rolls.selectExpr(*MARK_KEY, "true AS con_marca").distinct()
    return skew_aware_join(
        skew_aware_join(orphans, proposed, SESSION_KEY), on_roll, MARK_KEY
    ).selectExpr(
        *SESSION_KEY,
        STUDENT_KEY,
        "uid_actividad",
        GRADE_COLUMN,
        "uid_sesion AS uid_sesion_propuesta",
        "con_marca IS NOT NULL AS con_marca",
    )


def find_schedule_anomalies(sessions: DataFrame, marks: DataFrame) -> DataFrame:
    """Sessions that end before they start, or whose marks are mostly dated on another day.

    Each of a session's register rows is tested. The times shown are those of its earliest reversed
    row, or else its earliest start and end. ``fecha_marcas`` is the most frequent date among its
    marks, the earliest of a tie.
    """
    span = "struct(timestamp_inicio, timestamp_fin)"
    times = (
        sessions.filter("uid_sesion IS NOT NULL")
        .groupBy("uid_sesion")
        .agg(
            F.expr(
                f"min({span}) FILTER (WHERE timestamp_fin < timestamp_inicio) AS reversed"
            ),
            F.expr("min(timestamp_inicio) AS timestamp_inicio"),
            F.expr("min(timestamp_fin) AS timestamp_fin"),
        )
        .selectExpr("uid_sesion", "reversed", f"coalesce(reversed, {span}) AS shown")
    )
    roll_days = (
        count_by(marks.filter("fecha IS NOT NULL"), "uid_sesion", "fecha")
        .groupBy("uid_sesion")
        .agg(F.expr("min_by(fecha, struct(-filas, fecha)) AS fecha_marcas"))
    )
    return (
        times.join(roll_days, "uid_sesion", "left")
        .selectExpr(
            "uid_sesion",
            "shown.*",
            "fecha_marcas",
            "reversed IS NOT NULL AS fin_antes_de_inicio",
            "(fecha_marcas <> date(shown.timestamp_inicio)) IS TRUE AS fecha_distinta",
        )
        .filter("fin_antes_de_inicio OR fecha_distinta")
    )


def reconcile_headcounts(sessions: DataFrame, rates: DataFrame) -> DataFrame:
    """Set the teacher's head counts of each session beside those that the log supports."""
    identified = sessions.filter("uid_sesion IS NOT NULL")
    registered = deduplicate_dimension(
        identified, "uid_sesion", "asistentes", "inscritos"
    ).selectExpr(
        "uid_sesion",
        "bigint(asistentes) AS asistentes_registro",
        "bigint(inscritos) AS inscritos_registro",
        "true AS registrada",
    )
    logged = rates.selectExpr(
        "uid_sesion", "asistentes AS asistentes_log", "inscritos AS inscritos_log"
    )
    status = """CASE
        WHEN registrada IS NULL THEN 'SIN_REGISTRO'
        WHEN inscritos_log IS NULL THEN 'SIN_MARCAS'
        WHEN asistentes_registro IS NULL OR inscritos_registro IS NULL THEN 'SIN_CONTEO'
        WHEN asistentes_registro = asistentes_log AND inscritos_registro = inscritos_log
            THEN 'COINCIDE'
        ELSE 'DIFIERE' END"""
    both = registered.join(logged, "uid_sesion", "full")
    return both.withColumn("estado", F.expr(status)).drop("registrada")


def missing_marks(
    students: DataFrame, sessions: DataFrame, log: DataFrame
) -> DataFrame:
    """The sessions of their class at which a student has no mark; ``sin_lista`` if nobody has."""
    enrolled = (
        students.selectExpr(*_CLASS_KEY, f"clave_unica AS {STUDENT_KEY}")
        .dropna()
        .distinct()
    )
    held = sessions.select(*_CLASS_KEY, "uid_sesion").dropna().distinct()
    recorded = log.filter(has_required_fields()).selectExpr(
        *MARK_KEY, "true AS marcada"
    )
    held = with_membership_flag(
        held, "uid_sesion", recorded.select("uid_sesion"), "con_lista"
    )
    expected = skew_aware_join(enrolled, held, _CLASS_KEY, "inner")
    return (
        union_by_name([expected, recorded])
        .groupBy(*MARK_KEY)
        .agg(
            F.expr("NOT bool_or(con_lista) AS sin_lista"),
            F.expr("bool_or(marcada) AS marcada"),
        )
        .filter("marcada IS NULL")
        .drop("marcada")
    )


def enrolment_coverage(
    students: DataFrame, sheet_rows: DataFrame, log: DataFrame
) -> DataFrame:
    """Keys that a source lacks, or that are used for more than one subject or modality."""
    course = ["materia", "modalidad"]
    sources = ["en_registro", "en_calificaciones", "en_asistencia"]
    sightings = union_by_name(
        [
            students.selectExpr(
                f"clave_unica AS {STUDENT_KEY}", *course, "true AS en_registro"
            ),
            sheet_rows.selectExpr(STUDENT_KEY, *course, "true AS en_calificaciones"),
        ]
    )
    described = (
        sightings.filter(f"{STUDENT_KEY} IS NOT NULL")
        .groupBy(STUDENT_KEY)
        .agg(
            F.expr("bool_or(en_registro) AS en_registro"),
            F.expr("bool_or(en_calificaciones) AS en_calificaciones"),
            F.expr("count(DISTINCT materia) AS materias"),
            F.expr("count(DISTINCT modalidad) AS modalidades"),
        )
    )
    logged = (
        log.select(STUDENT_KEY)
        .dropna()
        .distinct()
        .withColumn("en_asistencia", F.lit(True))
    )
    return (
        described.join(logged, STUDENT_KEY, "full")
        .select(STUDENT_KEY, *sources, "materias", "modalidades")
        .fillna(False)
        .fillna(0)
        .filter(f"NOT ({' AND '.join(sources)}) OR materias > 1 OR modalidades > 1")
    )


def reconcile_submissions(
    grades: DataFrame, activities: DataFrame, usage: DataFrame
) -> DataFrame:
    """Students and activities whose grade is at odds with what was handed in on the platform.

    The finding is ``SIN_FILA`` for work that is in no sheet, ``SIN_NOTA`` for work without a grade,
    ``ENTREGA_ANULADA`` for work graded in the lowest band, and ``SIN_ENTREGA`` for a higher grade
    in an online course with no work behind it. Of several grades, the highest counts.
    """
    pair = [STUDENT_KEY, "uid_actividad"]
    graded = grades.join(activities, ACTIVITY_KEY).select(
        *pair, GRADE_COLUMN, (F.col("modalidad") == rules.ONLINE).alias("online")
    )
    # Rows with one id are copies. Few rows list any work, so only those are compared.
    handed_in = (
        usage.select(
            "id_uso",
            STUDENT_KEY,
            "fecha",
            F.posexplode("entregas").alias("item", pair[1]),
        )
        .distinct()
        .select(*pair, "fecha", "item")
    )
    finding = f"""CASE
        WHEN online IS NULL THEN 'SIN_FILA'
        WHEN entregas > 0 AND {GRADE_COLUMN} IS NULL THEN 'SIN_NOTA'
        WHEN {GRADE_COLUMN} <= {rules.BANDS[0].up_to} THEN IF(entregas > 0, 'ENTREGA_ANULADA', NULL)
        WHEN entregas = 0 AND {GRADE_COLUMN} IS NOT NULL AND online THEN 'SIN_ENTREGA' END"""
    return (
        union_by_name([graded, handed_in])
        .dropna(subset=pair)
        .groupBy(*pair)
        .agg(
            F.max(GRADE_COLUMN).alias(GRADE_COLUMN),
            F.count("item").alias("entregas"),
            F.min("fecha").alias("primera_entrega"),
            F.bool_or("online").alias("online"),
        )
        .withColumn("hallazgo", F.expr(finding))
        .filter("hallazgo IS NOT NULL")
        .drop("online")
    )
