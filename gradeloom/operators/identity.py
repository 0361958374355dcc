"""Student identity resolution: mistyped ids, attendance name mismatches and people with multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.distributed.components import connected_components
from gradeloom.distributed.frames import skew_aware_join, row_count, union_by_name
from gradeloom.distributed.sizing import split_by_key_prefilter
from gradeloom.functions.text import normalize_person_name, trim_whitespace
from gradeloom.schema import STUDENT_KEY
from gradeloom.sources.scratch import materialize

# An email shared by more ids than this is treated as a placeholder and is not used to link ids.
MAX_IDS_PER_EMAIL = 5


def fuzzy_match_classmates(sheet_rows: DataFrame, students: DataFrame) -> DataFrame:
    """Match each graded but unregistered id to all classmates whose id is within edit distance 1.

    To avoid pairwise comparison, each id is expanded into (position, text) signatures. Two ids
    share a signature if and only if they are within one edit, so the join produces only true
    matches regardless of group size.
    """
    registered = students.selectExpr(f"clave_unica AS {STUDENT_KEY}").distinct()
    graded = sheet_rows.select("uid_grupo", "id_estudiante", STUDENT_KEY).dropna()
    unmatched = (
        skew_aware_join(graded, registered, [STUDENT_KEY], "left_anti")
        .drop(STUDENT_KEY)
        .distinct()
    )
    classmates = students.selectExpr(
        "materia || '_' || grupo AS uid_grupo",
        "id_estudiante AS id_registrado",
        "clave_unica AS clave_sugerida",
    ).dropna()
    affected_groups = unmatched.select("uid_grupo").distinct()
    classmates = skew_aware_join(
        classmates, affected_groups, ["uid_grupo"], "left_semi"
    ).distinct()

    # Index each registered id unchanged at position 0, and with its i-th character deleted at position i.
    index_signatures = _explode_deletion_variants(
        classmates, "id_registrado", beyond_end=0
    ).selectExpr(*classmates.columns, "xxhash64(position, shortened) AS signature")
    # The three probes cover an exact match or substitution, a deletion, and an insertion.
    probes_sql = """xxhash64(position, shortened), xxhash64(position, id_estudiante),
        xxhash64(0, shortened)"""
    probe_signatures = _explode_deletion_variants(
        unmatched, "id_estudiante", beyond_end=1
    ).selectExpr(*unmatched.columns, f"explode(array({probes_sql})) AS signature")
    return (
        probe_signatures.join(index_signatures, ["signature", "uid_grupo"])
        .withColumn("distancia", F.levenshtein("id_estudiante", "id_registrado", 1))
        .filter("distancia >= 0")
        .groupBy("uid_grupo", "id_estudiante", "clave_sugerida")
        .agg(F.min("distancia").alias("distancia"))
    )


def name_mismatches(log: DataFrame, students: DataFrame) -> DataFrame:
    """Find logged names that match none of the student key's registered names, with their row counts.

    Raw names are compared first. Only the remaining distinct spellings are normalised, along with
    the registered names for their keys. Rows are counted last, in a second scan that shuffles only
    the rows that may have a mismatched name.
    """
    name_key = [STUDENT_KEY, "nombre"]
    registered = students.selectExpr(
        f"clave_unica AS {STUDENT_KEY}", "nombre", "true AS own"
    ).dropna()
    log_rows = log.select(*name_key, "id").dropna()
    spellings = (
        union_by_name([log_rows, registered])
        .groupBy(*name_key)
        .agg(F.max("own").alias("own"))
    )
    raw_mismatches = materialize(spellings.filter("own IS NULL"))
    combined = union_by_name(
        [raw_mismatches, _semi_join_on_student(registered, raw_mismatches)]
    )
    normalized = materialize(
        combined.withColumn("comparable", normalize_person_name("nombre"))
    )
    non_empty_names = normalized.filter("comparable <> ''")
    known_names = (
        non_empty_names.filter("own").select(STUDENT_KEY, "comparable").distinct()
    )
    logged_names = non_empty_names.filter("own IS NULL")
    unmatched = skew_aware_join(
        logged_names, known_names, known_names.columns, "left_anti"
    ).select(*name_key)
    mismatches = materialize(_semi_join_on_student(unmatched, known_names))
    candidate_rows, _ = split_by_key_prefilter(log_rows, name_key, mismatches)
    mismatched_rows = skew_aware_join(candidate_rows, mismatches, name_key, "left_semi")
    return mismatched_rows.groupBy(*name_key).agg(F.count_distinct("id").alias("filas"))


def cluster_student_identities(
    students: DataFrame, max_ids_per_email: int = MAX_IDS_PER_EMAIL
) -> DataFrame:
    """Map each student id to a person id: the smallest id in its connected component of shared emails."""
    id_emails = (
        students.select(
            "id_estudiante", F.lower(trim_whitespace("email")).alias("email")
        )
        .filter("id_estudiante IS NOT NULL AND email <> ''")
        .distinct()
    )
    shared_emails = (
        id_emails.groupBy("email")
        .agg(row_count("ids"), F.min("id_estudiante").alias("first_id"))
        .filter(F.col("ids").between(2, max_ids_per_email))
    )
    edges = skew_aware_join(id_emails, shared_emails, ["email"], "inner").select(
        "id_estudiante", "first_id"
    )
    components = connected_components(edges).withColumnRenamed("node", "id_estudiante")
    student_ids = students.select("id_estudiante").dropna().distinct()
    return student_ids.join(components, "id_estudiante", "left").selectExpr(
        "id_estudiante",
        "coalesce(root, id_estudiante) AS id_persona",
        "coalesce(size, 1L) AS identificadores",
    )


def _semi_join_on_student(left: DataFrame, right: DataFrame) -> DataFrame:
    return skew_aware_join(
        left, right.select(STUDENT_KEY).distinct(), [STUDENT_KEY], "left_semi"
    )


def _explode_deletion_variants(
    df: DataFrame, column: str, beyond_end: int
) -> DataFrame:
    """Emit a row per ``position`` from 0; ``shortened`` omits the character at that position, if any."""
    positions_sql = f"explode(sequence(0, length({column}) + {beyond_end})) AS position"
    variant_sql = f"left({column}, position - 1) || substring({column}, position + 1) AS shortened"
    return df.selectExpr("*", positions_sql).selectExpr("*", variant_sql)
