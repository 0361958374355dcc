"""Names and schemas of the published CSV reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradeloom.sources import files
from gradeloom.sources.csv_files import read_back, read_csv, write_csv
from gradeloom.sources.scratch import resolve_output_folder


@dataclass(frozen=True)
class Report:
    """A report stored as CSV files with headers under ``<output_dir>/<name>``."""

    name: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Overwrite the stored report with the DataFrame."""
        write_csv(df.select(*self.types), files.join_path(output_dir, self.name))

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the stored report with its declared schema."""
        return read_csv(spark, files.join_path(output_dir, self.name), self.types)

    def read_back(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read a report written by this run, skipping file layout detection."""
        return read_back(spark, files.join_path(output_dir, self.name), self.schema)

    def publish(self, df: DataFrame, output_dir: str | None) -> DataFrame:
        """Write the report and read it back, using a scratch folder if no folder is given."""
        folder = resolve_output_folder(df.sparkSession, output_dir)
        self.write(df, folder)
        return self.read_back(df.sparkSession, folder)


FEEDBACK_FACT = Report(
    "LOG_TRANSACCIONAL_FEEDBACK",
    """uid_sesion string, clave_unica_estudiante string, uid_actividad string,
    nota_cuantitativa double, impacto_real double, cod_feedback string,
    cod_feedback_estimado string""",
)
MAPPED_FACT = Report(
    "feedback_por_columna",
    f"id_hoja bigint, columna string, actividad string, {FEEDBACK_FACT.schema}",
)
QUALITY_SUMMARY = Report(
    "quality_report",
    """total_filas bigint, filas_validas bigint, pct_validas double, filas_sin_codigo bigint,
    actividades_sin_correspondencia bigint, sesiones_huerfanas bigint,
    estudiantes_inexistentes bigint, notas_fuera_de_rango bigint, duplicados_exactos bigint,
    generado_en timestamp_ntz""",
)
SESSION_RATES = Report(
    "tasa_asistencia_sesion",
    "uid_sesion string, asistentes bigint, inscritos bigint, tasa_asistencia double",
)
STUDENT_RATES = Report(
    "tasa_asistencia_estudiante",
    "clave_unica_estudiante string, modalidad string, tasa_asistencia double, riesgo string",
)
AT_RISK = Report("estudiantes_riesgo", STUDENT_RATES.schema)
ATTENDANCE_AND_GRADE = Report(
    "correlacion_asistencia_desempeno",
    "clave_unica_estudiante string, modalidad string, tasa_asistencia double, nota_promedio double",
)
FULL_RANKING = Report(
    "ranking_sesiones",
    "ranking string, posicion bigint, uid_sesion string, inscritos bigint, tasa_asistencia double",
)
TOP_RANKING = Report(
    "ranking_sesiones_top15",
    "ranking string, posicion int, uid_sesion string, inscritos bigint, tasa_asistencia double",
)

PUBLISHED_REPORTS = (
    FEEDBACK_FACT,
    QUALITY_SUMMARY,
    SESSION_RATES,
    STUDENT_RATES,
    AT_RISK,
    ATTENDANCE_AND_GRADE,
    FULL_RANKING,
    TOP_RANKING,
)

# Lists the published reports with their row counts. It is empty until the run completes.
MANIFEST = Report("salidas", "salida string, filas bigint")

# Input values that were read as null because they could not be cast to their column's type.
UNREADABLE_VALUES = Report(
    "valores_ilegibles", "tabla string, columna string, texto string, filas bigint"
)

# Data quality detail reports, each named after the corresponding count in the quality summary.
UNMATCHED_ACTIVITIES = Report(
    "actividades_sin_correspondencia",
    "materia string, modalidad string, actividad string, filas bigint",
)
ORPHAN_SESSIONS = Report(
    "sesiones_huerfanas",
    "uid_grupo string, num_sesion string, uid_actividad string, filas bigint",
)
UNKNOWN_STUDENTS = Report(
    "estudiantes_inexistentes", "clave_unica_estudiante string, filas bigint"
)
GRADES_OUT_OF_RANGE = Report(
    "notas_fuera_de_rango",
    """modalidad string, uid_grupo string, clave_unica_estudiante string, actividad string,
    nota_cuantitativa double""",
)
EXACT_DUPLICATES = Report(
    "duplicados_exactos",
    """modalidad string, uid_grupo string, id_estudiante string, clave_unica_estudiante string,
    actividad string, nota_cuantitativa double, copias bigint""",
)
