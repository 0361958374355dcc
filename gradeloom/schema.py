"""Warehouse table definitions, with their column types and constraints.

The source files are maintained manually, so nothing enforces these constraints upstream. Readers,
audits, the warehouse load and the database export are all generated from the definitions below.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from gradeloom.rules import MAX_GRADE, IN_PERSON, MIN_GRADE, ONLINE

STUDENT_KEY = "clave_unica_estudiante"
GRADE_COLUMN = "nota_cuantitativa"


@dataclass(frozen=True)
class Field:
    """A column with its Spark type in the source (``delivered``) and the warehouse (``stored``)."""

    name: str
    delivered: str
    stored: str
    length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class UniqueKey:
    """A uniqueness constraint on ``columns``. Rows with a null in any of them are exempt."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must reference the primary key of ``parent``."""

    name: str
    column: str
    parent: Table

    @property
    def parent_column(self) -> str:
        return self.parent.keys[0].columns[0]


@dataclass(frozen=True)
class CheckConstraint:
    """A SQL predicate on ``column``. As in standard SQL, it passes when it evaluates to null."""

    name: str
    column: str
    condition: str


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    Attributes:
        layer: Subfolder that contains the table's CSV file.
        keys: The primary key, followed by any unique keys.
        label: Column that identifies a row in violation reports.
        serial: Column that increases over time; among duplicate keys, the highest value wins.
        position: Extra column, not persisted, that preserves the row order of the source file.
        descriptive: Required columns that a file may omit, as the fact table does not need them.
    """

    name: str
    layer: str
    fields: tuple[Field, ...]
    keys: tuple[UniqueKey, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[CheckConstraint, ...] = ()
    label: str | None = None
    serial: str | None = None
    position: str | None = None
    descriptive: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def delivered_types(self) -> dict[str, str]:
        position_type = {self.position: "bigint"} if self.position else {}
        return position_type | {field.name: field.delivered for field in self.fields}

    @property
    def stored_types(self) -> dict[str, str]:
        return {field.name: field.stored for field in self.fields}

    @property
    def is_sheet(self) -> bool:
        return self in SHEETS.values()


def to_ddl(types: dict[str, str]) -> str:
    """Format column types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def _simple_field(name: str, data_type: str) -> Field:
    return Field(name, data_type, data_type)


def _text_field(name: str, length: int | None = None) -> Field:
    return Field(name, "string", "string", length)


def _decimal_field(
    name: str, precision: int, scale: int, delivered: str = "double"
) -> Field:
    return Field(name, delivered, f"decimal({precision},{scale})")


def _required(field: Field) -> Field:
    return replace(field, required=True)


def _sheet(name: str, primary_key_name: str, grade_columns: str) -> Table:
    return Table(
        name,
        "staging",
        (
            _required(_text_field("uid_grupo", 20)),
            _required(_text_field("id_estudiante", 20)),
            _text_field("nombre", 150),
            _text_field("grupo_proyecto", 30),
            *(
                _decimal_field(column, 3, 2, delivered="string")
                for column in grade_columns.split()
            ),
        ),
        keys=(UniqueKey(primary_key_name, ("uid_grupo", "id_estudiante")),),
    )


_VALID_MODALITY_SQL = f"modalidad IN ('{ONLINE}', '{IN_PERSON}')"

SHEETS = {
    ONLINE: _sheet(
        "calificaciones_virtual",
        "PK_CALIF_VIRTUAL",
        "quiz_1 parcial_1 corte_1 parcial_2 quiz_2 corte_2 quiz_3 "
        "autoevaluacion coevaluacion aca_final nota_final",
    ),
    IN_PERSON: _sheet(
        "calificaciones_presencial",
        "PK_CALIF_PRESENCIAL",
        "quiz_1 idea parcial_1 corte_1 debate proy_des pitch corte_2 quiz_2 "
        "autoevaluacion coevaluacion aca_final nota_final",
    ),
}

STUDENTS = Table(
    "registro_estudiantes",
    "core",
    (
        _required(_text_field("clave_unica", 30)),
        _required(_text_field("id_estudiante", 20)),
        _required(_text_field("nombre", 150)),
        _text_field("email", 150),
        _required(_text_field("materia", 20)),
        _required(_text_field("modalidad", 1)),
        _required(_text_field("grupo", 10)),
        _text_field("grupo_proyecto", 30),
    ),
    keys=(UniqueKey("PK_REGISTRO_ESTUDIANTES", ("clave_unica",)),),
    checks=(
        CheckConstraint("CK_ESTUDIANTES_MODALIDAD", "modalidad", _VALID_MODALITY_SQL),
    ),
    label="clave_unica",
)

SESSIONS = Table(
    "registro_sesiones",
    "core",
    (
        _required(_text_field("uid_sesion", 30)),
        _simple_field("timestamp_inicio", "timestamp_ntz"),
        _simple_field("timestamp_fin", "timestamp_ntz"),
        _required(_text_field("materia", 20)),
        _required(_text_field("grupo", 10)),
        _required(_text_field("uid_grupo", 20)),
        _required(Field("sesion", delivered="double", stored="int")),
        _simple_field("asistentes", "int"),
        _simple_field("inscritos", "int"),
        _decimal_field("latencia_min", 6, 2),
        _decimal_field("ice_indice", 6, 4),
        _simple_field("bit_drm", "boolean"),
    ),
    keys=(UniqueKey("PK_REGISTRO_SESIONES", ("uid_sesion",)),),
    checks=(
        CheckConstraint("CK_SESIONES_CONTEO", "asistentes", "asistentes <= inscritos"),
    ),
    label="uid_sesion",
    descriptive=("materia", "grupo"),
)

ACTIVITIES = Table(
    "actividades",
    "core",
    (
        _required(_text_field("uid_actividad", 30)),
        _required(_text_field("materia", 20)),
        _required(_text_field("modalidad", 1)),
        _required(_text_field("actividad", 30)),
        _required(_text_field("hito", 5)),
        _required(_text_field("corte", 5)),
        _required(_decimal_field("peso", 4, 3)),
        _required(_text_field("num_sesion", 5)),
    ),
    keys=(
        UniqueKey("PK_ACTIVIDADES", ("uid_actividad",)),
        UniqueKey("UQ_ACTIVIDADES_NATURAL", ("materia", "modalidad", "actividad")),
    ),
    checks=(
        CheckConstraint("CK_ACTIVIDADES_MODALIDAD", "modalidad", _VALID_MODALITY_SQL),
        CheckConstraint("CK_ACTIVIDADES_PESO", "peso", "peso BETWEEN 0 AND 1"),
    ),
    label="uid_actividad",
    descriptive=("hito", "corte"),
)

DICTIONARY = Table(
    "diccionario_feedback",
    "core",
    (
        _required(_text_field("cod_feedback", 20)),
        _required(_text_field("concepto", 50)),
        _required(_text_field("tipo_error", 20)),
        _required(_decimal_field("coef_impacto", 3, 2)),
        _required(_text_field("materia", 20)),
        _required(_text_field("mensaje")),
    ),
    keys=(UniqueKey("PK_DICCIONARIO_FEEDBACK", ("cod_feedback",)),),
    checks=(
        CheckConstraint(
            "CK_DICCIONARIO_COEFICIENTE", "coef_impacto", "coef_impacto BETWEEN 0 AND 1"
        ),
    ),
    label="cod_feedback",
    position="orden",
    descriptive=("concepto", "tipo_error", "mensaje"),
)

ATTENDANCE_LOG = Table(
    "log_asistencia",
    "logs",
    (
        _required(_simple_field("id", "bigint")),
        _required(_simple_field("fecha", "date")),
        _required(_text_field("uid_sesion", 30)),
        _required(_text_field(STUDENT_KEY, 30)),
        _text_field("nombre", 150),
        _required(_text_field("uid_grupo", 20)),
        _required(_simple_field("asistencia_bool", "boolean")),
        _text_field("origen_dato", 30),
    ),
    keys=(
        UniqueKey("PK_LOG_ASISTENCIA", ("id",)),
        UniqueKey("UQ_ASISTENCIA_NATURAL", ("uid_sesion", STUDENT_KEY)),
    ),
    foreign_keys=(
        ForeignKey("FK_ASISTENCIA_SESION", "uid_sesion", SESSIONS),
        ForeignKey("FK_ASISTENCIA_ESTUDIANTE", STUDENT_KEY, STUDENTS),
    ),
    serial="id",
)

FEEDBACK_FACT = Table(
    "log_transaccional_feedback",
    "logs",
    (
        _required(_simple_field("id", "bigint")),
        _required(_text_field("uid_sesion", 30)),
        _required(_text_field(STUDENT_KEY, 30)),
        _required(_text_field("uid_actividad", 30)),
        _required(_decimal_field(GRADE_COLUMN, 3, 2)),
        _required(_decimal_field("impacto_real", 6, 4)),
        _text_field("cod_feedback", 20),
        _text_field("cod_feedback_estimado", 150),
    ),
    keys=(
        UniqueKey("PK_LOG_TRANSACCIONAL_FEEDBACK", ("id",)),
        UniqueKey("UQ_FEEDBACK_NATURAL", ("uid_sesion", STUDENT_KEY, "uid_actividad")),
    ),
    foreign_keys=(
        ForeignKey("FK_FEEDBACK_SESION", "uid_sesion", SESSIONS),
        ForeignKey("FK_FEEDBACK_ESTUDIANTE", STUDENT_KEY, STUDENTS),
        ForeignKey("FK_FEEDBACK_ACTIVIDAD", "uid_actividad", ACTIVITIES),
        ForeignKey("FK_FEEDBACK_COD", "cod_feedback", DICTIONARY),
    ),
    checks=(
        CheckConstraint(
            "CK_FEEDBACK_NOTA",
            GRADE_COLUMN,
            f"{GRADE_COLUMN} BETWEEN {MIN_GRADE} AND {MAX_GRADE}",
        ),
    ),
    label=STUDENT_KEY,
)

# Incremental feeds from teachers. They update the warehouse but are not warehouse tables.
RESENT_FILES = Table(
    "hojas_reenviadas",
    "staging",
    (
        _simple_field("id_hoja", "bigint"),
        _text_field("modalidad"),
        _simple_field("guardado_en", "timestamp_ntz"),
        _text_field("contenido"),
    ),
)

DECISIONS = Table(
    "decisiones_feedback",
    "logs",
    (
        _simple_field("id_decision", "bigint"),
        _simple_field("decidido_en", "timestamp_ntz"),
        _text_field(STUDENT_KEY),
        _text_field("uid_actividad"),
        _text_field("cod_feedback"),
    ),
    foreign_keys=(ForeignKey("FK_FEEDBACK_COD", "cod_feedback", DICTIONARY),),
)

# Usage export from the learning platform: one row per student, session and day of use.
PLATFORM_USAGE = Table(
    "uso_plataforma",
    "logs",
    (
        _required(_simple_field("id_uso", "bigint")),
        _simple_field("fecha", "date"),
        _text_field("uid_sesion"),
        _required(_text_field(STUDENT_KEY)),
        _simple_field("ingresos", "int"),
        _simple_field("vistas", "int"),
        _required(_simple_field("entregas", "array<string>")),
    ),
)

# In dependency order: parent tables come before the tables that reference them.
SOURCE_TABLES = (
    STUDENTS,
    SESSIONS,
    ACTIVITIES,
    DICTIONARY,
    *SHEETS.values(),
    ATTENDANCE_LOG,
)
WAREHOUSE_TABLES = (*SOURCE_TABLES, FEEDBACK_FACT)
