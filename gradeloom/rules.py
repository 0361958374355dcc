"""Academic business rules shared by all jobs: grade scale, bands, risk levels and rankings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Bounds of the grade scale.
MIN_GRADE = 0.0
MAX_GRADE = 5.0

# Modality codes and their display names.
ONLINE = "V"
IN_PERSON = "P"
MODALITY_NAMES = {ONLINE: "Virtual", IN_PERSON: "Presencial"}
MODALITIES = list(MODALITY_NAMES)

# Mapping from grade sheet column to activity code, per modality.
ActivityCodes = Mapping[str, Mapping[str, str]]
ACTIVITY_CODES: ActivityCodes = {
    ONLINE: {
        "quiz_1": "QUIZ1",
        "parcial_1": "PARCIAL1",
        "parcial_2": "PARCIAL2",
        "quiz_2": "QUIZ2",
        "quiz_3": "QUIZ3",
        "autoevaluacion": "AUTO",
        "coevaluacion": "COE",
        "aca_final": "PROY_FINAL",
    },
    IN_PERSON: {
        "quiz_1": "QUIZ1",
        "idea": "IDEA",
        "parcial_1": "PARCIAL1",
        "debate": "DEBATE",
        "proy_des": "PROY_DES",
        "pitch": "PITCH",
        "quiz_2": "QUIZ2",
        "autoevaluacion": "AUTO",
        "coevaluacion": "COE",
        "aca_final": "FINAL",
    },
}

# Revised mapping: drops peer assessment, accepts spaces in place of underscores in headers, and
# treats the reported final grade of an in-person course as its make-up exam.
REVISED_ACTIVITY_CODES: ActivityCodes = {
    modality: {
        header: code
        for column, code in codes.items()
        if column != "coevaluacion"
        for header in (column, column.replace("_", " "))
    }
    | ({"nota_final": "SUPLE"} if modality == IN_PERSON else {})
    for modality, codes in ACTIVITY_CODES.items()
}

# Missing-value tokens used by spreadsheet exports. Treated as null in grade sheets and imports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The code for a grade that needs no review, the placeholder for a band with no code in the
# feedback dictionary, and the delimiter for lists of codes.
NO_REVIEW_CODE = "GEN_OK"
DICTIONARY_GAP = "SIN_CODIGO_DISPONIBLE"
CODE_SEPARATOR = "|"


@dataclass(frozen=True)
class Band:
    """A grade range with inclusive upper bound ``up_to``, and its associated feedback codes.

    Subject-specific codes belong to the band when their coefficient is within ``coefficients``
    (inclusive). ``general_codes`` apply to every subject and are listed after them.
    """

    name: str
    up_to: float
    coefficients: tuple[float, float] | None = None
    general_codes: tuple[str, ...] = ()


# Grade bands in ascending order. The bounds are fixed so that bands are comparable across terms.
BANDS = (
    Band("NULO_PLAG", 1.0, general_codes=("GEN_NULO", "GEN_PLAG")),
    Band("DEFICIENTE", 2.0, coefficients=(0.2, 0.2)),
    Band("INSUFICIENTE", 3.0, coefficients=(0.4, 0.5)),
    Band("ACEPTABLE", 4.0, coefficients=(0.6, 0.7)),
    Band("SOBRESALIENTE", 4.5, coefficients=(0.8, 0.8), general_codes=("GEN_TARD",)),
    Band("EXCELENTE", MAX_GRADE, general_codes=(NO_REVIEW_CODE,)),
)

# Attendance risk levels, most severe first, and the attendance rates below which the first two
# apply.
CRITICAL, MODERATE, LOW = RISK_LEVELS = ("Crítico", "Moderado", "Bajo")
CRITICAL_RISK_THRESHOLD = 0.40
MODERATE_RISK_THRESHOLD = 0.70

# Session ranking: labels for the top and bottom lists, default length and minimum enrollment.
MOST_ATTENDED = "MAYOR_PARTICIPACION"
LEAST_ATTENDED = "MENOR_PARTICIPACION"
RANKING_LENGTH = 15
RANKING_MIN_ENROLLED = 15

# Minimum number of consecutive absences for a student to be reported.
MIN_STREAK_LENGTH = 3
