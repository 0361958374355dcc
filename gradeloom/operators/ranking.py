"""Rankings of the most and least attended sessions. Ties are broken by the lower session id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import union_by_name
from gradeloom.distributed.windows import SkewAwareWindow, running_count

RANKING_COLUMNS = ["ranking", "posicion", "uid_sesion", "inscritos", "tasa_asistencia"]

_SORT_COLUMNS = ["sort_rate", "uid_sesion"]


def top_sessions(
    rates: DataFrame,
    length: int = rules.RANKING_LENGTH,
    min_enrolled: int = rules.RANKING_MIN_ENROLLED,
) -> DataFrame:
    """Return the top ``length`` sessions of each ranking. Each task keeps only that many rows."""
    top_rows = union_by_name(
        df.orderBy(*_SORT_COLUMNS).limit(length)
        for df in _split_by_ranking(rates, min_enrolled)
    )
    position = F.row_number().over(
        Window.partitionBy("ranking").orderBy(*_SORT_COLUMNS)
    )
    return top_rows.withColumn("posicion", position).select(*RANKING_COLUMNS)


def rank_all_sessions(
    rates: DataFrame, min_enrolled: int = rules.RANKING_MIN_ENROLLED
) -> DataFrame:
    """Rank every session with at least ``min_enrolled`` students in both rankings.

    ``rates`` is read several times, so pass a materialized table.
    """
    ranking_rows = union_by_name(_split_by_ranking(rates, min_enrolled))
    window = SkewAwareWindow.sized_for(ranking_rows, ["ranking"], _SORT_COLUMNS)
    return window.apply(ranking_rows, posicion=running_count()).select(*RANKING_COLUMNS)


def _split_by_ranking(rates: DataFrame, min_enrolled: int) -> list[DataFrame]:
    eligible = rates.filter(F.col("inscritos") >= min_enrolled)
    return [
        eligible.selectExpr(
            "*", f"'{ranking_name}' AS ranking", f"{sign}tasa_asistencia AS sort_rate"
        )
        for ranking_name, sign in (
            (rules.MOST_ATTENDED, "-"),
            (rules.LEAST_ATTENDED, "+"),
        )
    ]
