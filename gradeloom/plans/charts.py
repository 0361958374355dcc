"""Data for the four published charts."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.distributed.parallel import concurrently
from gradeloom.operators import attendance, charts, correlation, ranking
from gradeloom.plans.gradebook import Gradebook
from gradeloom.sources import reports
from gradeloom.sources.files import join_path
from gradeloom.sources.scratch import materialize, resolve_output_folder, store

# The subfolder of the reports folder that holds the chart data, and the names of its tables of
# labels and of the unrounded statistics behind those labels.
FIGURES_FOLDER = "figuras"
LABELS_TABLE = "etiquetas"
MEANS_TABLE = "medias_por_modalidad"
CORRELATIONS_TABLE = "correlaciones"

CHART_SOURCES = {
    charts.DISTRIBUTION_CHART: reports.STUDENT_RATES,
    charts.RISK_CHART: reports.STUDENT_RATES,
    charts.CORRELATION_CHART: reports.ATTENDANCE_AND_GRADE,
    charts.RANKING_CHART: reports.TOP_RANKING,
}


def attendance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of student attendance rates per modality."""
    return charts.rate_histogram(Gradebook(spark, data_dir).student_rates)


def attendance_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student count and mean attendance rate per modality (online or in person)."""
    return charts.mean_rates_by_modality(Gradebook(spark, data_dir).student_rates)


def risk_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk level distribution by modality, with stacked counts, totals and shares."""
    return charts.risk_level_distribution(Gradebook(spark, data_dir).student_rates)


def chart_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the charts' three source reports, then write the chart data and return the labels."""
    gradebook = Gradebook(spark, data_dir)
    grades = gradebook.resolved_grades
    students = gradebook.students
    marks = materialize(gradebook.marks.select(*attendance.MARK_KEY, "asistencia_bool"))
    top_ranking = ranking.top_sessions(attendance.session_rates(marks))
    reports_dir = resolve_output_folder(spark, output_dir)

    def publish_student_reports() -> None:
        rates = reports.STUDENT_RATES.publish(
            attendance.student_rates(marks, students), reports_dir
        )
        rates_with_grades = correlation.join_attendance_with_grades(rates, grades)
        reports.ATTENDANCE_AND_GRADE.write(rates_with_grades, reports_dir)

    concurrently(
        spark,
        publish_student_reports,
        partial(reports.TOP_RANKING.write, top_ranking, reports_dir),
    )
    return figures_from_reports(spark, reports_dir)


def figures_from_reports(
    spark: SparkSession, reports_dir: str, run_date: date | None = None
) -> DataFrame:
    """Write each chart's data and labels from the published reports, and return the labels.

    Reading only the reports keeps the charts consistent with what was published. Every output
    table includes audit columns for its source report (``fuente``) and run date (``generado``).
    """
    rates = reports.STUDENT_RATES.read(spark, reports_dir)
    top_ranking = reports.TOP_RANKING.read(spark, reports_dir)
    fits = correlation.fit_by_modality(
        reports.ATTENDANCE_AND_GRADE.read(spark, reports_dir)
    )
    risk_distribution = charts.risk_level_distribution(rates)
    mean_rates = charts.mean_rates_by_modality(rates)
    labels = charts.build_chart_labels(mean_rates, risk_distribution, fits, top_ranking)
    chart_tables = {
        charts.DISTRIBUTION_CHART: charts.rate_histogram(rates),
        charts.RISK_CHART: risk_distribution,
        charts.CORRELATION_CHART: correlation.trend_line_points(fits),
        charts.RANKING_CHART: top_ranking,
    }
    source_entries_sql = ", ".join(
        f"'{chart}', '{report.name}'" for chart, report in CHART_SOURCES.items()
    )
    audit_columns = {
        "fuente": F.expr(f"map({source_entries_sql})[grafico]"),
        "generado": F.lit(run_date or date.today()),
    }

    def write_table(name: str, df: DataFrame) -> DataFrame:
        if name in chart_tables:
            df = df.withColumn("grafico", F.lit(name))
        return store(
            df.withColumns(audit_columns), join_path(reports_dir, FIGURES_FOLDER, name)
        )

    stats_tables = {
        MEANS_TABLE: mean_rates.withColumn("grafico", F.lit(charts.DISTRIBUTION_CHART)),
        CORRELATIONS_TABLE: fits.withColumn("grafico", F.lit(charts.CORRELATION_CHART)),
    }
    tables = {LABELS_TABLE: labels} | chart_tables | stats_tables
    stored_labels, *_ = concurrently(
        spark, *(partial(write_table, *table) for table in tables.items())
    )
    return stored_labels.select(*labels.columns)
