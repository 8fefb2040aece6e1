"""One function per published query, each taking ``(spark, raw_dir)``.

``raw_dir`` is a folder of raw extracts (see ``aularisk.sources.raw``).
Silver and gold tables are computed straight from the extracts as a first
full load would store them; the report options (cohort range, programme and
faculty lists) are keyword arguments.  Every function returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aularisk.plans import analytics, gold as gold_plans, outlook, quality, reports
from aularisk.plans.gold import gold_tables
from aularisk.plans.layers import first_load_views
from aularisk.plans.silver import silver_tables
from aularisk.plans import pipeline
from aularisk.session import configure
from aularisk.sources import extracts
from aularisk.sources.raw import RAW_TABLES, RawTables, normalize_types, table_path
from aularisk.sources.resources import RESOURCES
from aularisk.sources.warehouse import Warehouse


class Context:
    """Raw, raw-layer, silver and gold tables over one extract folder."""

    def __init__(self, spark: SparkSession, raw_dir: str,
                 as_of: dt.date | None = None, backfill: str | None = None):
        configure(spark)
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        self.bronze = first_load_views(self.raw, backfill)
        self.silver = silver_tables(self.bronze, as_of)
        self.gold = gold_tables(self.silver)


def _ctx(spark: SparkSession, raw_dir: str, **kw) -> Context:
    return Context(spark, raw_dir, **kw)


def _silver(name: str):
    def job(spark: SparkSession, raw_dir: str, as_of: dt.date | None = None) -> DataFrame:
        return _ctx(spark, raw_dir, as_of=as_of).silver[name]
    job.__name__ = name
    job.__doc__ = f"The silver table {name}, built from the extracts."
    return job


def _gold(name: str):
    def job(spark: SparkSession, raw_dir: str, as_of: dt.date | None = None) -> DataFrame:
        return _ctx(spark, raw_dir, as_of=as_of).gold[name]
    job.__name__ = name
    job.__doc__ = f"The gold table {name}, built from the extracts."
    return job


# ------------------------------------------------------------------- silver
dim_fecha = _silver("dim_fecha")
dim_periodo = _silver("dim_periodo")
dim_propuesta = _silver("dim_propuesta")
dim_facultad = _silver("dim_facultad")
dim_plan_version = _silver("dim_plan_version")
dim_elemento = _silver("dim_elemento")
dim_instancia = _silver("dim_instancia")
dim_ubicacion = _silver("dim_ubicacion")
dim_persona = _silver("dim_persona")
dim_census = _silver("dim_census")
dim_student = _silver("dim_student")
fact_course_enrollment = _silver("fact_course_enrollment")
fact_academic_performance = _silver("fact_academic_performance")
fact_exam_inscription = _silver("fact_exam_inscription")
fact_attendance = _silver("fact_attendance")
fact_reinscription = _silver("fact_reinscription")
fact_dropout = _silver("fact_dropout")
fact_student_status_history = _silver("fact_student_status_history")

# --------------------------------------------------------------------- gold
mart_student_academic_summary = _gold("mart_student_academic_summary")
mart_student_engagement = _gold("mart_student_engagement")
mart_student_risk_features = _gold("mart_student_risk_features")
mart_cohort_analysis = _gold("mart_cohort_analysis")
static_features = _gold("static_features")
temporal_features = _gold("temporal_features")
known_future = _gold("known_future")
training_dataset = _gold("training_dataset")


def student_risk_score(spark: SparkSession, raw_dir: str,
                       as_of: dt.date | None = None) -> DataFrame:
    """Risk flags, rule score and same-year label per risk-mart row."""
    m = _ctx(spark, raw_dir, as_of=as_of).gold["mart_student_risk_features"]
    return m.select("alumno_id", "anio_academico", "riesgo_academico",
                    "riesgo_asistencia", "riesgo_no_reinscripcion",
                    "riesgo_trabajo_excesivo", "risk_score_heuristic", "dropout_label")


# ------------------------------------------------------------------ reports
Names = Sequence[str] | None


def available_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cohorts in the cohort mart, newest first."""
    return reports.available_cohorts(_ctx(spark, raw_dir).gold["mart_cohort_analysis"])


def available_programs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Programme names in the cohort mart."""
    return reports.available_programs(_ctx(spark, raw_dir).gold["mart_cohort_analysis"])


def available_faculties(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Faculty names in the cohort mart."""
    return reports.available_faculties(_ctx(spark, raw_dir).gold["mart_cohort_analysis"])


def overall_kpis(spark: SparkSession, raw_dir: str, lo: int | None = None,
                 hi: int | None = None, programs: Names = None,
                 faculties: Names = None) -> DataFrame:
    """Headline figures over the filtered cohort cells."""
    return reports.overall_kpis(_ctx(spark, raw_dir).gold["mart_cohort_analysis"],
                                lo, hi, programs, faculties)


def cohort_summary(spark: SparkSession, raw_dir: str, lo: int | None = None,
                   hi: int | None = None, programs: Names = None,
                   faculties: Names = None) -> DataFrame:
    """The filtered cohort cells."""
    return reports.cohort_summary(_ctx(spark, raw_dir).gold["mart_cohort_analysis"],
                                  lo, hi, programs, faculties)


def cohort_trend(spark: SparkSession, raw_dir: str, lo: int | None = None,
                 hi: int | None = None, programs: Names = None,
                 faculties: Names = None) -> DataFrame:
    """Dropout and retention per entry cohort."""
    return reports.cohort_trend(_ctx(spark, raw_dir).gold["mart_cohort_analysis"],
                                lo, hi, programs, faculties)


def program_comparison(spark: SparkSession, raw_dir: str, lo: int | None = None,
                       hi: int | None = None, programs: Names = None,
                       faculties: Names = None) -> DataFrame:
    """Programmes with at least ten students, worst first."""
    return reports.program_comparison(_ctx(spark, raw_dir).gold["mart_cohort_analysis"],
                                      lo, hi, programs, faculties)


def faculty_comparison(spark: SparkSession, raw_dir: str, lo: int | None = None,
                       hi: int | None = None, programs: Names = None) -> DataFrame:
    """Faculties, largest first."""
    return reports.faculty_comparison(_ctx(spark, raw_dir).gold["mart_cohort_analysis"],
                                      lo, hi, programs)


def faculty_trend(spark: SparkSession, raw_dir: str, lo: int | None = None,
                  hi: int | None = None) -> DataFrame:
    """Per cohort and faculty: size and dropout rate."""
    return reports.faculty_trend(_ctx(spark, raw_dir).gold["mart_cohort_analysis"], lo, hi)


def _risk_inputs(ctx: Context):
    return (ctx.silver["dim_student"], ctx.gold["mart_student_academic_summary"],
            ctx.gold["mart_student_engagement"])


def faculty_risk_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Students per faculty and risk tier in the latest year."""
    return reports.faculty_risk_summary(*_risk_inputs(_ctx(spark, raw_dir)))


def faculty_risk_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Students per faculty, year and risk tier, over all years."""
    return reports.faculty_risk_trend(*_risk_inputs(_ctx(spark, raw_dir)))


def risk_distribution(spark: SparkSession, raw_dir: str, faculties: Names = None) -> DataFrame:
    """Students per risk tier in the latest year."""
    return reports.risk_distribution(*_risk_inputs(_ctx(spark, raw_dir)), faculties)


def academic_trends(spark: SparkSession, raw_dir: str, faculties: Names = None) -> DataFrame:
    """Yearly academic means."""
    c = _ctx(spark, raw_dir)
    return reports.academic_trends(c.gold["mart_student_academic_summary"],
                                   c.silver["dim_student"], faculties)


def engagement_summary(spark: SparkSession, raw_dir: str, faculties: Names = None) -> DataFrame:
    """Yearly engagement means."""
    c = _ctx(spark, raw_dir)
    return reports.engagement_summary(c.gold["mart_student_engagement"],
                                      c.silver["dim_student"], faculties)


def dropout_by_year_in_program(spark: SparkSession, raw_dir: str,
                               faculties: Names = None) -> DataFrame:
    """Histogram of years from entry to first dropout."""
    c = _ctx(spark, raw_dir)
    return reports.dropout_by_year_in_program(c.silver["fact_dropout"],
                                              c.silver["dim_student"], faculties)


def worst_programs(spark: SparkSession, raw_dir: str, lo: int | None = None,
                   hi: int | None = None, programs: Names = None,
                   faculties: Names = None) -> DataFrame:
    """The fifteen programmes with the highest dropout rate."""
    return reports.worst_programs(program_comparison(spark, raw_dir, lo, hi, programs,
                                                     faculties))


def risk_shares(spark: SparkSession, raw_dir: str, faculties: Names = None) -> DataFrame:
    """Each risk tier's share."""
    return reports.risk_shares(risk_distribution(spark, raw_dir, faculties))


def dropout_timing_intensity(spark: SparkSession, raw_dir: str,
                             faculties: Names = None) -> DataFrame:
    """Dropout-timing bins relative to the largest."""
    return reports.dropout_timing_intensity(
        dropout_by_year_in_program(spark, raw_dir, faculties))


def latest_engagement(spark: SparkSession, raw_dir: str, faculties: Names = None) -> DataFrame:
    """The latest year of the engagement summary."""
    return reports.latest_engagement(engagement_summary(spark, raw_dir, faculties))


# ---------------------------------------------------------------- extracts
# From the relations of all sources, packed into tables with a struct column each.

def extract_students(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Students with application, programme, plan, campus, institution and geography."""
    return RESOURCES["students"].shape(extracts.extract_students(_relations(spark, raw_dir)))


def extract_census(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every person's latest survey, with the names of codes and resolved districts."""
    return extracts.extract_census(_relations(spark, raw_dir))


def extract_academic(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Course sign-ups with every evaluation of their section and its result."""
    return extracts.graded(extracts.extract_academic(_relations(spark, raw_dir)))


def extract_attendance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accumulated attendance per student and section, with the academic year."""
    return extracts.extract_attendance(_relations(spark, raw_dir))


def extract_exam_inscriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exam sign-ups with date, course, exam type and plan."""
    return extracts.extract_exam_inscriptions(_relations(spark, raw_dir))


def extract_course_inscriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Course sign-ups with course, term and plan."""
    return extracts.extract_course_inscriptions(_relations(spark, raw_dir))


def _relations(spark: SparkSession, raw_dir: str) -> extracts.Relations:
    return extracts.packed_relations(configure(spark), raw_dir)


# ---------------------------------------------------------------- analyses

def grade_text_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw grade texts with frequency and both numeric readings."""
    return analytics.grade_text_profile(_ctx(spark, raw_dir).raw["historia_academica"])


def census_current_per_person(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each person's latest dated survey across sources."""
    return analytics.census_current_per_person(_ctx(spark, raw_dir).raw["census"])


def _spine(c: Context) -> DataFrame:
    s = c.silver
    return analytics.student_year_spine(s["fact_academic_performance"],
                                        s["fact_reinscription"], s["fact_dropout"])


def student_year_spine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The student-year panel spine."""
    return _spine(_ctx(spark, raw_dir))


def dropout_label_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Same-year and next-observed-year dropout labels per spine row."""
    c = _ctx(spark, raw_dir)
    return analytics.dropout_label_panel(_spine(c), c.silver["fact_dropout"])


def enrolment_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gaps in students' yearly activity."""
    return analytics.enrolment_gaps(_spine(_ctx(spark, raw_dir)))


def course_year_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outcomes per course and year."""
    return analytics.course_year_outcomes(
        _ctx(spark, raw_dir).silver["fact_academic_performance"])


def status_transition_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts of consecutive status pairs."""
    return analytics.status_transition_counts(
        _ctx(spark, raw_dir).raw["alumnos_hist_calidad"])


def cohort_survival_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each cohort not yet lost, by years since entry."""
    c = _ctx(spark, raw_dir)
    return analytics.cohort_survival_curve(c.silver["dim_student"], c.silver["fact_dropout"])


def course_dropout_association(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Entry-year courses and early dropout."""
    c = _ctx(spark, raw_dir)
    return analytics.course_dropout_association(
        c.silver["dim_student"], c.silver["fact_academic_performance"],
        c.silver["fact_dropout"])


def student_year_median_grade(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact median grade per student and year."""
    return analytics.student_year_median_grade(
        _ctx(spark, raw_dir).silver["fact_academic_performance"])


def student_year_signups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Course sign-ups per student and calendar year."""
    return analytics.student_year_signups(
        _ctx(spark, raw_dir).silver["fact_course_enrollment"])


def year_to_year_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active students per programme and year, and how many return."""
    c = _ctx(spark, raw_dir)
    return analytics.year_to_year_retention(_spine(c), c.silver["dim_student"])


def program_year_dropout_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active students, same-year dropouts and the rate per programme and year."""
    c = _ctx(spark, raw_dir)
    return analytics.program_year_dropout_rate(_spine(c), c.silver["fact_dropout"],
                                               c.silver["dim_student"])


def course_grade_quantiles_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate grade quartiles per course."""
    return analytics.course_grade_quantiles_approx(
        _ctx(spark, raw_dir).silver["fact_academic_performance"])


def distinct_students_per_course_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct students per course and year."""
    return analytics.distinct_students_per_course_approx(
        _ctx(spark, raw_dir).silver["fact_academic_performance"])


def orphan_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows whose student is missing from the student dimension."""
    c = _ctx(spark, raw_dir)
    return quality.orphan_key_audit(c.silver["dim_student"],
                                    {n: c.silver[n] for n in quality.FACT_TABLES})


def dimension_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of each dimension whose key is missing or shared."""
    return quality.dimension_key_audit(_ctx(spark, raw_dir).silver)


def dropout_by_attribute(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dropout rates of social and personal groups."""
    c = _ctx(spark, raw_dir)
    return analytics.dropout_by_attribute(c.gold["static_features"], c.silver["fact_dropout"])


def dropout_definitions(spark: SparkSession, raw_dir: str, anio: int | None = None) -> DataFrame:
    """Dropout per student by loss of standing, inactivity and early loss."""
    s = _ctx(spark, raw_dir).silver
    return analytics.dropout_definitions(s["dim_student"], s["fact_dropout"], s["fact_course_enrollment"],
                                         s["fact_attendance"], s["fact_exam_inscription"], anio)


def features_known_at_year_end(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What was known about each student when an academic year ended, and whether standing was lost next."""
    c = _ctx(spark, raw_dir)
    return outlook.features_known_at_year_end(c.silver, c.raw["census"])


def dropout_predictor_strength(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How well each yearly variable separates later dropouts."""
    return outlook.dropout_predictor_strength(_ctx(spark, raw_dir).gold["temporal_features"])


def dropout_or_programme_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where students went on who lost standing in a programme."""
    s = _ctx(spark, raw_dir).silver
    return outlook.dropout_or_programme_change(s["dim_student"], s["fact_dropout"])


def platform_connections(spark: SparkSession, raw_dir: str, pausa: int = 30) -> DataFrame:
    """Connections and hours per user of the learning platform."""
    events = normalize_types(configure(spark).read.parquet(table_path(raw_dir, "events")))
    return outlook.platform_connections(events, pausa)


def raw_duplicate_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact repeats per raw table."""
    c = _ctx(spark, raw_dir)
    return quality.raw_duplicate_audit({n: c.raw[n] for n in RAW_TABLES})


# ------------------------------------------------------------------- models

def dropout_risk_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """P(dropout in the next observed year) for 2022-2024 student-years,
    from a model trained on earlier years."""
    from aularisk.plans import models
    c = _ctx(spark, raw_dir)
    # Labels go by academic year; as features, facts count from the year in which they were known.
    spine, losses = _spine(c), c.silver["fact_dropout"]
    known = analytics.dropout_label_panel(spine, models.by_year_known(losses, "fecha_dropout"))
    panel = analytics.dropout_label_panel(spine, losses).drop("dropout_en_anio") \
        .join(known.select("alumno_id", "anio_academico", "dropout_en_anio"), ["alumno_id", "anio_academico"])
    evaluations = models.by_year_known(c.silver["fact_academic_performance"], "fecha_evaluacion")
    feats, names = models.risk_features(panel, gold_plans.mart_student_academic_summary(evaluations),
                                        models.yearly_activity(c.silver["fact_attendance"],
                                                               c.silver["fact_reinscription"],
                                                               c.silver["fact_exam_inscription"]),
                                        c.silver["dim_student"],
                                        c.silver["fact_student_status_history"])
    return models.dropout_risk_classifier(feats, names)


def early_warning_lists(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each year's students, most at risk first; the quality of every list is stored as a gold table."""
    c = _ctx(spark, raw_dir)
    lists, quality_rows = outlook.early_warning_lists(outlook.known_at_year_end(c.silver, c.raw["census"]))
    Warehouse.create(spark).write_table("gold", "early_warning_quality", quality_rows)
    return outlook.numbered(lists)


def dropout_sequence_forecaster(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dropout forecasts 1-3 observed years ahead of each student's last year."""
    from aularisk.plans import models
    return models.dropout_sequence_forecaster(_ctx(spark, raw_dir).gold["training_dataset"])


# -------------------------------------------------------------------- loads
# Each load job runs a first full load into a new warehouse below the
# session's checkpoint folder and returns what that load stored.

def _load(name: str, doc: str):
    def job(spark: SparkSession, raw_dir: str, backfill: str | None = None) -> DataFrame:
        configure(spark)
        wh = Warehouse.create(spark)
        sources = pipeline.folder_sources(spark, raw_dir)(RESOURCES[name])
        run, statuses = wh.load(name, sources, backfill)
        pipeline.report(statuses)
        return wh.appended(name, run)
    job.__name__ = f"load_{name}"
    job.__doc__ = doc
    return job


load_students = _load("students", "Replace the raw students table (admitted or "
                      "application-less students) and return it.")
load_personas = _load("personas", "Replace the raw persons table and return it.")
load_elementos = _load("elementos", "Replace the raw course catalog and return it.")
load_attendance = _load("attendance", "Replace the raw attendance table and return it.")


def load_instancias(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace the raw list of exam types with those of all sources, and return it."""
    wh = Warehouse.create(spark)
    wh.write_table("raw", "instancias", extracts.extract_instancias(_relations(spark, raw_dir)))
    return wh.read("instancias")


load_historia_incremental = _load("historia_academica", "Append fingerprinted history rows "
                                  "past each source's date mark; the rows appended.")


def load_historia_all_sources(spark: SparkSession, raw_dir: str, backfill: str | None = None) -> DataFrame:
    """The stored history of every source, read from the basic view where a source has no full one."""
    wh = Warehouse.create(spark)
    r = RESOURCES["historia_academica"]
    pipeline.report(wh.load(r, pipeline.all_view_sources(spark, raw_dir, r), backfill)[1])
    return wh.read(r.name)


load_academic_incremental = _load("academic", "Append strictly parsed course evaluations "
                                  "past each source's mark; the rows appended.")
load_census_incremental = _load("census", "Append each person's latest survey per source "
                                "past its mark; the rows appended.")
load_dropout_incremental = _load("dropout", "Append dropout events past each source's mark.")
load_perdida_incremental = _load("perdida_regularidades", "Append loss-of-standing events "
                                 "past each source's mark.")
load_status_history_incremental = _load("alumnos_hist_calidad", "Append status changes past "
                                        "each source's timestamp mark.")
load_exam_inscriptions_incremental = _load("exam_inscriptions", "Append exam sign-ups past "
                                           "each source's sitting-date mark.")
load_course_inscriptions_incremental = _load("course_inscriptions", "Append course sign-ups "
                                             "past each source's timestamp mark.")
load_reinscriptions_incremental = _load("reinscripciones", "Append re-enrolments past each "
                                        "source's timestamp mark.")

INCREMENTAL = tuple(n for n, r in RESOURCES.items() if r.mode == "append")


def load_marks(spark: SparkSession, raw_dir: str, backfill: str | None = None) -> DataFrame:
    """The mark each incremental resource holds per source after a first
    full load."""
    configure(spark)
    wh = Warehouse.create(spark)
    pipeline.load_bronze(wh, pipeline.folder_sources(spark, raw_dir), INCREMENTAL, backfill)
    return wh.marks()


def source_load_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per source of the optional resources: loaded, fallback (the basic view) or failed."""
    wh = Warehouse.create(spark)
    st = pipeline.load_bronze(wh, lambda r: pipeline.all_view_sources(spark, raw_dir, r),
                              [n for n, r in RESOURCES.items() if r.optional])
    return wh.statuses_frame(st)


def bronze_load_all(spark: SparkSession, raw_dir: str, backfill: str | None = None) -> DataFrame:
    """Load every resource from every source; one status row per pair."""
    configure(spark)
    wh = Warehouse.create(spark)
    return wh.statuses_frame(pipeline.load_bronze(wh, pipeline.folder_sources(spark, raw_dir),
                                                  backfill=backfill))


def silver_rebuild(spark: SparkSession, raw_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Load the raw layer, then rebuild all dimensions and facts; rows per table."""
    configure(spark)
    wh = Warehouse.create(spark)
    pipeline.load_bronze(wh, pipeline.folder_sources(spark, raw_dir))
    return pipeline.layer_summary(wh, "silver", pipeline.rebuild_silver(wh, as_of))


def gold_rebuild(spark: SparkSession, raw_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Load and rebuild silver, then rebuild the marts and feature tables."""
    configure(spark)
    wh = Warehouse.create(spark)
    pipeline.load_bronze(wh, pipeline.folder_sources(spark, raw_dir))
    pipeline.rebuild_silver(wh, as_of)
    return pipeline.layer_summary(wh, "gold", pipeline.rebuild_gold(wh))


def warehouse_full_refresh(spark: SparkSession, raw_dir: str,
                           as_of: dt.date | None = None) -> DataFrame:
    """Load all sources and rebuild every table in order; rows per table."""
    configure(spark)
    wh = Warehouse.create(spark)
    return pipeline.full_refresh(wh, pipeline.folder_sources(spark, raw_dir), as_of)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "annotations", "dt", "Sequence", "DataFrame", "SparkSession", "analytics",
    "gold_plans", "quality", "reports", "gold_tables", "first_load_views",
    "silver_tables", "configure", "RAW_TABLES", "RawTables", "Context", "Names",
    "pipeline", "extracts", "outlook", "normalize_types", "table_path", "RESOURCES", "Warehouse", "INCREMENTAL"}]
