"""Extracts built from the relations of a student-records database.

Students, applications, sections, evaluations, surveys and code lists come as
separate relations, each with the rows of one or more sources.  Ids count only
within their source, so every match is on source and id.  Descriptions are
gathered per code first (a campus with its institution and geography, a section
with its course and term) and then matched to the many student rows once.

Relations come from ``packed_relations`` (tables with one struct column per
relation) or, through ``ExtractSource``, from a source that the warehouse loads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aularisk.functions.grades import digits_to_id, strict_number
from aularisk.operators.windows import latest_per_key
from aularisk.sources.multi import Source
from aularisk.sources.raw import normalize_types, table_path

#: Gives a relation's rows by its name, with their ``source_db``.
Relations = Callable[[str], DataFrame]

PACKED_TABLES = ("source_people", "source_courses", "source_codes")


def packed_relations(spark: SparkSession, folder: str) -> Relations:
    """Relations of tables whose rows fill one ``rel_<relation>`` struct each; only that column is read."""
    tables = [normalize_types(spark.read.parquet(table_path(folder, t))) for t in PACKED_TABLES]
    held = {c.removeprefix("rel_"): t for t in tables for c in t.columns if c.startswith("rel_")}

    def relation(name: str) -> DataFrame:
        packed = F.col(f"rel_{name}")
        return normalize_types(held[name].where(packed.isNotNull()).select("source_db", packed.alias("r")).select("source_db", "r.*"))
    return relation


def look_up(df: DataFrame, codes: DataFrame, key: Column | str, code: str, **columns: str) -> DataFrame:
    """``df`` with columns of the row of its source that has ``key`` as ``code``; NULL where none has."""
    found = codes.select(F.col("source_db").alias("__source"), F.col(code).alias("__code"),
                         *[F.col(old).alias(new) for new, old in columns.items()])
    key = F.col(key) if isinstance(key, str) else key
    return df.join(found, (F.col("source_db") == F.col("__source")) & (key == F.col("__code")), "left") \
        .drop("__source", "__code")


# ------------------------------------------------------------------- people

def campuses(rel: Relations) -> DataFrame:
    """Campuses with their institution and the names of their place."""
    places = look_up(rel("localidades"), rel("dptos_partidos"), "dpto_partido", "dpto_partido",
                     dpto="nombre", provincia="provincia")
    places = look_up(places, rel("provincias"), "provincia", "provincia", provincia_nombre="nombre")
    of = look_up(rel("ubicaciones"), rel("instituciones_araucano"), "institucion_araucano", "institucion_araucano",
                 see_institucion="nombre", see_institucion_p="institucion_nombre")
    return look_up(of, places, "localidad", "localidad", see_localidad="nombre", see_dpto="dpto",
                   see_provincia="provincia_nombre")


def extract_students(rel: Relations) -> DataFrame:
    """One row per student and application to their programme, or one without application.

    The application's result is in ``resultado_asp``, by which the students
    table keeps accepted, provisional and application-less rows.
    """
    applications = look_up(rel("propuestas_aspira"), rel("situacion_aspirante"), "situacion_asp", "situacion_asp",
                           resultado_asp="resultado_asp")
    students = rel("alumnos").withColumnRenamed("plan_version", "plan_version_id").join(
        applications.select("source_db", "persona", "propuesta", "resultado_asp", "tipo_ingreso",
                            F.col("fecha_inscripcion").alias("fecha_ingreso")), ["source_db", "persona", "propuesta"], "left")
    students = look_up(students, rel("propuestas"), "propuesta", "propuesta",
                       propuesta_nombre="nombre", propuesta_codigo="codigo")
    students = look_up(students, rel("planes_versiones"), "plan_version_id", "plan_version", plan_version="nombre")
    see = {c: c for c in ("see_institucion", "see_institucion_p", "see_localidad", "see_dpto", "see_provincia")}
    students = look_up(students, campuses(rel), "ubicacion", "ubicacion", see_nombre="nombre", see_calle="calle",
                       see_numero="numero", see_codigo_postal="codigo_postal", **see)
    return students.select(
        "alumno", "persona", "propuesta", "propuesta_nombre", "propuesta_codigo", "plan_version_id", "plan_version",
        "ubicacion", "see_nombre", "see_calle", "see_numero", "see_codigo_postal", *see, "modalidad", "regular",
        "fecha_ingreso", "tipo_ingreso", "resultado_asp", "source_db")


def _address(df: DataFrame, rel: Relations, which: str) -> DataFrame:
    """Resolve one typed address.

    A locality counts only as written in its list ('05011' isn't 5011).  A
    district is the number typed, known or not, and else the locality's.
    """
    locality, district = f"{which}_localidad", f"{which}_departamento"
    number = digits_to_id(locality)
    df = look_up(df, rel("localidades"), F.when(number.cast("string") == F.trim(locality), number), "localidad",
                 **{f"{locality}_desc": "nombre", "__district": "dpto_partido"})
    df = df.withColumns({locality: number, district: F.coalesce(digits_to_id(district), "__district")}).drop("__district")
    return look_up(df, rel("dptos_partidos"), district, "dpto_partido", **{f"{district}_desc": "nombre"})


#: Coded answers and the lists that name them.
CENSUS_CODES = {
    "estado_civil": ("estados_civiles", "descripcion"), "tipo_vivienda": ("tipo_vivienda", "descripcion"),
    "trabajo_existe": ("trabajo_existe", "descripcion"), "nivel_estudio": ("nivel_estudio", "descripcion"),
    "institucion": ("instituciones", "nombre_abreviado"), "colegio": ("colegios_secundarios", "nombre"),
}
CENSUS_COLUMNS = (
    "persona", "fecha", "estado_civil", "estado_civil_desc", "union_pareja", "cantidad_hijos", "situacion_padre",
    "situacion_madre", "cobertura_salud", "tipo_vivienda", "tipo_vivienda_desc", "vive_con",
    *(f"{address}_{c}" for address in ("periodo_lectivo", "procedencia") for c in (
        "calle", "numero", "departamento", "departamento_desc", "localidad", "localidad_desc", "barrio", "codigo_postal")),
    "trabajo_existe", "trabajo_existe_desc", "trabajo_hora_sem", "beca",
    *(f"costeos_estudios_{c}" for c in ("familiar", "plan_social", "trabajo", "beca", "otro", "descripcion")),
    "tecnologia_int_casa", "tecnologia_pc_casa", "tecnologia_int_movil", "deportes", "disc_auditiva", "disc_visual",
    "disc_motora", "disc_otra", "otra_descripcion", "nivel_estudio", "nivel_estudio_desc", "institucion",
    "institucion_desc", "institucion_otra", "colegio", "colegio_desc", "colegio_otra", "source_db")


def extract_census(rel: Relations) -> DataFrame:
    """Every person's latest survey with its answers, the names of codes and resolved districts.

    An undated survey counts as the latest, then the greatest survey id.
    """
    parts = ("datos_censales", "datos_personales", "datos_economicos", "datos_actividades", "datos_discapacidad")
    # A survey's parts meet in one aggregate instead of a join for each.
    packed = [rel(p).select("source_db", "dato_censal", F.struct(
        *[c for c in rel(p).columns if c not in ("source_db", "dato_censal")]).alias(p)) for p in parts]
    surveys = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), packed).groupBy("source_db", "dato_censal") \
        .agg(*[F.first(p, ignorenulls=True).alias(p) for p in parts]).where(F.col(parts[0]).isNotNull()) \
        .select("source_db", "dato_censal", *[f"{p}.*" for p in parts])
    latest = latest_per_key(surveys, ["source_db", "persona"], [
        F.col("fecha_relevamiento").isNull(), F.col("fecha_relevamiento"), F.col("dato_censal")])
    df = latest.join(rel("datos_estudios"), ["source_db", "persona"], "left")
    for address in ("periodo_lectivo", "procedencia"):
        df = _address(df, rel, address)
    for code, (codes, name) in CENSUS_CODES.items():
        df = look_up(df, rel(codes), code, code, **{f"{code}_desc": name})
    renamed = {"fecha_relevamiento": "fecha", "unido_hecho": "union_pareja", "colegio_otro": "colegio_otra",
               **{c: c.replace("costeo_", "costeos_") for c in df.columns if c.startswith("costeo_")}}
    return df.withColumnsRenamed(renamed).select(*CENSUS_COLUMNS)


def extract_personas(rel: Relations) -> DataFrame:
    """Persons with the names of their birthplace and nationality."""
    df = look_up(rel("personas"), rel("localidades"), "localidad_nacimiento", "localidad",
                 localidad_nacimiento_desc="nombre")
    return look_up(df, rel("nacionalidades"), "nacionalidad", "nacionalidad", nacionalidad_desc="descripcion").select(
        "persona", "fecha_nacimiento", "sexo", "localidad_nacimiento", "localidad_nacimiento_desc", "nacionalidad",
        "nacionalidad_desc", "source_db")


# ------------------------------------------------------------------ courses

def dated_sections(rel: Relations) -> DataFrame:
    """Class sections whose term and period are listed, with the academic year."""
    terms = rel("periodos_lectivos").join(rel("periodos").select("source_db", "periodo", "anio_academico"),
                                          ["source_db", "periodo"])
    return rel("comisiones").join(terms, ["source_db", "periodo_lectivo"]).select(
        "source_db", "comision", "elemento", "periodo_lectivo", "anio_academico")


def extract_attendance(rel: Relations) -> DataFrame:
    """Accumulated attendance per student and section, with the section's academic year."""
    return rel("clases_asistencia_acum").join(dated_sections(rel), ["source_db", "comision"]).select(
        "alumno", "anio_academico", "porc_asistencia", "total_inasistencias", "source_db")


def extract_academic(rel: Relations) -> DataFrame:
    """Course sign-ups times their section's evaluations, with the student's result where there is one.

    A section's evaluations travel in its one row, so a section with a large
    share of the sign-ups is a skewed join, which Spark splits over tasks, and
    its rows multiply only after that.  Results are matched per student.
    """
    evaluations = rel("evaluaciones").groupBy("source_db", F.col("entidad").alias("comision")) \
        .agg(F.collect_list("evaluacion").alias("evaluaciones"))
    sections = dated_sections(rel).where(F.col("anio_academico").isNotNull()) \
        .join(evaluations, ["source_db", "comision"], "left")
    signups = rel("insc_cursada").select("source_db", "alumno", "comision").join(sections, ["source_db", "comision"]) \
        .select("*", F.explode_outer("evaluaciones").alias("evaluacion"))
    return signups.join(rel("eval_detalle_cursadas"), ["source_db", "evaluacion", "alumno"], "left").select(
        "alumno", "anio_academico", "periodo_lectivo", "elemento", "nota_cursada", "resultado_cursada",
        F.col("fecha_regular").alias("fecha_nota"), "source_db")


def _signups(df: DataFrame, rel: Relations) -> DataFrame:
    """Sign-ups to a course (``elemento``) and plan, with the names of both."""
    return look_up(df, rel("planes_versiones"), "plan_version", "plan_version", plan_version_desc="nombre") \
        .withColumnsRenamed({"inscripcion": "inscripcion_id", "plan_version": "plan_version_id"})


_COURSE = {"elemento_id": "elemento", "catedra_cod": "codigo", "catedra_nombre": "nombre"}


def extract_exam_inscriptions(rel: Relations) -> DataFrame:
    """Exam sign-ups with the sitting's date and course, exam type and plan."""
    calls = look_up(rel("llamados_mesa"), rel("mesas_examen"), "mesa_examen", "mesa_examen", elemento="elemento")
    calls = look_up(calls, rel("elementos"), "elemento", "elemento", **_COURSE)
    df = look_up(rel("insc_examen"), calls, "llamado_mesa", "llamado_mesa", fecha_mesa_examen="fecha",
                 **{c: c for c in _COURSE})
    df = look_up(df, rel("instancias"), "instancia", "instancia", instancia_desc="nombre")
    return _signups(df, rel).withColumnRenamed("instancia", "instancia_id").select(
        "inscripcion_id", "alumno", "elemento_id", "instancia_id", "plan_version_id", "catedra_cod", "catedra_nombre",
        "instancia_desc", "plan_version_desc", "fecha_mesa_examen", "source_db")


def extract_course_inscriptions(rel: Relations) -> DataFrame:
    """Course sign-ups with the section's course and term name, and the plan."""
    terms = look_up(rel("periodos_lectivos"), rel("periodos"), "periodo", "periodo", nombre="nombre")
    sections = look_up(rel("comisiones"), rel("elementos"), "elemento", "elemento", **_COURSE)
    sections = look_up(sections, terms, "periodo_lectivo", "periodo_lectivo", term="nombre")
    df = look_up(rel("insc_cursada"), sections, "comision", "comision", periodo_lectivo="term", **{c: c for c in _COURSE})
    return _signups(df, rel).withColumnRenamed("estado", "estado_inscripcion").select(
        "inscripcion_id", "alumno", "elemento_id", "plan_version_id", "catedra_cod", "catedra_nombre", "periodo_lectivo",
        "plan_version_desc", "estado_inscripcion", "fecha_inscripcion", "source_db")


def extract_elementos(rel: Relations) -> DataFrame:
    """The course catalog."""
    return rel("elementos").select("elemento", F.col("codigo").alias("materia_codigo"),
                                   F.col("nombre").alias("materia_nombre"), "source_db")


def extract_instancias(rel: Relations) -> DataFrame:
    """Exam types."""
    return rel("instancias").select("instancia", F.col("nombre").alias("instancia_nombre"), "source_db")


def graded(extract: DataFrame) -> DataFrame:
    """The course-evaluation extract with its grade as a number where it strictly is one."""
    return extract.withColumn("nota_cursada", strict_number("nota_cursada"))


#: Extract table -> how it is built.  Other tables are relations of their own.
EXTRACTS: dict[str, Callable[[Relations], DataFrame]] = {
    "students": extract_students,
    "personas": extract_personas,
    "elementos": extract_elementos,
    "instancias": extract_instancias,
    "attendance": extract_attendance,
    "academic": extract_academic,
    "census": extract_census,
    "exam_inscriptions": extract_exam_inscriptions,
    "course_inscriptions": extract_course_inscriptions,
}


@dataclass
class ExtractSource:
    """A source of relations, read as the extract tables that the warehouse loads.

    ``inner`` reads relations by the names used here; a JDBC source maps them to
    its own tables.
    """

    inner: Source

    @property
    def name(self) -> str:
        return self.inner.name

    def read(self, table: str) -> DataFrame:
        def relation(name: str) -> DataFrame:
            return self.inner.read(name).withColumn("source_db", F.lit(self.name))
        return EXTRACTS[table](relation) if table in EXTRACTS else relation(table)
