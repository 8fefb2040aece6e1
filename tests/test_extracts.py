"""Extracts from source relations against looking every row up in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from aularisk import jobs
from aularisk.sources.extracts import ExtractSource, extract_academic, extract_census, packed_relations
from aularisk.sources.resources import RESOURCES
from aularisk.sources.warehouse import Warehouse


class Rows:
    """All relations' rows in memory, by name and by source and id."""

    def __init__(self, spark, folder):
        self.read, self.lists = packed_relations(spark, folder), {}

    def __call__(self, name):
        if name not in self.lists:
            self.lists[name] = [r.asDict() for r in self.read(name).collect()]
        return self.lists[name]

    def by(self, name, *keys):
        out = defaultdict(list)
        for r in self(name):
            out[r["source_db"], *(r[k] for k in keys)].append(r)
        return out

    def one(self, name, source, key, column=None):
        found = self.lists.setdefault(("one", name), {(r["source_db"], r[column or next(k for k in r if k != "source_db")]): r
                                                      for r in self(name)})
        return found.get((source, key), defaultdict(lambda: None))


@pytest.fixture(scope="module")
def rel(spark, data_dir):
    return Rows(spark, f"{data_dir}/sf0.001")


def same(df, expected):
    expected = Counter(tuple(r[c] for c in df.columns) for r in expected)
    got = Counter(map(tuple, df.collect()))
    assert got == expected, (list((got - expected))[:2], list((expected - got))[:2])


def test_students(spark, data_dir, rel):
    expected, applications = [], rel.by("propuestas_aspira", "persona", "propuesta")
    for a in rel("alumnos"):
        s = a["source_db"]
        place = rel.one("ubicaciones", s, a["ubicacion"])
        locality = rel.one("localidades", s, place["localidad"])
        district = rel.one("dptos_partidos", s, locality["dpto_partido"])
        institution = rel.one("instituciones_araucano", s, place["institucion_araucano"])
        found = applications.get((s, a["persona"], a["propuesta"])) if None not in (a["persona"], a["propuesta"]) else None
        for p in found or [defaultdict(lambda: None)]:
            if rel.one("situacion_aspirante", s, p["situacion_asp"])["resultado_asp"] in ("A", "P", None):
                expected.append(a | {
                    "propuesta_nombre": rel.one("propuestas", s, a["propuesta"])["nombre"],
                    "propuesta_codigo": rel.one("propuestas", s, a["propuesta"])["codigo"],
                    "plan_version_id": a["plan_version"],
                    "plan_version": rel.one("planes_versiones", s, a["plan_version"])["nombre"],
                    **{f"see_{c}": place[c] for c in ("nombre", "calle", "numero", "codigo_postal")},
                    "see_institucion": institution["nombre"], "see_institucion_p": institution["institucion_nombre"],
                    "see_localidad": locality["nombre"], "see_dpto": district["nombre"],
                    "see_provincia": rel.one("provincias", s, district["provincia"])["nombre"],
                    "fecha_ingreso": p["fecha_inscripcion"], "tipo_ingreso": p["tipo_ingreso"]})
    same(jobs.extract_students(spark, f"{data_dir}/sf0.001"), expected)


def section_year(rel, s, comision):
    section = rel.one("comisiones", s, comision)
    term = rel.one("periodos_lectivos", s, section["periodo_lectivo"])
    return section, rel.one("periodos", s, term["periodo"])


def test_courses(spark, data_dir, rel):
    folder, academic, attendance, signups = f"{data_dir}/sf0.001", [], [], []
    evaluations, details = rel.by("evaluaciones", "entidad"), rel.by("eval_detalle_cursadas", "evaluacion", "alumno")
    for r in rel("insc_cursada"):
        s = r["source_db"]
        section, period = section_year(rel, s, r["comision"])
        course = rel.one("elementos", s, section["elemento"])
        signups.append(r | {
            "inscripcion_id": r["inscripcion"], "elemento_id": course["elemento"], "plan_version_id": r["plan_version"],
            "catedra_cod": course["codigo"], "catedra_nombre": course["nombre"], "periodo_lectivo": period["nombre"],
            "plan_version_desc": rel.one("planes_versiones", s, r["plan_version"])["nombre"],
            "estado_inscripcion": r["estado"]})
        if period["anio_academico"] is None:
            continue
        for e in evaluations.get((s, r["comision"])) or [None]:
            for d in e and details.get((s, e["evaluacion"], r["alumno"])) or [defaultdict(lambda: None)]:
                grade = d["nota_cursada"]
                academic.append({
                    "alumno": r["alumno"], "anio_academico": period["anio_academico"], "elemento": section["elemento"],
                    "periodo_lectivo": section["periodo_lectivo"], "resultado_cursada": d["resultado_cursada"],
                    "nota_cursada": Decimal(grade.rstrip(".")) if re.fullmatch(r"[0-9]+(\.[0-9]*)?", grade or "") else None,
                    "fecha_nota": d["fecha_regular"], "source_db": s})
    for r in rel("clases_asistencia_acum"):
        period = section_year(rel, r["source_db"], r["comision"])[1]
        if period["periodo"] is not None:
            attendance.append(r | {"anio_academico": period["anio_academico"]})
    same(jobs.extract_academic(spark, folder), academic)
    same(jobs.extract_attendance(spark, folder), attendance)
    same(jobs.extract_course_inscriptions(spark, folder), signups)


def test_exams(spark, data_dir, rel):
    expected = []
    for r in rel("insc_examen"):
        s = r["source_db"]
        call = rel.one("llamados_mesa", s, r["llamado_mesa"])
        course = rel.one("elementos", s, rel.one("mesas_examen", s, call["mesa_examen"])["elemento"])
        expected.append(r | {
            "inscripcion_id": r["inscripcion"], "instancia_id": r["instancia"], "plan_version_id": r["plan_version"],
            "elemento_id": course["elemento"], "catedra_cod": course["codigo"], "catedra_nombre": course["nombre"],
            "instancia_desc": rel.one("instancias", s, r["instancia"])["nombre"],
            "plan_version_desc": rel.one("planes_versiones", s, r["plan_version"])["nombre"],
            "fecha_mesa_examen": call["fecha"]})
    same(jobs.extract_exam_inscriptions(spark, f"{data_dir}/sf0.001"), expected)


def number(text):
    text = (text or "").strip(" ")
    return int(text) if re.fullmatch("[0-9]+", text) and int(text) < 1 << 63 else None


def test_census(spark, data_dir, rel):
    latest, expected = {}, []
    for r in rel("datos_censales"):
        rank = (r["fecha_relevamiento"] is None, r["fecha_relevamiento"] or dt.date.min, r["dato_censal"])
        key = r["source_db"], r["persona"]
        latest[key] = max(latest.get(key, (rank, r)), (rank, r), key=lambda x: x[0])
    for (s, persona), (_, r) in latest.items():
        out = defaultdict(lambda: None)
        for part in ("personales", "economicos", "actividades", "discapacidad"):
            out |= rel.one(f"datos_{part}", s, r["dato_censal"], "dato_censal")
        out |= rel.one("datos_estudios", s, persona, "persona")
        out |= {k.replace("costeo_", "costeos_"): v for k, v in out.items()}
        out |= {"persona": persona, "source_db": s, "fecha": r["fecha_relevamiento"], "union_pareja": out["unido_hecho"],
                "colegio_otra": out["colegio_otro"]}
        for code, codes, name in (("estado_civil", "estados_civiles", "descripcion"), ("institucion", "instituciones", "nombre_abreviado"),
                                  ("colegio", "colegios_secundarios", "nombre"), ("tipo_vivienda", "tipo_vivienda", "descripcion"),
                                  ("trabajo_existe", "trabajo_existe", "descripcion"), ("nivel_estudio", "nivel_estudio", "descripcion")):
            out[f"{code}_desc"] = rel.one(codes, s, out[code])[name]
        for a in ("periodo_lectivo", "procedencia"):
            typed = (out[f"{a}_localidad"] or "").strip(" ")
            locality = next((x for x in rel("localidades") if x["source_db"] == s and str(x["localidad"]) == typed),
                            defaultdict(lambda: None))
            district = number(out[f"{a}_departamento"])
            district = locality["dpto_partido"] if district is None else district
            out |= {f"{a}_localidad": number(typed), f"{a}_localidad_desc": locality["nombre"], f"{a}_departamento": district,
                    f"{a}_departamento_desc": rel.one("dptos_partidos", s, district)["nombre"]}
        expected.append(out)
    same(jobs.extract_census(spark, f"{data_dir}/sf0.001"), expected)


@dataclass
class SourceOfRelations:
    """A source whose relations the test makes up."""

    name: str
    tables: dict

    def read(self, table: str) -> DataFrame:
        return self.tables[table]


def test_typed_districts_and_equal_ids(spark, data_dir):
    real = packed_relations(spark, f"{data_dir}/sf0.001")
    typed = {1: ("S/N", "x"), 2: ("0103", " 7 "), 3: ("9" * 30, "7"), 4: (None, "07"), 5: ("999", "7")}
    made_up = {
        "datos_censales": [dict(source_db="a", dato_censal=i, persona=i) for i in typed],
        "datos_personales": [dict(source_db="a", dato_censal=i, procedencia_departamento=d, procedencia_localidad=x)
                             for i, (d, x) in typed.items()],
        "localidades": [dict(source_db="a", localidad=7, nombre="Town", dpto_partido=5),
                        dict(source_db="b", localidad=7, nombre="Other", dpto_partido=6)],
        "dptos_partidos": [dict(source_db="a", dpto_partido=i, nombre=f"District {i}") for i in (5, 103)]}

    def relation(name):
        return spark.createDataFrame([tuple(r.get(c) for c in real(name).columns) for r in made_up.get(name, [])],
                                     real(name).schema)

    got = {r.persona: (r.procedencia_departamento, r.procedencia_departamento_desc, r.procedencia_localidad,
                       r.procedencia_localidad_desc) for r in extract_census(relation).collect()}
    assert got == {1: (None, None, None, None), 2: (103, "District 103", 7, "Town"), 3: (5, "District 5", 7, "Town"),
                   4: (None, None, 7, None), 5: (999, None, 7, "Town")}


def test_the_warehouse_loads_a_source_of_relations(spark, data_dir):
    real = packed_relations(spark, f"{data_dir}/sf0.001")
    names = ("insc_cursada", "comisiones", "periodos_lectivos", "periodos", "evaluaciones", "eval_detalle_cursadas")
    source = SourceOfRelations("acad_main", {n: real(n).where("source_db = 'acad_main'") for n in names})
    wh = Warehouse.create(spark, "test-relations")
    _, statuses = wh.load("academic", [ExtractSource(source)])
    whole = RESOURCES["academic"].first_load(extract_academic(real)).where("source_db = 'acad_main'")
    assert statuses[0].rows == whole.count() > 0
