"""Hand-computed cases for the rules a reader could get wrong.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest

from aularisk.functions.fingerprint import fingerprint
from aularisk.functions.grades import lenient_number, strict_number
from aularisk.functions.numeric import round_ratio
from aularisk.operators.flags import risk_tier
from fakes import  rows

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def schema_dir(data_dir):
    return f"{data_dir}/{SMALL}"


def test_grade_readings(spark):
    df = spark.createDataFrame([(t,) for t in ["7", "7.", ".5", "-3", "7,5", "Aprobado",
                                               " 8 ", "7d", None]], "t string")
    got = df.select(strict_number("t").cast("double"), lenient_number("t")).collect()
    assert [r[0] for r in got] == [7.0, 7.0, None, None, None, None, None, None, None]
    assert [r[1] for r in got] == [7.0, 7.0, 0.5, -3.0, None, None, 8.0, None, None]


def test_round_ratio_is_half_up_and_exact(spark):
    df = spark.createDataFrame([(1, 3), (201, 400), (1, 8), (0, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 3)).collect()]
    assert got == [0.333, 0.503, 0.125, None]
    got = [r[0] for r in df.select(round_ratio("n", "d", 2, 100)).collect()]
    assert got == [33.33, 50.25, 12.5, None]


def test_risk_tiers(spark):
    df = spark.createDataFrame([(0.29, 90.0), (0.3, 50.0), (0.6, 70.0), (0.1, None)],
                               "r double, a double")
    got = [x[0] for x in df.select(risk_tier("r", "a")).collect()]
    assert got == ["Alto", "Medio", "Bajo", "Alto"]


def test_fingerprint_text_and_zero_rule(spark):
    df = spark.createDataFrame([("s", 0, None, dt.date(2020, 5, 1), "0"),
                                ("s", None, 7, dt.date(2020, 5, 1), "0")],
                               "source_db string, folio long, alumno long, fecha date, nota string")
    keys = [r[0] for r in df.select(fingerprint(df, fields=("folio", "alumno", "fecha", "nota")))
            .collect()]
    assert keys[0] == hashlib.sha1("s|||2020-05-01|0".encode()).hexdigest()
    assert keys[1] == hashlib.sha1("s||7|2020-05-01|0".encode()).hexdigest()
    same = spark.createDataFrame([("s", 0), ("s", None)], "source_db string, folio long")
    a, b = [r[0] for r in same.select(fingerprint(same, fields=("folio",))).collect()]
    assert a == b
