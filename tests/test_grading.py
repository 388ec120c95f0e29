"""Grading rules: worked boundary cases, an exact-fraction grader, and properties."""

import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from reference_grader import grade
from thermaudit.plans.grades import add_grades
from thermaudit.sources.schemas import INSPECTION_STEP

D = decimal.Decimal

# (measured, nominal, observed, ambient, twin, t_excess, sticker, band, class, excess); t_max is 90.
GOLDEN = [
    (20, 100, 30, 20, None, 40, None, "LOW", "DEVELOPING", 0),
    (20, 100, "30.1", 20, None, 40, None, "LOW", "CRITICAL", "0.1"),
    (30, 100, "30.8", 20, 20, 40, None, "MEDIUM", "EMERGENCY", 0),
    (40, 100, "49.2", 20, 30, 40, None, "MEDIUM", "EMERGENCY", 0),
    (50, 100, "59.9", 20, 30, 40, None, "MEDIUM", "DEVELOPING", 0),
    (50, 100, 130, 20, 30, 40, None, "MEDIUM", "EMERGENCY", 70),
    (50, 100, "30.8", 20, None, 30, None, "MEDIUM", "DEVELOPING", 0),
    (50, 100, 38, 20, None, 40, None, "MEDIUM", "CRITICAL", 10),
    (60, 100, 30, 20, None, 40, None, "HIGH", "DEVELOPING", 0),
    (80, 100, 52, 20, None, 50, None, "HIGH", "EMERGENCY", 0),
    (70, 100, "44.5", 20, None, 20, None, "HIGH", "EMERGENCY", 30),
    (100, 100, 91, 20, None, 40, None, "HIGH", "CRITICAL", 31),
    (120, 100, 59, 20, None, 40, None, "OVERLOAD", "DEVELOPING", 0),
    (0, 100, 90, 20, None, 40, None, "OVERLOAD", "EMERGENCY", 30),
    (None, None, 95, 20, None, 40, None, "OVERLOAD", "CRITICAL", 35),
    (80, 100, None, 20, None, 40, None, "HIGH", "DEVELOPING", 0),
    (80, 100, None, 20, None, 40, ">100", "HIGH", "EMERGENCY", 10),
    (20, 100, 25, 20, None, 40, "90-120", "LOW", "EMERGENCY", 0),
    (20, 100, 35, 20, None, 40, "<120", "LOW", "CRITICAL", 30),
    (20, 100, 25, 20, None, 40, "нет", "LOW", "DEVELOPING", 0),
    (-10, 100, 35, 20, None, 40, None, "LOW", "CRITICAL", 5),
    (120, 100, 200, 20, None, None, None, "OVERLOAD", "DEVELOPING", 0),
    (20, 100, 11, 0, None, 40, None, "LOW", "CRITICAL", 1),
    (120, 100, 60, 20, None, 40, None, "OVERLOAD", "EMERGENCY", 0),
]


def _dec(x, places="0.01"):
    return None if x is None else D(str(x)).quantize(D(places))


def _frame(spark, rows):
    """Step rows built for the test (made-up readings), with t_max and t_excess."""
    data = []
    for i, (m, n, obs, amb, twin, t_max, t_excess, sticker) in enumerate(rows):
        data.append(
            (i, 1, 1, 1, 1, "u", sticker is not None, sticker, True, None, _dec(amb), _dec(twin), _dec(obs),
             _dec(m), _dec(n), None, _dec(t_max), _dec(t_excess))
        )
    schema = T.StructType(
        INSPECTION_STEP.fields
        + [T.StructField("t_max", T.DecimalType(7, 2)), T.StructField("t_excess", T.DecimalType(7, 2))]
    )
    return spark.createDataFrame(data, schema)


def test_golden_vectors(spark):
    rows = [(m, n, o, a, tw, 90, te, s) for (m, n, o, a, tw, te, s, *_rest) in GOLDEN]
    out = add_grades(_frame(spark, rows)).orderBy("id").collect()
    for got, case in zip(out, GOLDEN):
        band, crit, excess = case[7], case[8], case[9]
        assert got["load_factor_range"] == band, case
        assert got["criticality"] == crit, case
        assert got["t_over_max_excess"] == pytest.approx(float(D(str(excess)))), case


readings = st.one_of(st.none(), st.decimals(min_value=-50, max_value=400, places=2, allow_nan=False))
currents = st.one_of(st.none(), st.decimals(min_value=-500, max_value=3000, places=2, allow_nan=False))
limits = st.one_of(st.none(), st.decimals(min_value=0, max_value=150, places=2, allow_nan=False))
stickers = st.one_of(st.none(), st.sampled_from(["", "нет", ">100", "60-80", "<60", " 95 ", "≥130", "-20.5", "007"]))
step = st.tuples(currents, currents, readings, readings, readings, limits, limits, stickers)


@settings(max_examples=15, deadline=None)
@given(st.lists(step, min_size=1, max_size=40))
def test_matches_exact_fraction_grader(spark, rows):
    out = add_grades(_frame(spark, rows)).orderBy("id").collect()
    for got, row in zip(out, rows):
        band, crit, excess = grade(*row)
        assert got["load_factor_range"] == band, row
        assert got["criticality"] == crit, row
        assert got["t_over_max_excess"] == pytest.approx(float(excess), rel=1e-12, abs=1e-9), row


def test_hotter_reading_is_never_graded_better(spark):
    base = [(m, 100, o, 20, tw, 90, te, None) for m in (10, 40, 80, 130, None) for o in (25, 35, 60, 95)
            for tw in (None, 30) for te in (20, 40)]
    hotter = [(m, n, o + 7, a, tw, tm, te, s) for (m, n, o, a, tw, tm, te, s) in base]
    a = add_grades(_frame(spark, base)).orderBy("id").collect()
    b = add_grades(_frame(spark, hotter)).orderBy("id").collect()
    for x, y in zip(a, b):
        assert y["criticality_numeric"] <= x["criticality_numeric"]
        assert x["t_over_max_excess"] >= 0
        if x["criticality"] == "DEVELOPING":
            assert x["t_over_max_excess"] == 0
