import math
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from leadfunnel.functions import numeral_to_double, parse_landed_timestamp, round_half_even, safe_ratio, strip_unicode, wilson_bounds
from leadfunnel.operators.features import stage_index, talk_band


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.135, 2.675, -0.005, 1.005, 0.0, 12.345, 99.995, -1.5e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in values]
    assert all(not (g == 0 and math.copysign(1, g) < 0) for g in got)


def test_numerals(spark):
    cases = {"12": 12.0, " 12 ": 12.0, "3.0": 3.0, "-5": -5.0, "1e3": 1000.0, "abc": 0.0, "NaN": 0.0, "1,200": 0.0, "12d": 0.0, "": 0.0, None: 0.0, "two": 0.0}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", numeral_to_double("t")).collect()}
    assert got == cases


def utc(*parts):
    return int(datetime(*parts, tzinfo=timezone.utc).timestamp())


def test_dates(spark):
    rows = [
        ("2026-06-03 10:15:00",),
        ("2026-06-03",),
        ("Wed Jun 03 2026 10:15:00 GMT+0530 (Local Standard Time)",),
        ("32/13/2026",),
        ("nan",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(F.unix_timestamp(parse_landed_timestamp("t"))).collect()]
    assert got == [utc(2026, 6, 3, 10, 15), utc(2026, 6, 3), utc(2026, 6, 3, 4, 45), None, None, None]


def test_strip_unicode_removes_tabs_and_spaces(spark):
    df = spark.createDataFrame([("\tGoogle",), ("Meta ",), (" Organic ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_unicode("s")).collect()] == ["Google", "Meta", "Organic", None]


def test_safe_ratio_and_wilson(spark):
    df = spark.createDataFrame([(0, 0), (0, 10), (10, 10), (706, 944)], "s long, n long")
    low, rate, high = wilson_bounds("s", "n", 1.645)
    rows = df.select(safe_ratio("s", "n"), low, rate, high).collect()
    assert rows[0] == (0.0, 0.0, 0.0, 0.0)
    assert rows[1][1] == 0.0 and rows[1][2] == 0.0 and 0 < rows[1][3] < 1
    assert rows[2][3] == 1.0 and rows[2][2] == 1.0
    # 706 registrations among 944 complete leads: 74.8%, 90% interval [72.4, 77.0].
    assert round(rows[3][2], 3) == 0.748 and round(rows[3][1], 3) == 0.724 and round(rows[3][3], 3) == 0.770


def test_talk_bands_are_right_closed(spark):
    values = [-5.0, 0.0, 0.5, 60.0, 61.0, 180.0, 181.0, 600.0, 601.0]
    df = spark.createDataFrame([(max(v, 0.0),) for v in values], "t double")
    got = [r[0] for r in df.select(talk_band("t")).collect()]
    assert got == ["none", "none", "0-1min", "0-1min", "1-3min", "1-3min", "3-10min", "3-10min", "10min+"]


def test_stage_index(spark):
    df = spark.createDataFrame([("Fresh",), ("Registered",), ("registered",), ("On Hold",)], "s string")
    assert [r[0] for r in df.select(stage_index("s")).collect()] == [0, 7, None, None]
