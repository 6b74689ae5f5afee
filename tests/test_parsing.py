from datetime import datetime

from pyspark.sql import functions as F

from netpulse.functions.parsing import plain_number, with_event_time, with_plain_numbers


def _times(spark, rows):
    df = spark.createDataFrame(rows, "d string, t string")
    return [r.ts for r in with_event_time(df, "d", "t").collect()]


def test_three_day_first_layouts(spark):
    got = _times(spark, [("03/02/2024", "09.00"), ("2024-02-03", "09.00"), ("03-02-2024", "09.00")])
    assert got == [datetime(2024, 2, 3, 9, 0)] * 3


def test_time_forms_and_padding(spark):
    got = _times(spark, [(" 3/2/2024 ", "9.5"), ("03/02/2024", "13:07"), ("03/02/2024", "09.00 ")])
    assert got == [datetime(2024, 2, 3, 9, 5), datetime(2024, 2, 3, 13, 7), datetime(2024, 2, 3, 9, 0)]


def test_impossible_and_missing_give_null(spark):
    got = _times(
        spark,
        [("31/02/2025", "09.00"), (None, "09.00"), ("03/02/2024", None), ("tgl?", "09.00"), ("03/02/2024", "24.00")],
    )
    assert got == [None] * 5


def test_iso_fallback_with_seconds(spark):
    assert _times(spark, [("2024-02-03", "09:00:30")]) == [datetime(2024, 2, 3, 9, 0, 30)]


def test_wall_clock_ignores_session_zone(spark):
    # 02:30 on this date does not exist in America/New_York (the session zone).
    assert _times(spark, [("10/03/2024", "02.30")]) == [datetime(2024, 3, 10, 2, 30)]


def test_each_row_parsed_alone(spark):
    got = _times(spark, [("03/02/2024", "09.00"), ("bad", "09.00"), ("2024-02-04", "13.00")])
    assert got == [datetime(2024, 2, 3, 9, 0), None, datetime(2024, 2, 4, 13, 0)]


def test_plain_numbers(spark):
    texts = ["1,5", "1.5", "4,0", "1e3", " 25.6 ", "1.234,5", "abc", "-", "inf", "NaN", "12..5",
             "−3", "９", " ", None, "+2", ".5", "1e999", "5."]
    want = [1.5, 1.5, 4.0, 1000.0, 25.6, None, None, None, None, None, None,
            None, None, None, None, 2.0, 0.5, None, 5.0]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    staged = [r.v for r in with_plain_numbers(df, {"v": "x"}).collect()]
    single = [r.v for r in df.select(plain_number(F.col("x")).alias("v")).collect()]
    assert staged == want
    assert single == want
