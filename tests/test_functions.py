"""Column functions on odd values. Inputs are made up for the tests."""

import datetime

from pyspark.sql import functions as F

from beatwise.functions import (age_band, book_code, book_description, closed_flag,
                                normalise_address, parse_amount, parse_report_ts, split_codes,
                                status_class, strip_white, year_of)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_report_timestamp(spark):
    values = ["03/07/2021 01:02:03 PM", "3/7/2021 01:02:03 PM", "2021-03-07", "N/A",
              "00/00/0000 12:00:00 AM", "", None, "03/07/2021 1:02:03 PM", "12/31/2020 12:00:00 AM"]
    got = one_col(spark, values, parse_report_ts)
    assert got[0] == datetime.datetime(2021, 3, 7, 13, 2, 3)
    assert got[1:8] == [None] * 7
    assert got[8] == datetime.datetime(2020, 12, 31, 0, 0, 0)
    assert one_col(spark, ["12/31/2020 11:59:59 PM", "junk"], year_of) == [2020, None]


def test_parse_amount(spark):
    values = ["$52,341", "$52,341.50", "52341", "  $1,200,000  ", "n/a", "", "$", "1e5", "-$5"]
    assert one_col(spark, values, parse_amount) == [52341.0, 52341.5, 52341.0, 1200000.0,
                                                     None, None, None, None, -5.0]


def test_split_codes_keeps_empty_pieces(spark):
    got = one_col(spark, ["0100 0200", "0100  0200 ", " 0100", None], split_codes)
    assert got == [["0100", "0200"], ["0100", "", "0200", ""], ["", "0100"], None]


def test_code_book_line_split(spark):
    values = ["0100 Showed a handgun", "0500", "", " 0300 leading", "0200  two  blanks "]
    assert one_col(spark, values, book_code) == ["0100", "0500", "", "", "0200"]
    assert one_col(spark, values, book_description) == [
        "Showed a handgun", None, None, "0300 leading", " two  blanks "]


def test_age_bands_edges_and_null(spark):
    ages = [None, -1, 0, 17, 18, 24, 25, 64, 65, 120]
    got = one_col(spark, ages, lambda c: age_band(c)["category"], "int")
    assert got == ["Senior", "Minor", "Minor", "Minor", "Young Adult", "Young Adult", "Adult",
                   "Adult", "Senior", "Senior"]


def test_closed_flag(spark):
    values = ["Adult Arrest", "UNK", "Invest Cont", "Invest Cont.", "INVEST CONT", "Unknown",
              None, "xUNKx"]
    assert one_col(spark, values, closed_flag) == [1, 0, 0, 0, 1, 1, 0, 0]


def test_status_class(spark):
    assert one_col(spark, [" ic", "AA", "jo ", "CC", None, ""], status_class) == [
        "open", "cleared", "cleared", "unknown", "unknown", "unknown"]


def test_address_and_white_space(spark):
    assert one_col(spark, ["  6200 s  fencor\tct  ", "", "   "], normalise_address) == [
        "6200 S FENCOR CT", "", ""]
    assert one_col(spark, [" \tCentral \n"], strip_white) == ["Central"]


def test_ratio_and_cast_never_fail(spark):
    from beatwise.functions import cast_numeric, ratio
    df = spark.createDataFrame([(10.0, 4.0, "7"), (1.0, 0.0, "x"), (None, 2.0, None)],
                               "a double, b double, s string")
    got = [tuple(r) for r in df.select(ratio(F.col("a"), F.col("b")), cast_numeric("s", "int")).collect()]
    assert got == [(2.5, 7), (None, None), (None, None)]
