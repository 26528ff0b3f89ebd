"""Landing audits, versions, stale exports and table shapes against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from bourse import schema
from bourse.operators import landing, quality, versions
from bourse.sources import exports

NAN = float("nan")


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def at(n: int, hour: int = 20) -> dt.datetime:
    return dt.datetime(2024, 1, n, hour)


def bar(ticker, date, close, fetch, fetched, volume=5):
    return (ticker, date, 1.0, 2.0, 1.0, close, close, volume, fetch, fetched)


@pytest.fixture(scope="module")
def bars(spark):
    """1 January 2024 is a Monday. A.BO: the 3rd comes late, the 4th never, the 2nd is revised twice."""
    rows = [bar("A.BO", day(1), 10.0, 1, at(1)), bar("A.BO", day(2), 11.0, 2, at(2)), bar("A.BO", day(2), 12.0, 4, at(5)),
            bar("A.BO", day(2), 11.0, 5, at(6)), bar("A.BO", day(2), 11.0, 5, at(6)), bar("A.BO", day(3), 13.0, 4, at(5)),
            bar("A.BO", day(5), 14.0, 4, at(5)), bar("B.BO", day(4), NAN, 3, at(4)), bar("B.BO", day(4), NAN, 6, at(6)),
            bar("B.BO", day(4), NAN, 7, at(7), None), bar("B.BO", day(4), 9.0, 8, at(7), None)]
    return spark.createDataFrame(rows, schema.BAR_FETCHES_SCHEMA)


@pytest.fixture(scope="module")
def log(spark):
    rows = [(1, "A.BO", day(1), day(2), at(1), at(1), "ok", 1, None), (3, "B.BO", day(4), day(5), at(4), at(4), "ok", None, None),
            (2, "A.BO", day(2), day(4), at(3), at(3), "ok", 1, None), (4, "A.BO", day(2), day(6), at(5), at(5), "ok", 4, None),
            (5, "A.BO", day(2), day(3), at(6), None, "running", None, None), (6, "B.BO", day(4), day(5), at(6), at(6), "ok", 1, None),
            (9, "B.BO", day(4), day(5), at(9), at(9), "empty", 0, None), (7, "B.BO", day(4), day(5), at(7), at(7), "error", None, "x")]
    return spark.createDataFrame(rows, schema.FETCH_LOG_SCHEMA)


def test_late_arrivals(bars, log):
    assert [tuple(r) for r in landing.late_arrivals(bars, log).collect()] == [("A.BO", day(3), at(3), at(5), 2)]


def test_late_arrivals_of_long_ranges(spark):
    """Asked for from 20 January to 9 March: February as a whole, the other months in part."""
    days = [dt.date(2024, 1, 19), dt.date(2024, 1, 20), dt.date(2024, 2, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 9), dt.date(2024, 3, 10)]
    bars = spark.createDataFrame([bar("A.BO", d, 10.0, 3, at(9)) for d in days], schema.BAR_FETCHES_SCHEMA)
    log = spark.createDataFrame([(i, "A.BO", start, end, at(n), at(n), "ok", 0, None) for i, start, end, n in (
        (1, dt.date(2024, 1, 20), dt.date(2024, 3, 10), 5), (2, dt.date(2024, 2, 29), dt.date(2024, 3, 1), 4), (3, dt.date(2024, 2, 1), dt.date(2024, 2, 2), 6))],
        schema.FETCH_LOG_SCHEMA)
    found = {r.trade_date: r.first_missed_at for r in landing.late_arrivals(bars, log).collect()}
    assert found == {days[1]: at(5), days[2]: at(5), days[3]: at(4), days[4]: at(5)}


def test_late_arrivals_expand_whole_months_once(spark):
    """Twenty years are 240 months, not 7,305 days."""
    log = spark.createDataFrame([(1, "A.BO", dt.date(2000, 1, 1), dt.date(2020, 1, 1), at(5), at(5), "ok", 0, None)], schema.FETCH_LOG_SCHEMA)
    found = landing.earliest_starts(log).collect()
    assert len(found) == 240 and all(r.whole_month == at(5) and r.by_day == [] for r in found)


def test_gaps_are_market_days_inside_a_history(bars):
    assert [tuple(r) for r in landing.history_gaps(bars).collect()] == [("A.BO", day(4))]


def test_revisions(bars):
    found = {r.ticker: tuple(r)[1:] for r in quality.bar_revisions(bars).collect()}
    assert found == {"A.BO": (day(2), 3, 2, 11.0, 11.0), "B.BO": (day(4), 4, 3, pytest.approx(NAN, nan_ok=True), 9.0)}


def test_reconciliation(bars, log):
    assert {tuple(r) for r in landing.fetch_reconciliation(bars, log).collect()} == {
        (3, "B.BO", "ok", None, 1), (4, "A.BO", "ok", 4, 3), (8, "B.BO", None, None, 1)}


def test_versions_follow_each_other(bars):
    found = versions.bar_versions(bars)
    rows = found.where("trade_date = '2024-01-02'").orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.close) for r in rows] == [
        (at(2), at(5), 11.0), (at(5), at(6), 12.0), (at(6), None, 11.0)]
    # Equal NaN prices are one version; of two deliveries at one time the larger fetch_id counts.
    rows = found.where("ticker = 'B.BO'").orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.volume) for r in rows] == [(at(4), at(7), 5), (at(7), None, None)]
    assert rows[1].close == 9.0
    known = versions.bars_known_at(found, at(5, 21)).collect()
    assert {(r.trade_date, r.close) for r in known if r.ticker == "A.BO"} == {
        (day(1), 10.0), (day(2), 12.0), (day(3), 13.0), (day(5), 14.0)}


def test_stale_exports(spark):
    def rows(*values):
        full = [(c, d, *[D(p)] * 5, D(1), industry, D(1), *[D(p)] * 4) for c, d, p, industry in values]
        return spark.createDataFrame(full, schema.BRONZE_SCHEMA.simpleString()[7:-1].replace(":", " "))
    exported = rows(("A", day(1), "1.00", "x"), ("B", day(1), "1.00", None), ("B", day(2), "2.00", "x"), ("D", day(1), "1.00", None))
    current = rows(("A", day(1), "1.00", "x"), ("B", day(1), "1.00", "x"), ("B", day(2), "2.00", "x"), ("B", day(3), "2.00", "x"),
                   ("C", day(1), "1.00", "x"), ("D", day(1), "1.00", None))
    universe = spark.createDataFrame([(t,) for t in ("A.BO", " b.bo", "C.BO", "D.BO", "E.BO")], "ticker string")
    assert {tuple(r) for r in landing.stale_exports(universe, exported, current).collect()} == {
        ("A", "current", 1, 0, 0), ("B", "stale", 2, 1, 1), ("C", "missing", 0, 1, 0), ("D", "current", 1, 0, 0),
        ("E", "missing", 0, 0, 0)}


def test_lines_under_a_bad_header_are_quarantined(spark):
    header, line = ",".join(schema.EXPORT_LABELS), "2024-01-01,1,1,1,1,1,1,x,1,1,1,1,1.2e+3"
    rows = [("A_data.csv", 1, header), ("A_data.csv", 2, line), ("A_data.csv", 3, line + ",1"),
            ("B_data.csv", 1, header.replace("Date", "Day")), ("B_data.csv", 2, line), ("B_data.csv", 3, ""), ("C_data.csv", 2, line)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    universe = spark.createDataFrame([("A.BO",), ("B.BO",), ("C.BO",)], "ticker string")
    assert {tuple(r) for r in exports.line_problems(lines, universe).collect()} == {
        ("A_data.csv", 3, "field_count"), ("B_data.csv", 2, "bad_header"), ("C_data.csv", 2, "bad_header")}
    assert exports.bronze_load(lines, universe).count() == 1


def test_table_shape_counts_rows_and_columns(spark):
    tables = {"one": spark.range(3), "two": spark.createDataFrame([(1, 2), (1, 2)], "a int, b int"),
              "none": spark.createDataFrame([], "a int, b int, c int")}
    assert {tuple(r) for r in quality.table_shape(tables).collect()} == {("one", 3, 1), ("two", 2, 2), ("none", 0, 3)}
