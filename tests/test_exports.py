"""CSV exports: reading export lines into bronze, line quarantine, and CSV round trips.

The reader is checked against a plain-Python reading of the same lines that
follows the rules line by line (quote-aware split, header binding, half-up
decimals).
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from frames import mismatches, spark_rows
from pyspark.sql import functions as F

from bourse import schema
from bourse.plans import jobs
from bourse.sources import exports, tables

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
LABELS = schema.EXPORT_LABELS


def _split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == f[-1] == '"' else f
            for f in fields]


def _number(text, places):
    t = (text or "").strip()
    if not NUMBER.match(t):
        return None
    try:
        return Decimal(t).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def _date(text):
    head = (text or "")[:10]
    if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def _listed_files(tables_dir):
    uni = pq.read_table(f"{tables_dir}/universe.parquet").to_pylist()
    companies = {re.sub(r"^\s+|\s+$", "", r["ticker"]).upper().replace(".BO", "") for r in uni}
    files = defaultdict(list)
    for r in pq.read_table(f"{tables_dir}/export_lines.parquet").to_pylist():
        if r["file_name"].endswith("_data.csv") and r["file_name"][:-9] in companies:
            files[r["file_name"]].append((r["line_no"], r["line"]))
    return files


def brute_force_bronze(tables_dir):
    rows, problems = [], []
    for name, lines in _listed_files(tables_dir).items():
        text = {no: re.sub(r"\r$", "", line) for no, line in lines}
        if 1 not in text:
            continue
        header = _split(text[1])
        complete = all(lb in header for lb in LABELS)
        for no in sorted(text):
            if no == 1 or text[no].strip() == "":
                continue
            fields = _split(text[no])
            get = {lb: fields[header.index(lb)] for lb in LABELS
                   if lb in header and header.index(lb) < len(fields)}
            if len(fields) != len(header):
                problems.append((name, no, "field_count"))
                continue
            if _date(get.get("Date")) is None:
                problems.append((name, no, "bad_date"))
            elif any((get.get(lb) or "").strip() != "" and not NUMBER.match(get[lb].strip())
                     for lb in LABELS if lb not in ("Date", "Industry")):
                problems.append((name, no, "bad_number"))
            if not complete:
                continue
            row = [name[:-9], _date(get["Date"])]
            for col in schema.EXPORT_COLUMNS[1:]:
                label = schema.LABEL_OF[col]
                if col == "industry":
                    row.append(get[label])
                else:
                    row.append(_number(get[label], schema.EXPORT_TYPES[col].scale))
            rows.append(tuple(row))
    return rows, problems


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_bronze_load_matches_line_by_line_reading(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    want, problems = brute_force_bronze(tables_dir)
    got = exports.bronze_load(tables.export_lines(spark, tables_dir), tables.universe(spark, tables_dir))
    assert got.columns == schema.BRONZE_COLUMNS
    assert mismatches(spark_rows(got)[1], want) == []
    bad = exports.line_problems(tables.export_lines(spark, tables_dir),
                                tables.universe(spark, tables_dir))
    assert mismatches(spark_rows(bad)[1], problems) == []


def _awkward_bronze(spark):
    # Made-up rows for the test: industries with commas, quotes, accents,
    # padding, line breaks, empty text and NULL, plus NULL numbers.
    industries = ["Oil, Gas & Consumable Fuels", 'Said "hi"', "Électricité et Gaz",
                  "  Banks - Regional ", "", None, "N/A", "Oil\nGas", "Oil\r\n\"Gas\"", "a\rb"]
    rows = []
    for i, ind in enumerate(industries):
        for d in range(3):
            price = Decimal(f"{10 + i}.{d}5")
            rows.append((f"C{i}", dt.date(2024, 1, 2 + d), price, price, price,
                         None if d == 1 else price, Decimal("-0.50"), Decimal(1000 + d), ind,
                         Decimal(123456789012345 + d), price, price, price, None))
    return spark.createDataFrame(rows, schema.BRONZE_SCHEMA)


def test_union_feeds_keeps_every_row(spark, data_root):
    tables_dir = f"{data_root}/odd"
    out = jobs.union_feeds(spark, tables_dir)
    counts = {r.feed: r["count"] for r in out.groupBy("feed").count().collect()}
    loaded = exports.bronze_load(tables.export_lines(spark, tables_dir), tables.universe(spark, tables_dir))
    assert counts == {"exports": loaded.count(), "fetches": jobs.price_history(spark, tables_dir).count()}
    fetched = out.where(F.col("feed") == "fetches")
    assert fetched.where(F.col("industry").isNotNull() | F.col("sma_50").isNotNull()).count() == 0


def test_folder_of_export_files_reads_like_the_lines(spark, data_root, scratch):
    tables_dir = f"{data_root}/odd"
    files = defaultdict(list)
    for r in pq.read_table(f"{tables_dir}/export_lines.parquet").to_pylist():
        files[r["file_name"]].append((r["line_no"], r["line"]))
    os.makedirs(f"{scratch}/exports")
    for name, lines in files.items():
        with open(f"{scratch}/exports/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(lines)) + "\n")
    from_folder = exports.lines_from_folder(spark, f"{scratch}/exports")
    universe = tables.universe(spark, tables_dir)
    got = exports.bronze_load(from_folder, universe)
    want = exports.bronze_load(tables.export_lines(spark, tables_dir), universe)
    assert mismatches(spark_rows(got)[1], spark_rows(want)[1]) == []
