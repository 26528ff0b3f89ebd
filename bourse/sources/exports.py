"""Read per-company CSV exports, held as lines of text, into the typed bronze table.

Export files are stored one row per line (file_name, line_no, line). Parsing
stays inside Spark: each line is split on commas outside double quotes with
one regular expression, fields are bound by the file's own header (so a
reordered header reads correctly), and values are cast with ``try_cast``, so
a bad value becomes NULL instead of failing the job.

The header of each file is one row per file; it is joined to that file's
data lines on ``file_name``. Spark broadcasts it when its measured size is
small and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import schema
from bourse.operators.landing import listed_companies

FILE_SUFFIX = "_data.csv"
# One field, preceded by its comma: plain and double-quoted stretches; an open quote reaches the
# line's end. Possessive quantifiers keep the matcher from recursing on long fields.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
# A decimal number as written by the exporter: sign, digits, point, exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMERIC_COLUMNS = [c for c in schema.EXPORT_COLUMNS if c not in ("trade_date", "industry")]


def split_fields(line: Column) -> Column:
    """Fields of a CSV line (trailing carriage return dropped), still quoted.

    Commas inside double quotes do not split. The line is scanned once, left
    to right: a comma is put in front so that every field, the first one
    included, is a comma followed by its text.
    """
    text = F.concat(F.lit(","), F.regexp_replace(line, r"\r$", ""))
    return F.regexp_extract_all(text, F.lit(_FIELD), 1)


def unquote(fields: Column) -> Column:
    """Every field of an array without surrounding double quotes, doubled quotes undone."""
    def one(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)
    return F.transform(fields, one)


def lines_from_folder(spark: SparkSession, path: str, pattern: str = f"*{FILE_SUFFIX}") -> DataFrame:
    """Export files in a folder as (file_name, line_no, line) rows, one per line.

    Each file is read whole (a company's export holds one line per trading
    day, so its size is bounded by the calendar) and split into numbered
    lines; files are spread over tasks. Only files matching ``pattern`` are
    read, and a missing company file simply has no rows.
    """
    files = (spark.read.option("pathGlobFilter", pattern)
             .text(path, wholetext=True)
             .select(F.col("_metadata.file_name").alias("file_name"), "value"))
    parts = files.select("file_name", F.split("value", "\n").alias("parts"))
    lines = parts.select("file_name", F.size("parts").alias("n"),
                         F.posexplode("parts").alias("pos", "line"))
    # A final newline leaves one empty element after the last line.
    last_empty = (F.col("pos") == F.col("n") - 1) & (F.col("line") == "")
    return lines.where(~last_empty).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def export_files(export_lines: DataFrame, universe: DataFrame) -> DataFrame:
    """Lines of the export files of listed companies, tagged with their company.

    Other files, such as combined exports, are ignored.
    """
    files = listed_companies(universe).withColumn(
        "file_name", F.concat(F.col("company"), F.lit(FILE_SUFFIX)))
    return export_lines.join(files, "file_name", "inner")


def parsed_lines(export_lines: DataFrame, universe: DataFrame) -> DataFrame:
    """Non-blank data lines of listed files with their header (NULL without a first line) and fields.

    Columns: file_name, line_no, company, header (array), fields (array).
    """
    lines = export_files(export_lines, universe).withColumn(
        "text", F.regexp_replace("line", r"\r$", ""))
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", unquote(split_fields(F.col("text"))).alias("header")))
    data = lines.where((F.col("line_no") > 1) & (F.trim(F.col("text")) != ""))
    return data.join(headers, "file_name", "left").select(
        "file_name", "line_no", "company", "header",
        unquote(split_fields(F.col("text"))).alias("fields"))


def _field(label: str) -> Column:
    pos = F.array_position(F.col("header"), F.lit(label))
    return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))


def _has_all_labels() -> Column:
    ok = F.lit(True)
    for label in schema.EXPORT_LABELS:
        ok = ok & F.array_contains(F.col("header"), F.lit(label))
    return ok


def _date_of(text: Column) -> Column:
    head = F.substring(text, 1, 10)
    valid = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(valid, F.try_to_date(head, "yyyy-MM-dd"))


def _number(text: Column, data_type) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast(data_type))


def bronze_load(export_lines: DataFrame, universe: DataFrame) -> DataFrame:
    """Typed 14-column bronze rows from the export files of listed companies.

    A file whose header lacks any of the 13 labels gives no rows, and a line
    whose field count differs from its header's is dropped. Repeated lines
    stay. Dates are the first 10 characters read as yyyy-MM-dd; numbers round
    half-up into their decimal type; empty or unreadable values are NULL.
    """
    p = parsed_lines(export_lines, universe)
    p = p.where(_has_all_labels() & (F.size("fields") == F.size("header")))
    cols = {
        "company": F.col("company"),
        "trade_date": _date_of(_field("Date")),
        "industry": _field("Industry"),
    }
    for c in _NUMERIC_COLUMNS:
        cols[c] = _number(_field(schema.LABEL_OF[c]), schema.EXPORT_TYPES[c])
    return p.select(*[cols[c].cast(schema.BRONZE_TYPES[c]).alias(c) for c in schema.BRONZE_COLUMNS])


def line_problems(export_lines: DataFrame, universe: DataFrame) -> DataFrame:
    """Data lines of listed files that do not read cleanly, with the first reason.

    'bad_header' when the file's header lacks any of the 13 labels, so that
    bronze keeps none of its lines; 'field_count' when the field count differs
    from the header's; 'bad_date' when the date is not a valid yyyy-MM-dd;
    'bad_number' when a non-empty numeric field is not a decimal number.
    """
    p = parsed_lines(export_lines, universe)
    bad_number = F.lit(False)
    for c in _NUMERIC_COLUMNS:
        t = F.trim(_field(schema.LABEL_OF[c]))
        bad_number = bad_number | ((F.coalesce(t, F.lit("")) != "") & ~t.rlike(_DECIMAL_NUMBER))
    reason = (F.when(~F.coalesce(_has_all_labels(), F.lit(False)), "bad_header")
              .when(F.size("fields") != F.size("header"), "field_count")
              .when(_date_of(F.coalesce(_field("Date"), F.lit(""))).isNull(), "bad_date")
              .when(bad_number, "bad_number"))
    return (p.select("file_name", "line_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
