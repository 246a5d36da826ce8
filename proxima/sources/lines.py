"""Lenient and strict scans of raw point lines.

A line table has one row per line of a landed text file: src_file, line_no, region and line.
A point line is `id<TAB>x<TAB>y`, optionally followed by more fields. The lenient scan keeps
every line that parses and gives each dropped line exactly one reason, so kept plus rejected
lines always add up to the input. Everything is built-in expressions over the scanned columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.functions.text import is_decimal, number_value, strip_edges

LINE_COLUMNS = ["src_file", "line_no", "region", "line"]
HEADER_COLUMNS = ["src_file", "line_no", "line"]
POINT_COLUMNS = ["src_file", "line_no", "region", "id", "x", "y"]

# Rejection reasons, in the order in which they are tested.
MISSING_COLUMNS = "missing_columns"
EMPTY_FIELD = "empty_field"
BAD_NUMBER = "bad_number"
NON_FINITE = "non_finite"
REASONS = [MISSING_COLUMNS, EMPTY_FIELD, BAD_NUMBER, NON_FINITE]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table (Parquet), keeping only its four columns."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def _split(stripped: Column, sep: str) -> Column:
    if sep == "tab":
        return F.split(stripped, "\t")
    if sep == "mixed":
        return F.when(stripped.contains("\t"), F.split(stripped, "\t")).otherwise(F.split(stripped, ","))
    raise ValueError(f"sep must be 'tab' or 'mixed', got {sep!r}")


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator: each expression is evaluated exactly once per
    row, and Catalyst cannot substitute it into the predicates it pushes towards the scan
    (which would evaluate the whole parse again inside every filter)."""
    parts = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*df.columns, F.inline(F.array(parts)))


def _typed_fields(lines: DataFrame, sep: str) -> DataFrame:
    """Add n_fields, id_text, x_text, y_text and the parsed x, y, each computed once per line."""
    step = _once(lines, _fields=_split(strip_edges(F.col("line")), sep))
    fields = F.col("_fields")
    step = _once(
        step,
        n_fields=F.when(F.col("line").isNull(), F.lit(0)).otherwise(F.size(fields)),
        id_text=strip_edges(F.get(fields, 0)),
        x_text=strip_edges(F.get(fields, 1)),
        y_text=strip_edges(F.get(fields, 2)),
    )
    step = _once(step, _x=number_value(F.col("x_text")), _y=number_value(F.col("y_text")))
    return step.drop("_fields")


def _finite(col: Column) -> Column:
    """True for a finite double: x - x is 0 exactly for finite x and NaN otherwise."""
    return F.coalesce((col - col) == F.lit(0.0), F.lit(False))


def parse_lines(lines: DataFrame, sep: str = "tab") -> DataFrame:
    """Parse every line: adds id, x, y and reason (null when the line is kept).

    The line is stripped of U+0000..U+0020 at both ends and split on tabs (sep='mixed' splits a
    line without tabs on commas). Fields 1 to 3, stripped likewise, are id, x and y. Reasons are
    tested in order: fewer than three fields, an empty field, a non-number, NaN or infinity.
    """
    typed = _typed_fields(lines, sep)
    x, y = F.col("_x"), F.col("_y")
    reason = (
        F.when(F.col("n_fields") < 3, F.lit(MISSING_COLUMNS))
        .when((F.col("id_text") == "") | (F.col("x_text") == "") | (F.col("y_text") == ""), F.lit(EMPTY_FIELD))
        .when(x.isNull() | y.isNull(), F.lit(BAD_NUMBER))
        .when(~_finite(x) | ~_finite(y), F.lit(NON_FINITE))
    )
    return typed.select(
        *lines.columns,
        F.col("id_text").alias("id"),
        F.when(reason.isNull(), x).alias("x"),
        F.when(reason.isNull(), y).alias("y"),
        reason.alias("reason"),
    )


def read_points(lines: DataFrame, sep: str = "tab") -> DataFrame:
    """Lenient scan: one typed point (src_file, line_no, region, id, x, y) per parseable line."""
    typed = _typed_fields(lines, sep)
    keep = (
        (F.col("n_fields") >= 3)
        & (F.col("id_text") != "") & (F.col("x_text") != "") & (F.col("y_text") != "")
        & _finite(F.col("_x")) & _finite(F.col("_y"))
    )
    cols = [c for c in ("src_file", "line_no", "region") if c in lines.columns]
    return typed.where(keep).select(*cols, F.col("id_text").alias("id"), F.col("_x").alias("x"), F.col("_y").alias("y"))


def rejected_lines(lines: DataFrame, sep: str = "tab") -> DataFrame:
    """The lines that read_points drops, with src_file, line_no, line and the first reason."""
    parsed = parse_lines(lines, sep)
    return parsed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "line", "reason")


def read_points_header(lines: DataFrame) -> DataFrame:
    """Strict scan of header files (src_file, line_no, line): line 1 of every file is a header and is
    skipped, as are lines with nothing above U+0020; any other line that lacks three tab-separated fields or holds an empty or non-numeric x or y fails the
    whole job. Fields are stripped like Java's parseDouble does before the number test."""
    data = lines.where((F.col("line_no") > 1) & (strip_edges(F.coalesce(F.col("line"), F.lit(""))) != ""))
    fields = F.split(F.coalesce(F.col("line"), F.lit("")), "\t")
    id_text = F.get(fields, 0)
    x_text = strip_edges(F.get(fields, 1))
    y_text = strip_edges(F.get(fields, 2))
    java_words = ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity"]

    def numeric(text: Column) -> Column:
        return is_decimal(text) | F.coalesce(text.isin(*java_words), F.lit(False))

    bad = (F.size(fields) < 3) | (x_text == "") | (y_text == "") | ~numeric(x_text) | ~numeric(y_text)
    message = F.format_string("malformed data line %s:%d: %s", F.col("src_file"), F.col("line_no"), F.col("line"))
    checked = data.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(
        "src_file",
        "line_no",
        id_text.alias("id"),
        x_text.cast("double").alias("x"),
        y_text.cast("double").alias("y"),
    )
