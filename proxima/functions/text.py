"""Text rules shared by the line parsers and the request parser.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a point and digits), an
# optional exponent and an optional type suffix d, D, f or F.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"

# A 32-bit integer argument: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


# The characters U+0000 to U+0020, which the line format strips from both ends of a line and a
# field, as one trim set.
EDGE_SET = "".join(chr(c) for c in range(0x21))


def strip_edges(col: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends, as Java's String.trim does. Trimming a set of
    characters is slow, so text whose first and last character are to stay is taken as it is."""
    clean = (F.substring(col, 1, 1) > F.lit(" ")) & (F.substring(col, -1, 1) > F.lit(" "))
    return F.when(clean, col).otherwise(F.btrim(col, F.lit(EDGE_SET)))


def number_value(text: Column) -> Column:
    """The double nearest a number's text, or null when the text is not a number.

    Numbers are decimals (optional sign, digits with an optional point, an optional exponent
    and an optional d/D/f/F suffix) and NaN or infinity in any letter case with an optional
    sign. Spark's cast accepts exactly those decimals plus hexadecimal floats, which are
    refused here by their x, and every spelling of NaN and infinity except a signed
    NaN, which is mapped explicitly. A cast is far cheaper than a regular expression.
    """
    cast = F.when(~(text.contains("x") | text.contains("X")), text.try_cast("double"))
    signed_nan = F.when((F.length(text) == 4) & F.lower(text).isin("-nan", "+nan"), F.lit(float("nan")))
    return F.coalesce(cast, signed_nan)


def is_decimal(col: Column) -> Column:
    """True when the text is a decimal number by DECIMAL_PATTERN; null input gives false."""
    return F.coalesce(col.rlike(DECIMAL_PATTERN), F.lit(False))


def is_finite(col: Column) -> Column:
    """True for a double that is neither NaN nor infinite; null gives false."""
    return F.coalesce(~F.isnan(col) & (F.abs(col) < F.lit(float("inf"))), F.lit(False))


def csv_field(col: Column) -> Column:
    """Render a text value as one CSV field: quoted, with quotes doubled, when it holds a comma,
    a double quote, CR or LF; bare otherwise."""
    needs_quotes = col.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(col)
