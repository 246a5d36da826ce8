"""Word counts of texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of other characters than space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """The words of a text; none for a null."""
    # Only the first part can be empty, before a leading gap, and the last, after a trailing one.
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def word_count(text: Column) -> Column:
    """How many words a text has, without building them."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")
