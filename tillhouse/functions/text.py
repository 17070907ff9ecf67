"""Cleaning of text fields as the HR exports deliver them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a field: space, tab and no-break space.
_EDGE = "[ \t\u00a0]"
_DIGITS = r"^[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def trim_edges(col: Column | str) -> Column:
    """Remove spaces, tabs and no-break spaces at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{_EDGE}+|{_EDGE}+\z", "")


def digits_id(col: Column | str) -> Column:
    """A trimmed field of ASCII digits only, as a bigint; null otherwise."""
    t = trim_edges(col)
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def iso_date(col: Column | str) -> Column:
    """A trimmed 'YYYY-MM-DD' field naming a real date; null otherwise."""
    t = trim_edges(col)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def decimal_text(col: Column | str, precision: int = 6, scale: int = 2) -> Column:
    """A trimmed plain decimal number as decimal(precision, scale); null otherwise."""
    t = trim_edges(col)
    return F.when(t.rlike(_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def code_text(col: Column | str) -> Column:
    """A trimmed, lower-cased code; empty text becomes null."""
    t = F.lower(trim_edges(col))
    return F.when(t != "", t)
