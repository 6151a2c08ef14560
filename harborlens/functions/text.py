"""Text columns: missing-value tokens, route labels, tracking numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a pandas CSV reader treats as a missing value by default; the
# feed is cleansed with exactly these, compared without trimming.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Separator of a route label: space, HEAVY WIDE-HEADED RIGHTWARDS ARROW (U+2794), space.
ROUTE_ARROW = " ➔ "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The text unchanged, or null when it is missing. Nothing is trimmed."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def route_label(origin: Column | str, destination: Column | str) -> Column:
    """``origin ➔ destination``; null when either name is null."""
    return F.concat(_col(origin), F.lit(ROUTE_ARROW), _col(destination))


def as_text(c: Column | str) -> Column:
    """A value as text, never parsed: ``007`` stays ``007``, missing stays null."""
    return null_if_missing(_col(c).cast("string"))
