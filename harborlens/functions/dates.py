"""Date texts as instants, and lead times between two of them.

Shipment dates arrive as text. A text is read only when it is
``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM``,
``HH:MM:SS`` or ``HH:MM:SS.fraction``, optionally followed by ``Z`` or a
``±HH:MM`` offset, with valid calendar values. Absent parts mean
``00:00:00`` UTC. Anything else, padded text included, gives null.

The instant is computed with integer arithmetic from the matched parts, so
the session time zone never matters and no parser can throw under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Groups: 1 date, 2 hour, 3 minute, 4 second, 5 fraction, 6 zone.
DATE_TEXT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?"
    r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("long")


def instant_micros(text: Column | str) -> Column:
    """Microseconds since 1970-01-01T00:00:00Z, or null when the text does not parse.

    One anchored regular expression validates the text; the parts are then
    taken by position, which keeps the generated code small: the date in
    characters 1-10, ``HH:MM`` in 12-16, ``:SS`` in 17-19, a fraction after a
    dot in 20, and a zone in the last six characters (or a final ``Z``).
    """
    text = _col(text)
    day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    sep = F.substring(text, 11, 1)
    has_time = (sep == " ") | (sep == "T")
    clock = F.when(has_time, _digits(text, 12, 2) * 3600 + _digits(text, 15, 2) * 60).otherwise(F.lit(0))
    has_seconds = has_time & (F.substring(text, 17, 1) == ":")
    seconds = F.when(has_seconds, _digits(text, 18, 2)).otherwise(F.lit(0))
    fraction = F.when(
        has_seconds & (F.substring(text, 20, 1) == "."),
        F.rpad(F.substring(F.regexp_extract(text, r"\.(\d+)", 1), 1, 6), 6, "0").cast("long"),
    ).otherwise(F.lit(0))
    zone_sign = F.substring(text, -6, 1)
    zone_seconds = _digits(text, -5, 2) * 3600 + _digits(text, -2, 2) * 60
    offset = (
        F.when(F.length(text) <= 10, F.lit(0))
        .when(zone_sign == "+", zone_seconds)
        .when(zone_sign == "-", -zone_seconds)
        .otherwise(F.lit(0))
    )
    micros = day * MICROS_PER_DAY + (clock + seconds - offset) * 1_000_000 + fraction
    return F.when(text.rlike(DATE_TEXT_PATTERN), micros)


def below_micros(text: Column | str) -> Column:
    """Digits of a date text's fraction after the sixth, without closing zeros: what ``instant_micros`` leaves out."""
    return F.rtrim(F.regexp_extract(_col(text), r"\.\d{6}(\d+)", 1), F.lit("0"))


def arrives_before(departure: Column | str, arrival: Column | str) -> Column:
    """Whether the arrival is strictly earlier, to the last digit given; null when either text fails."""
    lead = lead_micros(departure, arrival)
    return (lead < 0) | ((lead == 0) & (below_micros(arrival) < below_micros(departure)))


def _lead_days(departure: Column | str, arrival: Column | str) -> Column:
    def rest(text: Column | str) -> Column:
        return F.concat(F.lit("0."), below_micros(text), F.lit("0")).cast("double")

    micros = lead_micros(departure, arrival).cast("double") + (rest(arrival) - rest(departure))
    return micros / F.lit(float(MICROS_PER_DAY))


def utc_day(micros: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar day that holds an instant."""
    micros = _col(micros)
    start = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.call_function("div", start, F.lit(MICROS_PER_DAY)).cast("int")


def lead_micros(departure: Column | str, arrival: Column | str) -> Column:
    """Signed microseconds from departure to arrival; null when either text fails."""
    return instant_micros(arrival) - instant_micros(departure)


def lead_time(departure: Column | str, arrival: Column | str) -> Column:
    """Signed, fractional lead time in days of 86,400 s (double)."""
    return _lead_days(departure, arrival)


def abs_lead_time(departure: Column | str, arrival: Column | str) -> Column:
    """Absolute lead time in days: an arrival before departure counts as a duration."""
    return F.abs(_lead_days(departure, arrival))


_EPOCH_WALL_CLOCK = "1970-01-01 00:00:00"


def wall_clock_micros(stamp: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC wall-clock time.

    The difference is taken between two ``timestamp_ntz`` values, so the
    session time zone does not enter.
    """
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_WALL_CLOCK).cast("timestamp_ntz"), _col(stamp))
