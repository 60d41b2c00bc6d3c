"""Date parsing as Column expressions.

Survey dates arrive as text in several layouts. A value parses only when the
*whole* text has one of the accepted layouts and names a real calendar time;
anything else is null. The layouts are matched with regular expressions and
the timestamp is built with ``try_make_timestamp_ntz``, which returns null for
impossible dates such as 31/02/2025, so the result never depends on the
session time zone or on a format guessed from the first row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondeo.functions.binding import let
from sondeo.functions.text import col_of

# yyyy-M-d, optionally followed by ' ' or 'T' and H:mm or H:mm:ss.
ISO_LAYOUT = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
# d/M/yyyy, d-M-yyyy or d.M.yyyy (one separator throughout), optionally
# followed by a space and H:mm or H:mm:ss.
DAY_FIRST_LAYOUT = r"^(\d{1,2})([/.-])(\d{1,2})\2(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$"


DIGIT_RUNS = r"(\d+)"


def _int(s: Column) -> Column:
    return F.when(s != "", s.cast("int"))


def _build(year, month, day, hour, minute, second) -> Column:
    hour = F.coalesce(_int(hour), F.lit(0))
    minute = F.coalesce(_int(minute), F.lit(0))
    second = F.coalesce(_int(second), F.lit(0))
    valid_clock = (hour < 24) & (minute < 60) & (second < 60)
    ts = F.try_make_timestamp_ntz(
        _int(year), _int(month), _int(day), hour, minute, second.cast("decimal(16,6)")
    )
    return F.when(valid_clock, ts)


def _digits(c: Column) -> Column:
    """The digit runs of the text, in order (one regex pass)."""
    return F.regexp_extract_all(c, F.lit(DIGIT_RUNS), 1)


def parse_survey_date(c) -> Column:
    """Text (already trimmed) to TIMESTAMP_NTZ, null when it does not parse.

    Two ``rlike`` checks pick the layout and one ``regexp_extract_all``
    yields the numbers, each evaluated once per row; ``try_make_timestamp_ntz``
    validates them as a calendar time."""
    c = col_of(c)
    parts = F.struct(
        c.rlike(ISO_LAYOUT).alias("iso"), c.rlike(DAY_FIRST_LAYOUT).alias("dmy"), _digits(c).alias("n")
    )

    def build(p: Column) -> Column:
        n, iso = p["n"], p["iso"]
        year = F.when(iso, F.get(n, 0)).otherwise(F.get(n, 2))
        day = F.when(iso, F.get(n, 2)).otherwise(F.get(n, 0))
        built = _build(year, F.get(n, 1), day, F.get(n, 3), F.get(n, 4), F.get(n, 5))
        return F.when(iso | p["dmy"], built)

    return let(parts, build).cast("timestamp_ntz")


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp, as DATE."""
    return F.trunc(F.to_date(col_of(ts)), "month")


# Front-matter dates of notes: yyyy-MM-dd (midnight), yyyy-MM-ddTHH:mm:ss and
# month-first M/d/yyyy.
NOTE_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
NOTE_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$"
NOTE_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_note_date(c) -> Column:
    """Front-matter date text to TIMESTAMP_NTZ (UTC wall clock), or null."""
    c = col_of(c)
    parts = F.struct(
        (c.rlike(NOTE_DATE) | c.rlike(NOTE_DATETIME)).alias("ymd"), c.rlike(NOTE_US_DATE).alias("us"), _digits(c).alias("n")
    )

    def build(p: Column) -> Column:
        n, ymd = p["n"], p["ymd"]
        year = F.when(ymd, F.get(n, 0)).otherwise(F.get(n, 2))
        month = F.when(ymd, F.get(n, 1)).otherwise(F.get(n, 0))
        day = F.when(ymd, F.get(n, 2)).otherwise(F.get(n, 1))
        built = _build(year, month, day, F.get(n, 3), F.get(n, 4), F.get(n, 5))
        return F.when(ymd | p["us"], built)

    return let(parts, build).cast("timestamp_ntz")
