"""Column-level building blocks (text, dates, numbers, slugs)."""

from sondeo.functions.dates import month_start, parse_note_date, parse_survey_date
from sondeo.functions.numbers import parse_decimal, round_half_even, whole_or_null
from sondeo.functions.text import normalize_text, strip_accents, trim_unicode

__all__ = [
    "month_start",
    "normalize_text",
    "parse_decimal",
    "parse_note_date",
    "parse_survey_date",
    "round_half_even",
    "strip_accents",
    "trim_unicode",
    "whole_or_null",
]
