"""Text scalars as Spark Column expressions.

Everything here stays inside the JVM (whole-stage codegen): trimming uses
``btrim`` with an explicit character set, accent folding uses ``translate``
with a table generated once from :mod:`unicodedata`, and combining marks are
removed with one regular expression.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as white space: the ASCII
# controls \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, NBSP and the
# Unicode space separators and line/paragraph separators.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


# The same set as a fast regex class: Java's Unicode White_Space property
# (\s under (?U)) plus the four separators \x1c-\x1f that Python adds.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
NON_SPACE_RUN = r"(?U)[^\s\x{1c}-\x{1f}]+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Strip Unicode white space from both ends; null stays null."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))


@functools.lru_cache(maxsize=1)
def _accent_fold_tables() -> tuple[str, str]:
    """(from, to) for one ``translate`` built from the running Python's
    Unicode data: every code point whose NFD form without its non-spacing
    marks (category Mn) is one different character maps to it, and every
    Mn code point is listed after the mapped ones with no counterpart, which
    makes ``translate`` delete it (marks that arrive already decomposed)."""
    src, dst, marks = [], [], []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.category(ch) == "Mn":
            marks.append(ch)
            continue
        folded = "".join(
            c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn"
        )
        if folded != ch and len(folded) == 1:
            src.append(ch)
            dst.append(folded)
    return "".join(src) + "".join(marks), "".join(dst)


@functools.lru_cache(maxsize=1)
def _longer_forms() -> dict[str, str]:
    """Characters that fold to several: some vowel signs. Hangul syllables are left to arithmetic."""
    forms = {}
    for cp in range(0x110000):
        ch = chr(cp)
        if unicodedata.decomposition(ch) and not unicodedata.decomposition(ch).startswith("<"):
            folded = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
            if len(folded) > 1:
                forms[ch] = folded
    return forms


def _split_syllable(ch: Column) -> Column:
    """A Hangul syllable as its two or three letters: 21 vowels and 28 finals (the first is none) per initial."""
    n = F.ascii(ch) - 0xAC00

    def letter(first: int, count: int, i: Column) -> Column:
        return F.substring(F.lit("".join(chr(first + k) for k in range(count))), i.cast("int") + 1, F.lit(1))

    final = F.when(n % 28 > 0, letter(0x11A8, 27, n % 28 - 1)).otherwise("")
    return F.concat(letter(0x1100, 19, F.floor(n / 588)), letter(0x1161, 21, F.floor(n % 588 / 28)), final)


def strip_accents(c) -> Column:
    """NFD, then drop non-spacing marks: 'ñ' -> 'n', 'É' -> 'E'; 'ß', 'ø' stay.

    One ``translate`` with a literal table: a per-character map lookup in
    generated code. Only texts with characters that fold to several are taken apart."""
    src, dst = _accent_fold_tables()
    folded = F.translate(col_of(c), src, dst)
    forms = _longer_forms()
    longer = F.create_map(*[F.lit(x) for pair in forms.items() for x in pair])
    split = F.transform(
        F.split(folded, ""),
        lambda ch: F.when((ch >= "\uac00") & (ch <= "\ud7a3"), _split_syllable(ch)).otherwise(F.coalesce(F.try_element_at(longer, ch), ch)),
    )
    return F.when(folded.rlike(f"[\uac00-\ud7a3{''.join(forms)}]"), F.array_join(split, "")).otherwise(folded)


def normalize_text(c) -> Column:
    """Trim, fold accents and lower-case; null-safe."""
    return F.lower(strip_accents(trim_unicode(col_of(c).cast("string"))))


def blank_to_null(c) -> Column:
    c = col_of(c)
    return F.when(c != "", c)
