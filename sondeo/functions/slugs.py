"""URL slugs of vault paths, as Column expressions.

Rules: drop a final ``.md``; in every segment turn each white-space
character into ``-``, ``&`` into ``-and-``, ``%`` into ``-percent``; delete
``?`` and ``#``; a last segment ``_index`` becomes ``index``. Case and
accents are kept. The simple slug turns ``index`` into ``/`` and
``folder/index`` into ``folder/``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondeo.functions.text import col_of

# White space as JavaScript's \s sees it (used for slugs and search tokens).
JS_WHITESPACE_CLASS = r"[\t\n\x{0b}\f\r \x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"


def slugify_segments(c) -> Column:
    """Apply the per-segment replacements to a whole '/'-separated path."""
    s = F.regexp_replace(col_of(c), JS_WHITESPACE_CLASS, "-")
    s = F.regexp_replace(s, "&", "-and-")
    s = F.regexp_replace(s, "%", "-percent")
    s = F.regexp_replace(s, r"[?#]", "")
    return s


def slugify_path(c) -> Column:
    """File path to slug."""
    s = F.regexp_replace(col_of(c), r"\.md$", "")
    s = slugify_segments(s)
    return F.regexp_replace(s, r"(^|/)_index$", "$1index")


def simple_slug(c) -> Column:
    s = col_of(c)
    return (
        F.when(s == "index", F.lit("/"))
        .when(s.endswith("/index"), F.regexp_replace(s, r"index$", ""))
        .otherwise(s)
    )


def last_segment(c) -> Column:
    return F.regexp_extract(col_of(c), r"([^/]*)$", 1)


def parent_folder(c) -> Column:
    """Folder part of a slug ('' at the root)."""
    return F.regexp_extract(col_of(c), r"^(.*)/[^/]*$", 1)


def is_index_slug(c) -> Column:
    s = col_of(c)
    return (s == "index") | s.endswith("/index")


def slugify_tag(c) -> Column:
    """A tag slugged segment by segment (the separators are kept)."""
    return slugify_segments(col_of(c))


# Characters encodeURI leaves alone; every other character is percent-encoded
# as UTF-8 bytes.
_URI_SAFE = r"[A-Za-z0-9;,/?:@&=+$\-_.!~*'()#]"


def encode_uri(c) -> Column:
    chars = F.regexp_extract_all(col_of(c), F.lit("(?s)(.)"), 1)
    encoded = F.transform(
        chars,
        lambda ch: F.when(ch.rlike("^" + _URI_SAFE + "$"), ch).otherwise(
            F.regexp_replace(F.hex(F.encode(ch, "UTF-8")), "(..)", "%$1")
        ),
    )
    return F.array_join(encoded, "")
