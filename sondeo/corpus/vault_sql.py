"""Reference SQL (DuckDB dialect) for vault queries, read against a view
``notes``. Written independently of the DataFrame code, on a second regex
engine (RE2), as a test of the same rules."""

from __future__ import annotations

# White space as JavaScript's \s sees it (slugs), and as Python's str.split()
# sees it (words).
_JS_WS = r"[\t\n\x{0b}\f\r \x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"
_PY_WS = r"\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_TRIM_CHARS = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)"
    "||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)"
    "||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"
)


def _slug(x: str) -> str:
    s = f"regexp_replace({x}, '\\.md$', '')"
    s = f"regexp_replace({s}, '{_JS_WS}', '-', 'g')"
    s = f"replace({s}, '&', '-and-')"
    s = f"replace({s}, '%', '-percent')"
    s = f"regexp_replace({s}, '[?#]', '', 'g')"
    return f"regexp_replace({s}, '(^|/)_index$', '\\1index')"


_DOCS = f"""docs AS (
  SELECT path, {_slug('path')} AS slug,
         trim(replace(text, chr(13) || chr(10), chr(10)), {_TRIM_CHARS}) AS text
  FROM notes
  WHERE path LIKE '%.md' AND text IS NOT NULL
    AND (position('/' IN path) = 0 OR split_part(path, '/', 1) NOT IN ('private', 'templates', '.obsidian'))
)"""

SLUGIFY_PATHS = f"""WITH s AS (SELECT path, {_slug('path')} AS slug FROM notes)
SELECT path, slug,
       CASE WHEN slug = 'index' THEN '/' WHEN suffix(slug, '/index') THEN left(slug, length(slug) - 5) ELSE slug END AS simple_slug,
       regexp_extract(slug, '([^/]*)$', 1) AS name
FROM s"""

SCAN_CORPUS = f"WITH {_DOCS} SELECT path, slug, text FROM docs"

STRIP_COMMENTS = f"WITH {_DOCS} SELECT path, regexp_replace(text, '(?s)%%.*?%%', '', 'g') AS text FROM docs"

READING_TIME = f"""WITH {_DOCS},
clean AS (SELECT path, regexp_replace(text, '(?s)%%.*?%%', '', 'g') AS t FROM docs),
body AS (
  SELECT path, CASE
    WHEN regexp_matches(t, '(?s)^---\\n(.*?\\n)?---[ \\t]*(\\n|\\z)') THEN regexp_replace(t, '(?s)^---\\n(.*?\\n)?---[ \\t]*(\\n|\\z)', '')
    WHEN regexp_matches(t, '(?s)^\\+\\+\\+\\n(.*?\\n)?\\+\\+\\+[ \\t]*(\\n|\\z)') THEN regexp_replace(t, '(?s)^\\+\\+\\+\\n(.*?\\n)?\\+\\+\\+[ \\t]*(\\n|\\z)', '')
    ELSE t END AS b
  FROM clean
),
w AS (SELECT path, len(regexp_extract_all(b, '[^{_PY_WS}]+')) AS words FROM body)
SELECT path, CAST(words AS BIGINT) AS words, CAST(ceil(words / 200) AS INTEGER) AS minutos FROM w"""

AMBIGUOUS_SHORT_NAMES = f"""WITH s AS (SELECT DISTINCT {_slug('path')} AS slug FROM notes),
n AS (SELECT regexp_extract(slug, '([^/]*)$', 1) AS name, slug FROM s)
SELECT name, count(*) AS n, list_sort(list(slug)) AS slugs FROM n GROUP BY name HAVING count(*) >= 2"""


def reference_sql() -> dict[str, str]:
    return {
        "slugify_paths": SLUGIFY_PATHS,
        "scan_corpus": SCAN_CORPUS,
        "strip_comments": STRIP_COMMENTS,
        "reading_time": READING_TIME,
        "ambiguous_short_names": AMBIGUOUS_SHORT_NAMES,
    }
