"""The vault as a table of documents.

``notes`` has one row per file: ``path``, ``text`` (null for binary assets)
and ``modified_ts``. Documents are the Markdown files outside the ignored
folders; every file (assets and drafts included) is still a link target.

Front matter is the only part parsed in Python: the header block is cut out
with a regular expression in the JVM and only that short text crosses to an
Arrow-batched pandas UDF, which reads YAML with PyYAML's ``BaseLoader``
(every scalar stays text as written, so ``yes`` is not a boolean and dates
keep their spelling) or TOML with ``tomllib``.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.functions.dates import parse_note_date
from sondeo.functions.slugs import last_segment, simple_slug, slugify_path, slugify_tag
from sondeo.functions.text import NON_SPACE_RUN, col_of, trim_unicode
from sondeo.session import spread

IGNORED_FOLDERS = ["private", "templates", ".obsidian"]

# A leading '---' (YAML) or '+++' (TOML) block; group 2 is its content.
FRONT_MATTER = r"(?s)^(---|\+\+\+)\n(.*?\n)?\1[ \t]*(?:\n|\z)"
COMMENT_SPAN = r"(?s)%%.*?%%"

FRONT_MATTER_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("draft", T.BooleanType()),
    T.StructField("publish", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("modified", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("permalink", T.StringType()),
])
FRONT_MATTER_FIELDS = [
    "title", "tags", "aliases", "draft", "publish", "description", "created", "modified", "published", "permalink",
]


def scan_corpus(notes: DataFrame) -> DataFrame:
    """Markdown documents outside ignored folders, text with LF line ends
    and trimmed, plus the slug. Keeps ``modified_ts``."""
    first_folder = F.when(F.col("path").contains("/"), F.substring_index("path", "/", 1))
    docs = notes.where(
        F.col("path").endswith(".md")
        & F.col("text").isNotNull()
        & (first_folder.isNull() | ~first_folder.isin(IGNORED_FOLDERS))
    )
    text = trim_unicode(F.regexp_replace("text", "\r\n", "\n"))
    return docs.select("path", slugify_path("path").alias("slug"), text.alias("text"), "modified_ts")


def slugify_paths(notes: DataFrame) -> DataFrame:
    slug = slugify_path("path")
    return notes.select("path", slug.alias("slug"), simple_slug(slug).alias("simple_slug"), last_segment(slug).alias("name"))


def strip_comments(c) -> Column:
    """Delete every %%...%% span (shortest, left to right, across lines)."""
    return F.regexp_replace(col_of(c), COMMENT_SPAN, "")


def front_matter_kind(c) -> Column:
    return F.regexp_extract(col_of(c), FRONT_MATTER, 1)


def front_matter_block(c) -> Column:
    return F.regexp_extract(col_of(c), FRONT_MATTER, 2)


def body_text(c) -> Column:
    """Text after any front-matter block."""
    return F.regexp_replace(col_of(c), FRONT_MATTER, "")


def word_count(c) -> Column:
    return F.regexp_count(col_of(c), F.lit(NON_SPACE_RUN))


# --- front matter ---------------------------------------------------------


def _as_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dt.date, dt.time)):
        return v.isoformat()
    if isinstance(v, (list, dict)):
        return None
    return str(v)


def _as_list(v) -> list[str]:
    if v is None:
        return []
    if isinstance(v, list):
        items = [_as_text(x) for x in v]
    else:
        text = _as_text(v)
        items = text.split(",") if text is not None else []
    return [x.strip() for x in items if x is not None and x.strip() != ""]


def _as_flag(v) -> bool:
    return v is True or (isinstance(v, str) and v in ("true", "True", "TRUE"))


def _first(data: dict, *keys):
    for k in keys:
        if k in data and data[k] is not None and data[k] != "":
            return data[k]
    return None


def _unquote(v: str) -> str:
    v = v.strip()
    if len(v) >= 2 and v[0] == v[-1] and v[0] in "\"'":
        return v[1:-1]
    return v


def _simple_yaml(block: str) -> dict:
    """The plain forms of a YAML header, read line by line: ``key: value``,
    inline ``[a, b]`` lists, ``- item`` block lists and quoted scalars, all
    kept as text. Used when a strict YAML parser rejects a header that a
    YAML 1.2 reader accepts (a '?' followed by a space inside a plain
    scalar, for example)."""
    data: dict = {}
    key = None
    for line in block.splitlines():
        item = re.match(r"^\s+-\s*(.*)$", line)
        if item and key is not None:
            current = data.get(key)
            data[key] = (current if isinstance(current, list) else []) + [_unquote(item.group(1))]
            continue
        pair = re.match(r"^([^\s:#][^:]*?)\s*:(?:\s+(.*))?$", line)
        if not pair:
            continue
        key, value = pair.group(1), (pair.group(2) or "").strip()
        if value.startswith("[") and value.endswith("]"):
            data[key] = [_unquote(x) for x in re.findall(r'"[^"]*"|\'[^\']*\'|[^,]+', value[1:-1]) if x.strip()]
        else:
            data[key] = _unquote(value) if value else None
    return data


def _yaml_header(block: str):
    """The header with all scalars as text, as written; plain nulls are None."""
    import yaml

    def scalar(loader, node):
        return None if node.style is None and node.value in ("", "~", "null", "Null", "NULL") else node.value

    loader = yaml.BaseLoader(block)
    loader.yaml_constructors = {**loader.yaml_constructors, "tag:yaml.org,2002:str": scalar}
    try:
        return loader.get_single_data()
    finally:
        loader.dispose()


def _toml_header(block: str) -> dict:
    """The header, with dates and times kept as written."""
    import tomllib

    data = tomllib.loads(block)
    for key, value in data.items():
        if isinstance(value, (dt.date, dt.time)):
            written = re.search(rf"""(?m)^\s*["']?{re.escape(key)}["']?\s*=\s*([0-9][0-9TtZz:+. -]*)""", block)
            data[key] = written.group(1).strip() if written else value
    return data


def _parse_header(kind: str, block: str) -> dict:
    data: dict = {}
    try:
        if kind == "---":
            import yaml

            try:
                loaded = _yaml_header(block or "")
            except yaml.YAMLError:
                loaded = _simple_yaml(block or "")
        elif kind == "+++":
            loaded = _toml_header(block or "")
        else:
            loaded = None
        if isinstance(loaded, dict):
            data = loaded
    except Exception:
        data = {}
    created = _as_text(_first(data, "created", "date"))
    modified = _as_text(_first(data, "modified", "lastmod", "updated", "last-modified"))
    return {
        "title": _as_text(data.get("title")),
        "tags": _as_list(_first(data, "tags", "tag")),
        "aliases": _as_list(_first(data, "aliases", "alias")),
        "draft": _as_flag(data.get("draft")),
        "publish": _as_flag(data.get("publish")),
        "description": _as_text(data.get("description")),
        "created": created,
        "modified": modified if modified is not None else created,
        "published": _as_text(_first(data, "published", "publishDate", "date")),
        "permalink": _as_text(data.get("permalink")),
    }


@F.pandas_udf(FRONT_MATTER_SCHEMA)
def _front_matter_udf(kind: pd.Series, block: pd.Series) -> pd.DataFrame:
    rows = [_parse_header(k, b) for k, b in zip(kind, block)]
    return pd.DataFrame(rows, columns=FRONT_MATTER_FIELDS)


def document_headers(notes: DataFrame) -> DataFrame:
    """``path``, ``slug``, ``modified_ts`` and ``fm`` of each document: what listings and dates need. Headers are
    cut out where the notes are read, so no text is moved or kept."""
    docs = scan_corpus(notes)
    cut = docs.select("path", "slug", "modified_ts", front_matter_kind("text").alias("_kind"), front_matter_block("text").alias("_block"))
    return _with_parsed_header(spread(cut)).drop("_kind", "_block")


def with_front_matter(docs: DataFrame) -> DataFrame:
    """Add ``fm`` (struct) parsed from each document's header, with the title
    falling back to the file name and tags slugged and deduplicated."""
    cut = docs.withColumns({"_kind": front_matter_kind("text"), "_block": front_matter_block("text")})
    return _with_parsed_header(cut).drop("_kind", "_block")


def _with_parsed_header(docs: DataFrame) -> DataFrame:
    parsed = docs.withColumn("_fm", _front_matter_udf("_kind", "_block"))
    stem = F.regexp_extract("path", r"([^/]*?)(\.md)?$", 1)
    tags = F.array_distinct(F.transform(F.col("_fm.tags"), lambda t: slugify_tag(t)))
    fm = F.struct(
        F.coalesce(F.col("_fm.title"), stem).alias("title"),
        tags.alias("tags"),
        F.col("_fm.aliases").alias("aliases"),
        F.col("_fm.draft").alias("draft"),
        F.col("_fm.publish").alias("publish"),
        F.col("_fm.description").alias("description"),
        F.col("_fm.created").alias("created"),
        F.col("_fm.modified").alias("modified"),
        F.col("_fm.published").alias("published"),
        F.col("_fm.permalink").alias("permalink"),
    )
    return parsed.withColumn("fm", fm).drop("_fm")


def extract_frontmatter(docs: DataFrame) -> DataFrame:
    f = with_front_matter(docs)
    return f.select("path", *[F.col(f"fm.{c}").alias(c) for c in FRONT_MATTER_FIELDS if c != "permalink"])


def published_documents(docs_fm: DataFrame, explicit: bool = False) -> DataFrame:
    """Documents to publish: by default every document whose front matter
    does not mark it as a draft; with ``explicit``, only documents whose
    front matter sets ``publish`` (``true`` or ``"true"``)."""
    return docs_fm.where(F.col("fm.publish") if explicit else ~F.col("fm.draft"))


def latest_commits(history: DataFrame) -> DataFrame:
    """Latest commit time per path (repeated log rows change nothing)."""
    return history.groupBy("path").agg(F.max("commit_ts").alias("_last_commit"))


def resolve_dates(docs_fm: DataFrame, history: DataFrame, now) -> DataFrame:
    """created, modified and published per document: front matter first,
    then the commit log (modified only), then the file system or ``now``."""
    now_col = F.lit(now).cast("timestamp_ntz") if not isinstance(now, Column) else now.cast("timestamp_ntz")
    joined = docs_fm.join(latest_commits(history), "path", "left")
    joined = joined.select(
        "path", "fm", "modified_ts", "_last_commit",
        parse_note_date("fm.created").alias("_c"),
        parse_note_date("fm.modified").alias("_m"),
        parse_note_date("fm.published").alias("_p"),
    )
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))

    def valid_or_now(parsed: str) -> Column:
        p = F.col(parsed)
        return F.when(p.isNull() | (p == epoch), now_col).otherwise(p)

    created = F.when(F.col("fm.created").isNotNull(), valid_or_now("_c")).otherwise(F.col("modified_ts"))
    modified = F.when(F.col("fm.modified").isNotNull(), valid_or_now("_m")).otherwise(
        F.coalesce(F.col("_last_commit"), F.col("modified_ts"))
    )
    published = F.when(F.col("fm.published").isNotNull(), valid_or_now("_p")).otherwise(now_col)
    return joined.select(
        "path", created.alias("created"), modified.alias("modified"), published.alias("published")
    )


def reading_time(docs: DataFrame) -> DataFrame:
    words = word_count(body_text(strip_comments("text")))
    return docs.select("path", words.cast("bigint").alias("words"), F.ceil(words / F.lit(200)).cast("int").alias("minutos"))


def vault_clock(notes: DataFrame, history: DataFrame):
    """Default build time: the newest file or commit time, so a rebuild of an
    unchanged vault gives the same dates. One scalar aggregate."""
    a = notes.agg(F.max("modified_ts")).first()[0]
    b = history.agg(F.max("commit_ts")).first()[0]
    return max(x for x in (a, b) if x is not None) if (a or b) else None
