"""Last-write-wins deduplication and validation of survey responses.

The key of a response is its trimmed ``id_respuesta``; null and blank keys
form one group. Per key the row with the greatest (_ingest_ts, _source_file,
_row_no) is kept, *before* validation, so a newer invalid row evicts an older
valid one. The kept row is then typed and checked, and lands in exactly one
of two layers: clean or quarantine.

Deduplication is an aggregate, ``max(struct(order..., row...))`` per key,
rather than a ``row_number`` window: Spark combines it map-side, so a key that
holds a large share of all rows (the null key, a replayed file) is reduced to
one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeo import spec
from sondeo.functions.dates import parse_survey_date
from sondeo.functions.numbers import parse_decimal, whole_or_null
from sondeo.functions.text import blank_to_null, normalize_text, trim_unicode
from sondeo.operators.ordering import number_rows

KEY_COL = "clave"


def response_key(c: str | Column = spec.KEY) -> Column:
    """Trimmed key; blank and null both become null (one group)."""
    return blank_to_null(trim_unicode(c))


def with_response_key(raw: DataFrame) -> DataFrame:
    return raw.withColumn(KEY_COL, response_key(spec.KEY))


def version_struct(columns: list[str]) -> Column:
    """Version order, then the fixed tie-break columns, then anything else."""
    ties = [c for c in spec.TIE_BREAK if c in columns]
    rest = [c for c in columns if c not in spec.VERSION_ORDER and c not in spec.TIE_BREAK]
    return F.struct(*[F.col(c) for c in [*spec.VERSION_ORDER, *ties, *rest]])


def latest_per_key(raw: DataFrame) -> DataFrame:
    """One row per key: the stored row with the greatest version order, plus
    ``clave`` and ``n_versiones`` (all rows of the key, copies included)."""
    cols = list(raw.columns)
    agg = with_response_key(raw).groupBy(KEY_COL).agg(
        F.max(version_struct(cols)).alias("_w"),
        F.count(F.lit(1)).alias("n_versiones"),
    )
    return agg.select(*[F.col(f"_w.{c}").alias(c) for c in cols], KEY_COL, "n_versiones")


def latest_per_run(raw: DataFrame) -> DataFrame:
    """The latest row of each key in each ingest run. Rows without a key are left out."""
    keyed = with_response_key(raw).where(F.col(KEY_COL).isNotNull())
    return keyed.groupBy(KEY_COL, "_ingest_ts").agg(F.max(version_struct(raw.columns)).alias("_w")).select(*[F.col(f"_w.{c}").alias(c) for c in raw.columns])


def evicted_rows(raw: DataFrame) -> DataFrame:
    """Rows that lost to a later version of their key, once per occurrence.

    Every row of a key except one instance of the kept row: the raw rows minus
    the kept rows as a multiset (``EXCEPT ALL``), with the batch of the kept
    row attached through a join on the key.
    """
    cols = list(raw.columns)
    kept = latest_per_key(raw)
    winner_batch = kept.select(F.col(KEY_COL).alias("_k"), F.col("_batch_id").alias("lote_ganador"))
    keyed = with_response_key(raw)
    everyone = keyed.join(winner_batch, keyed[KEY_COL].eqNullSafe(winner_batch["_k"]), "inner").select(
        *cols, KEY_COL, "lote_ganador"
    )
    kept_rows = kept.select(*cols, KEY_COL, F.col("_batch_id").alias("lote_ganador"))
    return everyone.exceptAll(kept_rows)


def version_history(raw: DataFrame) -> DataFrame:
    """For keys with two or more rows: every row numbered from 1 in ascending
    version order, with ``es_ultima`` on the highest number."""
    keyed = with_response_key(raw).alias("r")
    counts = (
        keyed.groupBy(KEY_COL).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
        .select(F.col(KEY_COL).alias("_k"), "_n").alias("c")
    )
    multi = keyed.join(counts, F.col(f"r.{KEY_COL}").eqNullSafe(F.col("c._k")), "inner").select("r.*", "c._n")
    # Same order as last-write-wins (version order, then the tie-break
    # columns), so the highest version is the kept row; only exact copies
    # remain tied, and they may be numbered either way.
    order = [*spec.VERSION_ORDER, *[c for c in spec.TIE_BREAK if c in multi.columns]]
    numbered = number_rows(multi, [KEY_COL], order, out_col="_version")
    return numbered.select(
        KEY_COL,
        F.col("_version").cast("int").alias("version"),
        "_batch_id",
        "_ingest_ts",
        "_row_no",
        "fecha",
        "satisfaccion",
        (F.col("_version") == F.col("_n")).alias("es_ultima"),
    )


def validate(kept: DataFrame) -> DataFrame:
    """Type and check kept rows. Returns trimmed text columns, the parsed
    date and score helpers and ``_quarantine_reason`` ('' when clean).

    Reason codes, joined with ';' in this order: fecha_invalida (date null or
    unparseable), satisf_fuera_rango (a number outside 1..10, untruncated),
    id_respuesta_vacio (key null or blank), satisf_no_entera (a number that is
    not whole).
    """
    string_cols = [f.name for f in kept.schema.fields if f.dataType.simpleString() == "string"]
    trimmed = {c: trim_unicode(c) for c in string_cols}
    score_trim = trimmed.get(spec.SCORE, F.lit(None).cast("string"))
    score_norm = normalize_text(spec.SCORE)
    score_text = F.when(~score_norm.isin(spec.NONRESPONSE_TOKENS) | score_norm.isNull(), score_trim)
    out = kept.select(
        *[trimmed[c].alias(c) if c in trimmed else F.col(c) for c in kept.columns],
        trimmed[spec.DATE].alias("_fecha_raw"),
        score_norm.alias("_satisfaccion_norm"),
        score_text.alias("_score_text"),
    )
    out = out.withColumn("_fecha_ts", parse_survey_date("_fecha_raw"))
    out = out.withColumn("_score_value", parse_decimal("_score_text"))
    value = F.col("_score_value")
    bad_date = F.col("_fecha_ts").isNull()
    out_of_range = value.isNotNull() & ~value.between(spec.SCORE_MIN, spec.SCORE_MAX)
    blank_key = response_key(spec.KEY).isNull()
    not_whole = value.isNotNull() & (value != F.floor(value))
    reason = F.concat_ws(
        ";",
        F.when(bad_date, F.lit(spec.REASON_BAD_DATE)),
        F.when(out_of_range, F.lit(spec.REASON_OUT_OF_RANGE)),
        F.when(blank_key, F.lit(spec.REASON_BLANK_KEY)),
        F.when(not_whole, F.lit(spec.REASON_NOT_WHOLE)),
    )
    return out.withColumn("satisfaccion_num", whole_or_null(value)).withColumn("_quarantine_reason", reason)


def validated_responses(raw: DataFrame) -> DataFrame:
    """Latest row per key, typed and checked (see :func:`validate`)."""
    return validate(latest_per_key(raw).drop(KEY_COL, "n_versiones"))


def _survey_output_columns(v: DataFrame) -> list[str]:
    return [c for c in spec.RAW_COLUMNS if c in v.columns] + [
        c for c in v.columns
        if c not in spec.RAW_COLUMNS and not c.startswith("_") and c != "satisfaccion_num"
    ]


def clean_layer(v: DataFrame) -> DataFrame:
    """Rows of a validated frame that pass every rule, typed, with channel,
    product, store and agent folded to one spelling."""
    cols = _survey_output_columns(v)
    exprs = []
    for c in cols:
        if c == spec.DATE:
            exprs.append(F.col("_fecha_ts").alias(c))
        elif c == spec.SCORE:
            exprs.append(F.col("satisfaccion_num").alias(c))
        elif c in spec.CATEGORY_COLUMNS:
            exprs.append(F.lower(normalize_text(c)).alias(c))
        else:
            exprs.append(F.col(c))
    return v.where(F.col("_quarantine_reason") == "").select(*exprs)


def quarantine_layer(v: DataFrame) -> DataFrame:
    """Rows of a validated frame failing any rule, with their reasons."""
    cols = _survey_output_columns(v)
    exprs = []
    for c in cols:
        if c == spec.DATE:
            exprs.append(F.col("_fecha_ts").alias(c))
        elif c == spec.SCORE:
            exprs.append(F.col("_score_text").alias(c))
        else:
            exprs.append(F.col(c))
    exprs += ["_satisfaccion_norm", "satisfaccion_num", "_quarantine_reason", "_fecha_raw"]
    return v.where(F.col("_quarantine_reason") != "").select(*exprs)


def clean_responses(raw: DataFrame) -> DataFrame:
    return clean_layer(validated_responses(raw))


def quarantine_responses(raw: DataFrame) -> DataFrame:
    return quarantine_layer(validated_responses(raw))


def recoverable_responses(raw: DataFrame) -> DataFrame:
    """Keys whose latest version is in quarantine although an earlier one is valid: that version as a clean row, the
    newest if there are several, with the reasons (``causa``) against the version that replaced it. Rows without a key are left out.

    All versions are checked before the shuffle, so one aggregate finds both the latest and the best of each key.
    """
    order = [*spec.VERSION_ORDER, *[c for c in spec.TIE_BREAK if c in raw.columns]]
    rows = with_response_key(raw).where(F.col(KEY_COL).isNotNull())
    checked = validate(rows.withColumns({"_order": F.struct(*order), "_row": version_struct(raw.columns)}))
    found = checked.groupBy(KEY_COL).agg(
        F.max_by("_quarantine_reason", "_order").alias("causa"),
        F.max(F.when(F.col("_quarantine_reason") == "", F.col("_row"))).alias("_valid"),
    )
    lost = found.where((F.col("causa") != "") & F.col("_valid").isNotNull())
    return clean_layer(validate(lost.select(*[F.col(f"_valid.{c}").alias(c) for c in raw.columns], "causa")))


def normalize_export(raw: DataFrame) -> DataFrame:
    """Type a drop for export, one output row per input row: text trimmed,
    dates parsed, scores numeric (fractions and out-of-range values kept,
    anything non-numeric null), keys still text, categories unfolded."""
    exprs = []
    for f in raw.schema.fields:
        c = f.name
        if c == spec.DATE:
            exprs.append(parse_survey_date(trim_unicode(c)).alias(c))
        elif c == spec.SCORE:
            exprs.append(parse_decimal(trim_unicode(c)).alias(c))
        elif c in spec.LINEAGE:
            exprs.append(F.col(c))
        elif f.dataType.simpleString() == "string":
            exprs.append(trim_unicode(c).alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs)
