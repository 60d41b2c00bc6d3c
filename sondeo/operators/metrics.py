"""Survey KPIs over the clean and quarantine layers.

All are hash aggregates (partial + final), so a store or channel holding a
large share of rows is combined map-side before any shuffle. Means are
rounded half to even on the double value, as NumPy does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeo import spec
from sondeo.functions.dates import month_start
from sondeo.functions.numbers import round_half_even

SCORE_LEVELS = [str(i) for i in range(spec.SCORE_MIN, spec.SCORE_MAX + 1)] + [spec.NONRESPONSE_LABEL]


def _rounded_mean(c: str = spec.SCORE) -> Column:
    return round_half_even(F.avg(F.col(c).cast("double")), 2)


def percentage(part: Column, whole: Column, digits: int) -> Column:
    return round_half_even(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), digits)


def record_counts_from_validated(v: DataFrame) -> DataFrame:
    reason = F.col("_quarantine_reason")
    return v.agg(
        F.count_if(reason == "").alias("n_limpios"),
        F.count_if(reason != "").alias("n_cuarentena"),
    ).select(
        (F.col("n_limpios") + F.col("n_cuarentena")).alias("n_procesados"), "n_limpios", "n_cuarentena"
    )


def period_covered(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.to_date(F.min(spec.DATE)).alias("desde"), F.to_date(F.max(spec.DATE)).alias("hasta")
    )


def nonresponse_rate(clean: DataFrame) -> DataFrame:
    agg = clean.agg(
        F.count_if(F.col(spec.SCORE).isNull()).alias("n_nsnc"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select(
        "n_nsnc", F.coalesce(percentage(F.col("n_nsnc"), F.col("_n"), 1), F.lit(0.0)).alias("pct_nsnc")
    )


def mean_score(clean: DataFrame) -> DataFrame:
    return clean.agg(_rounded_mean().alias("media_satisf"))


def kpi_summary_from_validated(v: DataFrame) -> DataFrame:
    """Counts, period, no-answer rate and mean in one pass over the layers."""
    reason = F.col("_quarantine_reason")
    is_clean = reason == ""
    score = F.when(is_clean, F.col("satisfaccion_num"))
    when_clean_date = F.when(is_clean, F.col("_fecha_ts"))
    agg = v.agg(
        F.count_if(is_clean).alias("n_limpios"),
        F.count_if(~is_clean).alias("n_cuarentena"),
        F.to_date(F.min(when_clean_date)).alias("desde"),
        F.to_date(F.max(when_clean_date)).alias("hasta"),
        F.count_if(is_clean & F.col("satisfaccion_num").isNull()).alias("n_nsnc"),
        round_half_even(F.avg(score.cast("double")), 2).alias("media_satisf"),
    )
    return agg.select(
        (F.col("n_limpios") + F.col("n_cuarentena")).alias("n_procesados"),
        "n_limpios",
        "n_cuarentena",
        "desde",
        "hasta",
        "n_nsnc",
        F.coalesce(percentage(F.col("n_nsnc"), F.col("n_limpios"), 1), F.lit(0.0)).alias("pct_nsnc"),
        "media_satisf",
    )


def kpi_from_layers(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The same scorecard from already written clean and quarantine layers:
    one union and one aggregate, no join."""
    rows = clean.select(
        F.lit("").alias("_quarantine_reason"), F.col(spec.DATE).alias("_fecha_ts"), F.col(spec.SCORE).alias("satisfaccion_num")
    ).unionByName(
        quarantine.select(
            "_quarantine_reason", F.lit(None).cast("timestamp_ntz").alias("_fecha_ts"), F.lit(None).cast("bigint").alias("satisfaccion_num")
        )
    )
    return kpi_summary_from_validated(rows)


def score_label(c: str = spec.SCORE) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(spec.NONRESPONSE_LABEL))


def _level_counts() -> list[Column]:
    label = score_label()
    return [F.count_if(label == F.lit(lvl)).alias(f"_lvl{i}") for i, lvl in enumerate(SCORE_LEVELS)]


def _levels_to_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """Turn the 11 count columns into 11 rows (valor, n) in report order."""
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(lvl).alias("valor"), F.col(f"_lvl{i}").alias("n"), F.lit(i).alias("_ord"))
            for i, lvl in enumerate(SCORE_LEVELS)
        ])
    ).alias("_r")
    return df.select(*keep, rows).select(*keep, "_r.valor", "_r.n", "_r._ord")


def score_distribution(clean: DataFrame) -> DataFrame:
    """Always 11 rows, zeros included: one aggregate with a conditional count
    per level, then unpivoted, so no level table has to be joined."""
    wide = clean.agg(*_level_counts())
    return _levels_to_rows(wide, []).orderBy("_ord").drop("_ord")


def score_distribution_by_channel(clean: DataFrame) -> DataFrame:
    wide = clean.groupBy("canal").agg(*_level_counts())
    return _levels_to_rows(wide, ["canal"]).orderBy("canal", "_ord").drop("_ord")


def monthly_trend(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(month_start(spec.DATE).alias("mes"))
        .agg(F.count(F.lit(1)).alias("encuestas"), _rounded_mean().alias("media_satisf"))
        .orderBy("mes")
    )


def monthly_trend_change(clean: DataFrame) -> DataFrame:
    trend = monthly_trend(clean)
    prev = trend.select(F.add_months("mes", 1).alias("mes"), F.col("media_satisf").alias("media_anterior"))
    out = trend.join(prev, "mes", "left")
    return out.select(
        "mes",
        "encuestas",
        "media_satisf",
        "media_anterior",
        round_half_even(F.col("media_satisf") - F.col("media_anterior"), 2).alias("variacion"),
    ).orderBy("mes")


def channel_monthly_trend(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(month_start(spec.DATE).alias("mes"), "canal")
        .agg(F.count(F.lit(1)).alias("encuestas"), _rounded_mean().alias("media_satisf"))
        .orderBy("mes", "canal")
    )


def store_monthly_trend(clean: DataFrame) -> DataFrame:
    """Monthly count and mean score per normalised store (null store is its
    own group): the store view of the monthly trend."""
    return (
        clean.groupBy(month_start(spec.DATE).alias("mes"), "tienda")
        .agg(F.count(F.lit(1)).alias("encuestas"), _rounded_mean().alias("media_satisf"))
        .orderBy("mes", "tienda")
    )


def agent_monthly_trend(clean: DataFrame) -> DataFrame:
    """Monthly count and mean score per normalised agent; rows without an agent are left out."""
    return (
        clean.where("agente is not null")
        .groupBy(month_start(spec.DATE).alias("mes"), "agente")
        .agg(F.count(F.lit(1)).alias("encuestas"), _rounded_mean().alias("media_satisf"))
        .orderBy("mes", "agente")
    )


def reason_trend(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per response month and single reason code, to see
    when a data problem started. Rows without a valid date form a null month."""
    codes = F.explode(F.split(F.col("_quarantine_reason"), ";")).alias("causa")
    return (
        quarantine.select(month_start(spec.DATE).cast("date").alias("mes"), codes)
        .groupBy("mes", "causa")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("mes", "causa")
    )


def quarantine_reasons_by_batch(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per ingest batch and single reason code (a row with
    two reasons counts under both), to find drops whose quality degrades."""
    codes = F.explode(F.split(F.col("_quarantine_reason"), ";")).alias("causa")
    return (
        quarantine.select("_batch_id", "_ingest_ts", codes)
        .groupBy("_batch_id", "causa")
        .agg(F.max("_ingest_ts").alias("_ingest_ts"), F.count(F.lit(1)).alias("n"))
        .select("_batch_id", "_ingest_ts", "causa", "n")
        .orderBy("_batch_id", F.desc("n"), "causa")
    )


def store_scorecard(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy("tienda").agg(
        F.count(F.lit(1)).alias("encuestas"),
        F.count_if(F.col(spec.SCORE).isNull()).alias("n_nsnc"),
        _rounded_mean().alias("media_satisf"),
    )
    return agg.select(
        "tienda", "encuestas", "n_nsnc", "media_satisf",
        percentage(F.col("n_nsnc"), F.col("encuestas"), 1).alias("pct_nsnc"),
    ).orderBy("tienda")


def agent_scorecard(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("agente").isNotNull())
        .groupBy("agente")
        .agg(
            F.count(F.lit(1)).alias("encuestas"),
            _rounded_mean().alias("media_satisf"),
            F.to_date(F.min(spec.DATE)).alias("primera"),
            F.to_date(F.max(spec.DATE)).alias("ultima"),
        )
        .orderBy("agente")
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    return (
        quarantine.groupBy(F.col("_quarantine_reason").alias("causa"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "causa")
    )


def null_counts(clean: DataFrame) -> DataFrame:
    """Nulls per column, largest first; no rows when the layer is empty."""
    cols = clean.columns
    wide = clean.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = wide.where(F.col("_rows") > 0).unpivot("_rows", cols, "campo", "n_nulos")
    return long.select("campo", F.col("n_nulos").cast("bigint")).orderBy(F.desc("n_nulos"), "campo")


def comment_word_scores(clean: DataFrame) -> DataFrame:
    """Words of the comments, in how many responses each occurs, and their mean score."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("comentario", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower))
    rows = clean.select(spec.SCORE, F.explode(words).alias("palabra"))
    return rows.groupBy("palabra").agg(F.count(F.lit(1)).alias("respuestas"), _rounded_mean().alias("media_satisf"))


def monthly_trend_revisions(versions: DataFrame) -> DataFrame:
    """Months that each ingest run added to the trend or revised, before and after.

    ``versions`` holds the latest row of each key in each run, validated. A version
    adds to its month and takes back what the key's version before it had added,
    so each run costs its own rows, not the whole history again.
    """
    score = F.col("satisfaccion_num")
    is_clean = F.col("_quarantine_reason") == ""
    added = F.struct(
        F.when(is_clean, month_start("_fecha_ts")).alias("mes"), F.lit(1).alias("n"),
        F.coalesce(score, F.lit(0)).alias("total"), score.isNotNull().cast("int").alias("scores"),
    )
    by_key = Window.partitionBy(spec.KEY).orderBy("_ingest_ts")
    rows = versions.select(spec.KEY, "_ingest_ts", added.alias("_new")).withColumn("_old", F.lag("_new").over(by_key))
    taken = F.struct("_old.mes", (-F.col("_old.n")).alias("n"), (-F.col("_old.total")).alias("total"), (-F.col("_old.scores")).alias("scores"))
    changes = rows.select("_ingest_ts", F.explode(F.array("_new", taken)).alias("_c")).where(F.col("_c.mes").isNotNull())
    sums = changes.groupBy("_ingest_ts", "_c.mes").agg(*[F.sum(f"_c.{c}").alias(c) for c in ("n", "total", "scores")])
    by_month = Window.partitionBy("mes").orderBy("_ingest_ts")  # one row per run
    n, total, scores = (F.sum(c).over(by_month) for c in ("n", "total", "scores"))
    trend = sums.select("_ingest_ts", "mes", n.alias("encuestas"), round_half_even(F.try_divide(total.cast("double"), scores), 2).alias("media_satisf"))
    trend = trend.withColumn("encuestas_antes", F.coalesce(F.lag("encuestas").over(by_month), F.lit(0).cast("long")))
    trend = trend.withColumn("media_antes", F.lag("media_satisf").over(by_month))
    same = (F.col("encuestas") == F.col("encuestas_antes")) & F.col("media_satisf").eqNullSafe(F.col("media_antes"))
    return trend.where(~same).select("_ingest_ts", "mes", "encuestas_antes", "encuestas", "media_antes", "media_satisf")
