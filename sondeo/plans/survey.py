"""Survey jobs over a folder of landed tables.

Each job takes ``(spark, base)`` where ``base`` holds ``survey_raw.parquet``
(the raw layer: one text row per data row of a drop, with lineage) and
returns a lazy DataFrame. Nothing is collected.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo import spec
from sondeo.operators import audits, drivers, metrics, responses
from sondeo.session import read_table, work_dir
from sondeo.sinks.tables import write_table

# Columns every layer computation needs: the key and the version order.
_BASE = [spec.KEY, *spec.VERSION_ORDER]
# The date and score, which every KPI reads.
_KPI = [spec.DATE, spec.SCORE, *_BASE]


def _raw(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The raw layer, pruned to ``columns`` when given. Last-write-wins keeps
    whole rows in its aggregate, where Spark cannot prune unused columns, so
    jobs that read a few columns select them before deduplication (the wide
    free-text comment is then never read)."""
    raw = read_table(spark, base, "survey_raw")
    return raw.select(*columns) if columns else raw


def _clean(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return responses.clean_responses(_raw(spark, base, columns))


def clean_responses(spark: SparkSession, base: str) -> DataFrame:
    """Clean layer: latest row per key that passes every rule, typed."""
    return _clean(spark, base)


def quarantine_responses(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine layer: latest row per key failing a rule, with reasons."""
    return responses.quarantine_responses(_raw(spark, base))


def latest_response_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Latest raw row per key with the number of versions seen."""
    return responses.latest_per_key(_raw(spark, base))


def evicted_responses(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows replaced by a later version of their key."""
    return responses.evicted_rows(_raw(spark, base))


def response_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Numbered versions of every key that arrived more than once."""
    return responses.version_history(_raw(spark, base))


def normalize_export(spark: SparkSession, base: str) -> DataFrame:
    """Typed copy of the drop rows for export; no row dropped."""
    return responses.normalize_export(_raw(spark, base))


def record_counts(spark: SparkSession, base: str) -> DataFrame:
    return metrics.record_counts_from_validated(responses.validated_responses(_raw(spark, base, _KPI)))


def period_covered(spark: SparkSession, base: str) -> DataFrame:
    return metrics.period_covered(_clean(spark, base, _KPI))


def nonresponse_rate(spark: SparkSession, base: str) -> DataFrame:
    return metrics.nonresponse_rate(_clean(spark, base, _KPI))


def mean_score(spark: SparkSession, base: str) -> DataFrame:
    return metrics.mean_score(_clean(spark, base, _KPI))


def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    return metrics.kpi_summary_from_validated(responses.validated_responses(_raw(spark, base, _KPI)))


def score_distribution(spark: SparkSession, base: str) -> DataFrame:
    return metrics.score_distribution(_clean(spark, base, _KPI))


def score_distribution_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return metrics.score_distribution_by_channel(_clean(spark, base, [*_KPI, "canal"]))


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return metrics.monthly_trend(_clean(spark, base, _KPI))


def monthly_trend_change(spark: SparkSession, base: str) -> DataFrame:
    return metrics.monthly_trend_change(_clean(spark, base, _KPI))


def channel_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return metrics.channel_monthly_trend(_clean(spark, base, [*_KPI, "canal"]))


def store_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return metrics.store_scorecard(_clean(spark, base, [*_KPI, "tienda"]))


def store_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return metrics.store_monthly_trend(_clean(spark, base, [*_KPI, "tienda"]))


def agent_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return metrics.agent_monthly_trend(_clean(spark, base, [*_KPI, "agente"]))


def reason_trend(spark: SparkSession, base: str) -> DataFrame:
    return metrics.reason_trend(responses.quarantine_responses(_raw(spark, base, _KPI)))


def quarantine_reasons_by_batch(spark: SparkSession, base: str) -> DataFrame:
    return metrics.quarantine_reasons_by_batch(responses.quarantine_responses(_raw(spark, base, [*_KPI, "_batch_id"])))


def agent_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return metrics.agent_scorecard(_clean(spark, base, [*_KPI, "agente"]))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    return metrics.quarantine_summary(responses.quarantine_responses(_raw(spark, base, _KPI)))


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    return metrics.null_counts(_clean(spark, base))


def batch_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    return audits.batch_quality_summary(_raw(spark, base))


def late_responses_by_batch(spark: SparkSession, base: str) -> DataFrame:
    return audits.late_responses_by_batch(_raw(spark, base))


def category_normalization_map(spark: SparkSession, base: str) -> DataFrame:
    return audits.category_normalization_map(_raw(spark, base))


def unparseable_dates(spark: SparkSession, base: str) -> DataFrame:
    return audits.unparseable_dates(_raw(spark, base))


def score_parse_audit(spark: SparkSession, base: str) -> DataFrame:
    return audits.score_parse_audit(_raw(spark, base))


def exact_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return audits.exact_duplicate_rows(_raw(spark, base))


def comment_word_scores(spark: SparkSession, base: str) -> DataFrame:
    """What people write about when they are content, and when they aren't."""
    return metrics.comment_word_scores(_clean(spark, base, [*_KPI, "comentario"]))


def recoverable_responses(spark: SparkSession, base: str) -> DataFrame:
    """Good answers that a faulty correction pushed out of the clean layer."""
    return responses.recoverable_responses(_raw(spark, base))


def score_drivers(spark: SparkSession, base: str) -> DataFrame:
    """What each channel, product, store and agent adds to the score, the other three being equal."""
    return drivers.score_effects(_clean(spark, base, [*_KPI, *spec.CATEGORY_COLUMNS]))


def monthly_trend_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How late responses and corrections changed the monthly trend, run by run."""
    return metrics.monthly_trend_revisions(responses.validate(responses.latest_per_run(_raw(spark, base, _KPI))))


def replace_layer_tables(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Replace the catalog tables of the three layers, and count the rows they hold.

    Each run writes new files below ``folder`` (by default, the shared work folder) and
    then points the tables at them, so queries that still read the old files go on.
    """
    raw = _raw(spark, base)
    layers = {
        "raw_encuestas": raw,
        "clean_encuestas": responses.clean_responses(raw),
        "quarantine_encuestas": responses.quarantine_responses(raw),
    }
    target = f"{folder.rstrip('/')}/{uuid.uuid4().hex}" if folder else work_dir(spark, "layers")
    counts = []
    for name, layer in layers.items():
        write_table(layer, name, location=f"{target}/{name}")
        counts.append(spark.table(name).agg(F.lit(name).alias("tabla"), F.count(F.lit(1)).alias("filas")).select("tabla", "filas"))
    return reduce(DataFrame.unionByName, counts)
