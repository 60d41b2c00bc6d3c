"""What moves the satisfaction score, with the other influences held equal.

A mean score per store mixes the store's own part with that of its channels, products and agents. Here each response's score is
explained by a base plus one effect per value it holds, all fitted together by least squares. A penalty on the squared effects draws those
of rare values towards 0 and makes the result unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo import spec
from sondeo.session import stored, work_dir

EFFECTS_SCHEMA = "columna string, valor string, efecto double, encuestas bigint"
# No effect is further from the solution than this.
TOLERANCE = 1e-6


def score_effects(clean: DataFrame, columns: list[str] = spec.CATEGORY_COLUMNS) -> DataFrame:
    """The effect of every value of ``columns`` on the score, in points, and the number of responses that hold it; one more row gives
    the base. Nulls have no effect. Without any score there are no rows.

    Responses are read once and counted per combination of values, then per pair of values. These counts are the normal equations,
    which the conjugate gradient method solves: each step is a join of the pairs with the current direction, and only sums reach the driver.
    """
    spark = clean.sparkSession
    folder = work_dir(spark, "effects")
    scored = clean.where(F.col(spec.SCORE).isNotNull())
    cells = stored(scored.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.sum(spec.SCORE).alias("total")), f"{folder}/cells")
    responses, total = cells.agg(F.sum("n"), F.sum("total")).first()
    if not responses:
        return spark.createDataFrame([], EFFECTS_SCHEMA)
    mean = total / responses

    values = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor"))) for c in columns]))
    pairs = F.flatten(F.transform(values, lambda a: F.transform(values, lambda b: F.struct(a.alias("value"), b.alias("other")))))
    pairs = cells.select("n", F.explode(pairs).alias("pair")).groupBy("pair.value", "pair.other").agg(F.sum("n").alias("together"))
    pairs = stored(pairs, f"{folder}/pairs")

    # The base follows from the effects, so it is left out of the equations: n * n / responses is its part.
    n = F.col("n")
    effects = cells.select("n", "total", F.explode(values).alias("value")).groupBy("value").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    effects = effects.select("value", "n", (n + 1 - n * n / responses).alias("scale"), F.lit(0.0).alias("effect"), (F.col("total") - n * mean).alias("rest"))
    effects = stored(effects.withColumn("move", F.col("rest") / F.col("scale")), f"{folder}/effects-0")

    def sums(df: DataFrame, *columns) -> list[float]:
        return [x or 0.0 for x in df.agg(*[F.sum(c) for c in columns]).first()]

    size, slope, moved = sums(effects, F.col("rest") ** 2, F.col("rest") * F.col("move"), n * F.col("move"))
    step = 0
    while size > TOLERANCE**2:
        step += 1
        answer = pairs.join(effects.select(F.col("value").alias("other"), "move"), "other").groupBy("value").agg(F.sum(F.col("together") * F.col("move")).alias("answer"))
        effects = stored(effects.join(answer, "value"), f"{folder}/effects-{step}")
        effects = effects.withColumn("answer", F.col("answer") + F.col("move") - n * moved / responses)
        length = slope / sums(effects, F.col("move") * F.col("answer"))[0]
        effects = effects.withColumns({"effect": F.col("effect") + length * F.col("move"), "rest": F.col("rest") - length * F.col("answer")})
        size, next_slope, turned = sums(effects, F.col("rest") ** 2, F.col("rest") ** 2 / F.col("scale"), n * F.col("rest") / F.col("scale"))
        again = next_slope / slope
        effects = effects.withColumn("move", F.col("rest") / F.col("scale") + again * F.col("move")).drop("answer")
        slope, moved = next_slope, turned + again * moved

    base = mean - sums(effects, n * F.col("effect"))[0] / responses
    rows = effects.select("value.columna", "value.valor", F.round("effect", 4).alias("efecto"), n.alias("encuestas"))
    return rows.unionByName(spark.createDataFrame([("base", None, round(base, 4), responses)], EFFECTS_SCHEMA))
