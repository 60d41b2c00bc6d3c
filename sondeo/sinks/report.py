"""The Markdown survey report, built as a DataFrame of lines.

Every number comes from the Spark aggregates (KPIs, distribution, monthly
trend, quarantine summary); ``format_string`` turns their few rows into
Markdown lines ``(section, line_no, line)``. Only aggregated rows are ever
formatted, and the windows that number table lines see at most a few dozen
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TITLE = "# Opinión de clientes"
SECTION_SCOPE = "## Qué filas entran"
SECTION_KPIS = "## Resultado general"
SECTION_GLOSSARY = "## Cómo leer estas cifras"
SECTION_DISTRIBUTION = "## Cuántas veces se dio cada nota"
SECTION_TREND = "## Mes a mes"
SECTION_QUARANTINE = "## Filas apartadas y por qué"
GLOSSARY = [
    "Si una encuesta se corrigió, solo cuenta su última versión. Las filas con fecha imposible, nota fuera de la escala "
    "o sin identificador se apartan y no influyen en los resultados. Quien no puso nota cuenta como participante, "
    "pero no sube ni baja la media.",
]
NO_TREND = "Ninguna fila utilizable, así que no hay meses que mostrar."
NO_QUARANTINE = "No se apartó ninguna fila."


def _na(c: Column, fmt: str | None = None) -> Column:
    """The value as text, or 'NA' when it is null (format_string would
    print 'null')."""
    text = c.cast("string") if fmt is None else F.format_string(fmt, c)
    return F.when(c.isNull(), F.lit("NA")).otherwise(text)


def _lines(section: int, source: DataFrame, lines: list[Column | str]) -> DataFrame:
    """Lines computed from each row of ``source`` (normally one row)."""
    arr = F.array(*[
        F.struct(F.lit(i).alias("line_no"), (F.lit(t) if isinstance(t, str) else t).alias("line"))
        for i, t in enumerate(lines)
    ])
    return source.select(F.lit(section).alias("section"), F.explode(arr).alias("_l")).select(
        "section", F.col("_l.line_no").alias("line_no"), F.col("_l.line").alias("line")
    )


def _table(section: int, header: list[str], rows: DataFrame, cells: list[Column], order: list[Column],
           empty_text: str | None) -> DataFrame:
    """A Markdown table after the section heading (line 0), or ``empty_text``
    when ``rows`` is empty."""
    size = rows.agg(F.count(F.lit(1)).alias("_n"))
    head = _lines(section, size.where(F.col("_n") > 0), [
        "| " + " | ".join(header) + " |", "|" + "|".join("---" for _ in header) + "|",
    ]).withColumn("line_no", F.col("line_no") + 1)
    body = rows.select(
        F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |")).alias("line"),
        F.row_number().over(Window.orderBy(*order)).alias("_r"),
    ).select(F.lit(section).alias("section"), (F.col("_r") + 2).cast("int").alias("line_no"), "line")
    out = head.unionByName(body)
    if empty_text is not None:
        out = out.unionByName(_lines(section, size.where(F.col("_n") == 0), [empty_text]).withColumn("line_no", F.lit(1)))
    return out


def summary_report_lines(kpi: DataFrame, distribution: DataFrame, trend: DataFrame, reasons: DataFrame) -> DataFrame:
    """Report lines ``(section, line_no, line)`` in order; ``kpi`` is the
    one-row scorecard of ``kpi_summary``."""
    parts = [
        _lines(0, kpi, [TITLE]),
        _lines(1, kpi, [
            SECTION_SCOPE,
            F.concat(F.lit("- Fechas: "), _na(F.col("desde")), F.lit(" — "), _na(F.col("hasta"))),
            F.concat(F.lit("- Recibidas: "), F.col("n_procesados").cast("string")),
            F.concat(F.lit("- Utilizadas: "), F.col("n_limpios").cast("string")),
            F.concat(F.lit("- Apartadas: "), F.col("n_cuarentena").cast("string")),
        ]),
        _lines(2, kpi, [
            SECTION_KPIS,
            "| Medida | Cifra |",
            "|---|---|",
            F.concat(F.lit("| Participantes | "), F.col("n_limpios").cast("string"), F.lit(" |")),
            F.concat(F.lit("| Sin nota | "), F.col("n_nsnc").cast("string"), F.lit(" |")),
            F.concat(F.lit("| Sin nota, en % | "), F.format_string("%.1f", F.col("pct_nsnc")), F.lit(" |")),
            F.concat(F.lit("| Nota media, de 1 a 10 | "), _na(F.col("media_satisf"), "%.2f"), F.lit(" |")),
        ]),
        _lines(3, kpi, [SECTION_GLOSSARY, *GLOSSARY]),
        _lines(4, kpi, [SECTION_DISTRIBUTION]),
        _table(4, ["valor", "n"], distribution.withColumn("_o", F.monotonically_increasing_id()),
               [F.col("valor"), F.col("n").cast("string")], [F.col("_o")], None),
        _lines(5, kpi, [SECTION_TREND]),
        _table(5, ["mes", "encuestas", "media_satisf"], trend,
               [F.col("mes").cast("string"), F.col("encuestas").cast("string"), _na(F.col("media_satisf"), "%.2f")],
               [F.col("mes")], NO_TREND),
        _lines(6, kpi, [SECTION_QUARANTINE]),
        _table(6, ["causa", "n"], reasons, [F.col("causa"), F.col("n").cast("string")],
               [F.desc("n"), F.col("causa")], NO_QUARANTINE),
    ]
    # A blank line closes every section, so headings, lists and tables stay
    # separate blocks for Markdown renderers.
    parts.append(_lines(0, kpi, [""]).select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("section"), F.lit(2**31 - 1).alias("line_no"), "line"
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("section", "line_no")


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report as one text file (the frame holds a few dozen lines)."""
    lines.orderBy("section", "line_no").select("line").coalesce(1).write.mode("overwrite").text(path)
