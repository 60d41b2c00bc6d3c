"""Reference SQL (DuckDB dialect) for the survey queries.

Written independently of the DataFrame code, with a window instead of the
aggregate for last-write-wins and string formatting plus ``try_strptime``
instead of ``try_make_timestamp_ntz`` for dates, so the tests compare two
formulations of the same rules. Each constant reads a view ``survey_raw``.
"""

from __future__ import annotations

# Characters stripped by trimming: Python's str.strip() white space.
_WS = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)"
    "||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)"
    "||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"
)


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


_ISO = r"'^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2}))?)?$'"
_DMY_SLASH = r"'^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$'"
_DMY_DASH = r"'^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$'"
_DMY_DOT = r"'^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$'"


def _stamp(x: str, pat: str, y: int, m: int, d: int) -> str:
    def g(i: int) -> str:
        return f"coalesce(nullif(regexp_extract({x}, {pat}, {i}), ''), '0')"

    text = (
        f"lpad(regexp_extract({x}, {pat}, {y}), 4, '0') || '-' || lpad(regexp_extract({x}, {pat}, {m}), 2, '0') || '-' || "
        f"lpad(regexp_extract({x}, {pat}, {d}), 2, '0') || ' ' || lpad({g(4)}, 2, '0') || ':' || "
        f"lpad({g(5)}, 2, '0') || ':' || lpad({g(6)}, 2, '0')"
    )
    return f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"


def _parse_date(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, {_ISO}) THEN {_stamp(x, _ISO, 1, 2, 3)} "
        f"WHEN regexp_full_match({x}, {_DMY_SLASH}) THEN {_stamp(x, _DMY_SLASH, 3, 2, 1)} "
        f"WHEN regexp_full_match({x}, {_DMY_DASH}) THEN {_stamp(x, _DMY_DASH, 3, 2, 1)} "
        f"WHEN regexp_full_match({x}, {_DMY_DOT}) THEN {_stamp(x, _DMY_DOT, 3, 2, 1)} END"
    )


def _number(x: str) -> str:
    s = f"replace(replace({x}, ' ', ''), ',', '.')"
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({s} AS DOUBLE) END"


_TOKENS = "('no sabe/no contesta', 'ns/nc', 'nsnc', 'no sabe', 'no contesta', 'no se/no contesta')"
_COLS = [
    "fecha", "id_respuesta", "canal", "producto", "satisfaccion", "comentario", "tienda", "agente", "edad", "ticket",
    "_source_file", "_ingest_ts", "_batch_id", "_row_no",
]
_TIE_ORDER = ["fecha", "id_respuesta", "satisfaccion", "canal", "producto", "tienda", "agente",
              "comentario", "edad", "ticket", "_batch_id"]
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in _TIE_ORDER)

VALIDATED_CTE = f"""
keyed AS (
  SELECT *, nullif({_trim('id_respuesta')}, '') AS clave FROM survey_raw
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY clave ORDER BY _ingest_ts DESC, _source_file DESC, _row_no DESC, {_TIE_BREAK}) AS rn
  FROM keyed
),
kept AS (
  SELECT
    {_trim('fecha')} AS fecha_raw, {_trim('id_respuesta')} AS id_respuesta, clave,
    {_trim('canal')} AS canal, {_trim('producto')} AS producto, {_trim('satisfaccion')} AS score_raw,
    {_trim('comentario')} AS comentario, {_trim('tienda')} AS tienda, {_trim('agente')} AS agente,
    {_trim('edad')} AS edad, {_trim('ticket')} AS ticket,
    {_trim('_source_file')} AS _source_file, _ingest_ts, {_trim('_batch_id')} AS _batch_id, _row_no
  FROM ranked WHERE rn = 1
),
typed AS (
  SELECT *,
    {_parse_date('fecha_raw')} AS fecha_ts,
    lower(strip_accents(score_raw)) AS score_norm
  FROM kept
),
scored AS (
  SELECT *,
    CASE WHEN score_norm IN {_TOKENS} THEN NULL ELSE score_raw END AS score_text
  FROM typed
),
valued AS (
  SELECT *, {_number('score_text')} AS score_value FROM scored
),
validated AS (
  SELECT *,
    CASE WHEN score_value = floor(score_value) THEN CAST(score_value AS BIGINT) END AS score_num,
    concat_ws(';',
      CASE WHEN fecha_ts IS NULL THEN 'fecha_invalida' END,
      CASE WHEN score_value IS NOT NULL AND NOT (score_value BETWEEN 1 AND 10) THEN 'satisf_fuera_rango' END,
      CASE WHEN clave IS NULL THEN 'id_respuesta_vacio' END,
      CASE WHEN score_value IS NOT NULL AND score_value <> floor(score_value) THEN 'satisf_no_entera' END
    ) AS reason
  FROM valued
),
clean AS (
  SELECT CAST(fecha_ts AS TIMESTAMP) AS fecha, id_respuesta,
    lower(strip_accents(canal)) AS canal, lower(strip_accents(producto)) AS producto,
    score_num AS satisfaccion, comentario,
    lower(strip_accents(tienda)) AS tienda, lower(strip_accents(agente)) AS agente,
    edad, ticket, _source_file, _ingest_ts, _batch_id, _row_no
  FROM validated WHERE reason = ''
)
"""

CLEAN_RESPONSES = f"WITH {VALIDATED_CTE} SELECT * FROM clean"

RECORD_COUNTS = f"""WITH {VALIDATED_CTE}
SELECT count(*) AS n_procesados, count(*) FILTER (WHERE reason = '') AS n_limpios,
       count(*) FILTER (WHERE reason <> '') AS n_cuarentena
FROM validated"""

QUARANTINE_SUMMARY = f"""WITH {VALIDATED_CTE}
SELECT reason AS causa, count(*) AS n FROM validated WHERE reason <> '' GROUP BY reason ORDER BY n DESC, causa"""

MONTHLY_TREND = f"""WITH {VALIDATED_CTE}
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, count(*) AS encuestas,
       round_even(avg(satisfaccion) * 100, 0) / 100 AS media_satisf
FROM clean GROUP BY 1 ORDER BY 1"""

SCORE_DISTRIBUTION = f"""WITH {VALIDATED_CTE},
levels AS (SELECT * FROM (VALUES ('1',1),('2',2),('3',3),('4',4),('5',5),('6',6),('7',7),('8',8),('9',9),('10',10),('NS/NC',11)) v(valor, o)),
counts AS (SELECT coalesce(CAST(satisfaccion AS VARCHAR), 'NS/NC') AS valor, count(*) AS n FROM clean GROUP BY 1)
SELECT l.valor, coalesce(c.n, 0) AS n FROM levels l LEFT JOIN counts c USING (valor) ORDER BY l.o"""

KPI_SUMMARY = f"""WITH {VALIDATED_CTE},
c AS (SELECT count(*) AS n, min(fecha) AS lo, max(fecha) AS hi, count(*) FILTER (WHERE satisfaccion IS NULL) AS nsnc,
             avg(satisfaccion) AS mean FROM clean),
q AS (SELECT count(*) AS n FROM validated WHERE reason <> '')
SELECT c.n + q.n AS n_procesados, c.n AS n_limpios, q.n AS n_cuarentena,
       CAST(c.lo AS DATE) AS desde, CAST(c.hi AS DATE) AS hasta, c.nsnc AS n_nsnc,
       coalesce(round_even(c.nsnc / nullif(c.n, 0) * 100 * 10, 0) / 10, 0.0) AS pct_nsnc,
       round_even(c.mean * 100, 0) / 100 AS media_satisf
FROM c, q"""

EXACT_DUPLICATE_ROWS = f"""
SELECT {', '.join(_COLS)}, count(*) AS n_copias FROM survey_raw
GROUP BY ALL HAVING count(*) > 1"""

UNPARSEABLE_DATES = f"""WITH v AS (SELECT {_trim('fecha')} AS valor, _batch_id FROM survey_raw WHERE fecha IS NOT NULL)
SELECT valor, count(*) AS n, count(DISTINCT _batch_id) AS n_lotes FROM v
WHERE ({_parse_date('valor')}) IS NULL GROUP BY valor"""


STORE_MONTHLY_TREND = f"""WITH {VALIDATED_CTE}
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, tienda, count(*) AS encuestas,
       round_even(avg(satisfaccion) * 100, 0) / 100 AS media_satisf
FROM clean GROUP BY 1, 2"""

QUARANTINE_REASONS_BY_BATCH = f"""WITH {VALIDATED_CTE}
SELECT _batch_id, max(_ingest_ts) AS _ingest_ts, causa, count(*) AS n
FROM validated, unnest(string_split(reason, ';')) AS t(causa)
WHERE reason <> '' GROUP BY _batch_id, causa"""


_RAW_COLS = ", ".join(_COLS)
_KEYED_RANKED = f"""
keyed AS (SELECT *, nullif({_trim('id_respuesta')}, '') AS clave FROM survey_raw),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY clave ORDER BY _ingest_ts DESC, _source_file DESC, _row_no DESC, {_TIE_BREAK}) AS rn,
    count(*) OVER (PARTITION BY clave) AS n_versiones
  FROM keyed
)"""

LATEST_RESPONSE_PER_KEY = f"""WITH {_KEYED_RANKED}
SELECT {_RAW_COLS}, clave, n_versiones FROM ranked WHERE rn = 1"""

EVICTED_RESPONSES = f"""WITH {_KEYED_RANKED},
winners AS (SELECT clave, _batch_id AS lote_ganador FROM ranked WHERE rn = 1)
SELECT {', '.join('r.' + c for c in _COLS)}, r.clave, w.lote_ganador
FROM ranked r JOIN winners w ON r.clave IS NOT DISTINCT FROM w.clave WHERE r.rn > 1"""

RESPONSE_VERSION_HISTORY = f"""WITH {_KEYED_RANKED}
SELECT clave, CAST(n_versiones - rn + 1 AS INTEGER) AS version, _batch_id, _ingest_ts, _row_no, fecha, satisfaccion,
       rn = 1 AS es_ultima
FROM ranked WHERE n_versiones >= 2"""

BATCH_QUALITY_SUMMARY = f"""WITH {VALIDATED_CTE},
received AS (SELECT _batch_id, max(_ingest_ts) AS _ingest_ts, count(*) AS filas FROM survey_raw GROUP BY _batch_id),
per_batch AS (SELECT _batch_id, count(*) AS ganadoras, count(*) FILTER (WHERE reason = '') AS limpias,
                count(*) FILTER (WHERE reason <> '') AS cuarentena FROM validated GROUP BY _batch_id)
SELECT r._batch_id, r._ingest_ts, r.filas, coalesce(k.ganadoras, 0) AS ganadoras, coalesce(k.limpias, 0) AS limpias,
       coalesce(k.cuarentena, 0) AS cuarentena, r.filas - coalesce(k.ganadoras, 0) AS desplazadas
FROM received r LEFT JOIN per_batch k USING (_batch_id)"""

LATE_RESPONSES_BY_BATCH = f"""WITH p AS (
  SELECT _batch_id, _ingest_ts, {_parse_date(_trim('fecha'))} AS d FROM survey_raw
)
SELECT _batch_id, max(_ingest_ts) AS _ingest_ts, count(*) AS filas, count(d) AS con_fecha,
       count(*) FILTER (WHERE CAST(d AS DATE) < CAST(date_trunc('month', _ingest_ts) - INTERVAL 1 MONTH AS DATE)) AS tardias,
       CAST(min(d) AS DATE) AS fecha_min
FROM p GROUP BY _batch_id"""

CATEGORY_NORMALIZATION_MAP = f"""WITH long AS (
  SELECT 'canal' AS columna, canal AS valor FROM survey_raw UNION ALL
  SELECT 'producto', producto FROM survey_raw UNION ALL
  SELECT 'tienda', tienda FROM survey_raw UNION ALL
  SELECT 'agente', agente FROM survey_raw
),
counts AS (SELECT columna, valor, count(*) AS n, lower(strip_accents({_trim('valor')})) AS normalizado
           FROM long WHERE valor IS NOT NULL GROUP BY columna, valor)
SELECT columna, valor, normalizado, n, count(*) OVER (PARTITION BY columna, normalizado) AS n_variantes FROM counts"""

SCORE_PARSE_AUDIT = f"""WITH v AS (SELECT {_trim('satisfaccion')} AS valor, count(*) AS n FROM survey_raw GROUP BY 1),
c AS (SELECT *, {_number('valor')} AS num, lower(strip_accents(valor)) AS norm FROM v)
SELECT valor,
  CASE WHEN valor IS NULL THEN 'nulo' WHEN norm IN {_TOKENS} THEN 'nsnc' WHEN num IS NULL THEN 'no_numerico'
       WHEN num <> floor(num) THEN 'no_entera' WHEN num < 1 OR num > 10 THEN 'fuera_rango' ELSE 'valido' END AS resultado,
  CASE WHEN norm IN {_TOKENS} THEN NULL ELSE num END AS valor_num, n
FROM c"""


# All versions of a key are checked here, numbered from the latest.
_ALL_VERSIONS_CTE = VALIDATED_CTE.replace("_row_no\n  FROM ranked WHERE rn = 1", "_row_no, rn\n  FROM ranked")

RECOVERABLE_RESPONSES = f"""WITH {_ALL_VERSIONS_CTE}
SELECT CAST(v.fecha_ts AS TIMESTAMP) AS fecha, v.id_respuesta,
  lower(strip_accents(v.canal)) AS canal, lower(strip_accents(v.producto)) AS producto,
  v.score_num AS satisfaccion, v.comentario,
  lower(strip_accents(v.tienda)) AS tienda, lower(strip_accents(v.agente)) AS agente,
  v.edad, v.ticket, v._source_file, v._ingest_ts, v._batch_id, v._row_no, w.reason AS causa
FROM validated v JOIN validated w ON v.clave = w.clave AND w.rn = 1 AND w.reason <> ''
WHERE v.reason = ''
QUALIFY row_number() OVER (PARTITION BY v.clave ORDER BY v.rn) = 1"""


def reference_sql() -> dict[str, str]:
    return {
        "clean_responses": CLEAN_RESPONSES,
        "record_counts": RECORD_COUNTS,
        "quarantine_summary": QUARANTINE_SUMMARY,
        "monthly_trend": MONTHLY_TREND,
        "score_distribution": SCORE_DISTRIBUTION,
        "kpi_summary": KPI_SUMMARY,
        "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
        "unparseable_dates": UNPARSEABLE_DATES,
        "store_monthly_trend": STORE_MONTHLY_TREND,
        "quarantine_reasons_by_batch": QUARANTINE_REASONS_BY_BATCH,
        "latest_response_per_key": LATEST_RESPONSE_PER_KEY,
        "evicted_responses": EVICTED_RESPONSES,
        "response_version_history": RESPONSE_VERSION_HISTORY,
        "batch_quality_summary": BATCH_QUALITY_SUMMARY,
        "late_responses_by_batch": LATE_RESPONSES_BY_BATCH,
        "category_normalization_map": CATEGORY_NORMALIZATION_MAP,
        "score_parse_audit": SCORE_PARSE_AUDIT,
        "recoverable_responses": RECOVERABLE_RESPONSES,
    }
