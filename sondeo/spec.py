"""Survey layout and rule constants.

Column names and reason codes are data (Spanish) and stay as they are
stored; the code around them is English.
"""

from __future__ import annotations

# Canonical survey columns of a drop file, in their stored order.
CANONICAL = ["fecha", "id_respuesta", "canal", "producto", "satisfaccion", "comentario", "tienda", "agente"]
# Optional columns that drops may carry; null where a file lacks them.
EXTRAS = ["edad", "ticket"]
SURVEY_COLUMNS = CANONICAL + EXTRAS
# Lineage columns added at ingest.
LINEAGE = ["_source_file", "_ingest_ts", "_batch_id", "_row_no"]
RAW_COLUMNS = SURVEY_COLUMNS + LINEAGE
# Columns whose spellings are normalised (trim, accents, case) in the clean layer.
CATEGORY_COLUMNS = ["canal", "producto", "tienda", "agente"]
# Last write wins: the latest row of a key has the greatest value of these.
VERSION_ORDER = ["_ingest_ts", "_source_file", "_row_no"]
# Rows equal in VERSION_ORDER (two files with one name in one run) are
# told apart by these columns, in this order, so every job picks the same
# winner; jobs that read fewer columns read a prefix that covers the date,
# key and score, which is all the KPIs depend on.
TIE_BREAK = ["fecha", "id_respuesta", "satisfaccion", "canal", "producto", "tienda", "agente",
             "comentario", "edad", "ticket", "_batch_id"]

KEY = "id_respuesta"
DATE = "fecha"
SCORE = "satisfaccion"
SCORE_MIN, SCORE_MAX = 1, 10

# "Don't know / no answer" spellings, compared after trim, accent folding and
# lower-casing.
NONRESPONSE_TOKENS = [
    "no sabe/no contesta",
    "ns/nc",
    "nsnc",
    "no sabe",
    "no contesta",
    "no se/no contesta",
]

# Quarantine reason codes, in the order they are joined with ';'.
REASON_BAD_DATE = "fecha_invalida"
REASON_OUT_OF_RANGE = "satisf_fuera_rango"
REASON_BLANK_KEY = "id_respuesta_vacio"
REASON_NOT_WHOLE = "satisf_no_entera"

# Label of the no-answer bucket in score distributions.
NONRESPONSE_LABEL = "NS/NC"

# Cell texts that readers turn into null (the pandas reader defaults),
# compared exactly; the empty string is null too.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Delimiters tried, in order, when sniffing a CSV drop.
CSV_DELIMITERS = [";", ",", "\t", "|"]

# Excel's sheet limit: 1,048,576 rows including the header.
XLSX_MAX_DATA_ROWS = 1_048_575
