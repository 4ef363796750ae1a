"""Declared schemas of every table the engine reads or writes.

Schemas are always declared, never inferred, so a malformed file fails fast
and column types never drift between runs.
"""

from pyspark.sql import types as T

S, D, TS, L, DB, B, I = (
    T.StringType(),
    T.DateType(),
    T.TimestampType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.IntegerType(),
)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SERIES_CATALOG = _struct(
    ("serie_id", S),
    ("indicador", S),
    ("territorio", S),
    ("frecuencia", S),
    ("titulo", S),
    ("unidad", S),
    ("activa", B),
    ("creada_en", TS),
)

FETCH_REQUESTS = _struct(
    ("request_id", L),
    ("run_id", L),
    ("serie_id", S),
    ("date_start", D),
    ("date_end", D),
    ("requested_at", TS),
)

RESPONSES = _struct(
    ("request_id", L),
    ("received_at", TS),
    ("http_status", I),
    ("body", S),
    ("error", S),
)

OBSERVATIONS = _struct(
    ("serie_id", S),
    ("fecha", D),
    ("valor", DB),
    ("descargado_en", TS),
    ("indicador", S),
    ("run_id", L),
)

IPC_MENSUAL = _struct(
    ("territorio", S),
    ("fecha", D),
    ("anio", L),
    ("mes", L),
    ("mes_nombre", S),
    ("variacion_mensual", DB),
    ("variacion_anual", DB),
)

UF_DIARIO = _struct(
    ("territorio", S),
    ("fecha", D),
    ("anio", L),
    ("mes", L),
    ("valor_uf", DB),
    ("variacion_diaria_pct", DB),
    ("es_fin_de_mes", B),
)

DOLAR_DIARIO = _struct(
    ("territorio", S),
    ("fecha", D),
    ("anio", L),
    ("mes", L),
    ("valor_dolar", DB),
    ("variacion_diaria_pct", DB),
    ("promedio_30d", DB),
)

IMACEC_MENSUAL = _struct(
    ("territorio", S),
    ("fecha", D),
    ("anio", L),
    ("mes", L),
    ("mes_nombre", S),
    ("indice_imacec", DB),
    ("variacion_anual_pct", DB),
)

# Months whose rows changed since the stored reports were last brought up to date.
PENDING_MONTHS = _struct(("territorio", S), ("anio", L), ("mes", L))

REPORT_SCHEMAS = {
    "monthly_summary": _struct(
        ("territorio", S),
        ("fecha", D),
        ("anio", L),
        ("mes", L),
        ("mes_nombre", S),
        ("ipc_variacion_mensual", DB),
        ("ipc_variacion_anual", DB),
        ("indice_imacec", DB),
        ("imacec_variacion_anual", DB),
        ("uf_fin_mes", DB),
        ("dolar_fin_mes", DB),
    ),
    "uf_monthly_stats": _struct(
        ("territorio", S),
        ("anio", L),
        ("mes", L),
        ("uf_promedio_mes", DB),
        ("uf_min_mes", DB),
        ("uf_max_mes", DB),
        ("uf_rango_mes", DB),
    ),
    "ipc_yearly_inflation": _struct(
        ("territorio", S), ("anio", L), ("inflacion_anual_pct", DB), ("meses_con_dato", L)
    ),
    "dolar_monthly": _struct(
        ("territorio", S), ("fecha", D), ("dolar_promedio", DB), ("dolar_min", DB), ("dolar_max", DB)
    ),
}

TABLE_SCHEMAS = {
    "series_catalog": SERIES_CATALOG,
    "fetch_requests": FETCH_REQUESTS,
    "responses": RESPONSES,
    "observations": OBSERVATIONS,
    "ipc_mensual": IPC_MENSUAL,
    "uf_diario": UF_DIARIO,
    "dolar_diario": DOLAR_DIARIO,
    "imacec_mensual": IMACEC_MENSUAL,
    "pending_months": PENDING_MONTHS,
    **REPORT_SCHEMAS,
}

CURATED_TABLES = ("ipc_mensual", "uf_diario", "dolar_diario", "imacec_mensual")

# Columns that identify one download: every window and gate runs per download.
DOWNLOAD_KEYS = ("serie_id", "run_id", "descargado_en")
