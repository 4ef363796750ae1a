"""Reporting views over the curated tables, per territory.

Daily tables are reduced to one row per territory and month before any join
(filtered month-end rows, or a grouped max of (date, value) structs that
aggregates partially before the shuffle). No side is forced to broadcast:
every table grows with the number of territories, and adaptive execution
picks broadcast joins only for sides its measured sizes allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsindicators.functions.calendar import month_start
from tsindicators.functions.numeric import exact_total

SUMMARY_COLUMNS = [
    "territorio",
    "fecha",
    "anio",
    "mes",
    "mes_nombre",
    "ipc_variacion_mensual",
    "ipc_variacion_anual",
    "indice_imacec",
    "imacec_variacion_anual",
    "uf_fin_mes",
    "dolar_fin_mes",
]

# Indicator name and value column of each curated table.
TABLE_VALUES = {
    "ipc_mensual": ("ipc_variacion_mensual", "variacion_mensual"),
    "uf_diario": ("uf_diario", "valor_uf"),
    "dolar_diario": ("dolar_observado", "valor_dolar"),
    "imacec_mensual": ("imacec_mensual", "indice_imacec"),
}


def _exact_mean(c: str) -> Column:
    return exact_total(c) / F.count(F.lit(1))


def last_value_per_month(
    df: DataFrame, value: str, out: str, keys: tuple[str, ...] = ("territorio", "anio", "mes")
) -> DataFrame:
    """Value on the greatest date of each group (greatest value on ties), as ``out``."""
    last = F.max(F.struct("fecha", value)).alias("__last")
    return df.groupBy(*keys).agg(last).select(*keys, F.col(f"__last.{value}").alias(out))


def monthly_summary(
    ipc: DataFrame, imacec: DataFrame, uf: DataFrame, dolar: DataFrame, sort: bool = True
) -> DataFrame:
    """Each consumer-price month with the activity index and month-end UF and dollar.

    Left joins driven by the consumer-price rows: the activity index on the
    exact date, every UF row flagged as month end in that month (two flags
    give two rows), and the dollar value on the month's greatest date. A month
    without a match gets nulls; nothing is carried over from earlier months.
    """
    months = ("territorio", "anio", "mes")
    im = imacec.select(
        "territorio",
        "fecha",
        "indice_imacec",
        F.col("variacion_anual_pct").alias("imacec_variacion_anual"),
    )
    uf_flagged = uf.where(F.col("es_fin_de_mes")).select(
        *months, F.col("valor_uf").alias("uf_fin_mes")
    )
    dolar_last = last_value_per_month(dolar, "valor_dolar", "dolar_fin_mes")
    out = (
        ipc.select(
            "territorio",
            "fecha",
            "anio",
            "mes",
            "mes_nombre",
            F.col("variacion_mensual").alias("ipc_variacion_mensual"),
            F.col("variacion_anual").alias("ipc_variacion_anual"),
        )
        .join(im, ["territorio", "fecha"], "left")
        .join(uf_flagged, list(months), "left")
        .join(dolar_last, list(months), "left")
        .select(*SUMMARY_COLUMNS)
    )
    return out.orderBy("territorio", "fecha") if sort else out


def trailing_months(summary: DataFrame, as_of, months: int = 13) -> DataFrame:
    """Summary rows from the first day of the month ``months - 1`` before ``as_of``'s month.

    No upper bound; newest first, then by territory.
    """
    cutoff = F.add_months(F.trunc(F.lit(as_of).cast("date"), "MM"), -(months - 1))
    return summary.where(F.col("fecha") >= cutoff).orderBy(
        F.col("fecha").desc(), F.col("territorio").asc()
    )


def uf_monthly_stats(uf: DataFrame) -> DataFrame:
    """Mean (exact sum over count), minimum, maximum and range of UF per territory and month."""
    return (
        uf.groupBy("territorio", "anio", "mes")
        .agg(
            _exact_mean("valor_uf").alias("uf_promedio_mes"),
            F.min("valor_uf").alias("uf_min_mes"),
            F.max("valor_uf").alias("uf_max_mes"),
        )
        .withColumn("uf_rango_mes", F.col("uf_max_mes") - F.col("uf_min_mes"))
        .orderBy("territorio", "anio", "mes")
    )


def ipc_yearly_inflation(ipc: DataFrame) -> DataFrame:
    """Simple (not compounded) yearly sum of monthly rates, rounded half away from zero."""
    return (
        ipc.groupBy("territorio", "anio")
        .agg(
            exact_total("variacion_mensual", places=2).alias("inflacion_anual_pct"),
            F.count(F.lit(1)).alias("meses_con_dato"),
        )
        .orderBy("territorio", "anio")
    )


def dolar_monthly(dolar: DataFrame) -> DataFrame:
    """Monthly dollar mean, minimum and maximum per territory, dated on the 1st."""
    return dolar.groupBy("territorio", month_start("fecha").alias("fecha")).agg(
        _exact_mean("valor_dolar").alias("dolar_promedio"),
        F.min("valor_dolar").alias("dolar_min"),
        F.max("valor_dolar").alias("dolar_max"),
    )


def uf_month_end(uf: DataFrame) -> DataFrame:
    """UF on the greatest stored date of each month, whatever the stored flag says."""
    last = F.max(F.struct("fecha", "valor_uf")).alias("__last")
    return (
        uf.groupBy("territorio", month_start("fecha").alias("__m"))
        .agg(last)
        .select("territorio", "__last.fecha", F.col("__last.valor_uf").alias("uf_fin_mes"))
    )


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Change of the monthly dollar mean against the previous calendar month.

    The previous month is found by an equi-join on the month before, never by
    position, so a missing month gives null instead of an older month.
    """
    prev = monthly.select(
        "territorio",
        F.add_months("fecha", 1).alias("fecha"),
        F.col("dolar_promedio").alias("__prev"),
    )
    change = F.when(
        F.col("__prev") != 0,
        (F.col("dolar_promedio") - F.col("__prev")) / F.col("__prev") * F.lit(100.0),
    )
    return (
        monthly.select("territorio", "fecha", "dolar_promedio")
        .join(prev, ["territorio", "fecha"], "left")
        .select("territorio", "fecha", "dolar_promedio", change.alias("dolar_variacion_mom_pct"))
    )


def latest_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Latest stored value of every indicator of every territory."""
    parts = [
        df.select(
            "territorio",
            F.lit(TABLE_VALUES[name][0]).alias("indicador"),
            "fecha",
            F.col(TABLE_VALUES[name][1]).alias("valor"),
        )
        for name, df in tables.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    last = F.max(F.struct("fecha", "valor")).alias("__last")
    return union.groupBy("territorio", "indicador").agg(last).select(
        "territorio", "indicador", "__last.fecha", "__last.valor"
    )


def kpi_cards(tables: dict[str, DataFrame]) -> DataFrame:
    """One KPI row per territory from the latest row of each curated table.

    Each table is reduced to one struct per territory, the four are stacked
    with nulls in the other tables' columns, and a single grouped ``max``
    folds them into one row: one shuffle instead of a chain of outer joins.
    """
    uf, dolar = tables["uf_diario"], tables["dolar_diario"]
    imacec, ipc = tables["imacec_mensual"], tables["ipc_mensual"]
    latest = {
        "uf": uf.groupBy("territorio").agg(
            F.max(F.struct("fecha", "valor_uf", "variacion_diaria_pct", "es_fin_de_mes")).alias("r")
        ),
        "dolar": dolar.groupBy("territorio").agg(
            F.max(F.struct("fecha", "valor_dolar", "variacion_diaria_pct", "promedio_30d")).alias(
                "r"
            )
        ),
        "imacec": imacec.groupBy("territorio").agg(
            F.max(F.struct("fecha", "indice_imacec", "variacion_anual_pct")).alias("r")
        ),
        "ipc": ipc.groupBy("territorio").agg(
            F.max(F.struct("fecha", "variacion_mensual", "variacion_anual")).alias("r")
        ),
        "mom": month_over_month(dolar_monthly(dolar))
        .groupBy("territorio")
        .agg(F.max(F.struct("fecha", "dolar_variacion_mom_pct")).alias("r")),
    }
    fields = {
        "uf_fecha": ("uf", "fecha", "date"),
        "uf_valor": ("uf", "valor_uf", "double"),
        "dolar_fecha": ("dolar", "fecha", "date"),
        "dolar_valor": ("dolar", "valor_dolar", "double"),
        "imacec_fecha": ("imacec", "fecha", "date"),
        "imacec_valor": ("imacec", "indice_imacec", "double"),
        "imacec_variacion_anual_pct": ("imacec", "variacion_anual_pct", "double"),
        "ipc_fecha": ("ipc", "fecha", "date"),
        "ipc_variacion_anual": ("ipc", "variacion_anual", "double"),
        "dolar_variacion_mom_pct": ("mom", "dolar_variacion_mom_pct", "double"),
    }
    stacked = None
    for src, df in latest.items():
        cols = [
            (F.col(f"r.{field}") if s == src else F.lit(None)).cast(dtype).alias(out)
            for out, (s, field, dtype) in fields.items()
        ]
        part = df.select("territorio", *cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("territorio").agg(*[F.max(c).alias(c) for c in fields])


def publish(df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame as a session view, replacing any earlier one."""
    df.createOrReplaceTempView(name)
    return df


def cross_territory_spread(tables: dict[str, DataFrame]) -> DataFrame:
    """Per indicator and month, the spread of month-end values across territories.

    Each territory contributes the value on its greatest stored date of the
    month (greatest value on ties); the result gives the number of
    territories, the least and greatest value and their difference, to spot
    territories that drift from the rest.
    """
    parts = []
    for name, df in tables.items():
        indicador, value = TABLE_VALUES[name]
        last = last_value_per_month(
            df.withColumn("__m", month_start("fecha")), value, "v", ("territorio", "__m")
        )
        parts.append(last.select(F.lit(indicador).alias("indicador"), "__m", "territorio", "v"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (
        stacked.groupBy("indicador", F.col("__m").alias("mes_inicio"))
        .agg(
            F.count(F.lit(1)).alias("n_territorios"),
            F.min("v").alias("min_valor"),
            F.max("v").alias("max_valor"),
        )
        .withColumn("spread", F.col("max_valor") - F.col("min_valor"))
    )


def daily_conversion_rates(uf: DataFrame, dolar: DataFrame) -> DataFrame:
    """UF and dollar value of every calendar day of a territory, without gaps.

    A day without a stored value has that of the latest earlier day, however long
    ago, and ``fecha_uf`` or ``fecha_dolar`` tell which day that was. Nothing is taken from later
    days or other territories. Of several values of a day the greatest counts; NaN is ignored.
    """
    nothing = F.lit(None).cast("double")
    rows = uf.select("territorio", "fecha", F.nanvl("valor_uf", nothing).alias("uf"), nothing.alias("dolar")).unionByName(
        dolar.select("territorio", "fecha", nothing.alias("uf"), F.nanvl("valor_dolar", nothing).alias("dolar"))
    )
    days = (
        rows.where("fecha is not null and (uf is not null or dolar is not null)")
        .groupBy("territorio", "fecha")
        .agg(F.max("uf").alias("uf"), F.max("dolar").alias("dolar"))
    )
    order = Window.partitionBy("territorio").orderBy("fecha")

    def latest(value: str) -> Column:
        return F.last(F.when(F.col(value).isNotNull(), F.struct("fecha", value)), ignorenulls=True).over(order)

    # Each stored day stands for itself and the days until the next stored one.
    until = F.coalesce(F.date_sub(F.lead("fecha").over(order), 1), F.col("fecha"))
    filled = days.select("territorio", "fecha", until.alias("until"), latest("uf").alias("u"), latest("dolar").alias("d"))
    uf_value, dolar_value = F.col("u.uf"), F.col("d.dolar")
    return filled.select("territorio", F.explode(F.sequence("fecha", "until")).alias("fecha"), "u", "d").select(
        "territorio",
        "fecha",
        uf_value.alias("valor_uf"),
        F.col("u.fecha").alias("fecha_uf"),
        dolar_value.alias("valor_dolar"),
        F.col("d.fecha").alias("fecha_dolar"),
        F.when(dolar_value != 0, uf_value / dolar_value).alias("uf_en_dolares"),
    )
