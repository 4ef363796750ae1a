"""Economic analysis of monthly series: real prices, seasons, co-movement and forecasts.

All jobs first reduce daily or repeated rows to one value per series and calendar
month, with a partial aggregation before the shuffle. Later steps work inside one
territory, whose months are few however large the tables grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsindicators.functions.calendar import month_date, month_number
from tsindicators.functions.numeric import exact_total, is_clean_value
from tsindicators.operators.views import TABLE_VALUES, dolar_monthly, uf_month_end
from tsindicators.operators.vintage import latest_vintage

BASE_YEAR = 2018
MAX_LAG = 12
MIN_COMMON_MONTHS = 24
MIN_HISTORY = 24
HORIZON = 12


def month_values(df: DataFrame, value: str, keys: tuple[str, ...] = ("territorio",)) -> DataFrame:
    """The value ``v`` on the greatest date of each month ``k``, the greatest on ties; NaN is ignored."""
    last = F.max(F.struct("fecha", F.col(value).alias("v"))).alias("last")
    rows = df.where(is_clean_value("fecha", value))
    return rows.groupBy(*keys, month_number("fecha").alias("k")).agg(last).select(*keys, "k", "last.v")


def constant_prices(ipc: DataFrame, uf: DataFrame, dolar: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Dollar and UF of every month in money of ``base_year``, with the price index behind them.

    The index compounds the monthly rates and averages 100 over the base year. It is
    null where a month without a rate lies between the row and the base year, or in
    the base year itself. Rates of -100 or less are ignored: no price survives them.
    """
    rates = month_values(ipc.where("variacion_mensual > -100"), "variacion_mensual")
    order = Window.partitionBy("territorio").orderBy("k")
    # Consecutive months share the difference between month number and position.
    runs = rates.withColumn("run", F.col("k") - F.row_number().over(order))
    run = Window.partitionBy("territorio", "run")
    level = F.exp(F.sum(F.log1p(F.col("v") / 100)).over(run.orderBy("k")))
    in_base = F.when(F.floor(F.col("k") / 12) == base_year, F.col("level"))
    base = F.when(F.count(in_base).over(run) == 12, F.avg(in_base).over(run))
    index = runs.withColumn("level", level).select(
        "territorio", month_date("k").alias("fecha"), (F.col("level") / base * 100).alias("indice_precios")
    )
    dolar_mean = dolar_monthly(dolar).select("territorio", "fecha", "dolar_promedio")
    uf_last = uf_month_end(uf).select("territorio", F.trunc("fecha", "MM").alias("fecha"), "uf_fin_mes")
    return (
        index.join(dolar_mean, ["territorio", "fecha"], "left")
        .join(uf_last, ["territorio", "fecha"], "left")
        .select(
            "territorio",
            "fecha",
            "indice_precios",
            (F.try_divide("dolar_promedio", "indice_precios") * 100).alias("dolar_real"),
            (F.try_divide("uf_fin_mes", "indice_precios") * 100).alias("uf_real"),
        )
    )


def seasonally_adjusted_activity(imacec: DataFrame) -> DataFrame:
    """The activity index of every month without its yearly pattern.

    The trend is a centred 12-month average. A month name's seasonal factor is its mean
    ratio to the trend, scaled so that the 12 factors average 1. A territory in which a
    month name never has a trend gets no factors.
    """
    order = Window.partitionBy("territorio").orderBy("k")

    def around(first: int, last: int) -> Column:
        return F.sum("v").over(order.rangeBetween(first, last))

    whole = F.count("v").over(order.rangeBetween(-6, 6)) == 13
    trend = F.when(whole, (around(-6, -6) / 2 + around(-5, 5) + around(6, 6) / 2) / 12)
    rows = month_values(imacec, "indice_imacec").withColumn("tendencia", trend)
    ratio = F.try_divide("v", "tendencia")
    territory = Window.partitionBy("territorio")
    means = [F.avg(F.when(F.col("k") % 12 == m, ratio)).over(territory) for m in range(12)]
    factor = F.try_divide(F.get("means", F.col("k") % 12), sum(F.get("means", F.lit(m)) for m in range(12)) / 12)
    adjusted = (
        rows.withColumn("means", F.array(*means))
        .withColumn("factor_estacional", factor)
        .withColumn("adjusted", F.try_divide("v", "factor_estacional"))
    )
    before = F.max("adjusted").over(order.rangeBetween(-1, -1))
    return adjusted.select(
        "territorio",
        month_date("k").alias("fecha"),
        F.col("v").alias("indice_imacec"),
        "tendencia",
        "factor_estacional",
        F.col("adjusted").alias("indice_desestacionalizado"),
        (F.try_divide(F.col("adjusted") - before, before) * 100).alias("variacion_mensual_pct"),
    )


def monthly_changes(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Change ``x`` of every indicator of a territory against the previous calendar month.

    The consumer-price rate is a change already and is taken as it is.
    """
    series = catalog.select("serie_id", "territorio", "indicador")
    current = latest_vintage(obs).select("serie_id", "fecha", "valor").join(series, "serie_id")
    keys = ("territorio", "indicador")
    before = F.max("v").over(Window.partitionBy(*keys).orderBy("k").rangeBetween(-1, -1))
    change = F.when(F.col("indicador") == "ipc_variacion_mensual", F.col("v")).otherwise(F.col("v") - before)
    return month_values(current, "valor", keys).select(*keys, "k", change.alias("x")).where("x is not null")


def lead_lag_correlations(
    changes: DataFrame, max_lag: int = MAX_LAG, min_months: int = MIN_COMMON_MONTHS
) -> DataFrame:
    """Correlation of two indicators' changes, one of them up to ``max_lag`` months later.

    Months meet through blocks of ``max_lag`` months: one side goes to its own block and
    the two beside it, so the join has equal keys and no row travels once per lag. Every
    pair is correlated once and then read in both directions.
    """
    block = F.floor(F.col("k") / max_lag)
    near = F.explode(F.array(block - 1, block, block + 1))
    a = changes.select("territorio", near.alias("block"), F.col("indicador").alias("a"), F.col("k").alias("ka"), "x")
    b = changes.select(
        "territorio", block.alias("block"), F.col("indicador").alias("b"), F.col("k").alias("kb"), F.col("x").alias("y")
    )
    lag = F.col("kb") - F.col("ka")
    varies = (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max"))
    pairs = (
        a.join(b, ["territorio", "block"])
        .where((F.col("a") < F.col("b")) & (F.abs(lag) <= max_lag))
        .groupBy("territorio", "a", "b", lag.alias("lag"))
        .agg(
            F.count(F.lit(1)).alias("n_meses"),
            F.covar_pop("x", "y").alias("xy"),
            F.stddev_pop("x").alias("sx"),
            F.stddev_pop("y").alias("sy"),
            *(f(c).alias(f"{c}_{n}") for c in ("x", "y") for n, f in (("min", F.min), ("max", F.max))),
        )
        .where(F.col("n_meses") >= min_months)
        .withColumn("correlacion", F.when(varies, F.try_divide("xy", F.col("sx") * F.col("sy"))))
    )
    forward = F.when(F.col("lag") >= 0, F.struct(F.col("a").alias("guia"), F.col("b").alias("seguidor")))
    backward = F.when(F.col("lag") <= 0, F.struct(F.col("b").alias("guia"), F.col("a").alias("seguidor")))
    return pairs.withColumn("way", F.explode(F.array_compact(F.array(forward, backward)))).select(
        "territorio", "way.guia", "way.seguidor", F.abs("lag").cast("int").alias("rezago"), "n_meses", "correlacion"
    )


def forecast_indicators(tables: dict[str, DataFrame], horizon: int = HORIZON) -> DataFrame:
    """Forecasts from each series' latest month and from 12 months before, with the values that came.

    A forecast uses only its own series up to the origin, by a rule that fits the indicator:

    - consumer-price rates return to their mean;
    - UF and dollar go on from the last value at their mean growth;
    - the activity index repeats the same month of the year before, times the growth of the
      last three months against the same months a year earlier.

    Where a rule lacks a value, or growth has no meaning because of values of 0 or less, the last
    value is repeated. Sums are exact, so equal input gives equal forecasts.
    """
    parts = [
        month_values(df, TABLE_VALUES[name][1]).select(F.lit(name).alias("tabla"), "territorio", "k", "v")
        for name, df in tables.items()
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    series = ("tabla", "territorio")
    newest = F.col("newest")
    k, o, v = F.col("k"), F.col("o"), F.col("v")

    def mean(since: int, until: int) -> Column:
        picked = F.when(k.between(o + since, o + until), v)
        return F.try_divide(exact_total(picked), F.count(picked))

    known = k <= o
    history = (
        stacked.withColumn("newest", F.max("k").over(Window.partitionBy(*series)))
        .withColumn("o", F.explode(F.array(newest, newest - 12)))
        .where(k <= o + horizon)
        .groupBy(*series, "o")
        .agg(
            F.count(F.when(known, v)).alias("n"),
            F.try_divide(exact_total(F.when(known, v)), F.count(F.when(known, v))).alias("mean"),
            F.min(F.when(known, F.struct("k", "v"))).alias("first"),
            F.max(F.when(known, F.struct("k", "v"))).alias("last"),
            mean(-2, 0).alias("recent"),
            mean(-14, -12).alias("year_before"),
            F.map_from_entries(F.collect_list(F.when(k > o - 12, F.struct("k", "v")))).alias("near"),
        )
        .where(F.col("n") >= MIN_HISTORY)
    )
    m = o + F.col("h")
    last, first = F.col("last.v"), F.col("first.v")
    growth = F.log(last / F.when(first > 0, first)) / (F.col("last.k") - F.col("first.k"))
    trend = last * F.exp(growth * (m - F.col("last.k")))
    yearly = F.when(F.col("recent") > 0, F.col("recent")) / F.when(F.col("year_before") > 0, F.col("year_before"))
    # Beyond 12 months the same month is found by going back whole years.
    same_month = F.try_element_at("near", m - 12 * F.ceil(F.col("h") / 12))
    rule = (
        F.when(F.col("tabla") == "ipc_mensual", F.col("mean"))
        .when(F.col("tabla") == "imacec_mensual", same_month * F.coalesce(yearly, F.lit(1.0)))
        .otherwise(trend)
    )
    return history.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        *series,
        month_date("o").alias("origen"),
        month_date(m).alias("fecha"),
        F.nanvl(F.coalesce(rule, last), last).alias("pronostico"),
        F.try_element_at("near", m).alias("valor_real"),
    )
