"""SQL fragments shared by the oracle statements (plain SQL over the stored tables)."""

CLEAN = "fecha IS NOT NULL AND valor IS NOT NULL AND NOT isnan(valor)"

DOWNLOAD = "serie_id, run_id, descargado_en"


def round_even(expr: str, places: int) -> str:
    """Half-to-even rounding after scaling in double, -0 written as 0."""
    scale = 10**places
    return (
        f"(CASE WHEN isinf({expr}) OR isnan({expr}) THEN {expr} "
        f"ELSE round_even(({expr}) * {scale}.0, 0) / {scale}.0 + 0.0 END)"
    )


def pct(value: str, base: str, places: int) -> str:
    """(value / base - 1) * 100 rounded; IEEE infinities and NaN on a zero base."""
    return (
        f"(CASE WHEN {base} IS NULL OR {value} IS NULL THEN NULL "
        f"WHEN {base} = 0 THEN (CASE WHEN {value} > 0 THEN 'inf'::DOUBLE "
        f"WHEN {value} < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END) "
        f"ELSE {round_even(f'({value} / {base} - 1) * 100.0', places)} END)"
    )


def month_name(d: str) -> str:
    """English month name from a fixed list, independent of locale."""
    names = ", ".join(
        f"'{m}'"
        for m in (
            "January",
            "February",
            "March",
            "April",
            "May",
            "June",
            "July",
            "August",
            "September",
            "October",
            "November",
            "December",
        )
    )
    return f"([{names}])[month({d})]"


def utc_day(ts: str) -> str:
    """UTC calendar date of a timestamp."""
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def month_values(table: str, value: str, where: str = "true", keys: str = "territorio") -> str:
    """Value ``v`` on the greatest date of each month ``k`` (months since year 0), without NaN."""
    return (
        f"SELECT {keys}, year(fecha) * 12 + month(fecha) - 1 AS k, arg_max({value}, (fecha, {value})) AS v "
        f"FROM {table} WHERE {value} IS NOT NULL AND NOT isnan({value}) AND {where} GROUP BY ALL"
    )
