"""Landed provider responses: classification, typed observations and quarantine.

Each body is parsed into Spark's binary VARIANT, so telling a JSON null
``Obs`` from an absent one, or a string value from a bare number, needs no
second parse and no Python. A response landed twice counts once: its copies
give identical item rows (an item is fixed by its request and position),
which are dropped after parsing, so raw bodies are never shuffled. A bad
body only ever affects its own request.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsindicators.functions.parsing import parse_day_first_date, parse_decimal_text

OK, EMPTY, ERROR, MISSING = "ok", "empty", "error", "missing"


# A text that no body holds.
AFTER_BODY = uuid.uuid4().hex


def _obs_variant(body: Column) -> Column:
    """``Series.Obs`` of a body as a variant: SQL null unless Series is an object holding Obs.

    The parser stops after the first value. So the body is parsed as the first of
    two elements: only if it is one whole value is the second where it belongs.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{AFTER_BODY}"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == F.lit(AFTER_BODY)
    return F.when(whole, F.try_variant_get(pair, "$[0].Series.Obs", "variant"))


def _judged(responses: DataFrame) -> DataFrame:
    """Every landed response row with its status and its items, parsed once.

    'error': transport failure, status other than 200, no body, a body that
    is not one JSON object, no object member ``Series`` or no member ``Obs``
    in it; 'empty': ``Obs`` is JSON null or an empty array; 'ok' otherwise.
    """
    usable = F.coalesce((F.col("http_status") == 200) & F.col("body").isNotNull(), F.lit(False))
    obs, items = F.col("__obs"), F.col("__items")
    status = (
        F.when(obs.isNull(), F.lit(ERROR))
        .when(F.is_variant_null(obs) | (F.size(items) == 0), F.lit(EMPTY))
        .when(items.isNotNull(), F.lit(OK))
        .otherwise(F.lit(ERROR))
    )
    return (
        responses.select("request_id", "received_at", F.when(usable, _obs_variant(F.col("body"))).alias("__obs"))
        .withColumn("__items", F.try_variant_get("__obs", "$", "array<variant>"))
        .select("request_id", "received_at", status.alias("status"), items.alias("items"))
    )


def classify(responses: DataFrame) -> DataFrame:
    """Status of every landed response row: 'ok' with its number of items, 'empty' or 'error'."""
    n_items = F.when(F.col("status") == OK, F.size("items").cast("bigint")).when(
        F.col("status") == EMPTY, F.lit(0).cast("bigint")
    )
    return _judged(responses).select("request_id", "received_at", "status", n_items.alias("n_items"))


def response_status(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Status of every request: its landed answer's class, or 'missing'."""
    landed = classify(responses).groupBy("request_id").agg(
        F.max(F.struct("status", "n_items")).alias("r")
    )
    return requests.join(landed, "request_id", "left").select(
        "request_id",
        "serie_id",
        F.coalesce(F.col("r.status"), F.lit(MISSING)).alias("status"),
        F.col("r.n_items").alias("n_items"),
    )


def answer_items(responses: DataFrame) -> DataFrame:
    """Every response with its status, and its items with their raw text and parsed fields.

    A response without items is one row without a position. ``value_text`` is a JSON
    string's content, a number's JSON text, or null; only strings are parsed as values.
    """
    exploded = _judged(responses).select(
        "request_id", "received_at", "status", F.posexplode_outer("items").alias("pos", "item")
    )
    value = F.try_variant_get("item", "$.value", "variant")
    kind = F.schema_of_variant(value)
    is_string = kind == F.lit("STRING")
    # Numbers keep their JSON form: integers as written, fractions as a double.
    fractional = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    integral = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    value_text = (
        F.when(is_string | integral, F.try_variant_get(value, "$", "string"))
        .when(fractional, F.try_variant_get(value, "$", "double").cast("string"))
        .when(value.isNotNull() & ~F.is_variant_null(value), F.to_json(value))
    )
    parsed = exploded.select(
        "request_id",
        "received_at",
        "status",
        "pos",
        F.try_variant_get("item", "$.indexDateString", "string").alias("date_text"),
        value_text.alias("value_text"),
        is_string.alias("__is_string"),
    )
    # Copies of a landed response are identical, so (request_id, pos) fixes
    # every other column: a plain distinct drops the copies with a hash
    # aggregation on each executor before the shuffle, while items repeated
    # inside one response stay apart by their position.
    return (
        parsed.distinct()
        .withColumn("fecha", parse_day_first_date("date_text"))
        .withColumn(
            "valor",
            F.when(F.col("__is_string"), parse_decimal_text("value_text")),
        )
        .drop("__is_string")
    )


def response_items(responses: DataFrame) -> DataFrame:
    """Every ``Obs`` item of every 'ok' response, with its raw text and parsed fields."""
    return answer_items(responses).where(F.col("pos").isNotNull()).drop("status")


def observations_from_items(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Typed observations of parsed items whose date and value both parse."""
    req = requests.select("request_id", "run_id", "serie_id")
    return (
        items.where(F.col("fecha").isNotNull() & F.col("valor").isNotNull())
        .join(req, "request_id")
        .select(
            "request_id",
            "run_id",
            "serie_id",
            "fecha",
            "valor",
            F.col("received_at").alias("descargado_en"),
        )
    )


def rejected_from_items(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Parsed items whose date or value does not parse, with the reason."""
    bad_date, bad_value = F.col("fecha").isNull(), F.col("valor").isNull()
    reason = (
        F.when(bad_date & bad_value, F.lit("bad_both"))
        .when(bad_date, F.lit("bad_date"))
        .otherwise(F.lit("bad_value"))
    )
    return (
        items.where(bad_date | bad_value)
        .join(requests.select("request_id", "serie_id"), "request_id")
        .select("request_id", "serie_id", "date_text", "value_text", reason.alias("reason"))
    )


def parse_observations(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Typed observations of every item whose date and value parse, with request lineage."""
    return observations_from_items(response_items(responses), requests)


def rejected_items(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Items of 'ok' responses whose date or value does not parse, with the reason."""
    return rejected_from_items(response_items(responses), requests)


def items_outside_request_range(parsed: DataFrame, requests: DataFrame) -> DataFrame:
    """Parsed rows dated outside their request's inclusive range ('before' wins)."""
    rng = requests.select("request_id", "date_start", "date_end")
    before, after = F.col("fecha") < F.col("date_start"), F.col("fecha") > F.col("date_end")
    return (
        parsed.join(rng, "request_id")
        .where(before | after)
        .select(
            "request_id",
            "serie_id",
            "fecha",
            "valor",
            "date_start",
            "date_end",
            F.when(before, F.lit("before")).otherwise(F.lit("after")).alias("side"),
        )
    )


def extract_panel(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parsed rows of catalog series (exact codes), tagged with the catalog indicator."""
    return parsed.join(catalog.select("serie_id", "indicador"), "serie_id").select(
        "fecha", "valor", "serie_id", "descargado_en", "indicador"
    )


def extract_status(requests: DataFrame, responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Outcome of every request of an extraction: ok, empty, error, missing or unknown_series."""
    known = catalog.select("serie_id", F.lit(True).alias("__known"))
    return (
        response_status(requests, responses)
        .join(known, "serie_id", "left")
        .select(
            "request_id",
            "serie_id",
            F.when(F.col("__known").isNull(), F.lit("unknown_series"))
            .otherwise(F.col("status"))
            .alias("status"),
            "n_items",
        )
    )


def failed_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests to send again: no usable answer landed ('missing' or 'error')."""
    status = response_status(requests, responses).select("request_id", "status")
    return (
        requests.join(status, "request_id")
        .where(F.col("status").isin(MISSING, ERROR))
        .select("request_id", "run_id", "serie_id", "date_start", "date_end", "status")
    )
