"""Send every request of a run to the provider from Spark tasks and land the answers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tsindicators.schemas import RESPONSES
from tsindicators.sources.transport import Answer

Transport = Callable[[dict], Answer]


# Answers are handed on once their bodies hold this many characters.
PIECE_CHARS = 8_000_000


def _fetcher(transport: Transport):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows, chars = [], 0
            for req in pdf.to_dict("records"):
                status, body, error = transport(req)
                rows.append(
                    {
                        "request_id": req["request_id"],
                        "received_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                        "http_status": status,
                        "body": body,
                        "error": error,
                    }
                )
                chars += len(body or "")
                if chars >= PIECE_CHARS:
                    yield table(rows)
                    rows, chars = [], 0
            yield table(rows)

    def table(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=RESPONSES.fieldNames())
        return out.astype({"http_status": "Int32", "received_at": "datetime64[us, UTC]"})

    return fetch


def fetch_series(requests: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """One response row per request: the provider's answer or its transport error.

    Requests are hash-spread over ``partitions`` tasks (default: the
    cluster's default parallelism) and sent with the transport inside each
    task; Python runs here only for the network I/O. The result must be
    landed (written) before anything else reads it, or each action would
    call the provider again.
    """
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    req = requests.select("request_id", "serie_id", "date_start", "date_end")
    return req.repartition(n, "request_id").mapInPandas(_fetcher(transport), RESPONSES)


def record_answers(answers: DataFrame, directory: str, key: str = "request_id") -> str:
    """Write answers, one for each ``key``, for a ``RecordedTransport``; return the folder.

    A few files sorted by the key, in small row groups, serve as an index.
    """
    rows = answers.select(key, "http_status", "body", "error")
    rows.repartitionByRange(key).sortWithinPartitions(key).write.option("parquet.block.size", 1 << 20).parquet(directory)
    return directory
