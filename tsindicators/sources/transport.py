"""Transports that send one request to the series provider and return its answer.

A transport is a picklable callable ``(request: dict) -> (http_status, body,
error)``: executors call it from inside Spark tasks. Credentials live only in
the transport object, never in DataFrame columns, plans or error text.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow.dataset as ds
import pyarrow.fs as pafs

Answer = tuple[int | None, str | None, str | None]


def _scrub(text: str, secrets: tuple[str, ...]) -> str:
    for s in secrets:
        if s:
            text = text.replace(s, "***")
            text = text.replace(urllib.parse.quote(s, safe=""), "***")
    return text


@dataclass(frozen=True)
class HttpTransport:
    """GET one series and date range from the provider's web service.

    One request per series and range, a fixed timeout and no retry; a
    transport failure becomes the answer's ``error`` text with credentials
    removed.
    """

    url: str
    user: str = field(repr=False, default="")
    password: str = field(repr=False, default="")
    timeout: float = 30.0

    def __call__(self, request: dict) -> Answer:
        params = {
            "user": self.user,
            "pass": self.password,
            "firstdate": str(request["date_start"]),
            "lastdate": str(request["date_end"]),
            "timeseries": request["serie_id"],
            "function": "GetSeries",
            "cbFunctionType": "GetSeries",
            "format": "json",
        }
        target = f"{self.url}?{urllib.parse.urlencode(params)}"
        secrets = (self.user, self.password)
        try:
            with urllib.request.urlopen(target, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, _scrub(f"{exc.code} {exc.reason}", secrets)
        except Exception as exc:  # timeouts, DNS, TLS: recorded as the answer's error
            return None, None, _scrub(f"{type(exc).__name__}: {exc}", secrets)


@lru_cache(maxsize=4)
def _recordings(directory: str) -> ds.Dataset:
    """Recorded answers as this process reads them, with what it has learned about their files."""
    uri = f"/{directory[5:].lstrip('/')}" if directory.startswith("file:") else directory
    fs, root = pafs.FileSystem.from_uri(uri)
    return ds.dataset(root, filesystem=fs, format="parquet")


@dataclass(frozen=True)
class RecordedTransport:
    """Replay answers recorded earlier (see ``record_answers``).

    ``key`` names the field of a request that its answer was recorded under. The
    recordings are sorted by it, so only the part of a file that may hold an answer is
    read. ``directory`` may be any URI Arrow can open (local, HDFS, S3, GCS). A request with no
    recording gets a transport error, as an unreachable provider would give.
    """

    directory: str
    key: str = "request_id"

    def __call__(self, request: dict) -> Answer:
        mine = ds.field(self.key) == request[self.key]
        found = _recordings(self.directory).to_table(["http_status", "body", "error"], filter=mine).to_pylist()
        return tuple(found[0].values()) if found else (None, None, "no recorded answer")
