"""Finding credentials in texts, and linking parts that are weak alone.

Three patterns are reported wherever they match. Other strings, such as an
account name, an opaque string or a service address, occur in harmless text
as well; they are reported only where complementary parts lie close together,
found by joining the stretches of text around them.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.llm.corpus import read_corpus

# Kinds of spans in the order that breaks ties. The first three stand alone.
KINDS = ("assign", "access", "hex", "identifier", "opaque", "endpoint")

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
IDENTIFIER = re.compile(
    r"""\b(?i:user(?:_?name|_?id)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""",
    re.ASCII,
)
OPAQUE = re.compile(r"(?<![\w+/=-])(?=[\w+/-]*\d)(?=[\w+/-]*[A-Za-z])[\w+/-]{20,}={0,2}", re.ASCII)
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]{4,}""")

Span = tuple[int, int, int]


def _near(span: Span, starts: list[int], reach: int) -> bool:
    """Whether one of ``starts`` lies within ``reach`` characters of ``span``."""
    return bisect_left(starts, span[0] - reach) < bisect_right(starts, span[1] + reach)


def linked_parts(text: str, found: list[Span], reach: int) -> list[Span]:
    """Weak parts with their complements nearby: identifiers with secrets, and endpoints of such pairs."""
    names = [(m.start(), m.end(), 3) for m in IDENTIFIER.finditer(text)] if "=" in text or ":" in text else []
    accounts = sorted(names + [s for s in found if s[2] == 1])
    if not accounts:
        return []
    opaque = [(m.start(), m.end(), 4) for m in OPAQUE.finditer(text)]
    keys = sorted(opaque + [s for s in found if s[2] in (0, 2)])
    key_starts, account_starts = [s[0] for s in keys], [s[0] for s in accounts]
    pairs = [s for s in accounts if _near(s, key_starts, reach)]
    pairs += [s for s in keys if _near(s, account_starts, reach)]
    pairs.sort()
    pair_starts = [s[0] for s in pairs]
    hosts = [(m.start(), m.end(), 5) for m in ENDPOINT.finditer(text)] if pairs else []
    weak = [s for s in pairs if s[2] > 2] + [s for s in hosts if _near(s, pair_starts, reach)]
    taken = sorted(found)
    ends = [s[0] for s in taken]
    kept = []
    for s in weak:
        k = bisect_left(ends, s[1])
        if not (k and taken[k - 1][1] > s[0]):
            kept.append(s)
    return kept


def find_spans(text: str | None, reach: int = 200) -> list[Span]:
    """All reported spans (start, end, kind) of a text, by start and kind; code points, end exclusive."""
    if not text:
        return []
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found + linked_parts(text, found, reach), key=lambda s: (s[0], s[2]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Credential spans of every document: counts per kind, a digest and the spans as text.

    One row per input row, repeated rows included. A null or empty text has no
    spans. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_spans(text, reach)
                base = [s for s in spans if s[2] < 3]
                count = [sum(s[2] == k for s in base) for k in range(3)]
                rows.append((*count, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(scan, schema)


def mask_secrets(docs: DataFrame, mask: str = "[removed]", reach: int = 200) -> DataFrame:
    """The documents with every reported span replaced by ``mask``; all columns stay.

    Overlapping spans become one mask. A null text stays null.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            parts, at = [], 0
            for a, b, _ in find_spans(text, reach):
                if a >= at:
                    parts += [text[at:a], mask]
                at = max(at, b)
            return "".join([*parts, text[at:]]) if parts else text

        return texts.map(clean, na_action="ignore")

    return docs.withColumn("text", masked("text"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credential spans of every stored document."""
    return scan_secrets(read_corpus(spark, base_dir, "documents"))
