"""Removing passages that occurred in an earlier document.

Suffixes of all documents are sorted together, so that equal passages stand side
by side. Only some suffixes are needed: each passage holds an anchor, a place
that its own bytes determine, so equal passages have it at the same spot.
Anchors whose bytes occur once in the corpus are left out. Tasks sort the other
suffixes into runs and exchange them front-coded, as the length of the prefix
shared with the suffix before and the rest. A tree of losers merges the runs,
using these lengths to skip the prefixes that are known to be equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zstandard import compress, decompress

from tsindicators.llm.corpus import MIX, mix, read_corpus

ANCHOR = 24
CHUNK_BYTES = 4_000_000
CHUNK_ROWS = 60_000
RUN = ["bucket", "shared", "rest", "owners", "at", "ranks", "keys", "values"]

# Text whose suffixes come together in one group.
GROUP_BYTES = 16_000_000


def packed(values: np.ndarray | bytes) -> bytes:
    """Compressed bytes of an array, those of equal weight side by side."""
    if isinstance(values, np.ndarray):
        values = values.view(np.uint8).reshape(len(values), -1).T.tobytes() if values.ndim == 1 else values.tobytes()
    return compress(values, 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The one-dimensional array that was packed."""
    planes = np.frombuffer(decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def anchors(data: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and 48-bit hashes of the anchors of all passages of ``span`` bytes.

    The anchor of a passage is its ``ANCHOR`` bytes with the smallest hash.
    Zeros separate documents; passages do not cross them.
    """
    if len(data) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    codes, width = data.astype(np.uint64) * MIX, 1
    eight = codes
    while width < 16:
        codes = codes[:-width] * np.uint64(2 * width + 0x9E3779B1) + codes[width:]
        codes ^= codes >> np.uint64(31)
        width *= 2
        if width == 8:
            eight = codes
    codes = mix(codes[: len(data) - ANCHOR + 1] * MIX + eight[16:]) >> np.uint64(16)
    choices = span - ANCHOR + 1
    least = sliding(codes, choices, np.minimum) + np.uint64(1)
    gaps = np.concatenate([[0], np.cumsum(data == 0, dtype=np.int64)])
    least[gaps[span:] != gaps[:-span]] = 0
    edge = np.zeros(choices - 1, np.uint64)
    chosen = sliding(np.concatenate([edge, least, edge]), choices, np.maximum) == codes + np.uint64(1)
    places = np.flatnonzero(chosen)
    return places, codes[places]


class Chunk:
    """Some documents as one byte array, each followed by a gap of ``span`` zeros."""

    def __init__(self, texts: list[bytes], span: int):
        gap = b"\xff" * span
        # UTF-8 has no byte 255, so adding one makes the gaps, and nothing else, zero.
        self.data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8) + np.uint8(1)
        sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = span + np.concatenate([[0], np.cumsum(sizes + span)[:-1]])
        self.places, self.grams = anchors(self.data, span)
        self.owners = np.searchsorted(self.starts, self.places, "right") - 1


def in_chunks(batches: Iterator[pd.DataFrame], span: int) -> Iterator[tuple[pd.DataFrame, Chunk]]:
    """Rows of the batches with their texts, about ``CHUNK_BYTES`` at a time."""
    for batch in batches:
        texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
        ends = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES + np.arange(len(texts)) // CHUNK_ROWS
        for part in np.unique(ends):
            rows = np.flatnonzero(ends == part)
            yield batch.iloc[rows], Chunk(texts[rows[0] : rows[-1] + 1], span)


def shelved(keys: np.ndarray, values: np.ndarray, shelves: int) -> pd.DataFrame:
    """Values of documents on their way back to them: one row for each shelf of documents."""
    shelf = keys % shelves
    order = np.lexsort((keys, shelf))
    keys, values = keys[order], values[order]
    ends = np.searchsorted(shelf[order], np.arange(shelves + 1))
    parts = [(b, slice(ends[b], ends[b + 1])) for b in np.flatnonzero(np.diff(ends))]
    rows = [(b, packed(keys[part]), packed(values[part].ravel())) for b, part in parts]
    return pd.DataFrame(rows, columns=["shelf", "keys", "values"])


def by_document(shelf: pd.DataFrame) -> pd.DataFrame:
    """The values of each document of a shelf, packed in one row."""
    keys = np.concatenate([unpacked(k, np.int64) for k in shelf["keys"]])
    values = np.concatenate([unpacked(v, np.int64) for v in shelf["values"]]).reshape(len(keys), -1)
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    new = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ 1))
    return pd.DataFrame({"row": keys[new], "values": [packed(v.ravel()) for v in np.split(values, new[1:])]})


def list_anchors(rows: pd.DataFrame, chunk: Chunk, buckets: int) -> pd.DataFrame:
    """The anchors of a chunk by bucket of their hash, in order, as differences from the one before.

    Of an anchor that several documents of the chunk hold, only the first is
    sent to its bucket. That the anchor is repeated is known already, which goes
    out as rows marked ``known``.
    """
    order = np.lexsort((chunk.owners, chunk.grams))
    grams, owners = chunk.grams[order], chunk.owners[order]
    fresh = (np.diff(grams, prepend=grams[:1] ^ np.uint64(1)) != 0) | (np.diff(owners, prepend=-1) != 0)
    grams, owners = grams[fresh], owners[fresh]
    first = np.diff(grams, prepend=grams[:1] ^ np.uint64(1)) != 0
    counts = np.diff(np.append(np.flatnonzero(first), len(grams)))
    shared = np.repeat(counts > 1, counts)
    keys = rows["row"].to_numpy(np.int64)
    found = []
    for known, mask in ((False, first), (True, shared)):
        bucket = (grams[mask] % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        kept_grams, kept_owners = grams[mask][by_bucket], owners[mask][by_bucket]
        ends = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(ends)):
            part = slice(ends[b], ends[b + 1])
            held, index = np.unique(kept_owners[part], return_inverse=True)
            found.append((b, known, packed(keys[held]), packed(index.astype(np.uint16)), packed(np.diff(kept_grams[part], prepend=np.uint64(0)))))
    return pd.DataFrame(found, columns=["bucket", "known", "keys", "owners", "grams"])


def repeated_anchors(bucket: pd.DataFrame, shelves: int) -> pd.DataFrame:
    """The anchors of a bucket that at least two documents hold, for these documents."""
    holders, grams, known = [], [], []
    for row in bucket.itertuples():
        holders.append(unpacked(row.keys, np.int64)[unpacked(row.owners, np.uint16)])
        grams.append(np.cumsum(unpacked(row.grams, np.uint64), dtype=np.uint64))
        known.append(np.full(len(grams[-1]), row.known))
    owner, gram, sure = np.concatenate(holders), np.concatenate(grams), np.concatenate(known)
    order = np.argsort(gram, kind="stable")
    owner, gram, sure = owner[order], gram[order], sure[order]
    new = np.flatnonzero(np.diff(gram, prepend=gram[:1] ^ np.uint64(1)))
    counts = np.add.reduceat((~sure).astype(np.int64), new)
    chosen = sure | np.repeat(counts > 1, np.diff(np.append(new, len(gram))))
    return shelved(owner[chosen], gram[chosen], shelves)


def sorted_runs(rows: pd.DataFrame, chunk: Chunk, buckets: int, span: int) -> Iterator[pd.DataFrame]:
    """Front-coded sorted suffixes at the repeated anchors of a chunk, a run for each bucket.

    A suffix ends ``span`` bytes after its anchor; the bytes before the anchor follow
    in reverse and are front-coded with it. Where documents of the chunk have all of these in common, only the
    suffixes of the smallest one go on, from every place where it has them, and
    rows of negative buckets say that the others' bytes occurred before.
    """
    before = span - ANCHOR
    listed = [unpacked(g, np.uint64) for g in rows["values"]]
    wanted, owner = np.concatenate(listed), np.repeat(np.arange(len(listed)), [len(g) for g in listed])
    # One number for a document and an anchor, to look up pairs.
    mark = lambda grams, owners: mix(grams + owners.astype(np.uint64) * MIX)
    here = np.isin(mark(chunk.grams, chunk.owners), mark(wanted, owner))
    places, grams, owners = chunk.places[here], chunk.grams[here], chunk.owners[here]
    text = sliding_window_view(chunk.data, before + span)[places - before]
    ranks, keys = rows["rank"].to_numpy(np.int64), rows["row"].to_numpy(np.int64)
    at = places - chunk.starts[owners]
    whole = np.ascontiguousarray(np.concatenate([text[:, before:], text[:, before - 1 :: -1] if before else text[:, :0]], axis=1))
    bucket = (grams % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((ranks[owners], whole.view(f"S{before + span}").ravel(), bucket))
    whole, owners, at, bucket = whole[order], owners[order], at[order], bucket[order]
    if not len(whole):
        return
    same = np.ones((len(whole), before + span), bool)
    same[1:] = whole[1:] == whole[:-1]
    same[0] = False
    common = np.where(same.all(1), before + span, np.argmin(same, axis=1))
    leader = (common < before + span) | (np.diff(bucket, prepend=-1) != 0)
    lead = np.maximum.accumulate(np.where(leader, np.arange(len(whole)), 0))
    later = ranks[owners] > ranks[owners[lead]]
    if later.any():
        left = np.minimum(before, at[later])
        right = np.count_nonzero(whole[later][:, :span], axis=1)
        spans = np.stack([at[later] - left, at[later] + right], axis=1)
        known = shelved(keys[owners[later]], spans, buckets)
        yield known.assign(bucket=-1 - known["shelf"])
    whole, owners, at, bucket = whole[~later], owners[~later], at[~later], bucket[~later]
    common = common[~later]
    ends = np.searchsorted(bucket, np.arange(buckets + 1))
    columns = np.arange(before + span)
    found = []
    for b in np.flatnonzero(np.diff(ends)):
        part = slice(ends[b], ends[b + 1])
        shared = common[part].copy()
        shared[0] = 0
        rest = compress(whole[part][columns >= shared[:, None]].tobytes(), 5)
        held, index = np.unique(owners[part], return_inverse=True)
        coded = (index.astype(np.uint16), at[part].astype(np.uint32), ranks[held], keys[held])
        found.append((b, packed(shared.astype(np.uint8)), rest, *map(packed, coded)))
    yield pd.DataFrame(found, columns=RUN[:-1])


def merge(runs: list[list[int]], shared: list[list[int]], size: int) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted runs of ``size``-byte strings, given as big-endian numbers.

    ``shared`` tells how many bytes each string has in common with the one before
    in its run. Returned are, in merged order, the run of each string, its place
    in the run, and the bytes it shares with the string before. Every inner node
    of the tree keeps the loser of its match and what that has in common with
    the winner. In a match, the string that shares more with the last winner is
    smaller; bytes are looked at only where both share equally much.
    """
    count = 1
    while count < len(runs):
        count *= 2
    bits, done = 8 * size, 1 << (8 * size + 8)
    heads = [r[0] if r else done for r in runs] + [done] * (count - len(runs))
    ends = [len(r) for r in runs]
    known, places = [0] * count, [0] * count
    losers = [0] * count

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two heads that share equally much with the last winner."""
        x, y = heads[a], heads[b]
        if x > y:
            a, b = b, a
        known[b] = (bits - (x ^ y).bit_length()) >> 3 if x < done and y < done else 0
        return a, b

    level = list(range(count))
    first = count
    while len(level) > 1:
        first //= 2
        matches = [play(a, b) for a, b in zip(level[::2], level[1::2], strict=True)]
        losers[first : 2 * first] = [b for _, b in matches]
        level = [a for a, _ in matches]
    winner = level[0]
    from_run, from_place, common = [], [], []
    while heads[winner] < done:
        place = places[winner]
        from_run.append(winner)
        from_place.append(place)
        common.append(known[winner])
        places[winner] = place = place + 1
        if place < ends[winner]:
            heads[winner], known[winner] = runs[winner][place], shared[winner][place]
        else:
            heads[winner], known[winner] = done, -1
        node = (winner + count) >> 1
        while node:
            other = losers[node]
            a, b = known[winner], known[other]
            if b > a:
                losers[node], winner = winner, other
            elif a == b and a >= 0:
                winner, losers[node] = play(winner, other)
            node >>= 1
    return from_run, from_place, common


def earlier_passages(bucket: pd.DataFrame, span: int, shelves: int) -> pd.DataFrame:
    """Stretches of the suffixes of a bucket that occurred in a document with a smaller id."""
    before = span - ANCHOR
    runs, shares, lefts = [], [], bytearray()
    for row in bucket.itertuples():
        run, at, last = [], 0, b""
        shared, rest = unpacked(row.shared, np.uint8).tolist(), decompress(row.rest)
        for share in shared:
            last = last[:share] + rest[at : at + before + span - share]
            at += before + span - share
            run.append(int.from_bytes(last[:span], "big"))
            lefts += last[span:]
        runs.append(run)
        shares.append([min(share, span) for share in shared])
    from_run, from_place, common = merge(runs, shares, span)
    firsts = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
    order = firsts[np.array(from_run)] + np.array(from_place)
    left = np.frombuffer(lefts, np.uint8).reshape(-1, before)[order]
    at = np.concatenate([unpacked(a, np.uint32) for a in bucket["at"]]).astype(np.int64)[order]
    owners = [unpacked(o, np.uint16) for o in bucket["owners"]]
    docs, keys = (
        np.concatenate([unpacked(t, np.int64)[o] for t, o in zip(bucket[name], owners, strict=True)])[order]
        for name in ("ranks", "keys")
    )
    common = np.array(common)
    # Bytes from the anchor to the end of the document, up to span.
    right = np.array([span - _zeros_at_end(runs[r][p]) for r, p in zip(from_run, from_place, strict=True)])
    low, high = np.full(len(docs), -1), np.full(len(docs), -1)
    prefix = np.zeros(len(docs), np.uint64)
    for back in range(before + 1):
        if back:
            prefix = mix(prefix * MIX + left[:, back - 1])
        # Equal passages that begin ``back`` bytes before the anchor.
        group = np.cumsum(common < span - back).astype(np.uint64)
        passage = mix(group * MIX + prefix)
        by = np.argsort(passage)
        new = np.flatnonzero(np.diff(passage[by], prepend=passage[by[:1]] ^ np.uint64(1)))
        first = np.repeat(np.minimum.reduceat(docs[by], new), np.diff(np.append(new, len(by))))
        hit = np.zeros(len(docs), bool)
        hit[by] = first < docs[by]
        hit &= (at >= back) & (right >= span - back)
        low[hit & (low < 0)] = back
        high[hit] = back
    found = low >= 0
    spans = np.stack([at - high, at + span - low], axis=1)[found]
    return shelved(keys[found], spans, shelves)


def _zeros_at_end(number: int) -> int:
    return ((number & -number).bit_length() - 1) >> 3


def remove_shared_passages(docs: DataFrame, span: int = 50) -> DataFrame:
    """What is left of every document without passages of earlier documents.

    A byte is removed if it lies in ``span`` bytes that also occur in a document
    with a smaller ``doc_id``, in the documents as given. Texts are UTF-8; null
    counts as empty. One row per input row. Rows of one ``doc_id`` do not remove
    anything from each other; rows without one come after all others. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))
    # Keys without nulls need no filter, so both joins read one exchange of the texts.
    texts = docs.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("rank"),
        F.xxhash64(doc_id, text).alias("row"),
    )

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, chunk in in_chunks(batches, span):
            yield list_anchors(rows, chunk, buckets)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, chunk in in_chunks(batches, span):
            for run in sorted_runs(rows, chunk, buckets, span):
                yield run.reindex(columns=RUN)

    def merged(bucket: pd.DataFrame) -> pd.DataFrame:
        if bucket["bucket"].iloc[0] < 0:
            return bucket[["keys", "values"]].assign(shelf=-1 - bucket["bucket"])
        return earlier_passages(bucket, span, buckets)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame(
                [without(t.encode("utf-8", "surrogatepass"), s) for t, s in zip(batch["text"], batch["values"], strict=True)],
                columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    held = texts.mapInPandas(anchored, "bucket int, known boolean, keys binary, owners binary, grams binary")
    back = "shelf long, keys binary, values binary"
    repeated = held.groupBy("bucket").applyInPandas(lambda b: repeated_anchors(b, buckets), back)
    repeated = repeated.groupBy("shelf").applyInPandas(by_document, "row long, values binary")
    runs = texts.join(repeated, "row").mapInPandas(
        coded,
        "bucket long, shared binary, rest binary, owners binary, at binary, ranks binary, keys binary, "
        "values binary",
    )
    spans = runs.groupBy("bucket").applyInPandas(merged, back)
    spans = spans.groupBy("shelf").applyInPandas(by_document, "row long, values binary")
    return texts.join(spans, "row", "left").mapInPandas(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def without(text: bytes, removed: bytes | None) -> tuple[int, int, int, str]:
    """Size of a text, bytes and stretches removed, and digest of the rest."""
    parts, at, cut, count, end = [], 0, 0, 0, -1
    spans = unpacked(removed, np.int64).reshape(-1, 2).tolist() if removed is not None else []
    for a, b in sorted(spans):
        count += a > end
        if b > at:
            parts.append(text[at:a] if a > at else b"")
            cut += b - max(a, at)
            at = b
        end = max(end, b)
    parts.append(text[at:])
    return len(text), cut, count, hashlib.sha256(b"".join(parts)).hexdigest()


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of the stored documents without passages of earlier ones."""
    return remove_shared_passages(read_corpus(spark, base_dir, "documents"))
