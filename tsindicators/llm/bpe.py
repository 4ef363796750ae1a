"""Byte-level BPE encoding and decoding of whole texts.

Texts are encoded piece by piece, a piece being a word with the white space
before it: no token reaches across such a border, so every distinct piece is
encoded once per task. Text without any border is encoded by halves that are
then joined: a window around the join is encoded again, and grows until its
outer tokens are those of the halves. Long documents are cut into parts that
different tasks encode and are joined in the same way.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.llm.corpus import read_corpus

TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level tokenizers split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Characters with the Unicode property White_Space.
SPACES = "\t\n\x0b\x0c\r \x85\xa0  -     　"
PIECES = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
BROAD_GAP = re.compile(f" [{SPACES}]* ")
BORDER = re.compile(f"[^{SPACES}](?=[{SPACES}])")


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Bpe(dict):
    """A byte-level tokenizer; as a dict, the ids of each piece as packed unsigned integers.

    Ids are those that the tokenizer file defines: merges are ranked by id.
    Special tokens of the file are recognised inside texts.
    """

    def __init__(self, path: str, leaf: int = 512, limit: int = 400_000):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = [vocab[_pair(m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: merges are not ranked by id")
        self.tokens = {i: bytes(map(letters.__getitem__, t)) for t, i in vocab.items()}
        self.model = tiktoken.Encoding(
            os.path.basename(path),
            pat_str=SPLIT,
            mergeable_ranks={t: i for i, t in self.tokens.items()},
            special_tokens=special,
        )
        self.tokens |= {i: t.encode() for t, i in special.items()}
        self.decimal = list(map(str, range(max(self.tokens) + 1)))
        self.special = special
        self.dtype = np.dtype(np.uint16 if max(self.tokens) < 65536 else np.uint32)
        self.leaf, self.limit = leaf, limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        found = array(self.dtype.char, self.encode_piece(piece)).tobytes()
        if len(piece) < 64:
            self[piece] = found
        return found

    def _plain(self, text: str) -> list[int]:
        for token in self.special:
            if token in text:
                return self.model.encode(text, allowed_special="all")
        return self.model.encode_ordinary(text)

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of text without a border, by halves if it is longer than a leaf."""
        if len(piece) <= self.leaf or any(t in piece for t in self.special):
            return self._plain(piece)
        middle = len(piece) // 2
        return self.join(self.encode_piece(piece[:middle]), self.encode_piece(piece[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two encoded texts as one text.

        Neighbouring tokens of a BPE encoding fit together wherever they stand,
        so once the window begins with the left half's token and ends with the
        right half's, all of the rest stays as it is.
        """
        size = 4
        while True:
            a, b = min(size, len(left)), min(size, len(right))
            if a == len(left) and b == len(right):
                return self._plain(self.text([*left, *right]))
            try:
                window = b"".join(map(self.tokens.__getitem__, left[len(left) - a :] + right[:b])).decode("utf-8")
            except UnicodeDecodeError:  # a token border inside a character
                size += 1
                continue
            new = self._plain(window)
            fits_left = a == len(left) or (new[0] == left[-a] and window[0] != "'")
            if fits_left and (b == len(right) or new[-1] == right[b - 1]):
                return left[: len(left) - a] + new + right[b:]
            size *= 2

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for null."""
        if not text:
            return np.empty(0, self.dtype)
        if BROAD_GAP.search(text):
            packed = map(self.__getitem__, PIECES.findall(text))
        else:
            first, *rest = text.split(" ")
            packed = [self[first] if first else b"", *[self[" " + word] for word in rest]]
        return np.frombuffer(b"".join(packed), self.dtype)

    def text(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def _pair(merge: str | list[str]) -> str:
    return merge.replace(" ", "", 1) if isinstance(merge, str) else "".join(merge)


@lru_cache(maxsize=1)
def load(path: str) -> Bpe:
    """The tokenizer of a file, kept for the tasks of one Python worker."""
    return Bpe(path)


def cut(text: str, size: int, special: Iterable[str] = ()) -> list[str]:
    """Parts of about ``size`` characters, cut at a border near their end where there is one.

    Special tokens are never cut.
    """
    parts, at = [], 0
    while len(text) - at > size:
        end = at + size
        near = [m.end() for m in BORDER.finditer(text, max(at + 1, end - 1000), end)]
        end = near[-1] if near else end
        for token in special:
            found = text.find(token, max(at, end - len(token) + 1), end + len(token) - 1)
            if 0 <= found < end:
                end = found if found > at else found + len(token)
        parts.append(text[at:end])
        at = end
    return [*parts, text[at:]]


def _digests(bpe: Bpe, ids: np.ndarray) -> tuple[int, str, str]:
    """Number of ids, digest of the ids and digest of the text decoded from them."""
    listed = ids.tolist()
    decoded = bpe.text(listed).encode("utf-8")
    decimal = ",".join(map(bpe.decimal.__getitem__, listed)).encode()
    return len(listed), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(decoded).hexdigest()


DIGESTS = ["n_tokens", "ids_sha256", "decoded_sha256"]


def encode_and_decode(docs: DataFrame, path: str | None = None, part_chars: int = 200_000) -> DataFrame:
    """Encode every text, decode the ids again, and return the digests of both.

    One row per input row, repeated rows included; a null text counts as empty.
    Texts over ``part_chars`` characters are cut, and their parts spread over
    the tasks. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    file = tokenizer_path(path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > part_chars, F.lit(False))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(file)
        for batch in batches:
            out = pd.DataFrame([_digests(bpe, bpe.encode(t)) for t in batch["text"]], columns=DIGESTS)
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        special = load(file).special
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                found = cut(text, part_chars, special)
                borders = [False, *(bool(BORDER.match(a[-1] + b[0])) for a, b in zip(found, found[1:], strict=False))]
                yield pd.DataFrame({"row": row, "doc_id": doc_id, "part": range(len(found)), "text": found, "border": borders})

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(file)
        for batch in batches:
            ids = [bpe.encode(t).astype(np.uint32).tobytes() for t in batch["text"]]
            yield batch[["row", "doc_id", "part", "border"]].assign(ids=ids)

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        bpe = load(file)
        group = group.sort_values("part")
        sides = [(np.frombuffer(i, np.uint32).tolist(), b) for i, b in zip(group["ids"], group["border"], strict=True)]
        while len(sides) > 1:
            pairs = [
                (left + right if border else bpe.join(left, right), first)
                for (left, first), (right, border) in zip(sides[::2], sides[1::2], strict=False)
            ]
            sides = pairs + (sides[-1:] if len(sides) % 2 else [])
        row = _digests(bpe, np.array(sides[0][0], np.uint32))
        return pd.DataFrame([(group["doc_id"].iloc[0], *row)], columns=["doc_id", *DIGESTS])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    numbered = texts.where(is_long).withColumn("row", F.monotonically_increasing_id())
    spread = numbered.mapInPandas(parts, "row long, doc_id long, part int, text string, border boolean").repartition("row", "part")
    long_texts = (
        spread.mapInPandas(encoded, "row long, doc_id long, part int, ids binary, border boolean")
        .groupBy("row")
        .applyInPandas(joined, schema)
    )
    return texts.where(~is_long).mapInPandas(whole, schema).unionAll(long_texts)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every stored document."""
    return encode_and_decode(read_corpus(spark, base_dir, "documents"))
