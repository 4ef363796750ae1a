"""Special tokens at the cuts of long texts, and archives that also hold other records."""

import gzip

import pytest
from tokenizers import Tokenizer

from tsindicators.llm import bpe, warc


@pytest.mark.parametrize("size", range(40, 56))
def test_special_tokens_survive_every_cut(spark, size):
    # Text without white space, so that cuts fall where they may.
    text = "x" * 37 + "<|endoftext|>" + "ab" * 20 + "<|endoftext|><|endoftext|>" + "é" * 50
    parts = bpe.cut(text, size, ["<|endoftext|>"])
    assert "".join(parts) == text and len(parts) > 1
    assert sum(p.count("<|endoftext|>") for p in parts) == 3


def test_long_text_with_special_tokens_equals_the_library(spark):
    import hashlib

    text = ("x" * 37 + "<|endoftext|>") * 8
    ids = Tokenizer.from_file(bpe.tokenizer_path()).encode(text, add_special_tokens=False).ids
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    for size in (41, 45, 50):
        row = bpe.encode_and_decode(docs, part_chars=size).first()
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())


def test_archives_with_other_records_are_read(spark, tmp_path):
    info = warc.record({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:1>"}, b"software: made up for the test")
    asked = warc.record({"WARC-Type": "request", "WARC-Record-ID": "<urn:uuid:2>"}, b"GET / HTTP/1.1\r\n\r\n")
    plain = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>page"
    page = warc.record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:3>"}, plain)
    assert gzip.decompress(info).startswith(b"WARC/1.1")
    (tmp_path / "other.warc.gz").write_bytes(info + asked + page)
    rows = warc.read_archives(spark, str(tmp_path), ["other.warc.gz"]).collect()
    assert [(r.page_id, r.payload_bytes, r.record_type) for r in rows] == [(None, 7, "response")]
