"""Fingerprint groups against brute force over small made-up texts."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tsindicators.llm import fingerprints as fp


def expected_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    size = min(3, len(words))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks):
    """The smallest id that links reach, for each id; equal and near fingerprints are linked."""
    roots = {i: i for i, _ in marks}
    for i, a in marks:
        for j, b in marks:
            if i < j and (a ^ b).bit_count() <= 3 and roots[i] != roots[j]:
                low, high = sorted((roots[i], roots[j]))
                roots = {k: low if r == high else r for k, r in roots.items()}
    return roots


def test_words_that_differ_in_one_bit_share_a_key():
    starts, codes = fp.golay_keys()
    sets = np.zeros((1 << 16, 6), np.int64) - 1
    for k in range(6):
        has = starts[1:] - starts[:-1] > k
        sets[has, k] = codes[starts[:-1][has] + k]
    for bit in range(16):
        other = sets[np.arange(1 << 16) ^ (1 << bit)]
        shared = (sets[:, :, None] == other[:, None, :]) & (sets[:, :, None] >= 0)
        assert shared.any(axis=(1, 2)).all()


def test_documents_equal_brute_force(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = [None, "", " \n", "One", "one two", "ONE two\tthree", "long " * 20_000, "é ü 中文 x"]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    rows = [(i + 5, t, -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[0], rows[-1]], "doc_id long, text string, component_id int").repartition(5)
    marks = {i: expected_fingerprint(t) for i, t, _ in rows}
    roots = groups(list(marks.items()))
    got = fp.fingerprint_groups(docs).collect()
    assert len(got) == len(rows) + 2
    assert {tuple(r) for r in got} == {(i, f"{m:016x}", roots[i]) for i, m in marks.items()}
    assert 5 < len(set(roots.values())) < len(rows) - 20
    without_ids = fp.fingerprint_groups(docs.selectExpr("if(doc_id = 5, null, doc_id) doc_id", "text")).where("doc_id is null")
    assert {r.component_id for r in without_ids.collect()} == {6}
    assert fp.fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [4, 4096])
def test_every_near_pair_is_found(spark, monkeypatch, crowd):
    monkeypatch.setattr(fp, "CROWD", crowd)
    rng = random.Random(3)
    bits = {rng.getrandbits(64) for _ in range(60)}
    for b in list(bits)[:40]:
        for _ in range(4):
            bits.add(b ^ sum(1 << p for p in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4]))))
    crowded = rng.getrandbits(64)
    bits |= {crowded ^ (v << 20) for v in range(0, 64, 3)}
    marks = list(enumerate(sorted(bits)))
    table = spark.createDataFrame([(n, int(np.uint64(b).view(np.int64))) for n, b in marks], "node long, bits long")
    # Links may join fingerprints that are only near over others, so groups are compared.
    links = [(r.a, r.b) for r in fp.near_links(table).distinct().collect()]
    value = dict(marks)
    roots = dict(zip(value, value, strict=True))
    for a, b in links:
        low, high = sorted((roots[a], roots[b]))
        roots = {k: low if r == high else r for k, r in roots.items()}
    assert roots == groups(marks)
