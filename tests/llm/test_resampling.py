"""Scores and draws against runs that are built and hashed as text."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from quarry.llm import resampling
from tests.llm.rows import documents, texts

LOWER = {i: i + 32 for i in range(65, 91)}


def runs(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_crcs_of_runs_follow_from_those_of_prefixes(monkeypatch, block):
    monkeypatch.setattr(resampling, "SCAN_BLOCK", block)
    for text in [*map(str, texts()), "a" * 300 + " b " + "c" * 70_000 + " d"]:
        got = [int(crc) for block in resampling.run_crcs(text) for crc in block]
        assert Counter(got) == Counter(runs(text))


def test_draw_follows_the_weights(spark):
    docs, target = documents(spark), documents(spark, list(enumerate(["The river, the STONE.", None, "tree river der Baum"])))
    corpus = Counter(crc % 10_000 for text in texts() for crc in runs(text))
    aimed = Counter(crc % 10_000 for text in ("The river, the STONE.", "tree river der Baum") for crc in runs(text))
    total, wanted = corpus.total() + 10_000, aimed.total() + 10_000
    want, long = {}, []
    for i, text in enumerate(texts()):
        found = [crc % 10_000 for crc in runs(text)]
        weight = sum(math.floor(1000 * math.log((aimed[b] + 1) * total / ((corpus[b] + 1) * wanted))) for b in found)
        uniform = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        want[i] = (len(found), weight, score)
        if len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))) >= 20:
            long.append((-score, i))
    ranks = {i: rank for rank, (_, i) in enumerate(sorted(long)[: len(long) * 30 // 100], 1)}
    got = resampling.resample(docs, target, percent=30, carried=["hash", "text"]).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in got} == want
    assert {r.doc_id: r.rank for r in got if r.rank} == ranks and len(ranks) > 5
    assert all(r.text == texts()[r.doc_id] for r in got)


def test_odd_tables(spark):
    docs = documents(spark)
    twice = docs.unionByName(docs).unionByName(docs.selectExpr("CAST(NULL AS LONG) AS doc_id", *docs.columns[1:]))
    got = resampling.resample(twice, docs.limit(0)).collect()
    drawn = sorted(r["rank"] for r in got if r["rank"])
    assert len(got) == twice.count() and drawn == list(range(1, len(drawn) + 1))
    assert resampling.resample(docs.limit(0), docs).count() == 0
