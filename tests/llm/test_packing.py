"""Packed sequences hold every token once, are full, and follow the curve."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import packing
from tests.llm.rows import documents, texts


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_is_packed_once_without_padding(spark):
    tokenizer = Tokenizer.from_file(path())
    tokenizer.encode_special_tokens = True
    odd = [*texts(), "<|endoftext|> is text", "İstanbul'S\x1cΑΣ　é"]
    want = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for i, text in enumerate(odd)}
    pieces = packing.pack_documents(documents(spark, list(enumerate(odd))), path(), sequence_tokens=256).collect()
    got, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(got[p.doc_id]) and p.doc_tokens == len(want[p.doc_id])
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        got[p.doc_id] += ids
        sequences[p.sequence_id].append((p.offset, p.length))
    assert got == want
    lengths = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        lengths.append(end)
    rest = sum(map(len, want.values())) % 256
    assert sorted(n for n in lengths if n < 256) == [1 << b for b in range(8) if rest >> b & 1]


def test_repeated_rows_and_rows_without_id_are_packed_one_by_one(spark):
    # Made-up documents, most of them copies, which share one place on the curve.
    docs = spark.createDataFrame([(None, "same text")] * 300 + [(1, "same text")] * 20 + [(2, None)], "doc_id long, text string")
    pieces = packing.pack_documents(docs, path(), sequence_tokens=64)
    assert sum(p.length for p in pieces.collect()) == 320 * 3 + 1
    assert packing.pack_documents(docs.limit(0), path()).count() == 0
