"""Each corpus operator against a plain version of the same rule, on small rows with oddities."""

from __future__ import annotations

import itertools
import os
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from quarry.llm import chat, language, mixing, neighbours, quality, tokens, weighted_fingerprints
from quarry.llm.line_dedup import dedup_lines
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.llm.simhash import near_duplicates
from tests.llm.rows import documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def test_shared_lines_stay_in_the_last_document_only(spark):
    got = {r.doc_id: r for r in dedup_lines(documents(spark)).collect()}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in enumerate(texts()):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and max(holders[key(line)]) != i
    for i, text in enumerate(texts()):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(i, line)]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r.n_dropped for r in got.values()) > 5


def test_rows_with_one_id_lose_only_their_own_lines(spark):
    # Made-up documents: two versions of one id, of which only the first has the shared line.
    notice = "This made-up notice is long enough to count as a line."
    rows = [(i, f"{i}\n{notice}") for i in range(2, 9)] + [(1, f"first\n{notice}"), (1, "second\nstays")]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.text for r in got if r.doc_id == 1} == {"first", "second\nstays"}


def test_rows_without_id_and_of_one_size_are_mixed_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 500)
    plain = mixing.bucket_rounding
    folder = tempfile.mkdtemp()

    def watched(*args, **last):
        settle = plain(*args, **last)

        def noted(table):
            open(f"{folder}/{table.num_rows}", "w").close()
            return settle(table)

        return noted

    monkeypatch.setattr(mixing, "bucket_rounding", watched)
    docs = spark.range(6000).selectExpr("CAST(NULL AS LONG) AS doc_id", "'two words' AS text", "IF(id % 4 = 0, 'a', 'b') AS source")
    docs = docs.withColumn("name", F.col("source"))
    mixed = mixing.mix_sources(docs, carried=["name"]).groupBy("name").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    largest = max(map(int, os.listdir(folder)))
    assert largest < 1000 and all(abs(r.taken - r.target) <= 2 for r in mixed)


def test_near_duplicates_match_all_pairs(spark):
    rows = texts()
    prints = []
    for text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        for a, b in itertools.combinations(range(len(rows)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(spark)).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_links_of_up_to_three_bits_are_found_wherever_the_bits_lie():
    from quarry.llm.simhash import VARIANTS, close_links

    rng = np.random.default_rng(3)
    for bits in [(0, 1, 2), (15, 16, 63), (1, 17, 33), (5, 6, 40), (62,), (3, 60)]:
        a = int(rng.integers(0, 2**63))
        b = a ^ sum(1 << bit for bit in bits)
        prints = np.repeat(np.array([a, b, int(rng.integers(0, 2**63))], np.uint64), len(VARIANTS)).view(np.int64)
        found = close_links(prints, np.tile(np.arange(len(VARIANTS)), 3))
        assert {int(found["a"].view(np.uint64)[0]), int(found["b"].view(np.uint64)[0])} == {a, b}
        assert len(found["a"]) == 1


def test_tokens_match_the_tokenizer_library_and_decode_to_the_text(spark):
    path = tokens.multilingual_ranks()
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=tokens.read_ranks(path), special_tokens={})
    rows = tokens.decode_tokens(tokens.encode_texts(documents(spark), path), path).collect()
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode() and row.n_tokens == len(row.token_ids) // 4
    assert len(rows) == len(texts())


def test_repeated_passages_match_a_comparison_of_all_windows(spark):
    got = {r.doc_id: r for r in remove_repeated_passages(documents(spark)).collect()}
    seen, removed = set(), 0
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(gone), kept)
        removed += len(gone)
    assert removed > 100


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 90)) for i in range(400)]
    got = mixing.mix_sources(documents(spark, rows)).collect()
    assert sorted(got) == sorted(mixing.mix_sources(documents(spark, rows).repartition(5)).collect())
    assert {r.doc_id: r.size for r in got} == {i: 1 + i * 37 % 90 for i, _ in rows}
    taken, targets = Counter(), {}
    for r in got:
        source = ("s1", "s2", None, "s1")[r.doc_id % 4]
        taken[source] += r.taken
        targets[source] = r.target
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in got))
    assert all(abs(taken[s] - targets[s]) <= 2 for s in targets)


def test_full_sources_pass_their_share_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert got == pytest.approx({"a": 30, "b": 380, None: 190})


def test_fingerprints_estimate_weighted_likeness():
    sampler = weighted_fingerprints.WeightedSampler(words=1, samples=4000)
    a, b = "x x x y z", "x y y w"
    one, two = Counter(a.split()), Counter(b.split())
    expected = sum((one & two).values()) / sum((one | two).values())
    assert weighted_fingerprints.likeness(sampler.signature(a), sampler.signature(b)) == pytest.approx(expected, abs=0.04)


def test_every_document_is_compared_with_the_next(spark):
    rows = texts()
    got = {r.doc_id: r for r in weighted_fingerprints.compare_with_next(documents(spark)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)] or ""
        cut = len(text) // 4
        assert got[i].edited_text == text[: len(text) - cut] + after[:cut] and got[i].n_chars == len(text)
    assert got[3].fingerprint == got[4].fingerprint and got[3].near_next == 1


def test_quality_is_learned_from_good_and_unlabelled_text(spark):
    good = lambda i: " ".join(f"Word{i * k % 7}, plain words follow." for k in range(5))
    bad = lambda i: " ".join(f"|| W%%{i * k % 7} $$" for k in range(12))
    docs = documents(spark, [(i, bad(i) if i % 4 == 0 else good(i)) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert min(scores[i] for i in range(400) if i % 4) > 0.7 > 0.5 > max(scores[i] for i in range(0, 400, 4))


def test_nearest_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(1500, 8)).astype(np.float32)
    base[:300] = base[0]  # one vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest_vectors(vectors, vectors.vec_id % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    scores, found = base.astype(float) @ base.T.astype(float), 0
    for q in range(0, 1500, 20):
        scores[q, q] = -np.inf
        found += len(set(got[q]) & set(np.lexsort((np.arange(1500), -scores[q]))[:20].tolist()))
        assert len(got[q]) == 20
    assert set(got) == set(range(0, 1500, 20)) and found >= 0.9 * 20 * len(got)


def test_neighbours_are_found_among_very_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 100)
    base = np.random.default_rng(4).normal(size=(30_000, 64)).astype(np.float32)
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(base)), "embedding": list(base)}))
    got = defaultdict(set)
    for r in neighbours.nearest_vectors(vectors, vectors.vec_id % 500 == 0).collect():
        got[r.query_id].add(r.vec_id)
    scores = base[::500] @ base.T
    scores[np.arange(60), np.arange(60) * 500] = -np.inf
    found = sum(len(got[i * 500] & set(np.argsort(-row)[:20].tolist())) for i, row in enumerate(scores))
    assert found >= 0.9 * 20 * 60


def test_walking_the_graph_finds_nearly_all_lists_within_the_ratio():
    rng = np.random.default_rng(7)
    points = rng.normal(size=(1500, 16)).astype(np.float32)
    asked = rng.normal(size=(150, 16)).astype(np.float32)
    row, near = neighbours.CentroidGraph(points).within(asked, 1.2)
    far = np.linalg.norm(asked[:, None] - points[None], axis=2)
    wanted = far <= 1.2 * far.min(axis=1, keepdims=True)
    assert len(set(zip(row.tolist(), near.tolist()))) == len(row)
    assert wanted[row, near].sum() >= 0.97 * wanted.sum() and wanted[row, near].mean() >= 0.97


def test_languages_are_told_apart(spark):
    said = {"en": "the stone of the river and that tree with the other", "de": "der Stein und die Eiche mit dem Fluss und nicht"}
    rows = [(i, " ".join((said[("en", "de")[i % 3]] if i % 3 < 2 else said["en"]).split()[i % 4 :])) for i in range(40)]
    docs = documents(spark, rows)
    profiles = language.learn_profiles(docs)
    assert set(profiles) == {"en", "de"}
    asked = documents(spark, [(0, said["en"]), (1, said["de"]), (2, None), (3, "42 !!"), (4, "")])
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in language.predict_languages(asked, profiles).collect()}
    assert got == {0: ("en", True), 1: ("de", True), **{i: ("und", False) for i in (2, 3, 4)}}


def test_repairs_cost_the_least_of_all_choices():
    ways = lambda role, state: [(new, cost) for cost, new, _, _ in chat.edits(role, state)]
    for roles in itertools.product((None, chat.SYSTEM, chat.USER, chat.ASSISTANT), repeat=4):
        ends = {chat.START: {0}}
        for role in roles:
            reached = defaultdict(set)
            for state, costs in ends.items():
                for new, cost in ways(role, state):
                    reached[new] |= {c + cost for c in costs}
            ends = reached
        costs, _ = chat.cheapest(list(roles), chat.START)
        assert costs == [min(ends[s]) if ends.get(s) else chat.NEVER for s in range(4)]


def test_conversations_become_legal_also_across_parts(spark, monkeypatch):
    # Made-up turns: wrong order, unknown roles, nulls, a repeated row and a text that imitates a mark.
    turns = [(1, 0, "assistant", "hi"), (1, 1, "user", "a"), (1, 2, "user", "b <|user|>"), (2, None, None, None), (None, 0, "system", "s")]
    turns += [(3, i, "user" if i % 2 == 0 else "assistant", str(i)) for i in range(11)] + [(3, 10, "user", "10")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r.text for r in chat.format_chats(frame).collect()}
    assert whole[1] == "<|user|>\n<|end|>\n<|assistant|>\nhi<|end|>\n<|user|>\na\n\nb < |user|><|end|>\n<|assistant|>\n<|end|>\n"
    for text in whole.values():
        roles = re.findall(r"<\|(system|user|assistant)\|>", text)
        roles = roles[1:] if roles[0] == "system" else roles
        assert roles == ["user", "assistant"] * (len(roles) // 2) and roles
    monkeypatch.setattr(chat, "PART_TURNS", 4)
    parts = chat.format_chats(frame).where("conv_id = 3").orderBy("part").collect()
    assert len(parts) == 3 and "".join(r.text for r in parts) == whole[3]


def test_long_conversations_are_cut_by_rows_whatever_their_turn_numbers(spark, monkeypatch):
    # Made-up turns: many rows without a conversation, and a conversation whose turns have no numbers.
    turns = [(None, i % 3, "user", f"{i:03}") for i in range(50)] + [(1, None, "assistant", f"{i:03}") for i in range(30)] + [(2, 9, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r.text for r in chat.format_chats(frame).collect()}
    monkeypatch.setattr(chat, "PART_TURNS", 8)
    parts = defaultdict(list)
    for r in chat.format_chats(frame).orderBy("part").collect():
        parts[r.conv_id].append(r.text)
    assert {c: len(p) for c, p in parts.items()} == {None: 7, 1: 4, 2: 1}
    assert {c: "".join(p) for c, p in parts.items()} == whole


def test_rounding_never_leaves_the_range_of_fractions():
    sizes = np.full(2, 5)
    for low in range(1, 60):
        for whole in range(low + 1, 61):
            for seed in range(2):
                parts = mixing.round_pairs(sizes, np.array([low / whole, 1 - low / whole]), np.random.default_rng(seed))
                assert ((parts >= 0) & (parts <= 1)).all()


def test_quality_is_learned_if_every_document_has_a_label(spark):
    docs = documents(spark, [(i, "|| W%% $$ " * 9 if i % 4 == 0 else "Plain words follow here. " * 5) for i in range(200)])
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert min(scores[i] for i in range(200) if i % 4) > 0.7 > 0.5 > max(scores[i] for i in range(0, 200, 4))
