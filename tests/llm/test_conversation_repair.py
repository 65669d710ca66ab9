"""Repairs against a search through all edits, on made-up conversations with every kind of fault."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from quarry.llm import conversation_repair as repair

BLANKS = " \t\n\x0b\x0c\r"


def search(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cheapest edits, the first in ASCII order, by trying ways in order of cost and letters."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, out = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 2, audit + "I", i, due[0], (*out, (due, ""))))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, out))
            shown = text.rstrip(BLANKS)
            if shown and (role, text) not in turns[:i]:
                cut = shown[-1] not in ".!?"
                heapq.heappush(queue, (cost + 2 + cut, audit + "R", i + 1, due[0], (*out, (due, text))))
                if role[:1] == due[0] or (role[:1] == "s" and not last):
                    heapq.heappush(queue, (cost + cut, audit + "K", i + 1, role[:1], (*out, (role, text))))
    raise AssertionError


@pytest.mark.parametrize("bits", [1, 10])
def test_repairs_are_cheapest_and_first_in_order(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "PART_BITS", bits)  # parts of two turns, or whole conversations
    rng, rows = random.Random(5), []
    for conversation in range(80):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Made up.", "Is it?", "cut o", "Yes!\n", "", " \t", None, f"Turn {turn}."])
            rows += [(conversation or None, rng.choice([turn, turn, None]), role, text, 1)] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    report, repaired = repair.repair_conversations(turns)
    texts = {r.conv_id: r.sha256 for r in repair.conversation_digests(repaired).collect()}
    assert report.count() == 80
    for r in report.collect():
        mine = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == r.conv_id)
        plain = [(role, text) for _, _, role, text in mine]
        cost, audit, out = search(plain)
        assert (r.cost, r.audit) == (cost, audit), plain
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest() if out else None
        assert texts.get(r.conv_id) == digest
        known = [t for has, t, _, _ in mine if has]
        assert r.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
        blank = [not text.strip(BLANKS) for _, text in plain]
        again = [turn in plain[:i] for i, turn in enumerate(plain)]
        assert r.blank == sum(blank) and r.duplicate == sum(d and not b for b, d in zip(blank, again))


def test_no_turns(spark):
    report, repaired = repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == repair.conversation_digests(repaired).count() == 0
