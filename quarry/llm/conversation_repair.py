"""Find the cheapest edits that make a conversation a clean alternation of user and assistant turns.

A conversation may open with one system turn; then user and assistant take turns, the assistant
last. Turns can be kept, given the role that is due, or deleted, and empty turns can be inserted.
Blank and repeated turns must go; keeping a turn that was cut off costs extra.

Turns and the roles that may precede them form a lattice whose arcs are edits with whole-number
costs. An auction finds the shortest way through it: every node has a price, at most what its
cheapest arc costs with the price at its other end. A path grows along an arc that meets the
price exactly; where there is none, the price of the last node rises and the path shrinks by
that node. In the end all prices are distances, the arcs that meet them lie on cheapest ways,
and following the alphabetically first of these gives one well-defined answer.

Rows are put in order across tasks and cut into parts of bounded length, so a conversation of
any length is repaired by many tasks. For each part, the auction gives the cheapest edits from
every role before it to every role at its end; choosing among those is all that is left to do
for a whole conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.chat import batched, groups
from quarry.llm.common import Workspace

START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that is due after each state, and what edits cost. A cut-off turn costs extra unless it is deleted.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Empty turns, as edits, that complete a conversation ending in each state.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: Pairs of role initials that may follow each other.
LEGAL = {"su", "ua", "au"}
#: Rows of a part are at most two to this power; a repaired part has less than four times as many turns.
PART_BITS = 10
BLANKS = " \t\n\x0b\x0c\r"


def edits(kind: str, state: int) -> list[tuple[str, int, int]]:
    """Ways on from ``state`` at a turn: letter of the edit, cost, and how many nodes further it leads.

    ``kind`` is the initial of the turn's role, a capital if the turn was cut off, or ``-`` if it must go.
    """
    due, extra = DUE[state], CUT_OFF * kind.isupper()
    role = "-sua".find(kind.lower())
    found = [("D", DELETE, 4), ("I", INSERT, due - state)]
    if kind != "-":
        found.append(("R", REROLE + extra, 4 + due - state))
        if role == due or (role == SYSTEM and state == START):
            found.append(("K", extra, 4 + role - state))
    return found


EDITS = {kind: [edits(kind, state) for state in range(4)] for kind in "-suaxSUAX"}


def auction(kinds: str, end: int) -> list[float]:
    """Least cost from every node to ``end`` after the last turn; node ``4 * turn + state``."""
    nodes = 4 * len(kinds)
    prices = [0.0] * nodes + [0.0 if state == end else math.inf for state in range(4)]
    settled = [False] * nodes + [True] * 4
    if end < USER:  # once a user has spoken, there is no way back to the states before
        for node in range(nodes):
            if node % 4 > end:
                prices[node], settled[node] = math.inf, True
    # From the last node to the first, so that a path soon reaches a node whose price is a distance.
    for origin in range(nodes - 1, -1, -1):
        path = [origin]
        while path and not settled[path[-1]]:
            node = path[-1]
            cost, onward = min((cost + prices[node + step], node + step) for _, cost, step in EDITS[kinds[node // 4]][node % 4])
            if prices[node] >= cost and cost < math.inf:
                path.append(onward)
                continue
            prices[node] = cost
            settled[node] = cost == math.inf
            if len(path) > 1 or settled[node]:
                path.pop()
        for node in path:
            settled[node] = True
    return prices


@lru_cache(1 << 16)
def cheapest_edits(kinds: str) -> list[tuple[int, int, int, str]]:
    """For each state before and after these turns: both states, the least cost, and the first edits of that cost in ASCII order."""
    found = []
    for end in range(4):
        prices = auction(kinds, end)
        for start in range(4):
            if prices[start] < math.inf:
                node, letters = start, []
                while node < 4 * len(kinds):
                    tight = [(e, s) for e, cost, s in EDITS[kinds[node // 4]][node % 4] if prices[node] == cost + prices[node + s]]
                    letter, step = min(tight)
                    letters.append(letter)
                    node += step
                found.append((start, end, int(prices[start]), "".join(letters)))
    return found


def in_order(turns: DataFrame, work: Workspace) -> DataFrame:
    """Store the turns in order with ``at``, which grows along each conversation, and ``part``."""
    text = F.coalesce("text", F.lit(""))
    keys = ["conv_id", "turn", "role", "head", "digest", "tie"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    # Repeated rows differ in ``tie`` only, so that no number of them must fit in one task.
    rows = rows.withColumns({"head": F.substring("text", 1, 32), "digest": F.md5("text"), "tie": F.rand(29)})
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("head", "tie")
    rows = rows.withColumn("at", F.monotonically_increasing_id())
    return work.store(rows.withColumn("part", F.shiftright("at", PART_BITS)), "ordered")


def with_faults(ordered: DataFrame) -> DataFrame:
    """Each turn's role initial and its first fault: ``b`` blank, ``d`` duplicate, ``t`` cut off, or none."""
    first = ordered.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first")).select("first")
    shown = F.rtrim("text", F.lit(BLANKS))
    rows = ordered.select(
        "conv_id", "part", "at", "turn", F.left("role", F.lit(1)).alias("initial"), (shown == "").alias("blank"), F.right(shown, F.lit(1)).alias("last")
    )
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(~F.col("last").isin(*".!?"), "t").otherwise("")
    return rows.join(first, F.col("at") == F.col("first"), "left").select("conv_id", "part", "at", "turn", "initial", fault.alias("fault"))


def part_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the faults of each part and list its cheapest repairs."""

    def each() -> Iterator[dict]:
        for (conversation, part), run in groups(batches, 2):
            _, _, _, turns, initials, faults = zip(*run)
            known = [turn for turn in turns if turn is not None]
            role = [initial if initial and initial in "sua" else "x" for initial in initials]
            kinds = "".join("-" if f in ("b", "d") else r.upper() if f == "t" else r for r, f in zip(role, faults))
            yield {
                "conv_id": conversation, "part": part, "turns": len(set(known)),
                "first_turn": known[0] if known else None, "last_turn": known[-1] if known else None,
                "first_role": initials[0], "last_role": initials[-1],
                "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
                "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                "ways": [dict(zip(("start", "end", "cost", "edits"), way)) for way in cheapest_edits(kinds)],
            }

    way = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("cost", pa.int64()), ("edits", pa.string())])
    numbers = [(name, pa.int64()) for name in PART_NUMBERS]
    schema = pa.schema([*numbers, ("first_role", pa.string()), ("last_role", pa.string()), ("ways", pa.list_(way))])
    return batched(each(), schema)


PART_NUMBERS = ("conv_id", "part", "turns", "first_turn", "last_turn", "illegal", "blank", "duplicate", "truncated")
PARTS = ", ".join(f"{name} long" for name in PART_NUMBERS)
WAYS = f"{PARTS}, first_role string, last_role string, ways array<struct<start: long, end: long, cost: long, edits: string>>"


def whole_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose the repair of each part; parts of a conversation come from the last to the first."""
    rows = (row for batch in batches for row in batch.to_pylist())

    def each() -> Iterator[dict]:
        for _, parts in groupby(rows, lambda row: row["conv_id"]):
            rest = {state: (INSERT * len(closing), closing) for state, closing in CLOSING.items()}
            chosen, later = [], None
            for part in parts:
                # No edits of equal cost start with one another, so those of this part decide which come first.
                best: dict[int, tuple[int, str, int]] = {}
                for way in part.pop("ways"):
                    cost, closing = rest.get(way["end"], (math.inf, ""))
                    option = (way["cost"] + cost, way["edits"] + closing, way["end"])
                    best[way["start"]] = min(option, best.get(way["start"], option))
                rest = {start: (cost, "") for start, (cost, _, _) in best.items()}
                if later:
                    part["illegal"] += part["last_role"] + later["first_role"] not in LEGAL
                    part["turns"] -= part["last_turn"] is not None and part["last_turn"] == later["first_turn"]
                later = part
                chosen.append((part, best))
            state = START
            for part, best in reversed(chosen):
                cost, letters, end = best[state]
                yield {name: part[name] for name in PART_NUMBERS} | {"state": state, "cost": cost, "edits": letters}
                state = end

    numbers = [(name, pa.int64()) for name in (*PART_NUMBERS, "state", "cost")]
    return batched(each(), pa.schema([*numbers, ("edits", pa.string())]))


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the turns that repaired parts keep or gain; a row with the edits of a part comes before its turns."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    names = {USER: "user", ASSISTANT: "assistant"}

    def each() -> Iterator[dict]:
        for (conversation, part), run in groupby(rows, lambda row: row[:2]):
            *_, state, letters = next(run)
            for place, letter in enumerate(letters, part * (4 << PART_BITS)):
                role, text = (None, "") if letter == "I" else next(run)[3:5]
                if letter == "D":
                    continue
                state = SYSTEM if letter == "K" and role.startswith("s") else DUE[state]
                yield {"conv_id": conversation, "place": place, "role": role if letter == "K" else names[state], "text": text, "edit": letter}

    texts = [(name, pa.string()) for name in ("role", "text", "edit")]
    return batched(each(), pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), *texts]))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return what was wrong with each conversation and how it is repaired, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns
    are taken in order of ``turn`` (null first), ties by role and text. The first table has one row
    per conversation: ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` turns by their first fault, ``illegal`` pairs of roles, ``cost``
    and ``audit``, one letter per edit: Keep, Rerole, Delete or Insert. The second has ``conv_id``,
    ``place`` (grows along a conversation), ``role``, ``text`` and ``edit``.

    A null text is blank and must go. A null role, like an unknown one, has to be replaced. Of
    repeated rows one stays at most. Rows without a ``conv_id`` form one conversation. Tables
    without rows give tables without rows.
    """
    work = Workspace(turns.sparkSession, "repaired")
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = in_order(turns.withColumn("conv_id", F.col("conv_id").cast("long")), work)

    by_part = with_faults(ordered).repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "at")
    parts = by_part.mapInArrow(part_repairs, WAYS).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"))
    chosen = work.store(parts.mapInArrow(whole_repairs, f"{PARTS}, state long, cost long, edits string"), "chosen")
    pieces = F.array_sort(F.collect_list(F.struct("part", "edits")))
    counts = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")]
    gaps = F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).alias("gaps")
    report = chosen.groupBy("conv_id").agg(gaps, *counts, F.max("cost").alias("cost"), F.array_join(pieces["edits"], "").alias("audit"))

    none = F.lit(None)
    edits_first = chosen.select("conv_id", "part", none.alias("at"), none.alias("role"), none.alias("text"), "state", "edits")
    texts = ordered.select("conv_id", "part", "at", "role", "text", none.alias("state"), none.alias("edits"))
    both = edits_first.unionByName(texts).repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", F.asc_nulls_first("at"))
    repaired = work.store(both.mapInArrow(apply_edits, "conv_id long, place long, role string, text string, edit string"), "turns")
    report = work.store(report.withColumn("conv_id", F.col("conv_id").cast(kind)), "report")
    work.remove("ordered", "chosen")
    return report, repaired.withColumn("conv_id", F.col("conv_id").cast(kind))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines, of rows with ``conv_id``, ``place``, ``role`` and ``text``.

    A hash must read a conversation from start to end, so each goes through one task, turn by turn.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

        def each() -> Iterator[dict]:
            for conversation, run in groupby(rows, lambda row: row[0]):
                sha = hashlib.sha256()
                for i, (_, role, text) in enumerate(run):
                    sha.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
                yield {"conv_id": conversation, "sha256": sha.hexdigest()}

        return batched(each(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "place", "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return rows.mapInArrow(digest, "conv_id long, sha256 string").withColumn("conv_id", F.col("conv_id").cast(kind))
