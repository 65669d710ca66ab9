"""Repair the order of roles in conversations at least cost, and render them for training.

A legal conversation has at most one system turn, at its start, then turns of user and
assistant in alternation, the assistant's last. Turns that break this order can be merged
with the one before, given another role, or preceded by empty turns. Every edit has a cost,
and dynamic programming over the legal orders finds the cheapest repair.

Long conversations are cut into parts. The cost of going from any state at the start of a
part to any state at its end is a small table, and such tables are joined into the best way
through the whole conversation. So no task ever holds more than a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Workspace
from quarry.operators.numbering import global_row_number
from quarry.sources.sinks import remove_own
from quarry.sources.tables import load

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: name for name, state in ROLES.items()}
#: Cost of joining a turn to the one before, of an empty turn, of another role, and of a role where none is known.
MERGE, INSERT, RELABEL, NAME = 1, 2, 3, 1
#: Turns in one part of a conversation.
PART_TURNS = 1024
NEVER = 10**9


def legal_steps(state: int) -> dict[int, list[int]]:
    """For each role that can follow ``state``, the empty turns that must come between."""
    steps = {USER: [ASSISTANT] if state == USER else [], ASSISTANT: [] if state == USER else [USER]}
    return steps | ({SYSTEM: []} if state == START else {})


def edits(role: int | None, state: int) -> list[tuple[int, int, bool, list[int]]]:
    """Ways to take a turn after ``state``: cost, state reached, merged or not, empty turns before it."""
    change = lambda new: NAME if role is None else RELABEL * (role != new)
    ways = [(change(new) + INSERT * len(empty), new, False, empty) for new, empty in legal_steps(state).items()]
    return ways + ([(change(state) + MERGE, state, True, [])] if state != START else [])


EDITS = {(role, state): edits(role, state) for role in (None, SYSTEM, USER, ASSISTANT) for state in range(4)}
#: Empty turns that complete a conversation ending in each state.
ENDINGS = {START: [], SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT], ASSISTANT: []}


def cheapest(roles: list[int | None], start: int) -> tuple[list[int], list[dict[int, tuple]]]:
    """Least cost of reaching each state after all turns, and the choice that led to each state at each turn."""
    costs, choices = [0 if state == start else NEVER for state in range(4)], []
    for role in roles:
        reached: dict[int, tuple] = {}
        for state in range(4):
            if costs[state] < NEVER:
                for cost, new, merged, empty in EDITS[role, state]:
                    if new not in reached or costs[state] + cost < reached[new][0]:
                        reached[new] = (costs[state] + cost, state, merged, empty)
        costs = [reached[state][0] if state in reached else NEVER for state in range(4)]
        choices.append(reached)
    return costs, choices


def render_part(turns: list[tuple[int | None, str]], start: int, end: int, last: bool) -> dict:
    """Repair one part between two states and write it out, closing the last turn if the conversation ends."""
    roles = [role for role, _ in turns]
    _, choices = cheapest(roles, start)
    path, state = [], end
    for reached in reversed(choices):
        path.append((state, reached[state]))
        state = reached[state][1]
    done, text, open_ = {"merged": 0, "relabelled": 0, "inserted": 0, "turns": 0}, [], start != START

    def begin(role: int) -> None:
        nonlocal open_
        text.append("<|end|>\n" * open_ + f"<|{NAMES[role]}|>\n")
        open_, done["turns"] = True, done["turns"] + 1

    for (role, words), (new, (_, _, merged, empty)) in zip(turns, reversed(path)):
        for inserted in empty:
            begin(inserted)
        if merged:
            text.append("\n\n")
        else:
            begin(new)
        text.append(words.replace("<|", "< |"))
        done["merged"] += merged
        done["relabelled"] += role != new
        done["inserted"] += len(empty)
    for inserted in ENDINGS[end] if last else []:
        begin(inserted)
        done["inserted"] += 1
    return done | {"text": "".join(text) + "<|end|>\n" * (last and open_)}


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Runs of rows with equal first columns, across batches."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return ((key, list(run)) for key, run in groupby(rows, lambda row: row[:keys]))


def batched(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def in_parts(rows: DataFrame, work: Workspace) -> DataFrame:
    """Add ``part``: in order, every ``PART_TURNS`` rows of a conversation are one part.

    Only conversations that are too long for one part are put in order here. They are few
    enough to be broadcast, and their rows are numbered across tasks, so it does not matter
    how many rows one of them has or whether its turn numbers differ.
    """
    long = rows.groupBy("conv_id").count().where(F.col("count") > PART_TURNS).select(F.col("conv_id").alias("c"))
    long = work.store(long, "long")
    if long.isEmpty():
        return rows.withColumn("part", F.lit(0).cast("long"))
    same = F.col("conv_id").eqNullSafe(F.col("c"))
    short = rows.join(F.broadcast(long), same, "left_anti").withColumn("part", F.lit(0).cast("long"))
    held = rows.join(F.broadcast(long), same, "left_semi").select(F.struct("conv_id", "turn", "state", "text").alias("row"))
    path = f"{work.root}/ordered"
    numbered = work.store(global_row_number(held, "row", path).select("row.*", "rn"), "numbered")
    remove_own(rows.sparkSession, path)
    first = numbered.groupBy(F.col("conv_id").alias("c")).agg(F.min("rn").alias("first"))
    part = F.floor((F.col("rn") - F.col("first")) / PART_TURNS).cast("long")
    return short.unionByName(numbered.join(F.broadcast(first), same).withColumn("part", part).select(short.columns))


def format_chats(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``part``, ``turns``, ``merged``, ``relabelled``, ``inserted`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in order of
    ``turn`` (null first), ties by role and text. A conversation is one row, or several whose
    texts follow one another if it has more than ``PART_TURNS`` turns; ``turns`` counts the
    turns written after repair.

    Roles are matched without regard to case or blanks at their ends; null and unknown roles
    get the role that fits best. A null text is empty. Rows without a ``conv_id`` form one
    conversation. Repeated rows are merged like any turns of one role. Marks such as
    ``<|user|>`` within a text are written ``< |user|>``, so that no text can open a turn.
    """
    name = F.lower(F.trim(F.col("role").cast("string")))
    state = F.when(name == "system", SYSTEM).when(name == "user", USER).when(name == "assistant", ASSISTANT)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", state.alias("state"), F.coalesce("text", F.lit("")).alias("text"))
    work = Workspace(turns.sparkSession, "chats")
    order = ["conv_id", "part", "turn", "state", "text"]
    rows = in_parts(rows, work).select(order)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("costs", pa.list_(pa.int64()))])
        each = ((key, [row[3] for row in run]) for key, run in groups(batches, 2))
        return batched(({"conv_id": k[0], "part": k[1], "costs": sum((cheapest(r, s)[0] for s in range(4)), [])} for k, r in each), schema)

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "part", "start", "end", "last"]
        schema = pa.schema([(name, pa.bool_() if name == "last" else pa.int64()) for name in names])

        def each() -> Iterator[dict]:
            for (conversation,), run in groups(batches, 1):
                best, came = [0, NEVER, NEVER, NEVER], []
                for _, _, costs in run:
                    options = [[best[a] + costs[4 * a + b] for a in range(4)] for b in range(4)]
                    came.append([option.index(min(option)) for option in options])
                    best = [min(option) for option in options]
                end = min(range(4), key=lambda state: best[state] + INSERT * len(ENDINGS[state]))
                states = [end]
                for choice in reversed(came):
                    states.append(choice[states[-1]])
                states.reverse()
                for i, (_, number, _) in enumerate(run):
                    yield dict(zip(names, (conversation, number, states[i], states[i + 1], i == len(run) - 1)))

        return batched(each(), schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [(name, pa.int64()) for name in ("conv_id", "part", "turns", "merged", "relabelled", "inserted")]
        parts = ((key, [(row[6], row[7]) for row in run]) for key, run in groups(batches, 5))
        made = ({"conv_id": k[0], "part": k[1]} | render_part(run, *k[2:]) for k, run in parts)
        return batched(made, pa.schema([*counts, ("text", pa.string())]))

    sorted_rows = rows.drop("text").repartition("conv_id", "part").sortWithinPartitions(*order[:4])
    costs = sorted_rows.mapInArrow(tables, "conv_id long, part long, costs array<long>")
    costs = costs.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    chosen = costs.mapInArrow(ways, "c long, p long, start long, end long, last boolean")
    joined = rows.join(chosen, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))
    joined = joined.select("conv_id", "part", "start", "end", "last", "turn", "state", "text")
    written = joined.repartition("conv_id", "part").sortWithinPartitions(*order).mapInArrow(
        write, "conv_id long, part long, turns long, merged long, relabelled long, inserted long, text string"
    )
    return work.finish(written.withColumn("conv_id", F.col("conv_id").cast(kind)))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, repaired and rendered."""
    return format_chats(load(spark, tables_dir, "conversations"))
