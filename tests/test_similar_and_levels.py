"""Similar word sets and steady levels against trying everything."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random
import time

import numpy as np

from quarry.operators.levels import steady_runs
from quarry.operators.similar import similar_sets
from quarry.plans import panel_periods as periods
from quarry.sources.tables import CASE_REPORTS


def test_every_similar_pair_is_found(spark):
    rng = random.Random(2)
    # Made-up sets in which one word is in nearly all, some sets are equal and some are empty.
    sets = {f"s{i}": ["the"] * (i % 9 > 0) + rng.choices("abcdefgh", k=rng.randrange(8)) for i in range(150)}
    got = similar_sets(spark.createDataFrame(list(sets.items()), "k string, w array<string>"), "k", "w").collect()
    want = set()
    for a, b in itertools.combinations(sorted(sets), 2):
        shared, either = len(set(sets[a]) & set(sets[b])), len(set(sets[a]) | set(sets[b]))
        if either and shared * 5 >= either * 4:
            want.add((a, b, shared, either))
    assert len(got) == len(want) > 50 and set(map(tuple, got)) == want


def test_long_sets_find_their_partners(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    # Made-up sets of 8 to 45 words, each with a copy in which a few words are exchanged or left out.
    sets = {}
    for i in range(60):
        words = rng.sample(vocabulary, rng.randrange(8, 46))
        changed = words[rng.randrange(1 + len(words) // 6) :] + rng.sample(vocabulary, rng.randrange(4))
        sets |= {f"s{i}": words, f"t{i}": changed}
    got = similar_sets(spark.createDataFrame(list(sets.items()), "k string, w array<string>"), "k", "w").collect()
    want = set()
    for a, b in itertools.combinations(sorted(sets), 2):
        shared, either = len(set(sets[a]) & set(sets[b])), len(set(sets[a]) | set(sets[b]))
        if shared * 5 >= either * 4:
            want.add((a, b, shared, either))
    assert len(got) == len(want) > 20 and set(map(tuple, got)) == want


def test_few_words_in_many_sets_are_no_burden(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(50)]
    # Made-up sets: each word is in a tenth of them, so pairing sets by single words would take minutes.
    sets = [frozenset(rng.sample(vocabulary, rng.randrange(4, 7))) for _ in range(40_000)]
    counts = collections.Counter(sets)
    equal = sum(n * (n - 1) // 2 for n in counts.values())
    one_more = sum(n * counts[words - {word}] for words, n in list(counts.items()) if len(words) > 4 for word in words)
    rows = spark.createDataFrame([(i, list(words)) for i, words in enumerate(sets)], "k int, w array<string>")
    start = time.monotonic()
    assert similar_sets(rows, "k", "w").count() == equal + one_more
    assert time.monotonic() - start < 90


def divisions(n: int):
    for cuts in itertools.product([0, 1], repeat=n - 1):
        edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), n]
        yield [b - a for a, b in zip(edges, edges[1:])]


def test_runs_equal_the_best_of_all_divisions():
    rng = random.Random(8)
    for n in (1, 2, 5, 9, 11):
        for penalty in (0.5, 2.0, 10.0):
            levels = np.array([rng.choice([0.0, 0.0, 1.0, 3.0, 6.0]) for _ in range(n)])

            def cost(lengths: list[int]) -> tuple:
                parts = np.split(levels, np.cumsum(lengths)[:-1])
                return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(lengths), 7), len(lengths), lengths

            assert steady_runs(levels, penalty) == min(divisions(n), key=cost)


def test_breaks_of_a_country(spark):
    # A made-up country: reports from a Wednesday on, a jump after five whole weeks, and an end in mid-week.
    first = dt.date(2021, 1, 6)
    rows = [("X", "C", "Alba", first + dt.timedelta(days=d), 9.0, 0.0, 1.0 if d < 40 else 1000.0, "", "", dt.datetime(2022, 1, 1)) for d in range(79)]
    got = periods.level_breaks(spark.createDataFrame(rows, CASE_REPORTS)).orderBy("run").collect()
    assert [(r.run, r.start_date, r.end_date, r.weeks) for r in got] == [
        (1, dt.date(2021, 1, 11), dt.date(2021, 2, 14), 5),
        (2, dt.date(2021, 2, 15), dt.date(2021, 3, 21), 5),
    ]
    assert math.isclose(got[0].mean_level, math.log(8)) and math.isclose(got[1].mean_level, math.log(7001))
