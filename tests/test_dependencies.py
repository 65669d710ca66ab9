"""Dependencies found level by level against trying every set of columns."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from quarry.operators.dependencies import near_dependencies

COLUMNS = ["a", "b", "c", "d", "e"]


@pytest.mark.parametrize("seed", [1, 2])
def test_all_smallest_determinants_are_found(spark, seed):
    # Made-up rows: c follows from a, d from b and c, e from nothing; each with exceptions and lost values.
    rng, rows = random.Random(seed), []
    for _ in range(400):
        a, b = rng.randrange(6), rng.randrange(4)
        c = a % 3 if rng.random() > 0.005 else 9
        row = [a, b, c, (b * 3 + c) % 5, rng.randrange(3)]
        rows.append(tuple(None if rng.random() < 0.05 else x for x in row))
    want = {}
    for size in (1, 2, 3):
        for chosen in itertools.combinations(range(5), size):
            for y in set(range(5)) - set(chosen):
                if any((",".join(COLUMNS[i] for i in part), COLUMNS[y]) in want for k in range(1, size) for part in itertools.combinations(chosen, k)):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    if None not in [row[y], *(row[i] for i in chosen)]:
                        groups[tuple(row[i] for i in chosen)][row[y]] += 1
                n = sum(g.total() for g in groups.values())
                wrong = n - sum(max(g.values()) for g in groups.values())
                if n and wrong * 100 <= n:
                    want[",".join(COLUMNS[i] for i in chosen), COLUMNS[y]] = (n, len(groups), wrong)
    table = spark.createDataFrame(rows, ", ".join(f"{name} int" for name in COLUMNS))
    got = {(r.determinants, r.dependent): tuple(r)[2:] for r in near_dependencies(table, COLUMNS).collect()}
    assert got == want and ("a", "c") in want and ("b,c", "d") in want
    assert near_dependencies(table.limit(0), COLUMNS).count() == 0
