"""Small made-up documents with the oddities that corpus operators meet."""

import random

LONG_LINE = "All pages of this made-up site end with the very same notice."
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, hash int, n_lines string"


def texts(seed: int = 1, n: int = 60) -> list:
    rng = random.Random(seed)
    vocabulary = ["the", "a", "tree", "river", "stone", "und", "der", "Baum", "l'eau", "été", "don't", "42", "日本", "x!"]
    made = []
    for i in range(n):
        words = [rng.choice(vocabulary) + str(rng.randrange(9) or "") for _ in range(rng.choice((1, 2, 4, 30, 90)))]
        made.append(" ".join(words[:20]) + "\n" + "  ".join(words[20:]))
    passage = " ".join(f"shared{i}" for i in range(30))
    for i in range(0, n, 7):
        made[i] += f"\n {LONG_LINE.upper() if i % 2 else LONG_LINE}\t"
        made[i + 1] = f"before {made[i + 1]} {passage} after"
    made[3], made[5] = made[4], made[4].replace("a", "the", 1)
    made[10] = f"{passage} twice {passage}"
    return [*made, None, "", " \n\t", "ſ'S 's 'll 're've'", "word " * 5000, "一" * 3000]


def documents(spark, rows=None):
    """Documents in which some columns carry the names of an operator's own."""
    rows = list(enumerate(texts())) if rows is None else rows
    return spark.createDataFrame(
        [(i, t, ("en", "de", None)[i % 3], ("s1", "s2", None, "s1")[i % 4], len(t or ""), "x", 1, "y") for i, t in rows], COLUMNS
    )
