"""Similarity join of word sets: short ones meet at what they share, long ones at a part in which they agree."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def similar_sets(sets: DataFrame, item: str, words: str, least: tuple[int, int] = (4, 5)) -> DataFrame:
    """All pairs of items whose sets share at least ``least`` (numerator, denominator) of the words in either.

    Returns ``a``, ``b`` (``a`` < ``b``), ``shared`` and ``either``. Items must differ; sets
    without words have no partner.

    How common a word is makes no difference: sets never meet at single words.
    """
    part, whole = least
    rows = sets.select(F.col(item).alias("item"), F.array_sort(F.array_distinct(F.array_compact(words))).alias("words"))
    rows = rows.withColumn("size", F.size("words")).where("size > 0")
    # How many of its words a set may have alone.
    rows = rows.withColumn("alone", F.floor(F.col("size") * (whole - part) / F.lit(whole)))
    pairs = _short_pairs(rows.where("alone <= 1"), part, whole).unionByName(_long_pairs(rows, part, whole))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "shared", "either")


def _short_pairs(rows: DataFrame, part: int, whole: int) -> DataFrame:
    """Similar pairs of sets that may each have one word alone: they meet at exactly the words they share."""
    all_words = rows.select("item", F.col("words").alias("common"), "size")
    one_less = F.transform("words", lambda word: F.struct(word.alias("left_out"), F.array_remove("words", word).alias("common")))
    without = rows.where("alone = 1").select("item", "size", F.explode(one_less).alias("rest")).select("item", "size", "rest.*")
    # With one word exchanged, only the longer of these sets are similar.
    exchanged = without.where((F.col("size") - 1) * whole >= (F.col("size") + 1) * part)

    def met(left: DataFrame, right: DataFrame, condition: str, more: int) -> DataFrame:
        both = left.alias("l").join(right.alias("r"), F.expr(f"l.common = r.common AND {condition}"))
        shared = F.size("l.common")
        found = both.select(F.col("l.item").alias("a"), F.col("r.item").alias("b"), shared.alias("shared"), (shared + more).alias("either"))
        return found.where(F.col("shared") * whole >= F.col("either") * part)

    equal = met(all_words, all_words, "l.item < r.item", 0)
    longer = met(all_words, without, "true", 1)
    other = met(exchanged, exchanged, "l.item < r.item AND l.left_out <> r.left_out", 2)
    return equal.unionByName(longer).unionByName(other)


def _long_pairs(rows: DataFrame, part: int, whole: int) -> DataFrame:
    """Similar pairs whose larger set may have several words alone.

    If sets differ in at most d words and all words are dealt into d + 1 parts, the sets agree in
    one of these parts. Those that do are compared by sketches, and in full if the sketches allow it.
    """

    def sketch(words: str, hashed: Callable[[Column], Column]) -> Column:
        """One bit for the words of each of 64 groups: whether their number is odd. Each differing word turns one bit."""
        bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(hashed(word), F.lit(64)).cast("int"))
        return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, word: bits.bitwiseXOR(bit(word)))

    rows = rows.withColumn("id", F.xxhash64("item"))
    sized = rows.withColumns({"one": sketch("words", F.xxhash64), "two": sketch("words", F.hash)})
    size = F.col("size")
    largest = F.floor(size * whole / F.lit(part))
    smaller = sized.where(F.floor(largest * (whole - part) / F.lit(whole)) > 1).withColumn("least", size)
    larger = sized.where("alone > 1").withColumn("least", F.explode(F.sequence(F.ceil(size * part / F.lit(whole)).cast("int"), size)))

    def dealt(df: DataFrame, side: str) -> DataFrame:
        differing = F.floor(F.col("least") * (whole - part) / F.lit(part)).cast("int")
        df = df.withColumn("differing", differing).withColumn("place", F.explode(F.sequence(F.lit(0), F.col("differing"))))
        inside = F.filter("words", lambda word: F.pmod(F.xxhash64(word), F.col("differing") + 1) == F.col("place"))
        names = [F.col(name).alias(f"{name}_{side}") for name in ("id", "size", "one", "two")]
        return df.select("least", "differing", "place", F.xxhash64(inside).alias("agreed"), *names)

    met = dealt(smaller, "a").join(dealt(larger, "b"), ["least", "differing", "place", "agreed"])
    close = [F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))) <= F.col("differing") for name in ("one", "two")]
    once = (F.col("size_a") < F.col("size_b")) | (F.col("id_a") <= F.col("id_b"))
    candidates = met.where(once & close[0] & close[1]).select("id_a", "id_b").distinct()
    for side in ("a", "b"):
        whole_rows = rows.select(F.col("id").alias(f"id_{side}"), F.col("item").alias(side), F.col("words").alias(f"words_{side}"))
        candidates = candidates.join(whole_rows, f"id_{side}")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    pairs = candidates.withColumn("shared", shared).withColumn("either", F.size("words_a") + F.size("words_b") - F.col("shared"))
    # Of two items with one id, both orders are candidates.
    pairs = pairs.where((F.col("id_a") != F.col("id_b")) | (F.col("a") < F.col("b")))
    return pairs.where(F.col("shared") * whole >= F.col("either") * part).select("a", "b", "shared", "either")
