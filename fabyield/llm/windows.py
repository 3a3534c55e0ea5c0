"""Word windows of documents that can match a set of short target texts.

Targets (benchmark items, license notices) are few and short, documents many and
long. A window that is as long as a target and shares most of its shingles with it
has most of its places filled by shingles of targets of that length. Only such
windows are cut. Moving a window on to its first such shingle never makes a match
worse, so windows start there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabyield.llm.rows import ROW, located, saved, stored

#: Most distinct target shingles that are broadcast at once (24 bytes each); more targets take more passes.
SHINGLES_AT_ONCE = 1_000_000


def _words(text: Column) -> Column:
    """Lower-cased words: runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: str, size: int) -> Column:
    """The hash of every run of `size` words in column words, in order; none in a shorter text."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(size)]))


def with_shingles(texts: DataFrame, size: int) -> DataFrame:
    """texts with column text replaced by shingles (array of hashes)."""
    words = texts.withColumn("words", _words(F.col("text"))).drop("text")
    return words.withColumn("shingles", _shingles("words", size)).drop("words")


def windows(docs: DataFrame, targets: DataFrame, size: int, share: float) -> DataFrame:
    """doc_id, ROW, start, length and shingles of the windows of docs that can have `share` of a target's shingles.

    targets has a column shingles, as with_shingles gives it. start counts words
    from 0, length is the number of shingles; a text with fewer is one window. Where
    any window matches a target, one of those returned matches it at least as well.
    A window may come more than once.
    """
    docs = stored(docs)
    known = targets.select(F.explode("shingles").alias("shingle"), F.size("shingles").alias("length")).distinct()
    passes = -(-known.count() // SHINGLES_AT_ONCE)
    # Not posexplode: the filter that Spark derives from it would move below and compute the shingles once more.
    at = with_shingles(located(docs, F.col("text")), size).select(*ROW, F.posexplode_outer("shingles").alias("at", "shingle"))
    hits = None
    for n in range(max(1, passes)):
        part = known if passes <= 1 else known.where(F.pmod(F.xxhash64("shingle"), F.lit(passes)) == n)
        found = at.join(F.broadcast(part), "shingle").select(*ROW, "length", "at")
        hits = found if hits is None else hits.union(found)
    hits = hits.groupBy(*ROW, "length").agg(F.array_sort(F.collect_list("at")).alias("hits"))
    spots = hits.select(*ROW, F.transform(_starts(share), lambda s: F.struct(s.alias("start"), "length")).alias("spots"))
    spots = spots.where(F.size("spots") > 0).groupBy(*ROW).agg(F.flatten(F.collect_list("spots")).alias("spots"))
    # Written, so that its size is known and Spark broadcasts it only if it is small.
    texts = located(docs, F.col("doc_id"), F.col("text")).join(saved(spots, "window-places"), ROW)
    cut = with_shingles(texts, size).select("doc_id", *ROW, "shingles", F.inline("spots"))
    start = F.greatest(F.lit(0), F.least("start", F.size("shingles") - F.col("length")))
    cut = cut.withColumn("start", start).withColumn("shingles", F.slice("shingles", F.col("start") + 1, F.col("length")))
    return saved(cut, "text-windows")


def _starts(share: float) -> Column:
    """The hits (ascending places) from which a window of column length has enough hits in it."""
    enough = F.ceil(F.col("length") * share - 1e-9).cast("int")
    return F.filter("hits", lambda at, n: F.get("hits", n + enough - 1) < at + F.col("length"))


def best_places(matches: DataFrame, target: list[str], score: str) -> DataFrame:
    """The matches that overlap no better match of the same target in their text; of equals the first stays.

    matches has ROW, start, length, the columns that name the target and the score.
    """
    # In units of the length, matches overlap if they start less than 1 apart.
    best = F.expr(f"""max(struct({score}, -start)) over (
        partition by {", ".join([*ROW, *target, "length"])} order by start / length
        range between 0.999999999D preceding and 0.999999999D following)""")
    return matches.withColumn("best", best).where(F.col("best") == F.struct(score, -F.col("start"))).drop("best")


def target_shingles(texts: DataFrame, size: int) -> DataFrame:
    """The targets that have a shingle, with column text replaced by shingles."""
    return saved(with_shingles(texts, size), "target-shingles").where(F.size("shingles") > 0)


def shared(a: str, b: str) -> Column:
    """How many shingles two arrays have in common, repeats counted as often as both have them."""
    def times(array: str, x: Column) -> Column:
        return F.size(F.filter(F.col(array), lambda y: y == x))

    def repeats(array: str) -> Column:
        return F.size(F.array_distinct(array)) < F.size(array)

    common = F.array_intersect(a, b)
    counted = F.aggregate(common, F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return F.when(repeats(a) & repeats(b), counted).otherwise(F.size(common))
