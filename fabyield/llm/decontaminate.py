"""Benchmark passages in documents, by SimHash of item-sized windows.

Every window is compared with the items of its own length. Fingerprints are cut
into blocks; with more blocks than radius / (flips + 1), two fingerprints within
the radius have a block with at most `flips` differing bits, so looking up each
item's blocks with up to that many bits flipped finds all pairs within the radius.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabyield.llm.rows import ROW, saved
from fabyield.llm.windows import best_places, shared, target_shingles, windows

#: Words in a shingle, and the least similarity of a window and an item.
SHINGLE = 5
SIMILARITY = 0.8
#: Windows with this similarity differ in 10 of 64 bits on average, and about one in 10,000 in more than 20.
RADIUS = 20
BLOCKS = 7

_EDGES = [64 * b // BLOCKS for b in range(BLOCKS + 1)]


def _block(shingles: str, low: int, high: int) -> Column:
    """Bits low to high of the SimHash: each is 1 if set in over half of the shingles, repeats included."""
    def bit(b: int) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, F.lit(b)).cast("int"))
        return F.when(votes * 2 > F.size(shingles), 1 << (b - low)).otherwise(0)

    return sum((bit(b) for b in range(low + 1, high)), bit(low))


def fingerprint(shingles: str) -> Column:
    """The SimHash of a column of shingles as an array of its blocks."""
    return F.array(*[_block(shingles, low, high) for low, high in zip(_EDGES, _EDGES[1:], strict=False)])


def _near_blocks(flips: int) -> Column:
    """Keys (block, value) for each of column blocks with up to `flips` bits flipped."""
    def near(block: int) -> Column:
        width = _EDGES[block + 1] - _EDGES[block]
        masks = [sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(range(width), n)]
        value = F.col("blocks")[block]
        return F.transform(F.array(*[F.lit(m) for m in masks]),
                           lambda m: F.struct(F.lit(block).alias("block"), value.bitwiseXOR(m).alias("value")))

    return F.flatten(F.array(*[near(block) for block in range(BLOCKS)]))


def contaminated(docs: DataFrame, benchmark: DataFrame, radius: int = RADIUS, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, ROW, item_id, start, bits and similarity of every place where docs repeat a benchmark item.

    start counts the document's words from 0. Similarity is that of the two
    lists of five-word shingles, weighted by how often each occurs, and at least
    `similarity`; of overlapping windows the most similar one is reported. Case
    and punctuation do not count. Null texts and items of fewer than five words
    match nothing. Other columns are ignored.
    """
    items = target_shingles(benchmark.select("item_id", "text"), SHINGLE)
    found = windows(docs, items, SHINGLE, similarity).withColumn("blocks", fingerprint("shingles"))
    own = F.transform("blocks", lambda v, n: F.struct(n.alias("block"), v.alias("value")))
    items = saved(items.withColumn("blocks", fingerprint("shingles")), "item-simhash")
    flips = radius // BLOCKS
    keys = items.select("item_id", F.size("shingles").alias("length"), F.col("shingles").alias("item"),
                        F.col("blocks").alias("item_blocks"), F.inline(_near_blocks(flips)))
    pairs = saved(found, "window-simhash").select("*", F.inline(own)).join(keys, ["length", "block", "value"])
    bits = F.zip_with("blocks", "item_blocks", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    # A pair that meets in several blocks counts in the first.
    first = F.array_position(F.transform(bits, lambda n: n <= flips), True) - 1 == F.col("block")
    pairs = pairs.where(first).withColumn("bits", F.aggregate(bits, F.lit(0), lambda n, x: n + x)).where(F.col("bits") <= radius)
    both = shared("shingles", "item")
    likeness = both / (F.size("shingles") + F.size("item") - both)
    scored = pairs.withColumn("similarity", likeness).where(F.col("similarity") >= similarity)
    scored = scored.select("doc_id", *ROW, "item_id", "start", "length", "bits", "similarity")
    return best_places(scored, ["item_id"], "similarity").drop("length").dropDuplicates([*ROW, "item_id", "start"])
