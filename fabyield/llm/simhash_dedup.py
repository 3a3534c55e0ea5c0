"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

Fingerprints within `radius` differing bits are linked. Cutting the 64 bits into
radius + 1 runs leaves at least one run equal in every linked pair, so the index
has one top node for each run and each value of it. A top node that holds too
many fingerprints is cut again by the bits that are still free, which keeps every
link and bounds what one task holds. Within a top node the fingerprints are
sorted by Gray rank, which puts those that share leading bits next to each other;
the shared bits form the nodes of a tree, and two nodes are compared further only
while the differences gathered on the way down stay within the radius.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabyield.llm.components import connected_components
from fabyield.llm.rows import ROW, located, saved

#: Most fingerprints under one top node, and about as many in one task's group.
NODE_ROWS = 50_000
#: Bits that one level of the tree adds, and most node pairs expanded at once.
LEVEL_BITS = 2
PAIRS_AT_ONCE = 2_000_000

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, lower-cased in A-Z; 0 without a word.

    Repeated shingles count each time. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    count = max(1, len(words) - shingle + 1)
    spans = zip([0, *ends[: count - 1]], ends[min(shingle, len(words)) - 1 :], strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s : e - 1], 42) for s, e in spans), np.uint64, count)
    columns = hashes.view(np.uint8).reshape(-1, 8).T
    votes = np.concatenate([np.bincount(c, minlength=256) @ _BITS for c in columns])
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, ROW and fingerprint (long) of every row of docs."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return located(docs, F.col("doc_id"), simhash("text").alias("fingerprint"))


def _finer(mask: int, parts: int) -> list[int]:
    """mask joined with each of `parts` runs of the bits that it leaves free."""
    free = [b for b in range(63, -1, -1) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in run) for run in np.array_split(free, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _top_nodes(codes: DataFrame, radius: int, node_rows: int) -> DataFrame:
    """(mask, shared, fingerprint): the top nodes, each with at most node_rows fingerprints while bits are left."""
    shared = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared")
    masks = _finer(0, radius + 1)
    nodes = codes.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    nodes = nodes.select("mask", shared, "fingerprint")
    while min(64 - m.bit_count() for m in masks) > 2 * (radius + 1):
        full = nodes.groupBy("mask", "shared").count().where(F.col("count") > node_rows).drop("count")
        if full.isEmpty():
            break
        below = {m: _finer(m, radius + 1) for m in masks}
        masks = [m for finer in below.values() for m in finer]
        options = F.create_map(*[F.lit(x) if isinstance(x, int) else F.array(*[F.lit(_signed(m)) for m in x])
                                 for m, finer in below.items() for x in (_signed(m), finer)])
        cut = nodes.join(full, ["mask", "shared"], "left_semi")
        cut = cut.select("fingerprint", F.explode(options[F.col("mask")]).alias("mask"))
        rest = nodes.join(full, ["mask", "shared"], "left_anti")
        nodes = saved(rest.union(cut.select("mask", shared, "fingerprint")), "simhash-nodes")
    return nodes


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the binary reflected Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """label after joining the classes of each i and j; a class is labelled by its smallest position."""
    while (apart := label[i] != label[j]).any():
        i, j = i[apart], j[apart]
        a, b = label[i], label[j]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def link_codes(groups: np.ndarray, codes: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct code, the position of the first code that it is linked to, directly or by others.

    Rows are sorted by group and, within it, by Gray rank; only codes of one group are compared.
    """
    new_group = np.r_[True, groups[1:] != groups[:-1]]
    levels = []
    for bits in range(0, 64 + LEVEL_BITS, LEVEL_BITS):
        lead = codes >> np.uint64(64 - bits) if bits else np.zeros_like(codes)
        levels.append(np.flatnonzero(new_group | np.r_[True, lead[1:] != lead[:-1]]))
    label = np.arange(len(codes))
    roots = np.arange(len(levels[0]))
    stack = [(0, roots, roots, np.zeros(len(roots), np.uint8))]
    while stack:
        level, a, b, apart = stack.pop()
        if level == len(levels) - 1:
            label = _merge(label, a, b)
            continue
        starts, below = levels[level], levels[level + 1]
        first = np.searchsorted(below, starts)
        width = np.diff(np.r_[first, len(below)])
        pairs = width[a] * width[b]
        if pairs.sum() > PAIRS_AT_ONCE and len(a) > 1:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half], apart[:half]), (level, a[half:], b[half:], apart[half:])]
            continue
        of = np.repeat(np.arange(len(a)), pairs)
        k = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        i, j = first[a][of] + k // width[b][of], first[b][of] + k % width[b][of]
        added = np.uint64(((1 << LEVEL_BITS) - 1) << (64 - LEVEL_BITS * (level + 1)))
        now = apart[of] + np.bitwise_count((codes[below[i]] ^ codes[below[j]]) & added)
        near = (now <= radius) & (i <= j)
        if near.any():
            stack.append((level + 1, i[near], j[near], now[near]))
    return label


def _links(codes: DataFrame, radius: int, node_rows: int) -> DataFrame:
    """Pairs of fingerprints that span the same components as all links within radius."""
    spark = codes.sparkSession
    nodes = _top_nodes(codes, radius, node_rows)
    tasks = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), codes.count() * (radius + 1) // node_rows)
    dealt = nodes.withColumn("task", F.pmod(F.xxhash64("mask", "shared"), F.lit(tasks)))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        node = frame.groupby(["mask", "shared"], sort=False).ngroup().to_numpy()
        codes = frame["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(codes), node))
        codes = codes[order]
        first = link_codes(node[order], codes, radius)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[first[linked]].view(np.int64)})

    return dealt.groupBy("task").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, node_rows: int = NODE_ROWS) -> DataFrame:
    """doc_id, ROW, fingerprint (long), component and component_id, one row for each row of docs.

    Rows whose fingerprints differ in at most `radius` bits are linked;
    component is the smallest fingerprint that links lead to, component_id the
    smallest doc_id, the row's own included (null if all of these are null). Null and wordless texts have
    fingerprint 0 and are linked like any other. Other columns of docs are ignored.
    """
    rows = saved(fingerprints(docs, shingle), "simhash")
    codes = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "simhash-codes")
    roots = connected_components(_links(codes.select("fingerprint"), radius, node_rows))
    member = codes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    member = member.select("fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    lowest = member.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = member.join(lowest, "root").select("fingerprint", F.col("root").alias("component"), "component_id")
    return rows.join(named, "fingerprint").select("doc_id", *ROW, "fingerprint", "component", "component_id")


def hex_digits(code: str) -> Column:
    """A fingerprint column as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(code), 16, "0"))
