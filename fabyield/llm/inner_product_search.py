"""Exact search for the vectors with the highest inner products.

The vectors are packed into shards of a bounded size, each with a ball tree. A
shard is searched by branch and bound: no vector in a ball with centre c and radius
r has a product with q above q.c + |q| r, so balls below the k-th score found so far
are skipped with all that they hold, and the others are visited best bound first.
Queries come in waves of a bounded size that every task holds. A first part of the
shards gives every query a k-th score, which all tasks share for the other shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabyield.llm.rows import saved

#: Bytes of vectors (8 a component) in a shard, and in the queries of a wave.
SHARD_BYTES = 1 << 23
WAVE_BYTES = 1 << 25
#: Most vectors in a leaf of a tree, and queries searched together.
LEAF_ROWS = 256
QUERIES_AT_ONCE = 512
#: One shard in so many is searched first, for the k-th scores that all others start from.
FIRST_SHARE = 16
#: Below every score.
LOWEST = np.iinfo(np.int64).min

SHARD = "shard long, width long, ids binary, vectors binary, centres binary, radii binary"
FOUND = "query long, vec_id long, score long"


@dataclass
class Shard:
    """Vectors in the order of a balanced ball tree: node i has the children 2i and 2i + 1, and the leaves come last."""

    ids: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @property
    def leaves(self) -> int:
        return len(self.radii) // 2

    def edges(self) -> np.ndarray:
        """Where each leaf's rows begin, and the end."""
        return np.arange(self.leaves + 1) * len(self.ids) // self.leaves


def _matrix(lists: pa.Array) -> np.ndarray:
    """One row for each list, shorter ones filled up with zeros."""
    sizes = pc.list_value_length(lists).to_numpy()
    out = np.zeros((len(lists), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Shard:
    """Halve the rows again and again along the line between two that are far apart."""
    leaves = 1
    while leaves * leaf_rows < len(ids):
        leaves *= 2
    points, order = vectors.astype(float), np.arange(len(ids))
    centres, radii = np.zeros((2 * leaves, vectors.shape[1])), np.zeros(2 * leaves)
    for node in range(1, 2 * leaves):
        width = leaves >> (node.bit_length() - 1)  # leaves below this node
        first = (node << (width.bit_length() - 1)) - leaves
        start, middle, end = ((first + k) * len(ids) // leaves for k in (0, width // 2, width))
        rows = points[order[start:end]]
        if not len(rows):
            continue
        centres[node] = rows.mean(0)
        away = ((rows - centres[node]) ** 2).sum(1)
        radii[node] = np.sqrt(away.max())
        if width > 1:
            one = rows[away.argmax()]
            other = rows[((rows - one) ** 2).sum(1).argmax()]
            order[start:end] = order[start:end][np.argpartition(rows @ (other - one), middle - start)]
    return Shard(ids[order], vectors[order], centres, radii)


def _exact(vectors: np.ndarray, queries: np.ndarray) -> type:
    """The fastest type of number in which no sum of products loses a digit."""
    most = np.sqrt((vectors.astype(float) ** 2).sum(1).max(initial=0) * (queries.astype(float) ** 2).sum(1).max(initial=0))
    return np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, ties to the smaller id, in order."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], scores[rank < k]


def search_shard(shard: Shard, own: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple:
    """(query number, id, score) of the rows that can be among the k best of a query.

    own holds the queries' ids, which are no result of theirs. least, the k-th score
    of each query so far, is raised in place.
    """
    width = min(shard.vectors.shape[1], queries.shape[1])
    kind = _exact(shard.vectors, queries)
    points, wanted = shard.vectors[:, :width].astype(kind), queries[:, :width].astype(kind)
    lengths = np.sqrt((queries.astype(float) ** 2).sum(1))
    edges, bounds = shard.edges(), np.full((len(queries), shard.leaves), -np.inf)

    def descend(node: int, live: np.ndarray) -> None:
        at_most = queries[live][:, :width] @ shard.centres[node, :width] + lengths[live] * shard.radii[node]
        at_most += 1e-9 * np.abs(at_most) + 1e-6 * (1 + lengths[live])  # what the float sums may be off by
        keep = at_most >= least[live]
        live = live[keep]
        if node >= shard.leaves:
            bounds[live, node - shard.leaves] = at_most[keep]
        elif len(live):
            descend(2 * node, live)
            descend(2 * node + 1, live)

    descend(1, np.arange(len(queries)))
    by_bound = np.argsort(-bounds, axis=1)
    found = (np.empty(0, np.int64),) * 3
    done, step = 0, 1
    while done < shard.leaves:
        turn = by_bound[:, done:done + step]
        live = np.take_along_axis(bounds, turn, 1) >= np.maximum(least, LOWEST + 1)[:, None]
        if not live.any():
            break
        for leaf in np.unique(turn[live]):
            asked = np.flatnonzero((live & (turn == leaf)).any(1))
            asked = asked[bounds[asked, leaf] >= least[asked]]
            rows = slice(edges[leaf], edges[leaf + 1])
            scores = (wanted[asked] @ points[rows].T).astype(np.int64)
            take = (scores >= least[asked, None]) & (shard.ids[rows] != own[asked, None])
            one, other = np.nonzero(take)
            found = _best(*(np.r_[a, b] for a, b in zip(
                found, (asked[one], shard.ids[rows][other], scores[one, other]), strict=True)), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
            last = np.searchsorted(found[0], full, "right") - 1
            least[full] = np.maximum(least[full], found[2][last])
        done, step = done + step, 4 * step
    return found


def _pack(vectors: DataFrame) -> DataFrame:
    """Shards of the rows (vec_id, vector), each with its tree."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for batch in batches:
            at = 0
            while at < len(batch):
                widest = max(1, pc.max(pc.list_value_length(batch.column("vector"))).as_py())
                part = batch.slice(at, max(1, (SHARD_BYTES - size) // (8 * widest)))
                at += len(part)
                held.append(part)
                size += 8 * widest * len(part)
                if size + 8 * widest > SHARD_BYTES:
                    yield _shard_row(held, number)
                    held, size, number = [], 0, number + 1
        if held:
            yield _shard_row(held, number)

    return vectors.mapInArrow(pack, SHARD)


def _shard_row(parts: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(parts).combine_chunks()
    ids, lists = (rows.column(c).chunk(0) for c in ("vec_id", "vector"))
    tree = build_tree(ids.to_numpy(), _matrix(lists))
    return pa.RecordBatch.from_pydict({"shard": [number], "width": [tree.vectors.shape[1]]} | {
        c: pa.array([getattr(tree, c).tobytes()], pa.binary()) for c in ("ids", "vectors", "centres", "radii")})


def _search(shards: DataFrame, own: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """The k best of every task for each query, all queries held by every task."""
    held = shards.sparkSession.sparkContext.broadcast((own, queries, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries, least = held.value
        least, found = least.copy(), (np.empty(0, np.int64),) * 3
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                shard = Shard(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int64).reshape(-1, width),
                              np.frombuffer(row["centres"]).reshape(-1, width), np.frombuffer(row["radii"]))
                more = [found]
                for at in range(0, len(own), QUERIES_AT_ONCE):
                    part = slice(at, at + QUERIES_AT_ONCE)
                    query, ids, scores = search_shard(shard, own[part], queries[part], least[part], k)
                    more.append((query + at, ids, scores))
                found = _best(*(np.concatenate(x) for x in zip(*more, strict=True)), k)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query", "vec_id", "score"])

    return shards.mapInArrow(search, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of the k rows of vectors with the highest inner product with each row of queries.

    Both tables have vec_id (long) and vector (array of long); other columns are
    ignored. Rows that share the query's id are no result of it. Ties go to the
    smaller vec_id; with fewer than k other rows, all are returned. Rows take no part
    if their id, vector or one of its components is null. Of vectors with different
    lengths, the shorter one counts as continued with zeros. Rows that repeat an id
    each count. Scores have to fit a long.
    """
    whole = F.col("vec_id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    shards = saved(_pack(vectors.where(whole).select("vec_id", "vector")), "vector-shards")
    asked = saved(queries.where(whole).select("vec_id", "vector", F.monotonically_increasing_id().alias("query")), "vector-queries")
    size = asked.agg(F.sum(F.size("vector") * 8 + 16)).first()[0] or 0
    waves = size // WAVE_BYTES + 1
    found = None
    for wave in range(waves):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(waves)) == wave).toArrow().combine_chunks()
        if not len(rows):
            continue
        own, number = (rows.column(c).to_numpy() for c in ("vec_id", "query"))
        matrix, least = _matrix(rows.column("vector").chunk(0)), np.full(len(rows), LOWEST)
        begun = F.pmod(F.xxhash64("ids"), F.lit(FIRST_SHARE)) == 0
        first = saved(_search(shards.where(begun), own, matrix, least, k), "first-products")
        for query, score in _ranked(first, k).where(F.col("rank") == k).select("query", "score").collect():
            least[query] = score  # one number for each query of the wave
        rest = _search(shards.where(~begun), own, matrix, least, k)
        names = F.broadcast(asked.sparkSession.createDataFrame(
            pa.table({"query": np.arange(len(own)), "query_id": own, "number": number})))
        part = saved(_ranked(first.union(rest), k).join(names, "query"), "products")
        found = part if found is None else found.union(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return found.select("query_id", "rank", "vec_id", "score")
