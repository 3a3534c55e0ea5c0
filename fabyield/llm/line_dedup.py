"""Near-duplicate lines by MinHash over character shingles.

Lines that meet in a band are compared exactly, in cells of a bounded number of
lines. A band that fills several cells is compared within each cell first, with
one line of the band in all of them; then the lines outside its largest component
are compared with the whole band. Linked lines form components, and one line of
each is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.llm.components import connected_components
from fabyield.llm.rows import ROW, located, saved, stored

SHINGLE = 5
SIMILARITY = 0.8
#: Two lines with similarity s meet with probability 1 - (1 - s**BAND_ROWS)**BANDS: 0.998 at 0.8, 0.00002 at 0.1.
BANDS = 20
BAND_ROWS = 6
#: Characters whose hashes are computed at once, if the text in hand is not longer.
CHARACTERS_AT_ONCE = 100_000
#: Lines in a cell, and about as many lines in one task's group, give or take a cell.
CELL_LINES = 1_000
GROUP_LINES = 10_000

_MARKS = np.random.default_rng(7).integers(1, 1 << 32, (BANDS * BAND_ROWS, 2), np.uint32) | np.uint32(1)
_PAD = "\n" * (SHINGLE - 1)


def _plain(line: str) -> str:
    return line.strip().lower()


def _lines(text: str | None) -> list[tuple[int, str]]:
    """The lines that are not blank, with their numbers from 0, lower-cased and trimmed."""
    return [(n, line) for n, line in enumerate(map(_plain, (text or "").split("\n"))) if line]


def _shingles(lines: list[str], kind: type[np.unsignedinteger], factor: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each character of all lines, and where each line starts.

    A shingle starts at every character; at the end of a line it is filled up with line breaks.
    """
    points = np.frombuffer((_PAD.join(lines) + _PAD).encode("utf-32-le", "replace"), np.uint32)
    size = len(points) - SHINGLE + 1
    mixed = np.zeros(size, kind)
    for n in range(SHINGLE):
        mixed = (mixed ^ points[n : n + size]) * kind(factor)
        mixed ^= mixed >> kind(4 * mixed.itemsize - 1)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    return mixed[points[:size] != 10], np.cumsum(lengths) - lengths


def band_keys(lines: list[str]) -> np.ndarray:
    """For each line, a key for each band: lines that agree in one are likely similar."""
    mixed, starts = _shingles(lines, np.uint32, 0x9E3779B1)
    keys = np.zeros((len(lines), BANDS), np.uint64)
    for n, (mark, factor) in enumerate(_MARKS):
        low = np.minimum.reduceat((mixed ^ mark) * factor, starts)
        keys[:, n // BAND_ROWS] = (keys[:, n // BAND_ROWS] ^ low) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)
    return keys


def _keyed_lines(docs: DataFrame) -> DataFrame:
    """doc_id, ROW, line and key (64-bit hash of the line) of every line that is not blank."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, n, xxhash.xxh3_64_intdigest(line))
                     for row, text in enumerate(batch.column("text")) for n, line in _lines(text.as_py())]
            rows, numbers, keys = np.array(found, np.uint64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows)) for c in ("doc_id", *ROW)), pa.array(numbers.astype(np.int32)),
                 pa.array(keys.astype(np.int64))], ["doc_id", *ROW, "line", "key"])

    texts = located(docs, F.col("doc_id"), F.col("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(key, f"doc_id {kind}, row_file string, row_number long, line int, key long")


def _banded_lines(docs: DataFrame) -> DataFrame:
    """(band, key): every band key of every distinct line; a line comes once for each batch of texts that has it."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, held, size = set(), [], 0
            for row, text in enumerate(batch.column("text")):
                new = {line for _, line in _lines(text.as_py())} - seen
                seen |= new
                held += new
                size += sum(map(len, new))
                if held and (size > CHARACTERS_AT_ONCE or row == len(batch) - 1):
                    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, held), np.uint64, len(held)).view(np.int64)
                    bands = band_keys(held).view(np.int64).ravel()
                    yield pa.RecordBatch.from_pydict({"band": bands, "key": np.repeat(keys, BANDS)})
                    held, size = [], 0

    return docs.select("text").mapInArrow(sign, "band long, key long")


def link_lines(lines: list[str], least: float = SIMILARITY) -> np.ndarray:
    """For each line, the position of a line that it is linked to, directly or by others; the same for all so linked.

    Two lines are linked if they share at least `least` of their distinct shingles.
    """
    hashes, starts = _shingles(lines, np.uint64, 0x9E3779B97F4A7C15)
    sets = [np.unique(part) for part in np.split(hashes, starts[1:])]
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[n]) for n in order])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    known, codes, times = np.unique(np.concatenate([sets[n] for n in order]), return_inverse=True, return_counts=True)
    # Rare shingles first: two similar lines then share one of the first few, the lead, of both.
    codes = np.argsort(np.argsort(times, kind="stable"))[codes]
    codes = np.sort(np.repeat(np.arange(len(lines)), sizes) * len(known) + codes) % len(known)
    leads = np.minimum(sizes, (sizes * (1 - least)).astype(int) + 2)
    lead_codes = codes[np.arange(len(codes)) - np.repeat(starts, sizes) < np.repeat(leads, sizes)]
    lead_ends = np.cumsum(leads)
    lead_starts = lead_ends - leads
    in_line = np.zeros(len(known), bool)
    first = np.full(len(lines), -1)
    for seed in range(len(lines)):
        if first[seed] >= 0:
            continue
        first[seed] = seed
        reached = [seed]
        while reached:
            at = reached.pop()
            # Lines of other sizes cannot be similar enough.
            low, high = np.searchsorted(sizes, [int(sizes[at] * least), int(sizes[at] / least) + 2])
            if (first[low:high] >= 0).all():
                continue
            in_line[lead_codes[lead_starts[at] : lead_ends[at]]] = True
            met = np.logical_or.reduceat(in_line[lead_codes[lead_starts[low] : lead_ends[high - 1]]],
                                         lead_starts[low:high] - lead_starts[low])
            near = low + np.flatnonzero(met & (first[low:high] < 0))
            own = codes[starts[at] : ends[at]]
            in_line[own] = True
            both = np.array([np.count_nonzero(in_line[codes[starts[n] : ends[n]]]) for n in near])
            in_line[own] = False
            new = near[both / (sizes[at] + sizes[near] - both) >= least]
            first[new] = seed
            reached += new.tolist()
    linked = np.empty(len(lines), np.int64)
    linked[order] = order[first]
    return linked


def _links(cells: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of keys that span the same components as all links within the cells (band, cell, key)."""
    groups = max(1, cells.count() // GROUP_LINES)
    groups = max(groups, int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = cells.join(texts, "key").withColumn("group", F.pmod(F.xxhash64("band", "cell"), F.lit(groups)))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in frame.groupby(["band", "cell"], sort=False).indices.items():
            keys = frame["key"].to_numpy()[cell]
            first = keys[link_lines([_plain(t) for t in frame["text"].to_numpy()[cell]], least)]
            found.append(np.stack([keys, first], 1)[keys != first])
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    # A fixed number of partitions: comparing takes long for the size of its input, so small ones must not be joined.
    return dealt.repartition(groups, "group").groupBy("group").applyInPandas(search, "a long, b long")


def _first_cells(met: DataFrame, cell_lines: int) -> DataFrame:
    """Every line of a band in one cell, and the band's hub in all of them."""
    cells = F.ceil(F.col("size") / cell_lines)
    own = F.array(F.pmod(F.xxhash64("key"), cells))
    every = F.sequence(F.lit(0).cast("long"), cells - 1)
    return met.select("band", "key", F.explode(F.when(F.col("key") == F.col("hub"), every).otherwise(own)).alias("cell"))


def _last_cells(large: DataFrame, roots: DataFrame, cell_lines: int) -> DataFrame:
    """Cells in which every line outside a band's largest component meets every line of the band.

    Blocks 0 to outer - 1 hold the lines outside, the next ones the largest component; a cell is a pair of blocks.
    """
    placed = large.join(roots.toDF("key", "root"), "key", "left")
    placed = placed.select("band", "key", F.coalesce("root", "key").alias("root"))
    sizes = placed.groupBy("band", "root").count()
    bands = sizes.groupBy("band").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.max("count").alias("inner"),
                                      F.sum("count").alias("all")).where("all > inner")
    bands = bands.select("band", "main", F.ceil((F.col("all") - F.col("inner")) / cell_lines).alias("outer"),
                         F.ceil(F.col("inner") / cell_lines).alias("inner"))
    inside = F.col("root") == F.col("main")
    block = F.when(inside, F.col("outer") + F.pmod(F.xxhash64("key"), F.col("inner"))).otherwise(
        F.pmod(F.xxhash64("key"), F.col("outer")))
    others = F.sequence(F.lit(0).cast("long"), F.col("outer") - 1 + F.when(inside, 0).otherwise(F.col("inner")))
    rows = placed.join(bands, "band").select("band", "key", block.alias("block"), F.explode(others).alias("other"))
    return rows.select("band", "key", F.concat_ws("-", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))


def near_duplicate_lines(docs: DataFrame, least: float = SIMILARITY, cell_lines: int = CELL_LINES) -> DataFrame:
    """doc_id, ROW, line, keep_id, keep_line and kept, one row for each line of docs that is not blank.

    Lines are linked if they share at least `least` of their five-character
    shingles; case and outer white space do not count. Of linked lines the one
    with the smallest doc_id, then place in storage and line number, is kept.
    keep_id and keep_line name it; line numbers start at 0. Null texts have no
    lines. Other columns of docs are ignored.
    """
    docs = stored(docs)
    lines = saved(_keyed_lines(docs), "lines")
    distinct = lines.groupBy("key").agg(F.min(F.struct("doc_id", *ROW, "line")).alias("first"))

    banded = saved(_banded_lines(docs), "line-band-keys")  # written: hashing costs far more than reading
    # Dealt out once, for the groups and for the join, which asks for bands that are not null: so must both.
    banded = banded.where("band is not null").repartition("band").distinct()
    bands = banded.groupBy("band").agg(F.count("*").alias("size"), F.min("key").alias("hub"),
                                       F.bit_xor(F.xxhash64("key")).alias("members")).where("size > 1")
    # Similar lines meet in several bands; of bands with the same lines one is enough.
    bands = bands.groupBy("members", "size", "hub").agg(F.min("band").alias("band")).drop("members")
    met = saved(banded.join(bands, "band"), "line-bands")
    wanted = met.select("key").distinct().join(distinct, "key").select("key", "first.*")
    text = F.get(F.split("text", "\n"), F.col("line"))
    texts = located(docs, F.col("text")).join(wanted.drop("doc_id"), ROW).select("key", text.alias("text"))
    texts = saved(texts, "line-texts")

    links = saved(_links(_first_cells(met, cell_lines), texts, least), "line-links")
    roots = connected_components(links)
    large = met.where(F.col("size") > cell_lines).select("band", "key")
    if not large.isEmpty():
        roots = connected_components(links.union(_links(_last_cells(large, roots, cell_lines), texts, least)))

    placed = distinct.join(roots.toDF("key", "root"), "key", "left")
    placed = placed.select("key", "first", F.coalesce("root", "key").alias("root"))
    keep = placed.groupBy("root").agg(F.min("first").alias("keep"))
    verdict = placed.join(keep, "root").select("key", "keep")
    kept = F.expr(" and ".join(f"{c} = keep.{c}" for c in (*ROW, "line")))
    return lines.join(verdict, "key").select(
        "doc_id", *ROW, "line", F.col("keep.doc_id").alias("keep_id"), F.col("keep.line").alias("keep_line"), kept.alias("kept"))


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """docs with the lines removed from text that `lines`, as near_duplicate_lines gives it, does not keep."""
    dropped = lines.where("not kept").groupBy(*ROW).agg(F.collect_set("line").alias("dropped"))
    docs = stored(docs)
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("whole")
    rows = located(docs, whole).join(dropped, ROW, "left")
    left = F.filter(F.split("whole.text", "\n"), lambda _, n: ~F.array_contains("dropped", n))
    text = F.when(F.col("dropped").isNull(), F.col("whole.text")).otherwise(F.array_join(left, "\n"))
    return rows.select("whole.*", text.alias("new_text")).withColumn("text", F.col("new_text")).select(*docs.columns)
