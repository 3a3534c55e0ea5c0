"""Periodic runs of words: passages that repeat one sequence of words over and over.

A run with period p holds a place at every multiple of a step of about its length
where the word equals the one p further on, so only such places on a grid for each
period are looked at. How far the two positions of a place agree, forwards and
backwards, is told by a grammar that recompression makes of the texts: rounds that
replace blocks of one symbol, and rounds that replace pairs of different symbols, each
by a new symbol. Equal passages get equal symbols except at their ends, so two
positions are compared in one step for each round. Rounds are made as long as any
place still agrees. All texts of a slice are worked on at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.llm.rows import ROW, located, slices

#: Bytes of text in a slice.
SLICE_BYTES = 1 << 21
RUN = "struct<start: long, length: long, period: long>"


@dataclass
class Round:
    """The symbols before one round of recompression, and how the round joined them.

    into has the number of the new symbol that each joined, first the position where
    each new one begins. In a block round, before and after count the equal symbols on
    either side of a position, that at the position included in after.
    """

    symbols: np.ndarray
    into: np.ndarray
    first: np.ndarray
    before: np.ndarray | None = None
    after: np.ndarray | None = None

    def begins(self, at: np.ndarray) -> np.ndarray:
        """Whether a new symbol begins at each position."""
        return self.first[self.into[at]] == at

    def equal(self, one: np.ndarray, other: np.ndarray, way: int) -> np.ndarray:
        """How many symbols after (before) two positions are equal, as far as one block or one half of a pair goes."""
        one, other = (one, other) if way > 0 else (one - 1, other - 1)
        same = self.symbols[one] == self.symbols[other]
        if self.after is None:
            return same.astype(np.int64)
        return same * (np.minimum(self.after[one], self.after[other]) if way > 0 else
                       np.minimum(self.before[one], self.before[other]) + 1)


def _named(*parts: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the distinct combinations of parts."""
    names = parts[0]
    for part in parts[1:]:
        names = np.unique(names * (part.max(initial=0) + 1) + part, return_inverse=True)[1]
    return names


def join_blocks(symbols: np.ndarray) -> tuple[Round, np.ndarray]:
    """Replace every longest block of one symbol."""
    first = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    sizes = np.diff(np.r_[first, len(symbols)])
    into = np.repeat(np.arange(len(first)), sizes)
    before = np.arange(len(symbols)) - first[into]
    return Round(symbols, into, first, before, sizes[into] - before), _named(symbols[first], sizes)


def join_pairs(symbols: np.ndarray, seed: int) -> tuple[Round, np.ndarray]:
    """Replace every pair of a left and a right symbol; which symbols are left ones is drawn anew in each round."""
    left = np.random.default_rng(seed).random(symbols.max(initial=0) + 1) < 0.5
    paired = np.r_[left[symbols[:-1]] & ~left[symbols[1:]], False]
    first = np.flatnonzero(~np.r_[False, paired[:-1]])
    into = np.cumsum(~np.r_[False, paired[:-1]]) - 1
    second = np.where(paired[first], symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
    return Round(symbols, into, first), _named(symbols[first], second)


class Agreement:
    """How many words two positions agree on, for many pairs of positions at once."""

    def __init__(self, words: np.ndarray):
        self.rounds: list[Round] = []
        self.symbols = words

    def _round(self, number: int) -> Round:
        if number == len(self.rounds):
            done, self.symbols = join_pairs(self.symbols, number) if number % 2 else join_blocks(self.symbols)
            self.rounds.append(done)
        return self.rounds[number]

    def forwards(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The length of the longest passage that begins at both positions; no passage may reach the end of the words."""
        return self._extend(one, other, 1)

    def backwards(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The length of the longest passage that ends before both positions; none may reach the first word."""
        return self._extend(one, other, -1)

    def _extend(self, one: np.ndarray, other: np.ndarray, way: int) -> np.ndarray:
        a, b, top = one.copy(), other.copy(), np.zeros(len(one), np.int64)
        live, number = np.arange(len(a)), 0
        while len(live):  # up, to the first round whose symbols differ at the two positions
            done = self._round(number)
            x, y = a[live], b[live]
            steps = np.where(done.begins(x) & done.begins(y), 0, done.equal(x, y, way))
            x, y = x + way * steps, y + way * steps
            a[live], b[live], top[live] = x, y, number
            higher = done.begins(x) & done.begins(y) & (done.equal(x, y, way) > 0)
            live = live[higher]
            a[live], b[live] = done.into[a[live]], done.into[b[live]]
            number += 1
        for number in range(top.max(initial=0), -1, -1):  # and down again, past what their parts have in common
            done = self._round(number)
            here, above = np.flatnonzero(top >= number), top > number
            a[above], b[above] = done.first[a[above]], done.first[b[above]]
            steps = done.equal(a[here], b[here], way)
            a[here] += way * steps
            b[here] += way * steps
        return way * (a - one)


def _places(sizes: np.ndarray, least: int, times: int, most: int = 1 << 22) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, place, period): for every period a grid of places that no run with it misses, about `most` at a time."""
    periods = np.where(sizes >= least, sizes // times, 0)
    of = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(of)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(least, times * period) - period
    count = -(-(sizes[of] - period) // step)
    ends = np.cumsum(count)
    at = 0
    while at < len(of):
        to = max(at + 1, np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right"))
        n = count[at:to]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(of[at:to], n), number * np.repeat(step[at:to], n), np.repeat(period[at:to], n)
        at = to


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int, times: int) -> np.ndarray:
    """(text, start, length, period) of every run, in order.

    words numbers the words of all texts one after the other, sizes counts those of each text.
    """
    begins = np.cumsum(sizes) - sizes + np.arange(len(sizes)) + 1  # each text stands between two marks of its own
    marked = np.arange(len(words) + len(sizes) + 1) + words.max(initial=0) + 1
    marked[np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = words
    marked = np.unique(marked, return_inverse=True)[1]
    agreement, found = Agreement(marked), [np.empty((0, 4), np.int64)]
    for text, place, period in _places(sizes, least, times):
        at = begins[text] + place
        same = marked[at] == marked[at + period]
        text, place, period, at = text[same], place[same], period[same], at[same]
        back = agreement.backwards(at, at + period)
        length = back + agreement.forwards(at, at + period) + period
        long = length >= np.maximum(least, times * period)
        found.append(np.stack([text, place - back, length, period], 1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # of the periods of one passage, the smallest counts
    return runs[np.r_[True, (runs[1:, :3] != runs[:-1, :3]).any(1)]] if len(runs) else runs


def _in_order(runs: np.ndarray) -> np.ndarray:
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _slice_runs(texts: pa.Array, least: int, times: int) -> list[pa.Array]:
    """The number of words, the runs and the collapsed text of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    real = pc.not_equal(words, "")
    words, of = words.filter(real), of[real.to_numpy(zero_copy_only=False)]
    sizes = np.bincount(of, minlength=len(texts))
    runs = _in_order(find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), sizes, least, times))

    text, start, length, period = runs.T
    begins = np.cumsum(sizes) - sizes
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begins[text] + start + period, 1)
    np.add.at(change, begins[text] + start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    left = np.r_[0, np.cumsum(np.bincount(of[kept], minlength=len(texts)))].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept))), " ")
    ends = np.r_[0, np.cumsum(np.bincount(text, minlength=len(texts)))].astype(np.int32)
    entries = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
    return [pa.array(sizes), pa.ListArray.from_arrays(ends, entries), collapsed]


def periodic_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """doc_id, ROW, n_words, runs and collapsed of every row of docs.

    runs lists the start, length and smallest period, in words, of every stretch that
    repeats its first `period` words at least `times` times, is at least `least` words
    long and cannot be extended on either side. collapsed is the text with each run
    cut down to its first period, its words joined by one space. Words are split at
    ASCII white space. A null or empty text has no words and no runs. Other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", *ROW)),
                                              *_slice_runs(part.column("text"), least, times)],
                                             ["doc_id", *ROW, "n_words", "runs", "collapsed"])

    texts = located(docs, F.col("doc_id"), F.col("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, row_file string, row_number long, n_words long, runs array<{RUN}>, "
                                 "collapsed string")
