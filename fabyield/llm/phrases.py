"""Phrases whose words occur together far more often than apart, by language.

Texts are coded once, as numbers of words in slices of one language. A phrase that is
frequent has only frequent parts. So, length by length, phrases between frequent parts
are counted by a hash of 64 bits, and a set of bits of a fixed size keeps which hashes
are frequent; clashes only let more phrases through. The phrases let through are counted
exactly, by their words: each task counts those of its slices in tries of a bounded size,
and the counts of all tasks are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabyield.llm.rows import saved, slices

#: Bytes of text in a slice.
SLICE_BYTES = 3 << 20
#: Bits of the sets of frequent hashes, as a power of two.
SET_BITS = 26
#: Keys that one task sums at once, at most, on average; and the fewest parts of the keys, as a power of two.
PART_KEYS, LEAST_PART_BITS = 1 << 22, 8
#: From so many phrases on, a task hands on the counts of its tries and starts new ones.
TRIE_PHRASES = 1 << 18
#: Odd numbers that mix the hashes of words into those of phrases.
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

UNKNOWN_LANGUAGE = "und"
CODED = "lang string, n_words long, words array<string>, keys binary, numbers binary"


def _code(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of the texts, and the word number of every place; -1 where a piece of text ends."""
    texts = pc.replace_substring_regex(pc.ascii_lower(texts), "[.,;:!?\n-\r]", " . ")
    coded = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, ".", " ")).flatten().dictionary_encode()
    words, numbers = coded.dictionary, coded.indices.to_numpy()
    real = pc.and_(pc.not_equal(words, ""), pc.not_equal(words, ".")).to_numpy(zero_copy_only=False)
    new = np.where(real, np.cumsum(real) - 1, -1)
    new[pc.equal(words, "").to_numpy(zero_copy_only=False)] = -2
    numbers = new[numbers]
    return words.filter(pa.array(real)), numbers[numbers > -2].astype(np.int32)


def code_texts(docs: DataFrame) -> DataFrame:
    """The words of docs (lang, text) in slices of one language each."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            for lang in pc.unique(part.column("lang")):
                words, numbers = _code(part.filter(pc.equal(part.column("lang"), lang)).column("text"))
                keys = np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))
                yield pa.RecordBatch.from_pydict({"lang": [lang.as_py()], "n_words": [np.count_nonzero(numbers >= 0)],
                                                  "words": pa.ListArray.from_arrays([0, len(words)], words),
                                                  "keys": [keys.tobytes()], "numbers": [numbers.tobytes()]})

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(code, CODED)


@dataclass
class Slice:
    """words and keys are only there if their columns were read."""

    lang: str
    numbers: np.ndarray
    words: pa.Array | None
    keys: np.ndarray | None

    @staticmethod
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
        for batch in batches:
            there = batch.schema.names
            for row in range(len(batch)):
                yield Slice(batch.column("lang")[row].as_py(), np.frombuffer(batch.column("numbers")[row].as_buffer(), np.int32),
                            batch.column("words")[row].values if "words" in there else None,
                            np.frombuffer(batch.column("keys")[row].as_buffer(), np.uint64) if "keys" in there else None)


def _word_keys(part: Slice) -> np.ndarray:
    return (part.keys ^ np.uint64(xxhash.xxh64_intdigest(part.lang))) * MIX


def _bits(keys: DataFrame) -> np.ndarray:
    """The set of the keys: of 2 ** SET_BITS bits, those are 1 that a key's first bits name."""
    place = F.shiftrightunsigned("key", 64 - SET_BITS)
    held = keys.groupBy(F.shiftrightunsigned(place, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - SET_BITS}) & 63 as int))")).alias("bits"))
    rows, out = held.toArrow(), np.zeros(1 << (SET_BITS - 6), np.int64)
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return out.view(np.uint64)


def _within(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - SET_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrases(part: Slice, frequent: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase of this length has only frequent parts, and the phrases' keys."""
    at = np.flatnonzero(part.numbers >= 0)
    first = _word_keys(part)
    keys = first[part.numbers[at]]
    for size, bits in enumerate(frequent[:length - 1], 2):
        inside = _within(bits, keys)
        at, keys = at[inside], keys[inside]
        follows = np.flatnonzero(np.diff(at) == 1)  # the phrase without its first word is frequent, too
        at, keys = at[follows], keys[follows]
        last = part.numbers[at + size - 1]
        keys = ((keys ^ (keys >> np.uint64(29))) * SPREAD + part.keys[last]) * MIX
    return at, keys


def _frequent_keys(coded: DataFrame, frequent: list[Broadcast], length: int, least: int, parts: int) -> DataFrame:
    """The keys of the phrases of this length that have only frequent parts and occur at least `least` times.

    Keys go by their first `parts` bits to the part that sums them, all keys of a slice
    for one part as one row. Of a key, only those bits and the next 32 count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in Slice.each(batches):
            keys, n = np.unique(_phrases(part, [b.value for b in frequent], length)[1] >> np.uint64(32 - parts), return_counts=True)
            ends = np.searchsorted(keys, np.arange(1, (1 << parts) + 1, dtype=np.uint64) << np.uint64(32))
            offsets = pa.py_buffer(np.r_[0, 4 * ends].astype(np.int32))
            columns = [pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(values.astype(np.uint32))])
                       for values in (keys & np.uint64(0xFFFFFFFF), n)]
            full = pa.array(np.diff(ends, prepend=0) > 0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(ends), dtype=np.int32)), *columns], ["part", "keys", "n"]).filter(full)

    def total(part: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys, n = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint32) for c in ("keys", "n"))
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        keys = keys[first][np.add.reduceat(n, first, dtype=np.int64) >= least].astype(np.uint64)
        keys = (np.uint64(part[0].as_py()) << np.uint64(32) | keys) << np.uint64(32 - parts)
        return pa.table({"key": keys.view(np.int64)})

    counted = coded.select("lang", "numbers", "keys").mapInArrow(count, "part int, keys binary, n binary")
    return counted.groupBy("part").applyInArrow(total, "key long")


class Trie:
    """Phrases of one language, and how often each was counted.

    The phrases of each length are numbered as they come. A phrase of several words is
    known by its edge: the number of the phrase without its last word, and that word's.
    """

    def __init__(self, longest: int) -> None:
        self.words = pa.array([], pa.string())
        empty = np.empty(0, np.int64)
        self.edges, self.numbers = [empty] * longest, [empty] * longest  # edges are in order
        self.keys, self.n = [empty.view(np.uint64)] * longest, [empty] * longest

    def __len__(self) -> int:
        return sum(map(len, self.n))

    def _word_numbers(self, part: Slice, used: np.ndarray) -> np.ndarray:
        """The number in the trie of each used word of a slice; new words get one."""
        texts = part.words.take(pa.array(used))
        found = pc.index_in(texts, self.words)
        new = found.is_null().to_numpy(zero_copy_only=False)
        numbers = np.zeros(len(part.words), np.int64)
        numbers[used[~new]] = found.drop_null().to_numpy()
        numbers[used[new]] = len(self.words) + np.arange(np.count_nonzero(new))
        self.words = pa.concat_arrays([self.words, texts.filter(pa.array(new))])
        return numbers

    def _count(self, level: int, edges: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Count a phrase for every edge; the phrases' numbers."""
        edges, first, which, n = np.unique(edges, return_index=True, return_inverse=True, return_counts=True)
        place = np.searchsorted(self.edges[level], edges)
        new = np.r_[self.edges[level], -1][place] != edges
        numbers = np.r_[self.numbers[level], -1][place]
        numbers[new] = len(self.n[level]) + np.arange(np.count_nonzero(new))
        self.edges[level] = np.insert(self.edges[level], place[new], edges[new])
        self.numbers[level] = np.insert(self.numbers[level], place[new], numbers[new])
        self.keys[level] = np.r_[self.keys[level], keys[first[new]]]
        self.n[level] = np.r_[self.n[level], np.zeros(np.count_nonzero(new), np.int64)]
        self.n[level][numbers] += n
        return numbers[which]

    def add(self, part: Slice, frequent: list[np.ndarray]) -> None:
        """Count the phrases of a slice whose keys are frequent."""
        phrase = np.zeros(len(part.numbers), np.int64)  # the number of the phrase that begins at a place
        for level, bits in enumerate(frequent):
            at, keys = _phrases(part, frequent, level + 1)
            inside = _within(bits, keys)
            at = at[inside]
            if not level:
                words = self._word_numbers(part, np.unique(part.numbers[at]))
            phrase[at] = self._count(level, phrase[at] << 32 | words[part.numbers[at + level]], keys[inside])

    def phrases(self) -> pa.Array:
        """The phrases, length by length, each length by number."""
        found, texts = [], self.words
        for level, numbers in enumerate(self.numbers):
            edges = np.empty(len(numbers), np.int64)
            edges[numbers] = self.edges[level]
            if level:
                before, last = (pa.array(column) for column in (edges >> 32, edges & 0xFFFFFFFF))
                texts = pc.binary_join_element_wise(texts.take(before), self.words.take(last), " ")
            found.append(texts)
        return pa.concat_arrays(found)


def count_phrases(coded: DataFrame, frequent: list[Broadcast], least: int, parts: int) -> DataFrame:
    """(lang, phrase, n) of the phrases that occur at least `least` times, counted in one pass over the texts.

    Only phrases whose keys are frequent are looked at. They go by the first `parts` bits
    of their keys to the part that sums them, all phrases of a trie for one part as one row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, tries = [b.value for b in frequent], {}

        def counted() -> Iterator[pa.RecordBatch]:
            while tries:
                lang, trie = tries.popitem()
                to = np.concatenate(trie.keys) >> np.uint64(64 - parts)
                order = np.argsort(to, kind="stable")
                there, begins = np.unique(to[order], return_index=True)
                ends = np.r_[begins, len(order)].astype(np.int32)
                lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), trie.phrases().take(pa.array(order))), "\n")
                sent = [None, pa.py_buffer(8 * ends), pa.py_buffer(np.concatenate(trie.n)[order])]
                yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(there)), "part": there.astype(np.int64),
                                                  "phrases": lines, "n": pa.Array.from_buffers(pa.binary(), len(there), sent)})

        for part in Slice.each(batches):
            tries.setdefault(part.lang, Trie(len(bits))).add(part, bits)
            if sum(map(len, tries.values())) >= TRIE_PHRASES:
                yield from counted()
        yield from counted()

    def total(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        phrases = pc.split_pattern(rows.column("phrases").combine_chunks(), "\n").flatten()
        n = np.frombuffer(b"".join(rows.column("n").to_pylist()), np.int64)
        sums = pa.table({"phrase": phrases, "n": n}).group_by("phrase").aggregate([("n", "sum")])
        sums = sums.filter(pc.greater_equal(sums.column("n_sum"), least))
        return pa.table({"lang": pa.repeat(group[0], len(sums)), "phrase": sums.column("phrase"), "n": sums.column("n_sum")})

    counts = coded.select("lang", "words", "keys", "numbers").mapInArrow(count, "lang string, part long, phrases string, n binary")
    return counts.groupBy("lang", "part").applyInArrow(total, "lang string, phrase string, n long")


def frequent_phrases(coded: DataFrame, least: int, longest: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of 1 to `longest` words that occur at least `least` times."""
    words, frequent = coded.agg(F.sum("n_words")).first()[0] or 0, []
    parts = min(32, max(LEAST_PART_BITS, (words // PART_KEYS).bit_length()))
    for length in range(1, longest + 1):
        bits = _bits(_frequent_keys(coded, frequent, length, least, parts))
        frequent.append(coded.sparkSession.sparkContext.broadcast(bits))
    return saved(count_phrases(coded, frequent, least, parts), "phrases")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, most: int = 2_000, held_percent: int = 50) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the `most` strongest phrases of each language.

    A phrase has 2 to `longest` words within one piece of text; .,;:!? and line ends
    close a piece. a counts the phrase, l and r its two parts at the weakest cut (the
    first of several), n all words of the language; a phrase of fewer than `least`
    occurrences does not count. score is a * a / (l * r) in millionths, rounded down.
    A phrase is left out if a longer one that holds it makes up held_percent of its
    occurrences. Ties go to the more frequent phrase, then by the alphabet. A-Z count
    as a-z. Texts without a language are one group, named und; null texts are empty.
    Other columns are ignored.
    """
    coded = saved(code_texts(docs), "coded-texts")
    phrases = frequent_phrases(coded, least, longest)
    split = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    def part(start: str, length: str) -> str:
        return f"array_join(slice(words, {start}, {length}), ' ')"

    cuts = split.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr(part("1", "cut")).alias("left"),
                       F.expr(part("cut + 1", "size(words)")).alias("right"))
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    a, l, r = (f"cast({c} as decimal(18, 0))" for c in "alr")
    cuts = cuts.withColumn("score", F.expr(f"cast(1000000 * ({a} * {a}) div ({l} * {r}) as long)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inner = split.where(F.size("words") > 2).select("lang", "n", F.explode(F.expr(
        f"flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> {part('i', 'k')})))"
    )).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * held_percent, F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    totals = coded.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
