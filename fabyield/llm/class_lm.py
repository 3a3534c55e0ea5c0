"""Language-model scores from a class-based bigram model.

Classes are formed by exchange clustering of frequent words: starting from
classes by frequency, every word moves to the class whose neighbours fit its own
best, until few words move. Then every word of the training texts, however rare,
joins the class that fits its neighbours best. A text's probability is the
product, over its words and one end, of the probability of the word's class after
the class before and of the word within its class. New words may be of any class;
how likely each is depends on the shape of the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.llm.rows import ROW, located, saved, slices

#: Words that form the clusters, clusters, and most rounds of exchanges.
CLUSTERED_WORDS = 2_000
CLUSTERS = 48
ROUNDS = 8
#: Words whose counts and classes every task holds; those of all others are joined.
HELD_WORDS = 100_000

#: Words that a task works on at once where it gets them as lists.
LISTED_WORDS = 500_000

#: Shape classes of words without a cluster, the class of the end, and the mark of a word that a task does not hold.
SHAPES = 6
END_CLASS = 0
FIRST_CLUSTER = 1 + SHAPES
OPEN = -1


def tokens(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of a batch, the word number of every token, and each text's token count.

    Words are split at ASCII white space and lower-cased in A-Z. Each text closes with the empty word, its end.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    words, numbers = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    of_text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    if "" in words:
        end = words.index("")
        of_text, numbers = of_text[numbers != end], numbers[numbers != end]
    else:
        end = len(words)
        words.append("")
    sizes = np.bincount(of_text, minlength=len(texts)) + 1
    every = np.full(sizes.sum(), end)
    inner = np.ones(len(every), bool)
    inner[np.cumsum(sizes) - 1] = False
    every[inner] = numbers
    return words, every, sizes


def _keys(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words)).view(np.int64)


def _shape(word: str) -> int:
    """The class of a word without a cluster: by its last character, then by its length."""
    return END_CLASS if not word else 1 if word[-1] == "." else 2 if word[-1] == "," else 3 + min(len(word) // 6, 3)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, shape, n): the key, shape class and count of every distinct token of docs, the end included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, numbers, _ = tokens(batch.column("text"))
            n = np.bincount(numbers, minlength=len(words))
            yield pa.RecordBatch.from_pydict({"word": _keys(words), "shape": [_shape(w) for w in words], "n": n})

    counted = docs.select("text").mapInArrow(count, "word long, shape long, n long")
    return counted.groupBy("word", "shape").agg(F.sum("n").alias("n")).where("n > 0")


def _most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The words above a count that at most `most` words reach; sixteen steps to a doubling of the count."""
    step = F.floor(F.log2("n") * 16)
    sizes = words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    reached = np.cumsum([row["count"] for row in sizes])
    steps = [row["step"] for row, total in zip(sizes, reached, strict=True) if total <= most]
    return words.where(step >= steps[-1]) if steps else words.limit(0)


@dataclass
class Held:
    """What every task holds: the most frequent words by key, with their counts and classes."""

    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position of each key, and whether it is held."""
        at = np.searchsorted(self.keys, keys).clip(max=max(0, len(self.keys) - 1))
        return at, self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)


def _neighbours(docs: DataFrame, held: Held) -> DataFrame:
    """(unit, after, before): for each unit, the counts of units after and before it.

    A unit is a clustered word, or the class of all other words of one shape.
    """
    units = len(held.keys) + FIRST_CLUSTER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, numbers, _ = tokens(batch.column("text"))
            at, known = held.find(_keys(words))
            unit = np.where(known, at + FIRST_CLUSTER, [_shape(w) for w in words])[numbers]
            pairs, n = np.unique(np.r_[END_CLASS, unit[:-1]] * units + unit, return_counts=True)
            yield pa.RecordBatch.from_pydict({"unit": pairs // units, "other": pairs % units, "n": n})

    pairs = docs.select("text").mapInArrow(count, "unit long, other long, n long")
    pairs = pairs.groupBy("unit", "other").agg(F.sum("n").alias("n"))
    pairs = pairs.select("unit", F.struct("other", "n").alias("after"), F.lit(None).alias("before")).union(
        pairs.select("other", F.lit(None), F.struct(F.col("unit").alias("other"), "n")))
    return pairs.groupBy("unit").agg(F.collect_list("after").alias("after"), F.collect_list("before").alias("before"))


def _by_class(pairs: list, classes: np.ndarray, size: int) -> np.ndarray:
    if not len(pairs):
        return np.zeros(size)
    return np.bincount(classes[[p["other"] for p in pairs]], [p["n"] for p in pairs], size)


def _transitions(neighbours: DataFrame, classes: np.ndarray, size: int) -> np.ndarray:
    """How often each class follows each class."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((size, size))
        for frame in frames:
            for unit, after in zip(frame["unit"], frame["after"], strict=True):
                table[classes[unit]] += _by_class(after, classes, size)
        first, then = np.nonzero(table)
        yield pd.DataFrame({"first": first, "then": then, "n": table[first, then]})

    rows = neighbours.mapInPandas(count, "first long, then long, n double").groupBy("first", "then").agg(F.sum("n"))
    table = np.zeros((size, size))
    for first, then, n in rows.collect():
        table[first, then] = n
    return table


def _fits(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How well each class (row) fits a word that stands before, and after, a word of each class."""
    table = table + 0.5
    return np.log(table / table.sum(1, keepdims=True)), np.log(table / table.sum(0, keepdims=True)).T


def exchange(neighbours: DataFrame, words: int, clusters: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of every unit, and the transition counts between classes.

    The driver holds one number per clustered word and per pair of classes; all counting is done by the tasks.
    """
    size = FIRST_CLUSTER + clusters
    classes = np.r_[np.arange(FIRST_CLUSTER), FIRST_CLUSTER + np.arange(words) % clusters]
    table = _transitions(neighbours, classes, size)
    for _ in range(rounds):
        after, before = _fits(table)

        def best(frames: Iterator[pd.DataFrame], classes=classes, after=after, before=before):
            for frame in frames:
                frame = frame[frame["unit"] >= FIRST_CLUSTER]
                fit = [(after @ _by_class(a, classes, size) + before @ _by_class(b, classes, size))[FIRST_CLUSTER:].argmax()
                       for a, b in zip(frame["after"], frame["before"], strict=True)]
                yield pd.DataFrame({"unit": frame["unit"], "cluster": np.array(fit, np.int64)})

        moved = classes.copy()
        for unit, cluster in neighbours.mapInPandas(best, "unit long, cluster long").collect():
            moved[unit] = FIRST_CLUSTER + cluster
        changes = (moved != classes).sum()
        classes, table = moved, _transitions(neighbours, moved, size)
        if changes <= words // 100:
            break
    return classes, table


def classify(docs: DataFrame, clustered: Held, classes: np.ndarray, table: np.ndarray) -> DataFrame:
    """(word, shape, n, class) of every distinct token of docs: its count, and the cluster that fits its neighbours best.

    classes and table are those of exchange over the clustered words.
    """
    size = len(table)
    after, before = _fits(table)
    fits = np.concatenate([before, after], axis=1)[FIRST_CLUSTER:].T

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, numbers, _ = tokens(batch.column("text"))
            keys, shapes = _keys(words), np.array([_shape(w) for w in words])
            at, known = clustered.find(keys)
            states = classes[np.where(known, at + FIRST_CLUSTER, shapes)][numbers]
            sides = np.r_[END_CLASS, states[:-1]], size + np.r_[states[1:], END_CLASS]
            near, n = np.unique(np.concatenate([numbers * 2 * size + side for side in sides]), return_counts=True)
            word = near // (2 * size)
            yield pa.RecordBatch.from_pydict({"word": keys[word], "shape": shapes[word], "near": near % (2 * size), "n": n})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, shapes = batch.column("near"), batch.column("shape").to_numpy()
            near, n = (pc.struct_field(lists.flatten(), k).to_numpy() for k in ("near", "n"))
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            counts = np.bincount(row * 2 * size + near, n, len(lists) * 2 * size).reshape(-1, 2 * size)
            best = np.where(shapes == END_CLASS, END_CLASS, FIRST_CLUSTER + (counts @ fits).argmax(1))
            yield pa.RecordBatch.from_pydict({"word": batch.column("word"), "shape": shapes, "class": best,
                                              "n": counts[:, :size].sum(1).astype(np.int64)})

    near = docs.select("text").mapInArrow(count, "word long, shape long, near long, n long").repartition("word")
    near = near.groupBy("word", "shape", "near").agg(F.sum("n").alias("n"))
    near = near.groupBy("word", "shape").agg(F.collect_list(F.struct("near", "n")).alias("near"))
    return near.mapInArrow(choose, "word long, shape long, class long, n long")


def _states(names: list[str], numbers: np.ndarray, held: Held) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of every token, of the one before and of the one after; OPEN where the task does not hold the word."""
    at, known = held.find(_keys(names))
    of = np.full(len(names), OPEN)
    of[known] = held.classes[at[known]]
    states = of[numbers]
    return states, np.r_[END_CLASS, states[:-1]], np.r_[states[1:], OPEN]


def _resolved(opened: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(text_number, words): the open words of each text in order, with their counts and classes."""
    found = opened.join(vocabulary.select("word", "class", F.col("n").alias("seen")), "word", "left")
    entry = F.struct("place", "before", "after", F.coalesce("class", "shape").alias("state"),
                     F.coalesce("seen", F.lit(0)).alias("seen"))
    return found.groupBy("text_number").agg(F.array_sort(F.collect_list(entry)).alias("words"))


def _in_order(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every open word its class, the class before, the class after (OPEN if that word is open too) and its count."""
    state, before, after, seen = (pc.struct_field(lists.flatten(), k).to_numpy() for k in ("state", "before", "after", "seen"))
    return state, np.where(before == OPEN, np.r_[END_CLASS, state[:-1]], before), after, seen


def _class_pairs(docs: DataFrame, vocabulary: DataFrame, held: Held, size: int) -> np.ndarray:
    """How often each class follows each class in docs, over all words."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The open words, and the counts of pairs of held ones as rows without a word."""
        for batch in slices(batches):
            names, numbers, sizes = tokens(batch.column("text"))
            states, before, after = _states(names, numbers, held)
            pairs, n = np.unique((before * size + states)[(before != OPEN) & (states != OPEN)], return_counts=True)
            yield pa.RecordBatch.from_pydict({"text_number": pa.nulls(len(n), pa.int64()), "place": pa.nulls(len(n), pa.int64()),
                                              "word": pa.nulls(len(n), pa.int64()), "before": pairs // size,
                                              "after": pairs % size, "n": n})
            place = np.flatnonzero(states == OPEN)
            text = np.repeat(batch.column("text_number").to_numpy(), sizes)
            yield pa.RecordBatch.from_pydict({"text_number": text[place], "place": place, "word": _keys(names)[numbers[place]],
                                              "before": before[place], "after": after[place], "n": np.ones(len(place), np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, LISTED_WORDS, "words"):
            state, before, after, _ = _in_order(batch.column("words"))
            pairs = np.r_[before * size + state, (state * size + after)[after != OPEN]]
            pairs, n = np.unique(pairs, return_counts=True)
            yield pa.RecordBatch.from_pydict({"before": pairs // size, "after": pairs % size, "n": n})

    texts = docs.select(F.monotonically_increasing_id().alias("text_number"), "text")
    parts = saved(texts.mapInArrow(split, "text_number long, place long, word long, before long, after long, n long"),
                  "class-pairs")
    opened = parts.where("word is not null").withColumn("shape", F.lit(END_CLASS))
    pairs = _resolved(opened, vocabulary).mapInArrow(count, "before long, after long, n long")
    pairs = pairs.union(parts.where("word is null").select("before", "after", "n"))
    table = np.zeros((size, size))
    for first, then, n in pairs.groupBy("before", "after").agg(F.sum("n")).collect():
        table[first, then] = n
    return table


def _follow(table: np.ndarray, of_new: np.ndarray, in_class: np.ndarray) -> np.ndarray:
    """log10 probability of each class after each class.

    The shape classes stand for new words: of_new (class, shape) is the count set
    aside for them in each cluster, and the probability of a new word is summed
    over the clusters it may be of.
    """
    real = np.r_[END_CLASS, FIRST_CLUSTER:len(table)]
    pairs = table[np.ix_(real, real)]
    of_class = (pairs.sum(0) + 1) / (pairs.sum() + len(pairs))
    follow = np.zeros_like(table)
    follow[np.ix_(real, real)] = (pairs + 10 * of_class) / (pairs.sum(1, keepdims=True) + 10)
    shapes, clusters = slice(1, FIRST_CLUSTER), slice(FIRST_CLUSTER, None)
    new = of_new[clusters, shapes]
    follow[real, shapes] = follow[real, clusters] @ (new / (in_class[clusters, None] + 0.5))
    follow[shapes] = (new / new.sum(0)).T @ follow[clusters]
    return np.log10(follow)


def score(docs: DataFrame, train: DataFrame, clustered_words: int = CLUSTERED_WORDS, clusters: int = CLUSTERS,
          held_words: int = HELD_WORDS) -> DataFrame:
    """doc_id, ROW, n_tokens, n_known, train_tokens, base_score and score of every row of docs.

    The counts come from the texts of all rows of train. base_score is the
    log10 probability under single-word counts with 0.5 added to each, score
    under the class model; both treat all unseen words (of one shape) as one.
    Null texts are empty and have one token, the end. Without any training text
    both models give every token probability 1. Other columns of docs are ignored.
    """
    words = saved(count_words(train), "word-counts")
    top = _most_frequent(words.where(F.col("shape") != END_CLASS), held_words).toPandas()
    inner = top.sort_values(["n", "word"], ascending=[False, True]).head(clustered_words).sort_values("word")
    clustered = Held(inner["word"].to_numpy(), inner["n"].to_numpy(), np.empty(0))
    neighbours = saved(_neighbours(train, clustered), "word-neighbours")
    classes, table = exchange(neighbours, len(inner), clusters, ROUNDS)

    vocabulary = saved(classify(train, clustered, classes, table), "word-classes")
    is_end = F.col("shape") == END_CLASS
    top = _most_frequent(vocabulary.where(~is_end), held_words).union(vocabulary.where(is_end)).toPandas().sort_values("word")
    held = Held(top["word"].to_numpy(), top["n"].to_numpy(), top["class"].to_numpy())
    size = len(table)
    table = _class_pairs(train, vocabulary, held, size)

    total, distinct, once, twice = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(0.9, once / max(1, once + 2 * twice))
    in_class, of_new = np.zeros(size), np.full((size, FIRST_CLUSTER), 0.5 / SHAPES)
    for of, shape, n, v in vocabulary.groupBy("class", "shape").agg(F.sum("n"), F.count("*")).collect():
        in_class[of] += n
        of_new[of, shape] += discount * v
    follow = _follow(table, of_new, in_class) if total else np.zeros_like(table)
    space = total + 0.5 * (distinct + 1)

    def emitted(n: np.ndarray, of: np.ndarray) -> np.ndarray:
        """log10 probability within its class of a word seen n times; that of new words is part of follow."""
        return np.where(of < FIRST_CLUSTER, 0.0, np.log10(np.maximum(n - discount, 0.1) / (in_class[of] + 0.5)))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The share of each score that a task can tell by itself, and the words that it does not hold."""
        for batch in slices(batches):
            names, numbers, sizes = tokens(batch.column("text"))
            keys, shapes = _keys(names), np.array([_shape(w) for w in names])
            at, known = held.find(keys)
            base, own = np.zeros(len(names)), np.zeros(len(names))
            base[known] = np.log10((held.counts[at[known]] + 0.5) / space)
            own[known] = emitted(held.counts[at[known]], held.classes[at[known]])
            states, before, after = _states(names, numbers, held)
            steps = own[numbers] + np.where((states != OPEN) & (before != OPEN), follow[before, states], 0)
            ends = np.cumsum(sizes)
            lost = states == OPEN
            left = np.add.reduceat(lost, ends - sizes, dtype=np.int64)
            offsets = np.r_[0, np.cumsum(left)].astype(np.int32)
            rest = pa.StructArray.from_arrays(
                [pa.array(a) for a in (np.flatnonzero(lost), keys[numbers[lost]], shapes[numbers[lost]], before[lost], after[lost])],
                ["place", "word", "shape", "before", "after"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *ROW)), pa.array(sizes), pa.array(sizes - left),
                 pa.array(np.add.reduceat(base[numbers], ends - sizes)), pa.array(np.add.reduceat(steps, ends - sizes)),
                 pa.ListArray.from_arrays(offsets, rest)],
                ["doc_id", *ROW, "n_tokens", "n_known", "base_score", "score", "rest"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The share of each score that the other words add."""
        for batch in slices(batches, LISTED_WORDS, "words"):
            lists = batch.column("words")
            state, before, after, seen = _in_order(lists)
            steps = emitted(seen, state) + follow[before, state] + np.where(after != OPEN, follow[state, after], 0)
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            known, base, more = (np.bincount(row, x, len(lists)) for x in (seen > 0, np.log10((seen + 0.5) / space), steps))
            yield pa.RecordBatch.from_pydict({"text_number": batch.column("text_number"), "more_known": known.astype(np.int64),
                                              "more_base": base, "more_score": more})

    texts = located(docs, F.col("doc_id"), F.col("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(local, f"doc_id {kind}, row_file string, row_number long, n_tokens long, n_known long, "
                                     "base_score double, score double, rest array<struct<place: long, word: long, "
                                     "shape: long, before: long, after: long>>")
    scored = saved(scored.withColumn("text_number", F.monotonically_increasing_id()), "word-scores")
    rest = _resolved(scored.select("text_number", F.inline("rest")), vocabulary).mapInArrow(
        joined, "text_number long, more_known long, more_base double, more_score double")
    whole = scored.drop("rest").join(rest, "text_number", "left")
    plus = {c: F.col(c) + F.coalesce(more, F.lit(0)) for c, more in
            (("n_known", "more_known"), ("base_score", "more_base"), ("score", "more_score"))}
    return whole.withColumns(plus).select("doc_id", *ROW, "n_tokens", "n_known", F.lit(total).alias("train_tokens"),
                                          "base_score", "score")
