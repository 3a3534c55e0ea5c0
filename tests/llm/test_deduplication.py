"""Deduplication operators against brute force, on small rows with nulls, repeats and ties."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fabyield.llm import exact_dedup, line_dedup, simhash_dedup
from fabyield.llm.components import connected_components
from fabyield.llm.rows import stored

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards mix strong potions near old stone bridges".split()
LONG = " ".join(WORDS * 3000)


def table(spark, rows):
    """Documents made up for the test, with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keep string")


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(n, n + 1) for n in range(1, 40)] + [(100, n) for n in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == (
        {n: 1 for n in range(2, 41)} | {n: 100 for n in range(101, 160)} | {201: 200, 202: 200})


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: F.char_length(text).cast("string")])
def test_exact_duplicates_compare_whole_texts(spark, digest):
    rows = [(1, "Ab"), (2, "aB"), (3, "cd"), (4, None), (5, ""), (None, "ab"), (7, "É"), (8, "é"), (9, LONG), (10, LONG), (10, LONG)]
    found = exact_dedup.exact_duplicates(table(spark, rows), digest).collect()
    assert len(found) == len(rows)
    groups = {1: (2, 3), 2: (2, 3), None: (2, 3), 3: (3, 1), 4: (5, 2), 5: (5, 2), 7: (7, 1), 8: (8, 1), 9: (10, 3), 10: (10, 3)}
    assert all((r.keep_id, r.group_size) == groups[r.doc_id] for r in found)
    assert sorted(r.doc_id for r in found if r.kept) == [2, 3, 5, 7, 8, 10]


def test_exact_duplicates_of_nothing(spark):
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def test_exact_digest_is_that_of_the_lowered_text(spark):
    row = exact_dedup.exact_duplicates(table(spark, [(1, "AÉb")])).first()
    assert row.text_sha256 == hashlib.sha256("aÉb".encode()).hexdigest()


@pytest.mark.parametrize("node_rows", [50_000, 20])
def test_simhash_links_equal_brute_force(spark, node_rows):
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 63, 60, np.uint64)
    near = codes[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (60, 5), np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, (60, 5), np.uint64))
    codes = np.unique(np.r_[codes, near.ravel(), np.uint64(0), np.uint64(3)])
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint long")
    found = {r.node: r.root for r in connected_components(simhash_dedup._links(frame, 2, node_rows)).collect()}
    label = codes.view(np.int64).copy()
    linked = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    for _ in range(20):
        label = np.array([label[row].min() for row in linked])
    assert [found.get(int(c), int(c)) for c in codes.view(np.int64)] == label.tolist()


def test_simhash_of_odd_texts(spark):
    rows = [(5, None), (4, " \n"), (3, "One two"), (2, "one TWO "), (1, LONG), (1, LONG), (None, "one two")]
    found = simhash_dedup.near_duplicates(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 2), (1, 1), (1, 1), (2, 2), (3, 2), (4, 4), (5, 4)]
    assert simhash_dedup.near_duplicates(table(spark, [])).count() == 0


def test_similar_lines_keep_the_first(spark):
    line = "Subscribe to our newsletter for weekly updates and exclusive offers"
    rows = [(1, f"alpha beta gamma\n{line}.\n\nend"), (2, f"{line}!\nsomething else entirely"), (3, f"  {line.upper()}.  "),
            (4, None), (5, ""), (6, "end\nend")]
    docs = stored(table(spark, rows))
    lines = line_dedup.near_duplicate_lines(docs)
    found = {(r.doc_id, r.line): (r.keep_id, r.keep_line) for r in lines.collect()}
    assert found == {(1, 0): (1, 0), (1, 1): (1, 1), (1, 3): (1, 3), (2, 0): (1, 1), (2, 1): (2, 1), (3, 0): (1, 1),
                     (6, 0): (1, 3), (6, 1): (1, 3)}
    left = {r.doc_id: r.text for r in line_dedup.drop_lines(docs, lines).collect()}
    assert left == {1: rows[0][1], 2: "something else entirely", 3: "", 4: None, 5: "", 6: ""}


def _edited_lines(count: int) -> list[str]:
    """Made-up lines: copies of a few texts, each with one place changed."""
    chance = random.Random(3)
    texts = ["".join(chance.choice("abcdef gh") for _ in range(n)) for n in (1, 4, 30, 60, 200)]
    lines = set()
    while len(lines) < count:
        text = chance.choice(texts)
        at = chance.randrange(len(text) + 1)
        edit = chance.choice("xyzé") * chance.randint(0, 3)
        lines.add((text[:at] + edit + text[at + chance.randint(0, 6) :]).strip() or f"q{len(lines)}")
    return sorted(lines)


def _brute_force_groups(lines: list[str]) -> set[frozenset[int]]:
    """Line numbers joined wherever two lines share 0.8 of their five-character shingles."""
    padded = [line + "\n" * 4 for line in lines]
    sets = [{p[n : n + 5] for n in range(len(p) - 4)} for p in padded]
    groups = {n: {n} for n in range(len(lines))}
    for a, b in itertools.combinations(range(len(lines)), 2):
        if groups[a] is not groups[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {frozenset(g) for g in groups.values()}


def test_linked_lines_equal_brute_force():
    lines = _edited_lines(130)
    groups = {}
    for n, first in enumerate(line_dedup.link_lines(lines)):
        groups.setdefault(first, set()).add(n)
    assert {frozenset(g) for g in groups.values()} == _brute_force_groups(lines)


def test_bands_of_many_cells_give_the_same_groups(spark):
    docs = spark.createDataFrame(list(enumerate(_edited_lines(100))), "doc_id long, text string")
    whole, cut = (
        {(r.doc_id, r.keep_id) for r in line_dedup.near_duplicate_lines(docs, cell_lines=n).collect()} for n in (1000, 7))
    assert whole == cut and len(whole) == 100
