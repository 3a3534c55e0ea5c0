"""Vector search, periodic runs and collocations against brute force, on small rows with nulls, ties and repeats."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fabyield.llm import inner_product_search, periodic_runs, phrases
from fabyield.llm.rows import stored, without


def best_products(rows, queries, k):
    """Every query against every row, shorter vectors continued with zeros."""
    out = []
    for query, wanted in queries:
        scored = sorted((-sum(a * b for a, b in zip(v, wanted, strict=False)), i) for i, v in rows if i != query)
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf_rows", [256, 3])
def test_highest_products_equal_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(inner_product_search.build_tree, "__defaults__", (leaf_rows,))
    rng = np.random.default_rng(5)
    rows = [(n, rng.integers(-40, 40, 4).tolist()) for n in range(150)]
    rows += [(n, [7, 7, 7, 7]) for n in range(150, 220)] + [(300, [1 << 30] * 4), (301, [-(1 << 30), 5]), (302, []), (303, [0] * 4)]
    odd = [(400, None), (401, [1, None, 2, 3]), (None, [9, 9, 9, 9])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, vector array<long>, score long")
    queries = vectors.where("vec_id % 50 = 0 or vec_id > 299")
    found = inner_product_search.highest_products(vectors, queries, 7)
    assert sorted(map(tuple, found.collect())) == best_products(rows, [r for r in rows if r[0] % 50 == 0 or r[0] > 299], 7)


def test_products_of_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [2]), (2, [3])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, inner_product_search.highest_products(vectors, vectors).collect())) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    assert inner_product_search.highest_products(vectors, vectors.limit(0)).count() == 0
    assert inner_product_search.highest_products(vectors.limit(0), vectors).count() == 0


def runs_by_comparison(words, least, times):
    """Every stretch with some period that cannot be extended, with its smallest period."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start + period >= max(least, times * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " \t", "a", "a " * 6, "a " * 5, "A a " * 9, "x " + "a b c " * 900 + "b"]
    for n in range(300):
        words = rng.choice(list("abcde")[:rng.integers(1, 6)], rng.integers(1, 80))
        texts.append(" ".join(np.resize(words[:rng.integers(1, 9)], len(words)) if n % 2 else words))
    texts += texts[-3:]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = runs_by_comparison(words, 6, 4)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_nothing(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def strongest_phrases(rows, least, longest, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in often.items():
            around = [b for q, b in often.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < 50 * a for b in around):
                score, cut = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p), count[p[:cut]], count[p[cut:]]))
        out += [(lang, n, p, -a, l, r, total[lang], -score) for n, (score, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize(("longest", "trie_phrases"), [(3, 500_000), (4, 40)])
def test_collocations_equal_brute_force(spark, monkeypatch, longest, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    rng = np.random.default_rng(3)
    words = np.array([f"w{n}" for n in range(400)] + ["new york city", "New", ". york", "x;", "\n", "é", "\x0b"])
    odds = np.r_[1 / np.arange(2, 402), [0.4] * 7]
    rows = [(["en", "de", None][n % 3], " ".join(rng.choice(words, rng.integers(0, 90), p=odds / odds.sum()))) for n in range(200)]
    rows += [("fr", "a a a a a a a a a a a a"), ("en", None), ("en", ""), ("xx", "one two")]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n long")
    found = phrases.collocations(docs, longest=longest, most=150)
    assert sorted(map(tuple, found.collect())) == strongest_phrases(rows, 10, longest, 150)


def test_number_of_phrases_adds_no_pass_over_the_texts(spark, monkeypatch):
    docs = spark.createDataFrame([("en", " ".join(f"w{n}" for n in range(60)))] * 12, "lang string, text string")
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for trie_phrases in (500_000, 20):
        monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
        spark.sparkContext.setJobGroup(f"tries of {trie_phrases}", "")
        assert phrases.frequent_phrases(phrases.code_texts(docs), 10, 3).count() == 60 + 59 + 58
        jobs.append(len(tracker.getJobIdsForGroup(f"tries of {trie_phrases}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_rows_of_a_split_table_are_told_apart(spark, tmp_path):
    # made-up documents of several lines each
    spark.createDataFrame([(1, "a\nb\na"), (2, "c\na")], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    assert stored(docs.where("doc_id = 1").select("text")).inputFiles() == docs.where("doc_id = 1").inputFiles()
    lines = stored(docs.select("doc_id", F.explode(F.split("text", "\n")).alias("text")))
    found = periodic_runs.periodic_runs(lines)
    assert found.count() == 5
    assert without(lines, found.where("collapsed = 'a'")).count() == 2
