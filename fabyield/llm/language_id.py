"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent 1- to 3-grams of letters of a language, most
frequent first. A text gets the language whose profile its own most frequent
n-grams are least out of place in.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabyield.llm.rows import stored

UNDETERMINED = "und"
#: N-grams in a profile, and about how many texts of each language a profile is learned from.
PROFILE_GRAMS = 400
TEXTS_PER_LANGUAGE = 5_000

_CODE_BITS = 21
_NONE = (1 << _CODE_BITS) - 1


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)], np.uint64)


def ranked_grams(text: str | None, most: int = PROFILE_GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """A text's most frequent n-grams as integers with their counts, ties in order of the integers.

    Case is ignored. Anything between letters is one word boundary, and no n-gram reaches across it.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.r_[np.uint64(0), _letters()[points], np.uint64(0)]
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    second, third = np.uint64(_CODE_BITS), np.uint64(2 * _CODE_BITS)
    none = np.uint64(_NONE)
    inner = b != 0
    grams = np.concatenate([
        b[inner] | none << second | none << third,
        a[inner] | b[inner] << second | none << third,
        a[inner] | b[inner] << second | c[inner] << third,
    ])
    grams, counts = np.unique(grams, return_counts=True)
    order = np.argsort(-counts, kind="stable")[:most]
    return grams[order], counts[order]


def learn_profiles(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """The profile of every language in docs (doc_id, text, lang), its n-grams from most to least frequent.

    Learned from about texts_per_language texts of each language, or from all if
    there are fewer. They are chosen by a hash of id, text and position in the
    file, so that copies of a text are chosen one by one. Rows without a text or
    a lang teach nothing.
    """
    place = F.xxhash64("doc_id", "text", "_metadata.row_index").alias("place")
    docs = stored(docs).select("text", "lang", place).where("text is not null and lang is not null")
    share = docs.groupBy("lang").agg((F.lit(texts_per_language) / F.count("*")).alias("share"))
    part = F.pmod("place", F.lit(1_000_000)) / 1_000_000
    # One row per language, as many as there are profiles, which every task holds anyway.
    chosen = docs.join(F.broadcast(share), "lang").where(part < F.col("share")).select("text", "lang")

    def count(frames):
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                found = [ranked_grams(t, sys.maxsize) for t in texts]
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                total = np.bincount(at, np.concatenate([n for _, n in found]))
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": total.astype(np.int64)})

    grams = chosen.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= PROFILE_GRAMS)
    profiles = top.orderBy("lang", "rank").toPandas()
    return {lang: p["gram"].to_numpy().view(np.uint64) for lang, p in profiles.groupby("lang")}


def predictor(profiles: dict[str, np.ndarray]):
    """A function from a text to (language, score); score is 1 for a perfect match and 0 for none."""
    known = []
    for lang, grams in sorted(profiles.items()):
        order = np.argsort(grams)
        known.append((lang, grams[order], order))

    def predict(text: str | None) -> tuple[str, float]:
        grams, _ = ranked_grams(text)
        if not len(grams) or not known:
            return UNDETERMINED, 0.0
        ranks, best = np.arange(len(grams)), (UNDETERMINED, -1.0)
        for lang, ordered, rank in known:
            at = np.searchsorted(ordered, grams).clip(max=len(ordered) - 1)
            out = np.where(ordered[at] == grams, np.abs(rank[at] - ranks).clip(max=PROFILE_GRAMS), PROFILE_GRAMS)
            score = 1 - float(out.mean()) / PROFILE_GRAMS
            if score > best[1]:
                best = lang, score
        return best

    return predict


def identify(profiles: dict[str, np.ndarray]) -> Column:
    """Column struct<lang_pred, score> of column text.

    A text that is null or has no letter is `und` with score 0, as is every
    text when no language was learned; ties go to the first language by name.
    """
    predict = predictor(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t) for t in texts], columns=["lang_pred", "score"])

    return language("text")
