"""Learned models and the token codec: counts by hand, held-out quality, exact round trips."""

import math
import os
import random

import pytest
import sentencepiece

from fabyield.llm import class_lm, language_id, sentencepiece_codec

# Made-up languages: words from two sets of syllables.
SYLLABLES = {"aa": ["ba", "no", "ti", "ru"], "bb": ["sche", "pf", "el", "ung"]}


def documents(spark, number, seed):
    draw = random.Random(seed)
    rows = [(n, " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(30)), lang)
            for n in range(number) for lang in SYLLABLES]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_new_texts(spark):
    train = documents(spark, 30, 1).union(spark.createDataFrame([(0, None, "cc"), (1, "x", None)], "doc_id long, text string, lang string"))
    profiles = language_id.learn_profiles(train)
    assert sorted(profiles) == ["aa", "bb"]
    found = documents(spark, 20, 2).select("lang", language_id.identify(profiles).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 < r.p.score <= 1 for r in found)
    predict = language_id.predictor(profiles)
    assert predict(None) == predict("12 !") == predict("") == ("und", 0.0)
    assert language_id.predictor({})("text") == ("und", 0.0)


def test_languages_made_of_copies_are_learned(spark):
    # made-up languages of one text each
    rows = [(n, f"text {lang * 3}", lang) for lang in "abcdefghijkl" for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(language_id.learn_profiles(docs, texts_per_language=100)) == list("abcdefghijkl")


@pytest.mark.parametrize("held_words", [100_000, 3])
def test_language_model_counts_and_scores(spark, held_words):
    train = spark.createDataFrame([(1, "a b A"), (2, "b\tc "), (3, None)], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "a new B"), (2, None), (None, "zz zz")], "doc_id long, text string")
    found = {r.doc_id: r for r in class_lm.score(docs, train, held_words=held_words).collect()}
    total, space = 8, 8 + 0.5 * 5  # a a b b c and three ends; four distinct tokens
    assert {k: (r.n_tokens, r.n_known, r.train_tokens) for k, r in found.items()} == {1: (4, 3, total), 2: (1, 1, total), None: (3, 1, total)}
    assert found[1].base_score == pytest.approx(sum(math.log10((n + 0.5) / space) for n in (2, 0, 2, 3)))
    assert all(math.isfinite(r.score) and r.score <= 0 for r in found.values())


def test_class_model_beats_single_words_on_new_texts(spark):
    found = class_lm.score(documents(spark, 40, 3), documents(spark, 200, 4), clusters=4).collect()
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_rare_words_get_classes_by_their_neighbours(spark):
    # made-up sentences: rare words of one shape, half of them used like "cat" and half like "run"
    rows = [(n, "a big {} is here".format("cat" if n % 4 < 2 else f"n{n:03}") if n % 2 else
             "we can {} it now".format("run" if n % 4 < 2 else f"v{n:03}")) for n in range(200)]
    train = spark.createDataFrame(rows, "doc_id long, text string")
    docs = spark.createDataFrame([(1, "we can n003 it now"), (2, "a big n003 is here"), (3, "we can v002 it now"),
                                  (4, "a big v002 is here")], "doc_id long, text string")
    runs = [{r.doc_id: r.score for r in class_lm.score(docs, train, clustered_words=10, clusters=10, held_words=held).collect()}
            for held in (100_000, 10)]
    assert runs[0] == pytest.approx(runs[1])
    assert runs[0][2] > runs[0][1] + 1 and runs[0][3] > runs[0][4] + 1


def test_tokens_match_the_library_and_decode_to_the_text(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello  world ", " x", "", None, "日本 😀\n\ttab", "<s> </s>", "a" * 5000, "one two one two", "é É"]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = sentencepiece_codec.encode(docs, model)
    found = sentencepiece_codec.decode(encoded, model).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.token_ids == library.encode(text) and r.restored and r.text == text
