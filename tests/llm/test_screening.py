"""Screening operators on passages, notices and personal data made up for the tests."""

import random
import re
from collections import Counter

import pytest

from fabyield.llm import decontaminate, licenses, personal_data, preference_chat

ITEM = "which of these seven rivers flows north through the old capital before it meets the sea near the harbour town"


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_benchmark_passages_are_found_wherever_they_stand(spark):
    edited = ITEM.replace("harbour", "port")
    docs = documents(spark, [f"Intro. {ITEM.upper()}! more", "filler " * 40_000 + ITEM, ITEM, edited, ITEM[:50], "of these seven rivers flows", None, ""])
    items = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontaminate.contaminated(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found} == {(0, 1, 1), (1, 1, 40_000), (2, 1, 0)}
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0
    assert {r.doc_id for r in decontaminate.contaminated(docs, items, similarity=0.6).collect()} == {0, 1, 2, 3}


def test_every_similar_window_is_found(spark):
    """All windows of texts made of shuffled pieces of an item, compared with it one by one."""
    chance = random.Random(5)
    item = [f"w{n}" for n in range(100)] + ["w1", "w2", "w3", "w4", "w5", "w6"]
    texts = [item[23:] + item[:23], ["x"] * 9 + item[50:] + item[:50] + ["y"] * 150, item * 3, item[4:], item[:-4], item[40:]]
    for _ in range(90):
        a, b = sorted(chance.sample(range(len(item)), 2))
        words = item[b:] + item[a:b] + item[:a]
        words[chance.randrange(len(words))] = chance.choice(["z", words[0]])
        texts.append(["x"] * chance.randrange(9) + words + ["y"] * chance.randrange(9))

    def shingles(words):
        return Counter(tuple(words[n:n + 5]) for n in range(len(words) - 4))

    def best(words):
        target = shingles(item)
        inside = [words[n:n + len(item)] for n in range(max(1, len(words) - len(item) + 1))]
        return max(sum((shingles(w) & target).values()) / max(1, sum((shingles(w) | target).values())) for w in inside)

    expected = {n: best(words) for n, words in enumerate(texts)}
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {}
    for r in decontaminate.contaminated(documents(spark, [" ".join(t) for t in texts]), items).collect():
        found[r.doc_id] = max(r.similarity, found.get(r.doc_id, 0))
    similar = {n: s for n, s in expected.items() if s >= 0.8}
    assert len(similar) > 20 and found == pytest.approx(similar)


def test_reordered_notice_keeps_its_license(spark):
    notice = dict(licenses.NOTICES)["BSD-2-Clause"]
    first, second = notice.split(" 2. ")
    found = licenses.license_notices(documents(spark, [f"Terms. {second} {first} End."])).collect()
    assert [r.license for r in found] == ["BSD-2-Clause"]


def test_license_notices(spark):
    docs = documents(spark, ["Text.\nReleased under the MIT License.\nAll rights reserved", "a license to drive", None,
                             "This work is licensed under the GNU General Public License, version 3."])
    found = {(r.doc_id, r.license, r.start) for r in licenses.license_notices(docs).collect()}
    assert found == {(0, "MIT", 1), (0, "LicenseRef-All-Rights-Reserved", 6), (3, "GPL-3.0-only", 0)}


def test_license_versions_and_variants_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {
        "LGPL-2.1-or-later": gnu.format("library", "Lesser General Public License", "2.1"),
        "AGPL-3.0-or-later": gnu.format("program", "Affero General Public License", "3"),
        "GPL-2.0-or-later": gnu.format("program", "General Public License", "2"),
        "GPL-3.0-or-later": gnu.format("program", "General Public License", "3"),
        "GPL-2.0-only": "// SPDX-License-Identifier: GPL-2.0-only",
        "BSD-2-Clause": "SPDX-License-Identifier: BSD-2-Clause",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
               "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    }
    found = licenses.license_notices(documents(spark, [f"Notice. {t} Thanks." for t in texts.values()])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))


def test_personal_data_by_format_and_context(spark):
    known = [f"user login 10.0.0.{n} today" for n in range(20)]  # addresses and the account number are made up
    texts = ["é mail a.b@c.de, a@b, x@y.z%d@e.f", "call +1 (555) 010-9999 or 4111 1111 1111 1111", "300.1.1.1 1.2.3.4.5",
             "user login AX99-1234-77 today", "year AX99-1234-78 passed", None, "", "9" * 50_000]
    found = {r.doc_id: r for r in personal_data.personal_data(documents(spark, texts + known)).collect()}

    def spans(doc):
        return [(personal_data.KINDS[s.kind], texts[doc][s.start:s.end]) for s in found[doc].spans]

    assert spans(0) == [("email", "a.b@c.de"), ("email", "x@y.z"), ("email", "%d@e.f")]
    assert spans(1) == [("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111")]
    assert spans(2) == [("ip", "1.2.3.4")]
    assert spans(3) == [("identifier", "AX99-1234-77")]
    assert spans(4) == spans(5 - 1) == [] and not found[5].spans and not found[6].spans


def test_numbers_with_spaces_teach_the_words_around_them(spark):
    # phone numbers made up for the test
    texts = ["phone: 521-555-2373 office"] + [f"phone: +1 (521) 555-01{n} office" for n in range(10, 30)]
    found = {r.doc_id: r.spans for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert [(personal_data.KINDS[s.kind], texts[0][s.start:s.end]) for s in found[0]] == [("identifier", "521-555-2373")]
    assert all([personal_data.KINDS[s.kind] for s in found[n]] == ["phone"] for n in range(1, 21))


def test_preference_examples(spark):
    # conversations made up for the test
    rows = [(1, s, n, r, t) for s, last in (("chosen", "Yes."), ("rejected", "No.")) for n, r, t in
            ((0, "user", "Is it?"), (1, "assistant", last))] + [(2, "chosen", 0, None, None)]
    found = {r.pair_id: r for r in preference_chat.preference_examples(
        spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    pair = found[1]
    assert pair.prompt == "<|im_start|>user\nIs it?<|im_end|>\n"
    assert pair.chosen == "<|im_start|>assistant\nYes.<|im_end|>\n" and "No." in pair.rejected
    assert [pair.rejected[s.start:s.end] for s in pair.rejected_trained] == ["No.<|im_end|>"]
    assert found[2].prompt == "" and found[2].rejected == "" and re.search("user", found[2].chosen)
