"""License notices in documents, by MinHash over overlapping word windows.

A window that holds at least four fifths of a notice and is as long as the notice
shares two thirds of all their shingles or more; with 16 bands of 2 hashes such a
pair meets in a band with probability 0.9999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.llm.rows import ROW, saved
from fabyield.llm.windows import best_places, shared, target_shingles, windows

#: Words in a shingle (the shortest notice has three), and the share of a notice that a window must hold.
SHINGLE = 3
CONTAINMENT = 0.8
BANDS = 16
BAND_ROWS = 2

#: Licenses that are found by their SPDX-License-Identifier line.
IDENTIFIERS = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0",
    "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "EUPL-1.2", "GPL-2.0-only", "GPL-2.0-or-later",
    "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later",
    "MIT", "MIT-0", "MPL-2.0", "Unlicense", "Zlib",
]


def _gnu(work: str, name: str, version: str) -> list[tuple[str, str]]:
    """The notices of a GNU license for one version only, and for later ones too."""
    start = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    published = "as published by the Free Software Foundation"
    short = {"General Public License": "GPL", "Lesser General Public License": "LGPL", "Affero General Public License": "AGPL"}[name]
    full = version if "." in version else f"{version}.0"
    return [
        (f"{short}-{full}-or-later", f"{start} {published}, either version {version} of the License, or (at your option) any "
                                     "later version."),
        (f"{short}-{full}-only", f"{start} {published}, version {version} of the License."),
        (f"{short}-{full}-only", f"{start} version {version} {published}."),
        (f"{short}-{full}-only", f"Licensed under the GNU {name}, version {version}."),
    ]


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")

#: Wording of common license notices by SPDX identifier.
NOTICES = [
    *[(name, f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS],
    *_gnu("program", "General Public License", "2"),
    *_gnu("program", "General Public License", "3"),
    *_gnu("library", "Lesser General Public License", "2.1"),
    *_gnu("library", "Lesser General Public License", "3"),
    *_gnu("program", "Lesser General Public License", "3"),
    *_gnu("program", "Affero General Public License", "3"),
    ("BSD-2-Clause", f"{_BSD} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_NAMES} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "license string, text string")


def _bands(shingles: str) -> Column:
    """A key for each band: the hashed minima of its min-hashes.

    Shingles are hashes already; putting them in the order of their distance (by exclusive or) to a fixed
    random number picks one of them at random, but the same in every window that has it.
    """
    def low(seed: int) -> Column:
        mark = F.xxhash64(F.lit(seed))
        return F.array_min(F.transform(shingles, lambda h: h.bitwiseXOR(mark)))

    return F.array(*[F.xxhash64(F.lit(b), *[low(b * BAND_ROWS + r) for r in range(BAND_ROWS)]) for b in range(BANDS)])


def license_notices(docs: DataFrame, templates: DataFrame | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, ROW, license, start, words and containment of every license notice in docs.

    templates has columns license and text, NOTICES unless given; texts of fewer
    than three words match nothing. start counts the document's words from 0.
    Where several notices match the same words, the one that shares most with
    them is reported. Null texts hold none. Other columns of docs are ignored.
    """
    texts = notices(docs.sparkSession) if templates is None else templates.select("license", "text")
    texts = target_shingles(texts, SHINGLE)
    keys = texts.select("license", F.col("shingles").alias("notice"), _bands("shingles").alias("notice_bands"))
    keys = saved(keys, "notice-bands").select("*", F.explode("notice_bands").alias("band"))
    found = saved(windows(docs, texts, SHINGLE, containment).withColumn("bands", _bands("shingles")), "window-bands")
    pairs = found.select("*", F.explode("bands").alias("band")).join(keys, "band").where(F.col("length") == F.size("notice"))
    # A pair that meets in several bands counts in the first.
    pairs = pairs.where(F.array_intersect("bands", "notice_bands")[0] == F.col("band")).drop("bands", "notice_bands", "band")
    scored = pairs.withColumn("containment", shared("shingles", "notice") / F.size("notice"))
    scored = best_places(scored.where(F.col("containment") >= containment), ["license", "notice"], "containment")
    common = F.array_intersect("shingles", "notice")
    match = F.struct((-shared("shingles", "notice")).alias("rank"), (-F.col("containment")).alias("less"), "length", "start",
                     "license", common.alias("common"))
    found = scored.groupBy("doc_id", *ROW).agg(F.array_sort(F.collect_list(match)).alias("matches"))
    found = found.select("doc_id", *ROW, F.inline(_best(found, "matches")))
    return found.select("doc_id", *ROW, "license", "start", (F.col("length") + SHINGLE - 1).alias("words"),
                        (-F.col("less")).alias("containment"))


def _best(found: DataFrame, matches: str) -> Column:
    """The matches, best first, without those that have most of their words in common with a better one in their place."""
    def same(a: Column, b: Column) -> Column:
        meet = (a["start"] < b["start"] + b["length"]) & (b["start"] < a["start"] + a["length"])
        return meet & (F.size(F.array_intersect(a["common"], b["common"])) * 2 > F.size(b["common"]))

    def add(kept: Column, match: Column) -> Column:
        return F.when(F.exists(kept, lambda better: same(better, match)), kept).otherwise(F.array_append(kept, match))

    return F.aggregate(matches, F.array().cast(found.schema[matches].dataType), add)
