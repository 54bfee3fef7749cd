"""License scan: canonical digests of whole texts looked up among known ones.

A text is brought to a canonical form: lower case, no punctuation, no title, no
lines about copyright holders, one spelling for equivalent words. Its digest is
then joined with the digests of known license texts. The same lookup runs over
each line and each paragraph, which finds the notices that articles and code
files carry. Only DataFrame functions are used.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import small_table

#: Spellings that count as the same word, as canonical form and variants.
EQUIVALENT_WORDS = {
    "license": "licence",
    "licensed": "licenced",
    "sublicense": "sublicence|sub license|sub licence",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "organization": "organisation",
    "acknowledgment": "acknowledgement",
    "fulfill": "fulfil",
    "recognize": "recognise",
    "while": "whilst",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "https": "http",
}

#: A line of only such words at the head of a text is its title.
TITLE_WORDS = (
    "the|license|unlicense|version|v|mit|expat|x11|isc|bsd|new|revised|modified|simplified|clause|boost|software|zlib|libpng|apache|www|fsf|org|"
    r"licenses|https?|gnu|general|lesser|library|free|documentation|public|mozilla|creative|commons|legal|code|cc0|universal|january|february|march|june|november|august|\d+(?:th|rd)?"
)

#: Former and present addresses of the Free Software Foundation, which its licenses quote.
ADDRESS = r"\b(?:51\s+franklin|59\s+temple|675\s+mass)\s(?:\w+\s+){1,9}?0\d{4}(?:\s+\d{4})?\b(?:\s+usa\b)?"

def _gnu_headers(name: str, version: str) -> tuple[str, ...]:
    """The standard file headers of a GNU license."""
    forms = (
        "the GNU {0} as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version.",
        "the GNU {0} as published by the Free Software Foundation; version {1} of the License.",
        "the GNU {0} version {1} as published by the Free Software Foundation.",
    )
    works = ("program", "library", "file", "software")
    return tuple(f"This {work} is free software; you can redistribute it and/or modify it under the terms of {form.format(name, version)}" for work in works for form in forms)


def _spdx(name: str) -> tuple[str, ...]:
    return tuple(f"SPDX-License-Identifier: {name}{end}" for end in ("", "-only", "-or-later", "+"))


#: Notices of one line or one paragraph, and the license each names.
NOTICES = {
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        *_gnu_headers("General Public License", "3"),
        *_spdx("GPL-3.0"),
    ),
    "GPL-2.0": (*_gnu_headers("General Public License", "2"), *_spdx("GPL-2.0")),
    "LGPL-3.0": (*_gnu_headers("Lesser General Public License", "3"), *_spdx("LGPL-3.0")),
    "LGPL-2.1": (*_gnu_headers("Lesser General Public License", "2.1"), *_spdx("LGPL-2.1")),
    "LGPL-2.0": (*_gnu_headers("Library General Public License", "2"), *_spdx("LGPL-2.0")),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at",
        "The ASF licenses this file to You under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"),
    # No license, but a notice that says so.
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
}

#: The line after which some licenses say how to apply them.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


#: Words before the terms of a license, at most: title, names of the work and of its copyright holders.
HEAD_WORDS = 60
#: The terms are found by so many words at their start.
OPENING_WORDS = 6


def plain_words(text: Column) -> Column:
    """A text in lower case, without punctuation and with one spelling for equivalent words; each line keeps its own line."""
    plain = F.regexp_replace(F.replace(F.lower(text), F.lit("©"), F.lit(" c ")), r"[^\p{L}\p{N}\n]+", " ")
    for word, variants in EQUIVALENT_WORDS.items():
        # Words can stand on two lines.
        plain = F.regexp_replace(plain, rf"\b(?:{variants.replace(' ', chr(92) + 's+')})\b", word)
    return plain


def _without_holders(plain: Column) -> Column:
    """Plain words without lines about copyright holders."""
    plain = F.regexp_replace(plain, r"(?m)^ ?(?:c |portions )?copyright (?:c |\d|by |yyyy |year ).*$", "")
    return F.regexp_replace(plain, r"(?m)^ ?c \d{4} .*$", "")


def canonical(text: Column) -> Column:
    """Canonical form of a text; each line keeps its own line."""
    return _without_holders(plain_words(text))


def _body(plain: Column) -> Column:
    """A canonical text without the lines that differ between copies of a license: title, copyright holders and their addresses."""
    plain = F.regexp_replace(plain, r"(?m)^ ?(?:all rights reserved|end of terms and conditions) ?$", "")
    plain = F.regexp_replace(plain, rf"\A(?:\s*+(?:copyright\b.*+|(?:(?:{TITLE_WORDS})(?: |(?=\n)|\z))++)(?:\n|\z))++", "")
    return F.regexp_replace(plain, ADDRESS, "")


def _from_opening(plain: Column, openings: list[str]) -> Column:
    """Plain words from the first known opening on, if at most `HEAD_WORDS` words stand before it; else all of them."""
    if not openings:
        return plain
    found = "|".join(opening.replace(" ", r"\s+") for opening in openings)
    return F.regexp_replace(plain, rf"\A(?:\s*+\S++){{0,{HEAD_WORDS}}}?\s*+(?=(?:{found})(?:\s|\z))", "")


def _digest(plain: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(plain, r"\s+", " ")), 256)


def known_texts() -> dict[str, str]:
    """Whole license texts by license."""
    folder = resources.files("tillroll.llm").joinpath("license_texts")
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def _forms(text: str) -> set[str]:
    """Forms in which a license text is passed on: whole or without the advice that follows its terms, with or without numbers."""
    forms = {text, text.partition(END_OF_TERMS)[0]}
    return forms | {re.sub(r"(?m)^\s*\d+\.\s", "\n", form) for form in forms}


def _markers(texts: list[str]) -> list[str]:
    """For each canonical text a long word in it; few different ones, so that most other texts hold none of them."""
    words = [set(re.findall(r"[a-z]{7,}", text)) or {""} for text in texts]
    markers, left = [""] * len(texts), set(range(len(texts)))
    while left:
        counts = Counter(word for i in left for word in words[i])
        best = min(counts, key=lambda word: (-counts[word], word))
        held = {i for i in left if best in texts[i]}
        for i in held:
            markers[i] = best
        left -= held
    return markers


def _marked(markers: list[str]) -> str:
    """Pattern of lower-case texts that hold a marker in any spelling."""
    spellings = [v for word, variants in EQUIVALENT_WORDS.items() if any(m in word for m in markers) for v in variants.split("|")]
    return "|".join(sorted({*markers, *(v.replace(" ", r"[^\p{L}\p{N}]+") for v in spellings)}))


def known_digests(spark: SparkSession, texts: dict[str, str] | None = None, notices: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Rows (license_id, known_digest, marker: a word in the text, opening: first words of a whole text's terms) of license texts and notices."""
    texts = known_texts() if texts is None else texts
    notices = NOTICES if notices is None else notices
    rows = [(name, form, True) for name, text in texts.items() for form in _forms(text)]
    rows += [(name, notice, False) for name, some in notices.items() for notice in some]
    known = small_table(spark, ("license_id", "text", "whole"), rows).withColumn("plain", canonical(F.col("text")))
    plain = F.when(F.col("whole"), _body(F.col("plain"))).otherwise(F.col("plain"))
    opening = F.when(F.col("whole"), F.array_join(F.slice(F.split(F.trim(F.regexp_replace("plain", r"\s+", " ")), " "), 1, OPENING_WORDS), " ")).otherwise("")
    found = known.select("license_id", "whole", plain.alias("plain")).select("license_id", _digest(F.col("plain")), opening, "plain").collect()
    # Digested once, so that plans hold the digests and not the texts.
    rows = {row[:3]: marker for row, marker in zip(found, _markers([row.plain for row in found]))}
    return small_table(spark, ("license_id", "known_digest", "opening", "marker"), [(*key, marker) for key, marker in rows.items()])


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licenses of every document.

    Returns `doc_id`, `license_id` (the license whose text the whole document
    is, with at most `HEAD_WORDS` words about the work and its holders before
    the terms, else null; of several the smallest) and `notices` (sorted licenses whose text or notice stands
    in a line or paragraph of its own, possibly empty), one row per input row. Null and
    empty texts match nothing. Rows that share a `doc_id` share their findings.
    Other columns are ignored; an empty table gives an empty result.
    """
    known = known_digests(docs.sparkSession) if known is None else known
    marked = _marked([r.marker for r in known.select("marker").distinct().collect()])
    openings = [r.opening for r in known.where("opening != ''").select("opening").distinct().collect()]
    words = docs.where(F.lower("text").rlike(marked)).select("doc_id", plain_words(F.col("text")).alias("words"))
    plain = words.select("doc_id", "words", _without_holders(F.col("words")).alias("plain"))
    digests = plain.select(
        "doc_id",
        _digest(_body(_without_holders(_from_opening(F.col("words"), openings)))).alias("whole"),
        *(F.transform(F.filter(F.split("plain", end), lambda part: part.rlike(marked)), _digest).alias(name) for name, end in (("lines", "\n"), ("paragraphs", r"\n\s*\n"))),
    )
    # A text of one paragraph is no notice in itself.
    parts = F.array_union("lines", F.array_except("paragraphs", F.array("whole")))
    units = digests.select(
        "doc_id",
        F.explode(F.concat(
            F.array(F.struct(F.lit(True).alias("whole"), F.col("whole").alias("digest"))),
            F.transform(parts, lambda digest: F.struct(F.lit(False).alias("whole"), digest.alias("digest"))),
        )).alias("unit"),
    )
    found = (
        units.join(known, F.col("unit.digest") == F.col("known_digest"))
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("unit.whole"), F.col("license_id"))).alias("license_id"),
            F.sort_array(F.collect_set(F.when(~F.col("unit.whole"), F.col("license_id")))).alias("notices"),
        )
    )
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", "license_id", F.coalesce("notices", none).alias("notices"))
