"""License scans by canonical digest.

A text and each of its lines are brought to a canonical form: lower case, no
punctuation or extra spaces, one spelling for words that licences spell in
several ways, and no holder's name where a licence has room for one. Whole
texts also lose their title and copyright lines; of a line that begins with a
copyright statement, each sentence is looked up by itself. Paragraphs of
several lines are looked up too, for the notices at the head of source files;
comment marks are punctuation. The digest of the form is then looked up in the digests of known licence texts and notices, so a scan costs
one hash join however many licences are known. Full texts of common licences
are in the folder ``license_texts``, named by licence.

Defined results: null and empty texts match nothing; a line that occurs twice
counts twice; rows that repeat a document id are counted together.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that make no difference in a licence text.
SAME_WORDS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "sub license": "sublicense", "non commercial": "noncommercial", "organisation": "organization",
    "authorisation": "authorization", "merchantability": "merchantability", "per cent": "percent",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "favour": "favor",
    "whilst": "while", "version 2 0": "version 2", "https": "http",
}

#: Every licence text and notice has one of these; documents without any are not looked up.
MARKS = ("licen", "permi", "rights", "domain", "released")

#: (licence, text): short notices as authors write them, and full texts of short licences.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("all-rights-reserved", "All rights reserved."),
    ("public-domain", "This work is in the public domain."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
]


#: What source files say at their head, up to the first blank line.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("BSD-3-Clause", """Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."""),
]
_GNU = """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License
as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."""
HEADERS += [(name, _GNU.format(work=work, kind=kind, version=version)) for work in ("program", "library", "file")
            for name, kind, version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                                        ("LGPL-3.0", "Lesser General", "3"))]

KNOWN += [(f.stem, f.read_text(encoding="utf-8")) for f in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]

_NAMES = sorted({name for name, _ in KNOWN} - {"all-rights-reserved", "public-domain"})
KNOWN = [(name, f"SPDX-License-Identifier: {name}{suffix}") for name in _NAMES for suffix in ("", "-only", "-or-later")] + HEADERS + KNOWN

#: Places for the names of holders, in canonical texts.
_HOLDERS = [("neither the name of ", " nor the names of "), ("software is provided by ", " as is "),
            ("in no event shall ", " be liable ")]
_TITLE = r"\A\W*(?!.*\bunder\b)(?=.*\blicen[cs]e\b).{0,80}[^.\s][^\S\n]*\n"
_COPYRIGHT = r"(?m)^\W*(?:copyright|\(c\)|©)\s.*(?:\d{4}|yyyy|year).*$"
_ADDRESS = r"\b\d+ (?:franklin st|temple pl|mass ave)[^;:]{0,80}?\busa\b"
#: What splits a line with a copyright statement: ends of sentences, and the words that notices begin with.
_NOTICES = (r"(?<=[.!;])\s+|\s+(?=all rights reserved\b|this work is\b|(?<!\bthis work is )(?:licensed|released) under\b)")


def canonical(text: Column) -> Column:
    """The form of a text in which equal licences are equal."""
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for word, same in SAME_WORDS.items():
        text = F.replace(text, F.lit(f" {word} "), F.lit(f" {same} "))
    for before, after in _HOLDERS:
        text = F.regexp_replace(text, f"{before}.{{1,150}}?{after}", before + after)
    return F.trim(text)


def body_of(text: Column) -> Column:
    """A text in lower case, without a leading title line, copyright lines and the address of the GNU licences' publisher."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT, " ")
    return F.regexp_replace(F.regexp_replace(text, _TITLE, " "), _ADDRESS, " ")


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def _variants(text: str) -> set[str]:
    """A licence text as it is also found: without its appendix, without list numbers, after a reservation of rights."""
    found = {text, re.sub(r"(END OF TERMS AND CONDITIONS)[\s\S]*", r"\1", text),
             re.sub(r"\s*END OF TERMS AND CONDITIONS[\s\S]*", "", text)}
    if 200 < len(text) < 5000:
        found |= {re.sub(r"(?m)^\s*\d\. ", "", t) for t in found}
        found |= {f"All rights reserved.\n{t}" for t in found}
    return found


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """``license`` and ``digest`` of each known text."""
    for name, text in texts:
        if not any(mark in text.lower() for mark in MARKS):
            raise ValueError(f"the text of {name} has none of the words {MARKS}")
    known = spark.createDataFrame([(name, t) for name, text in texts for t in _variants(text)], "license string, text string")
    return known.select("license", digest(body_of(F.col("text"))).alias("digest")).distinct()


def license_matches(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document and licence: whether the whole text is the licence, and how many lines or paragraphs are."""
    # Numbered rows, so that a line counts once for a licence and repeated documents count each time.
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    body = F.col("text")
    docs = docs.filter(reduce(or_, [F.contains(F.lower(body), F.lit(mark)) for mark in MARKS]))

    def line_units(line: Column, place: Column) -> Column:
        parts = F.when(line.rlike(r"(?i)^\W*(?:copyright|\(c\)|©)\s"), F.split(F.lower(line), _NOTICES)).otherwise(F.array(line))
        return F.transform(parts, lambda part: F.struct(place.alias("line"), part.alias("unit")))

    # Negative places, as lines count from 0.
    blocks = F.split(body, r"\n[^\p{L}\p{N}\n]*(?=\n)")
    paragraphs = F.filter(F.transform(blocks, lambda b, i: F.struct((-1 - i).alias("line"), body_of(b).alias("unit"))),
                          lambda p: F.trim(p["unit"], F.lit("\n\r\t ")).contains("\n"))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), body_of(body).alias("unit")))
    units = F.concat(whole, F.when(F.size(blocks) > 1, paragraphs).otherwise(F.array()), F.flatten(F.transform(F.split(body, "\n"), line_units)))
    return (docs.select("doc_id", "row", F.inline(units)).filter(F.col("unit").rlike(r"\p{L}"))
            .withColumn("digest", digest(F.col("unit"))).join(known, "digest")
            .groupBy("doc_id", "license").agg(
                F.max(F.col("line").isNull()).alias("whole_text"),
                F.count_distinct(F.when(F.col("line").isNotNull(), F.struct("row", "line"))).alias("n_lines")))
