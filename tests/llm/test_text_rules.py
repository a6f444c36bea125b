"""Quality rules, license scans and sketches against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tarmac.llm import licenses, quality, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(n=60, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(["a", "b", "of", "the", "é#", "$x", "thing"]) + rng.choice([" ", " ", "\n", "\t ", " \r\n"])
                    for _ in range(rng.randint(0, 120))) for _ in range(n)] + ["", " ", "a", "a b", "a a a a", "x y z\n\nx y z"]


def _expected(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_figures_match_plain_count(spark):
    texts = [*_texts(), None]
    docs = spark.createDataFrame([(i, t, f"h{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = quality.quality_report(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _expected(texts[r.doc_id])


def test_bad_host_is_held_to_every_rule(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    noisy = " ".join(f"w{i}###" for i in range(80))
    rows = [(i, noisy if i % 10 else clean, "bad") for i in range(200)]
    rows += [(1000 + i, noisy if i == 0 else clean, f"good{i % 4}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == {r[0] for r in rows if r[2] != "bad" or r[1] == clean}
    assert kept == {r.doc_id for r in quality.quality_report(docs).filter("kept").collect()}


def test_quality_on_odd_rows(odd_docs, no_docs):
    kept = quality.keep_good_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 3]
    assert quality.keep_good_documents(no_docs).count() == quality.quality_report(no_docs).count() == 0


def test_license_forms_and_lines(spark, odd_docs, no_docs):
    mit = next(t for name, t in licenses.KNOWN if name == "MIT" and len(t) > 200)
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2019 Some Body\n\n" + mit.upper().replace(",", " ,")), (2, "Some prose.\nreleased under the MIT licence\nMore."),
        (3, "I like the MIT License."), (4, None), (5, "All rights reserved.\nAll rights reserved!")], "doc_id long, text string")
    known = licenses.known_licenses(spark)
    found = {(r.doc_id, r.license, r.whole_text, r.n_lines) for r in licenses.license_matches(docs, known).collect()}
    assert found == {(1, "MIT", True, 0), (2, "MIT", False, 1), (5, "all-rights-reserved", False, 2)}
    assert licenses.license_matches(odd_docs, known).count() == licenses.license_matches(no_docs, known).count() == 0


def test_license_files_as_they_are_shipped(spark):
    text = dict(licenses.KNOWN)
    bsd = text["BSD-3-Clause"].replace("the University", "Some Body").replace("THE REGENTS", "THE COPYRIGHT HOLDERS")
    files = [("MIT", "MIT License\n\nCopyright (c) 2020 Some Body\n\n" + text["MIT"]),
             ("MIT", "The MIT License (MIT)\n\n" + text["MIT"]),
             ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Some Body\nAll rights reserved.\n\n" + bsd),
             ("BSD-2-Clause", "Copyright 2020 Some Body. All rights reserved.\n\n" + re.sub(r"(?m)^\d\.", "*", text["BSD-2-Clause"])),
             ("Apache-2.0", text["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Some Body")),
             ("Apache-2.0", text["Apache-2.0"].split("   APPENDIX")[0]),
             ("GPL-2.0", text["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                                                 "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"))]
    files += [(name, t) for name, t in licenses.KNOWN if len(t) > 200]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(files)], "doc_id long, text string")
    found = licenses.license_matches(docs, licenses.known_licenses(spark)).filter("whole_text").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(files)]


def test_notices_beside_copyright_statements(spark):
    lines = {1: "Copyright 2020 Acme. All rights reserved.", 2: "(c) 2021 Acme Inc. Licensed under the MIT License.",
             3: "© 2022 Acme, all rights reserved", 4: "Copyright 2020 Acme", 5: "Copyright (c) 2019 Acme. All rights reserved. "
             "This work is licensed under the GNU General Public License, version 2.",
             6: "Copyright 2020 Acme. Licensed under the MIT License. Released under the MIT License."}
    docs = spark.createDataFrame([(i, f"Some prose.\n{t}\nMore.") for i, t in [*lines.items(), (1, lines[1])]],
                                 "doc_id long, text string")
    found = licenses.license_matches(docs, licenses.known_licenses(spark)).collect()
    assert {(r.doc_id, r.license, r.whole_text, r.n_lines) for r in found} == {
        (1, "all-rights-reserved", False, 2), (2, "MIT", False, 1), (3, "all-rights-reserved", False, 1),
        (5, "all-rights-reserved", False, 1), (5, "GPL-2.0", False, 1), (6, "MIT", False, 1)}


def _shingles(text):
    words = WORD.findall(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketch_is_exact_while_small_and_close_when_large(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    pairs = [("", ""), ("a b", "a b"), ("a b c d e f", "a b c d e g"), (" ".join(words[:100]), " ".join(words[50:150]))]
    pairs += [(" ".join(words[:2000]), " ".join(words[a:a + 2000])) for a in (200, 600, 1000)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    rows = (df.withColumn("x", sketch.sketch(F.col("a"))).withColumn("y", sketch.sketch(F.col("b")))
            .select("i", "a", "b", sketch.resemblance(F.col("x"), F.col("y")).alias("near"),
                    sketch.containment(F.col("x"), F.col("y")).alias("inside"), sketch.distinct_shingles(F.col("x")).alias("n"),
                    (sketch.merge(F.col("x"), F.col("y")) == sketch.merge(F.col("y"), F.col("x"))).alias("same"))).collect()
    for r in rows:
        a, b = _shingles(r.a), _shingles(r.b)
        slack = 1e-9 if len(a | b) <= sketch.K else 0.17
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) <= slack
        assert abs(r.inside - (len(a & b) / len(a) if a else 1)) <= 2 * slack
        assert abs(r.n - len(a)) <= 0.35 * len(a) * (len(a) > sketch.K) and r.same


def test_sketch_on_odd_rows(odd_docs):
    rows = odd_docs.select("doc_id", "text", sketch.sketch(F.col("text")).alias("s")).collect()
    assert all((r.s == []) == (not WORD.search(r.text or "")) for r in rows)


def test_notices_of_source_files(spark):
    # Made-up holders.
    apache = ("#!/bin/sh\n#\n# Copyright 2020 Marlo Tine\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n"
              "# you may not use this file except in compliance with the License.\n# You may obtain a copy of the License at\n#\n"
              "#     http://www.apache.org/licenses/LICENSE-2.0\n#\n# Unless required by applicable law\necho 1\n")
    gpl = ("/*\n * Copyright (C) 2001 Marlo Tine\n * This program is free software: you can redistribute it and/or modify\n"
           " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the"
           " License, or\n * (at your option) any later version.\n *\n * Have fun.\n */\nint main() {}\n")
    rows = [(1, apache), (2, "// SPDX-License-Identifier: MIT\nint x;"), (3, gpl), (4, "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
            (5, "A text about licences.\n\nIt has\ntwo paragraphs.")]
    found = licenses.license_matches(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark)).collect()
    assert sorted((r.doc_id, r.license, r.n_lines) for r in found) == [
        (1, "Apache-2.0", 1), (2, "MIT", 1), (3, "GPL-3.0", 1), (4, "GPL-2.0", 1)]
