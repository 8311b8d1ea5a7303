"""Quality rules and licence scans: counts against plain Python, decisions on small corpora."""

import collections
import random
import re

from termdex.llm.license_scan import LICENSE_RULES, scan_licenses
from termdex.llm.quality_rules import keep_good_documents, rate_quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgnorstu", k=rng.randrange(2, 9))) for _ in range(n)) + "."


def test_measures_and_decisions(spark):
    rng = random.Random(2)
    good = ["\n".join(prose(rng, 40) for _ in range(4)) for _ in range(60)]
    bad = [re.sub(" ", "%%% ", prose(rng, 90)).upper() for _ in range(15)] + ["buy now!! " * 40] * 3
    odd = [None, "", " \n", "a a a a a", "a b c a b c", "x\ny\nx\n \nx", "1 2 3 4 1 2 3 9 2 3 4", "é # ü\x0b|", "a b " * 3000]
    texts = good + bad + odd
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, good[0]), (0, good[0])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_words", "2 AS votes", "3 AS document")
    got = rate_quality(frame).collect()
    assert len(got) == len(rows)
    by_id = {r.document.doc_id: r for r in got}
    for i, text in enumerate(texts):
        r = by_id[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text), repr(text)[:60]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (i < len(good))
    kept = keep_good_documents(frame, least_words=50)
    assert kept.columns == frame.columns
    assert kept.count() == len(good) + 2
    # Short texts stay if their votes are good; texts without words, repetition and symbols don't make up for it.
    short = {r.text for r in keep_good_documents(frame).where(f"doc_id >= {len(good)}").collect()}
    assert "x\ny\nx\n \nx" in short
    assert not short & {None, "", " \n", "a a a a a", "a b " * 3000, *bad}
    assert keep_good_documents(frame.limit(0)).count() == 0


def test_nothing_runs_in_python(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for df in (rate_quality(frame), scan_licenses(frame)):
        assert "Python" not in df._jdf.queryExecution().toString()


def test_licenses(spark):
    mit = LICENSE_RULES[3][1]
    wrapped = mit[0].replace("software and", "software\nand")
    texts = {
        1: "Some text here.\nReleased under the MIT License.\nMore.",
        2: f"Intro. {wrapped}\n\n{mit[1]} All rights reserved.",
        3: f"{mit[1]}\n{mit[0]}",
        4: "It was released under the MIT license of old.",
        5: None, 6: "", 7: "ALL RIGHTS  RESERVED.\nAll rights reserved.",
        8: "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
    }
    frame = spark.createDataFrame(list(texts.items()) + [(1, texts[1])], "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS s")
    got = sorted((r.doc_id, r.license, list(r.sentences), r.n_found) for r in scan_licenses(frame).collect())
    assert got == [
        (1, "MIT", [1], 1), (1, "MIT", [1], 1), (2, "MIT", [1, 2, 3], 1), (2, "all-rights-reserved", [1, 2, 3], 1),
        (7, "all-rights-reserved", [0, 1], 2), (8, "Apache-2.0", [0, 1], 1), (8, "CC-BY-NC-4.0", [0, 1], 1),
    ]
    assert scan_licenses(frame.limit(0)).collect() == []


def test_published_notices(spark):
    gnu = """    This {0} is free software{3} you can redistribute it and/or modify
    it under the terms of the GNU {1} as published by
    the Free Software Foundation{4} either version {2} of the License, or
    (at your option) any later version.

    This {0} is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU {1} for more details.
"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    notices = {
        "Apache-2.0": """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0
""",
        "GPL-3.0-or-later": gnu.format("program", "General Public License", "3", ":", ","),
        "GPL-2.0-or-later": gnu.format("program", "General Public License", "2", ";", ";"),
        "LGPL-2.1-or-later": gnu.format("library", "Lesser General Public License", "2.1", ";", ";"),
        "LGPL-3.0-or-later": gnu.format("library", "Lesser General Public License", "3", ":", ","),
        "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""",
    }
    frame = spark.createDataFrame(list(notices.items()), "doc_id string, text string")
    got = sorted((r.doc_id, r.license, r.n_found) for r in scan_licenses(frame).collect())
    assert got == sorted((name, name, 1) for name in notices)


def test_names_and_comment_marks_inside_licenses(spark):
    # Owners are made up for the test.
    lines = [
        "Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that the following conditions are",
        "met:", "", "1. Redistributions of source code must retain the above copyright", "notice, this list of conditions and the following disclaimer.",
        "2. Redistributions in binary form must reproduce the above", "copyright notice, this list of conditions and the following disclaimer",
        "in the documentation and/or other materials provided with the", "distribution.",
    ]
    rest = ["contributors may be used to endorse or promote products derived from", "this software without specific prior written permission."]
    advert = ["3. All advertising materials mentioning features or use of this software", "must display the following acknowledgement:",
              "This product includes software developed by Example Inc."]
    grant = """2. Grant of Copyright License. Subject to the terms and conditions of
      this License, each Contributor hereby grants to You a perpetual,
      worldwide, non-exclusive, no-charge, royalty-free, irrevocable
      copyright license to reproduce, prepare Derivative Works of,
      publicly display, publicly perform, sublicense, and distribute the
      Work and such Derivative Works in Source or Object form.
"""
    texts = {
        "BSD-3-Clause": [*lines, "3. Neither the name of Example Inc. nor the names of its", *rest],
        "BSD-3-Clause, in a comment": [" * " + x for x in [*lines, "Neither the name of the", "Example Co. Ltd. (Utopia)", "nor the names of any", *rest]],
        "BSD-3-Clause, one author": [*lines, "3. The name of A. N. Author may not be used to endorse or promote products",
                                     "derived from this software without specific prior written permission."],
        "BSD-4-Clause": [*lines, *advert, "4. Neither the name of Example Inc. nor the names of its", *rest],
        "BSD-2-Clause": [*lines, "", "Neither the name of this town nor its age is known."],
        "Apache-2.0": [grant],
    }
    frame = spark.createDataFrame([(k, "\n".join(t)) for k, t in texts.items()], "doc_id string, text string")
    got = sorted((r.doc_id, r.license, r.n_found) for r in scan_licenses(frame).collect())
    assert got == sorted((k, k.split(",")[0], 1) for k in texts)


def test_rule_sequences_against_plain_search(spark):
    rng = random.Random(8)
    rules = [("a", ["One two.", "Three four."]), ("b", ["Five six."]), ("c", ["Three four.", "Five six.", "Five six."])]
    pool = ["One two.", "Three four.", "Five six.", "Something else."]
    texts = [[rng.choice(pool) for _ in range(rng.randrange(12))] for _ in range(80)] + [pool * 5000]
    want = []
    for i, text in enumerate(texts):
        known = [s for s in text if s != pool[3]]
        for name, rule in rules:
            n = k = 0
            while k <= len(known) - len(rule):
                hit = known[k : k + len(rule)] == rule
                n, k = n + hit, k + (len(rule) if hit else 1)
            want += [(i, name, n)] if n else []
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted((r.doc_id, r.license, r.n_found) for r in scan_licenses(frame, rules=rules).collect()) == want
