"""Licences recognised by their sentences, in DataFrame functions only.

A licence text or notice is a fixed sequence of sentences.  Each sentence of a
document, in normal form, is mapped to the number of the known sentence it
equals, and a licence is found where the numbers of one of its rules follow one
another.  Names that owners fill in are cut out of the text first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARRANTY = (
    " is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
)
# Stands in a rule for a name that each owner fills in.
NAME = "<name>"
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution.",
]
ENDORSED = "be used to endorse or promote products derived from this software without specific prior written permission."
UNENDORSED = [
    *[f"Neither the name of {NAME} nor the names of {whose} contributors may {ENDORSED}" for whose in ("its", "any", "other")],
    f"The name of {NAME} may not {ENDORSED}",
]


def _gnu(name: str, work: str, kind: str, version: str, marks: str) -> tuple[str, list[str]]:
    """The notice of a GNU licence; ``marks`` are the two that changed with version 3."""
    return name, [
        f"This {work} is free software{marks[0]} you can redistribute it and/or modify it under the terms of the GNU {kind}"
        f" as published by the Free Software Foundation{marks[1]} either version {version} of the License, or (at your"
        " option) any later version.",
        f"This {work}{WARRANTY}",
    ]


# Each rule: the licence, and the sentences that state it, in order.
LICENSE_RULES = [
    ("MIT", ["Released under the MIT License."]),
    ("MIT", ["This project is licensed under the MIT License."]),
    ("MIT", ["Licensed under the MIT License."]),
    ("MIT", [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the \"Software\"), to deal in the Software without restriction, including"
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software.",
    ]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0."]),
    *[
        ("Apache-2.0", [
            "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
            " compliance with the License.",
            # The address often stands in a paragraph of its own.
            *address,
        ])
        for scheme in ("http", "https")
        for address in (
            [f"You may obtain a copy of the License at {scheme}://www.apache.org/licenses/LICENSE-2.0"],
            ["You may obtain a copy of the License at", f"{scheme}://www.apache.org/licenses/LICENSE-2.0"],
        )
    ],
    # The grant inside the full text.
    ("Apache-2.0", [
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual,"
        " worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare"
        " Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such"
        " Derivative Works in Source or Object form.",
    ]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3."]),
    ("GPL-2.0", ["This work is licensed under the GNU General Public License, version 2."]),
    *[
        _gnu(name, work, kind, version, marks)
        for work in ("program", "library")
        for name, kind, version, marks in (
            ("GPL-3.0-or-later", "General Public License", "3", ":,"),
            ("GPL-2.0-or-later", "General Public License", "2", ";;"),
            ("AGPL-3.0-or-later", "Affero General Public License", "3", ":,"),
            ("LGPL-3.0-or-later", "Lesser General Public License", "3", ":,"),
            ("LGPL-2.1-or-later", "Lesser General Public License", "2.1", ";;"),
        )
    ],
    *[
        ("MPL-2.0", [
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            f"If a copy of the MPL was not distributed with this file, You can obtain one at {scheme}://mozilla.org/MPL/2.0/.",
        ])
        for scheme in ("http", "https")
    ],
    *[
        ("ISC", [
            f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ])
        for both in ("and", "and/or")
    ],
    ("BSD-2-Clause", BSD),
    *[("BSD-3-Clause", [*BSD, unendorsed]) for unendorsed in UNENDORSED],
    *[
        ("BSD-4-Clause", [
            *BSD,
            "All advertising materials mentioning features or use of this software must display the following"
            " acknowledgement:",
            unendorsed,
        ])
        for unendorsed in UNENDORSED
    ],
    # The full texts of the GNU licences, by the first sentence of their preambles.
    ("GPL-3.0", ["The GNU General Public License is a free, copyleft license for software and other kinds of works."]),
    ("AGPL-3.0", [
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,"
        " specifically designed to ensure cooperation with the community in the case of network server software.",
    ]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
    ("Zlib", [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and"
        " to alter it and redistribute it freely, subject to the following restrictions:",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.",
    ]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0."]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0."]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0."]),
    ("CC0-1.0", ["Licensed under CC0 1.0."]),
    ("all-rights-reserved", ["All rights reserved."]),
]

# A sentence ends at a line end, or at its closing mark before white space.  A
# line end inside a sentence (a wrapped notice) is joined first, also before an
# indented line, a comment mark, or a capitalised word from within a rule.
SENTENCE_END = r"(?<=[.:;!?])[\s]+|\n+"
WRAPPED = r"(?<=[\p{L},)\"])[ \t]*\r?\n[ \t]*(?:(?:[*#;%%]+|//+|--)[ \t]*)?(?=[a-z(\"]%s)"
# The longest name that a rule's gap takes in, in characters.
LONGEST_NAME = 300


def _normal(sentence: str) -> str:
    kept = "".join(c if c.isascii() and c.isalnum() else " " for c in sentence.lower())
    return " ".join(kept.split())


def _cut(sentences: list[str]) -> list[str]:
    """A rule's sentences without their gaps, cut where those of a text are."""
    return [n for s in sentences for n in map(_normal, re.split(SENTENCE_END, s.replace(NAME, ""))) if n]


def _without_names(text: Column, rules) -> Column:
    """``text`` without the names that fill the gaps of rules, which may hold full stops and line ends."""
    around = [s.split(NAME) for _, rule in rules for s in rule if NAME in s]
    # Four words after a gap tell where it ends.  Comment marks may stand between words.
    for before, after in sorted({(b, " ".join(a.split()[:4])) for b, a in around}):
        space = r"[\s*#;%/-]+"
        before, after = (space.join(map(re.escape, x.split())) for x in (before, after))
        text = F.regexp_replace(text, rf"(?s)\b({before}{space}).{{1,{LONGEST_NAME}}}?({space}{after})\b", "$1$2")
    return text


def _wrapped(rules) -> str:
    sentences = [s for _, rule in rules for s in rule]
    inside = {w for s in sentences for w in re.findall(r"(?<= )[A-Z][A-Za-z]+", s)}
    inside -= {s.split()[0] for s in sentences}
    return WRAPPED % (rf"|(?:{'|'.join(sorted(inside))})\b" if inside else "")


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules=None) -> DataFrame:
    """Licences stated in each text: ``(id_column, license, sentences, n_found)``.

    ``sentences`` holds the positions of all known sentences in the text, from
    0, and ``n_found`` tells how often one of the licence's rules applies.  The
    known sentences of a rule must follow one another with no other known
    sentence between them.  There is a row for each document and licence found,
    for repeated rows too; a null or empty text states none.  Other columns of
    ``docs`` are ignored.  A rule may hold ``NAME`` once in a sentence, between
    words; any name of up to ``LONGEST_NAME`` characters fits there.
    """
    rules = LICENSE_RULES if rules is None else rules
    cut = [(name, _cut(sentences)) for name, sentences in rules]
    known = list(dict.fromkeys(s for _, sentences in cut for s in sentences))
    number = F.create_map(*[F.lit(x) for k, s in enumerate(known) for x in (s, k)])
    found = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .select("id", F.split(F.regexp_replace(_without_names(F.col("text"), rules), _wrapped(rules), " "), SENTENCE_END).alias("sentences"))
        .select(
            "id",
            F.transform(
                "sentences", lambda s, k: F.struct(F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")).alias("s"), k.alias("k"))
            ).alias("sentences"),
        )
        .select("id", F.filter("sentences", lambda x: x.s.isin(known)).alias("sentences"))
        .where(F.size("sentences") > 0)
    )
    # Every number is fenced on both sides, so that no number matches within another.
    chain = F.array_join(F.transform("sentences", lambda x: F.concat(F.lit("<"), number[x.s].cast("string"), F.lit(">"))), "")
    by_license: dict[str, list[str]] = {}
    chains = [(name, "".join(f"<{known.index(s)}>" for s in sentences)) for name, sentences in cut]
    for name, own in chains:
        # A text that goes on as another licence does states that one only.
        longer = {c[len(own) :] for other, c in chains if other != name and c.startswith(own) and c != own}
        by_license.setdefault(name, []).append(own + "".join(f"(?!{c})" for c in sorted(longer)))
    counts = [
        F.struct(F.lit(name).alias("license"), F.regexp_count("chain", F.lit("|".join(chains))).alias("n_found"))
        for name, chains in by_license.items()
    ]
    return (
        found.select("id", F.col("sentences.k").alias("sentences"), chain.alias("chain"))
        .select("id", "sentences", F.explode(F.array(*counts)).alias("rule"))
        .where("rule.n_found > 0")
        .select(F.col("id").alias(id_column), "rule.license", "sentences", F.col("rule.n_found").cast("long").alias("n_found"))
    )
