"""License notices in documents, found by how well known wordings compress them.

A block of text that repeats a license's wording shrinks to almost nothing when
it is compressed with that wording as a dictionary.  Blocks of a wording's own
length are cut wherever a text shares a run of words with it, and the wordings
compete for them by the bytes that they save.  Only a winner is compared word by
word: it counts if the words that differ are few and not in the license's name or
version.  They are returned with the notice; a winner that fails makes room for the
next.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.llm.common import read_documents

def _named(*names: str) -> tuple[str, ...]:
    """Short notices that only name the license."""
    return tuple(f"{verb} under the {terms}{name}." for name in names
                 for verb in ("Licensed", "Released", "Distributed")
                 for terms in ("", "terms of the "))


def _tagged(*identifiers: str) -> tuple[str, ...]:
    return tuple(f"SPDX-License-Identifier: {i}" for i in identifiers)


def _gnu(name: str, short: str, version: str) -> tuple[str, ...]:
    """Headers for one version, with and without later ones."""
    terms = ("This program is free software: you can redistribute it and/or modify it under the "
             f"terms of the {name}")
    publisher = "as published by the Free Software Foundation"
    label = f"{short}-{version if '.' in version else version + '.0'}"
    return (
        f"This work is licensed under the {name}, version {version}.",
        f"{terms} {publisher}, either version {version} of the License, or (at your option) any "
        "later version.",
        f"{terms} {publisher}, version {version} of the License.",
        f"{terms}, version {version}, {publisher}.",
        *_named(f"{name}, version {version}", f"{short} v{version}", f"{short}v{version}", label),
        *_tagged(label, f"{label}-only", f"{label}-or-later"))


def _creative_commons(kind: str, title: str, version: str) -> tuple[str, ...]:
    return (f"Licensed under CC {kind} {version}.",
            *_named(f"CC {kind} {version}", f"CC-{kind}-{version}", f"CC-{kind} {version}",
                    f"Creative Commons {title} {version}",
                    f"Creative Commons {title} License {version}"),
            *_tagged(f"CC-{kind}-{version}"))


_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted")

# Public license notices, word for word: the short ones that name a license and
# the opening of the longer ones.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License.",
        *_named("Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0 License"),
        *_tagged("Apache-2.0"),
    ),
    "MIT": ("Released under the MIT License.", f"{_MIT}, subject to the following conditions:",
            *_named("MIT License"), *_tagged("MIT")),
    "MIT-0": (f"{_MIT}. The Software is provided \"as is\", without warranty of any kind, express "
              "or implied", *_tagged("MIT-0")),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        *_named("BSD License", "BSD 2-Clause License", "BSD 3-Clause License",
                "2-Clause BSD License", "3-Clause BSD License", "BSD-2-Clause License",
                "BSD-3-Clause License"),
        *_tagged("BSD-2-Clause", "BSD-3-Clause"),
    ),
    "0BSD": (f"{_ISC}. The Software is provided \"as is\" and the author disclaims all warranties "
             "with regard to this software", *_tagged("0BSD")),
    "ISC": (f"{_ISC}, provided that the above copyright notice and this permission notice appear "
            "in all copies.", *_named("ISC License"), *_tagged("ISC")),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions:", *_named("zlib License"), *_tagged("Zlib"),
    ),
    "BSL-1.0": (*_named("Boost Software License, Version 1.0"), *_tagged("BSL-1.0")),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        *_named("Mozilla Public License, version 2.0", "MPL 2.0", "MPL-2.0"), *_tagged("MPL-2.0"),
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
        "\"License\"); you may not use this file except in compliance with the License.",
        *_named("Mozilla Public License, version 1.1"), *_tagged("MPL-1.1"),
    ),
    **{f"EPL-{v}": (
        "This program and the accompanying materials are made available under the terms of the "
        f"Eclipse Public License v{v}", *_named(f"Eclipse Public License, version {v}"),
        *_tagged(f"EPL-{v}")) for v in ("1.0", "2.0")},
    **{f"{short}-{v if '.' in v else v + '.0'}": _gnu(f"GNU {title}General Public License", short, v)
       for short, title, v in (("GPL", "", "2"), ("GPL", "", "3"), ("AGPL", "Affero ", "3"),
                               ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1"),
                               ("LGPL", "Lesser ", "3"))},
    **{f"GFDL-{v}": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        f"the GNU Free Documentation License, Version {v}",
        *_named(f"GNU Free Documentation License, version {v}")) for v in ("1.1", "1.2", "1.3")},
    **{f"CC-{kind}-{v}": _creative_commons(kind, title, v)
       for v in ("4.0", "3.0", "2.5", "2.0")
       for kind, title in (
           ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
           ("BY-NC", "Attribution-NonCommercial"),
           ("BY-ND", "Attribution-NoDerivatives" if v == "4.0" else "Attribution-NoDerivs"),
           ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives" if v == "4.0"
            else "Attribution-NonCommercial-NoDerivs"))},
    "CC0-1.0": ("waived all copyright and related or neighboring rights to",
                *_named("CC0 1.0"), *_tagged("CC0-1.0")),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",
                  *_tagged("Unlicense")),
}

# Only texts with one of these are searched.  Every notice above has a cue in a
# name that may not change, or more cues than words that may.
CUE = (r"(?i)licen[sc]e|permission|permitted|redistribut|binary|software|copyright|mozilla|eclipse"
       r"|gnu|unencumbered|(?:released|distributed)\W+under\b")
LEAST_GAIN = 0.3        # of the compressed size, that the wording must save
MOST_CHANGED = 0.1      # of the wording's words, that may differ
RUN = 5                 # words in a row that stay when no more than that differ
LEVEL = 3

BREAK = re.compile(r"\n+")
# Words, and the words that mark a comment at the start of a line.
WORD = re.compile(r"(?im)^[ \t]*(?:dnl|rem)\b|([^\W_]+(?:[.-][^\W_]+)*)")
VERSION = re.compile(r"v?(\d+)(?:\.0)?")
SKIPPED = {"a", "an", "the", "version", "v"}
# A license's name and version, in which nothing may differ.
NAME = re.compile(r"(?:GNU|Apache|Mozilla|Eclipse|Boost|Creative Commons)\b[^,;:()]*?License"
                  r"|\bv?\d[\d.]*\b")


def placed_words(text: str) -> list[tuple[str, int, int]]:
    """The words to compare, each with its start and end.

    Articles and "version" are left out, and v2.0 is the same as 2."""
    found = []
    for match in WORD.finditer(text):
        word = (match[1] or "").lower()
        if word and word not in SKIPPED:
            number = VERSION.fullmatch(word)
            found.append((number[1] if number else word.replace("licence", "license"),
                          *match.span()))
    return found


class Wording:
    """A notice, its words and a compressor that knows them."""

    def __init__(self, license: str, notice: str) -> None:
        self.license = license
        placed = placed_words(notice)
        self.words = [w for w, _, _ in placed]
        names = [m.span() for m in NAME.finditer(notice)]
        self.name_of = [next((i for i, (a, b) in enumerate(names) if a < end and start < b), None)
                        for _, start, end in placed]
        self.most_changed = int(MOST_CHANGED * len(self.words))
        raw = zstandard.ZstdCompressionDict(" ".join(self.words).encode(),
                                            dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=raw)

    def compare(self, block: list[str]) -> tuple[list[str], int, int] | None:
        """The changed words, as "-old" and "+new", and where in the block the notice
        starts and ends; None if its name differs or too many words do.

        Text before and after the notice is no change of it."""
        matcher = difflib.SequenceMatcher(None, self.words, block, autojunk=False)
        changed, same = [], []
        for kind, a, b, c, d in matcher.get_opcodes():
            if kind == "equal":
                same += [c, d]
                continue
            inside = 0 < a and b < len(self.words)
            if any(n is not None for n in self.name_of[a:b]) or (
                    inside and self.name_of[a - 1] is not None
                    and self.name_of[a - 1] == self.name_of[b]):
                return None
            changed += [f"-{w}" for w in self.words[a:b]]
            if inside:
                changed += [f"+{w}" for w in block[c:d]]
        return (changed, same[0], same[-1]) if same and len(changed) <= self.most_changed else None


class Wordings:
    """All notices, found by the runs of words that they share with a text."""

    def __init__(self) -> None:
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.known = [Wording(name, notice) for name, notices in NOTICES.items()
                      for notice in dict.fromkeys(notices)]
        self.runs: dict[int, dict[tuple[str, ...], list[tuple[int, int]]]] = {}
        for i, wording in enumerate(self.known):
            length = min(RUN, len(wording.words))
            for at in range(len(wording.words) - length + 1):
                run = tuple(wording.words[at:at + length])
                self.runs.setdefault(length, {}).setdefault(run, []).append((i, at))

    def candidates(self, words: list[str]) -> Iterator[tuple[Wording, int, int]]:
        """Blocks of each wording's own length, with room for what may be added."""
        starts = set()
        for length, runs in self.runs.items():
            for place, run in enumerate(zip(*(words[j:] for j in range(length)))):
                if run in runs:
                    starts.update((i, place - at) for i, at in runs[run])
        last = (-1, 0)
        for i, start in sorted(starts):
            wording = self.known[i]
            if i != last[0] or start > last[1] + wording.most_changed:
                last = (i, start)
                room = 2 * wording.most_changed
                yield wording, max(0, start - room), start + len(wording.words) + room

    def saved(self, wording: Wording, words: list[str]) -> tuple[int, float]:
        """Bytes that the wording saves as a dictionary for ``words``, and their share."""
        data = " ".join(words).encode("utf-8", "surrogatepass")
        plain = len(self.plain.compress(data))
        saved = plain - len(wording.compressor.compress(data))
        return saved, saved / plain

    def find(self, text: str) -> list[tuple[int, int, str, float, list[str]]]:
        """Start, end, license, gain and changed words of each notice, in order.

        Where several wordings fit the same words, the one that saves most stays."""
        placed = placed_words(text)
        words = [w for w, _, _ in placed]
        ranked = [(-self.saved(wording, words[a:b])[0], i, wording, a, b)
                  for i, (wording, a, b) in enumerate(self.candidates(words))]
        taken, found = set(), []
        for loss, _, wording, a, b in sorted(ranked):
            if loss >= 0 or taken.issuperset(range(a, min(b, len(words)))):
                continue
            if not (compared := wording.compare(words[a:b])):
                continue
            changed, start, end = compared
            notice = range(a + start, a + end)
            gain = self.saved(wording, words[a + start:a + end])[1]
            if gain >= LEAST_GAIN and taken.isdisjoint(notice):
                taken.update(notice)
                found.append((placed[notice[0]][1], placed[notice[-1]][2], wording.license, gain,
                              changed))
        return sorted(found)


SCHEMA = ("doc_id long, block long, license string, gain double, differences array<string>, "
          "notice string")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wordings = Wordings()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py()
            line, seen = 0, 0
            for start, end, *found in wordings.find(text):
                line += len(BREAK.findall(text, seen, start))
                seen = start
                rows.append((doc_id, line, *found, text[start:end]))
        columns = list(zip(*rows)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string()),
                 pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["doc_id", "block", "license", "gain", "differences",
                                          "notice"])


def license_notices(documents: DataFrame) -> DataFrame:
    """One row per notice: doc_id, block (the line it starts in, from 0, without empty
    ones), license, gain, differences and the notice itself.

    NULL and empty texts have none.  Repeated rows and repeated notices are all
    reported.  A notice may stand among other words, and run over several lines
    with comment marks.  Of an SPDX expression the first license is reported."""
    return (documents.select("doc_id", "text").filter(F.col("text").rlike(CUE))
            .mapInArrow(_scan, SCHEMA))


def run_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with the words it changes."""
    return license_notices(read_documents(spark, data_dir))
