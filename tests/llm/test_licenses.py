"""License notices: exact wordings, changed ones, and texts that only sound alike."""

from __future__ import annotations

import re
import textwrap

from pyspark.sql import functions as F

from gridshare.llm import licenses
from gridshare.llm.licenses import CUE, NOTICES, Wordings, license_notices

MIT = NOTICES["MIT"][1]


def test_every_wording_is_found(documents):
    wordings = [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    rows = [(i, f"Some words first.\n\n{notice}\nand after.") for i, (_, notice) in
            enumerate(wordings)]
    table = documents(rows).withColumn("license", F.lit("mine"))
    assert table.filter(F.col("text").rlike(CUE)).count() == len(rows)
    found = {r.doc_id: r for r in license_notices(table).collect()}
    assert {i: (r.license, r.block, r.differences) for i, r in found.items()} == {
        i: (name, 1, []) for i, (name, _) in enumerate(wordings)}


def test_changed_wordings(documents):
    rows = [(1, MIT.replace("free of charge", "at no charge").upper()),
            (2, "Licensed under the Apache License, Version 1.1."),
            (3, "Her driving license was lost near the museum, and nobody released it."),
            (4, None), (5, ""), (6, "word " * 100_000 + "license"), (7, MIT), (7, MIT)]
    found = sorted((r.doc_id, r.license, r.differences) for r in
                   license_notices(documents(rows)).collect())
    assert found == [(1, "MIT", ["-free", "-of", "+at", "+no"]), (7, "MIT", []), (7, "MIT", [])]
    assert license_notices(documents([])).count() == 0


def test_notices_in_paragraphs_and_wrapped_comments(documents):
    prose = "The river rose again in spring and the old mill stood empty for most of the year. "
    bsd, gpl = NOTICES["BSD"][0], NOTICES["GPL-3.0"][1]
    rows = [(1, f"{prose}Released under the MIT License. {prose}Licensed under CC BY-NC 4.0."),
            (2, "Copyright (c) 2020 Someone\n\n" + textwrap.fill(MIT, 76)),
            (3, textwrap.fill(bsd, 60, initial_indent="# ", subsequent_indent="# ")),
            (4, "/*\n" + textwrap.fill(gpl, 70, initial_indent=" * ", subsequent_indent=" * ")),
            (5, textwrap.fill(gpl, 40, initial_indent="dnl ", subsequent_indent="dnl "))]
    found = sorted((r.doc_id, r.block, r.license, r.differences)
                   for r in license_notices(documents(rows)).collect())
    assert found == [(1, 0, "CC-BY-NC-4.0", []), (1, 0, "MIT", []), (2, 1, "MIT", []),
                     (3, 0, "BSD", []), (4, 1, "GPL-3.0", []), (5, 0, "GPL-3.0", [])]


def test_name_and_version_decide():
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms "
              "of the GNU {}General Public License as published by the Free Software Foundation; "
              "either version {} of the License, or (at your option) any later version.")
    cases = {("program", "", "2"): ["GPL-2.0"], ("library", "", "3"): ["GPL-3.0"],
             ("program", "Affero ", "3"): ["AGPL-3.0"], ("library", "Lesser ", "2.1"): ["LGPL-2.1"],
             ("program", "", "7"): [], ("program", "Greater ", "3"): []}
    wordings = Wordings()
    assert {c: [f[2] for f in wordings.find(header.format(*c))] for c in cases} == cases


def test_every_changed_notice_keeps_a_cue():
    for wording in Wordings().known:
        named = " ".join(w for w, n in zip(wording.words, wording.name_of) if n is not None)
        cues = re.findall(CUE, " ".join(wording.words))
        assert re.search(CUE, named) or len(cues) > wording.most_changed, wording.words


def test_the_wording_that_saves_most_wins(monkeypatch):
    """Two long notices differ in one word only, and each would pass for the other."""
    plain = ("You may copy this recipe, print it, bake it and share the bread with your friends and "
             "neighbours, as long as every license notice stays on the page and nobody is asked to "
             "pay for what the garden gave")
    other = plain.replace("garden", "orchard")
    monkeypatch.setattr(licenses, "NOTICES", {"Bread": (plain,), "Cake": (other,)})
    wordings = Wordings()
    for wording in wordings.known:
        assert wording.compare(wordings.known[0].words) and wording.compare(wordings.known[1].words)
    assert [f[2:3] + f[4:] for f in wordings.find(f"Well. {other}. Enjoy.")] == [("Cake", [])]
    assert [f[2:3] + f[4:] for f in wordings.find(f"Well. {plain}. Enjoy.")] == [("Bread", [])]
    # Without the ranking the first wording takes both.
    monkeypatch.setattr(Wordings, "saved", lambda *_: (1, 1.0))
    assert [f[2] for f in wordings.find(other)] == ["Bread"]
