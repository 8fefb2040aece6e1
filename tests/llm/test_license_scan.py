"""Licence notices in the standard licence texts and in sentences made up for the tests."""

from __future__ import annotations

from pathlib import Path

from aularisk.llm.license_scan import scan_licenses

TEXTS = {p.stem: p.read_text() for p in (Path(__file__).parent / "licenses").iterdir()}


def found(spark, texts):
    out = {name: set() for name in texts}
    for r in scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect():
        out[r.doc_id].add(r.license)
    return out


def test_standard_licence_texts(spark):
    # The Creative Commons texts say of themselves that they are under CC0.
    also = {"BSD-2-Clause": {"BSD"}, "BSD-3-Clause": {"BSD"}, "CC-BY-SA-4.0": {"CC0-1.0"}}
    want = {name: {name} | also.get(name, set()) for name in TEXTS}
    assert found(spark, TEXTS) == want


def test_short_forms(spark):
    texts = {"Licensed under the MIT License.": {"MIT"}, "Released under the MIT License": {"MIT"},
             "It is available under an MIT licence": {"MIT"}, "// SPDX-License-Identifier: ISC": {"ISC"},
             "Distributed under the Apache License, Version 2.0": {"Apache-2.0"},
             "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
             "released under the GNU GPL v2 or later": {"GPL-2.0"}, "published under the GNU AGPLv3": {"AGPL-3.0"},
             "Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"}, "shared under CC BY 4.0": {"CC-BY-4.0"},
             "The driver showed a license and went under the bridge": set(), "": set()}
    assert found(spark, {text: text for text in texts}) == texts


def test_words_put_into_a_notice_and_repeated_notices(spark):
    notice = TEXTS["MIT"].replace("to any person", "by Example Ltd and its many friends to any person")
    docs = spark.createDataFrame([(1, f"{notice}\n{notice}"), (1, f"{notice}\n{notice}"), (2, None)], "doc_id long, text string")
    rows = [r for r in scan_licenses(docs).collect() if r.notice == 0]
    assert [(r.doc_id, r.license, r.n_places) for r in rows] == [(1, "MIT", 2)]
