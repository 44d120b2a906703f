"""Licence notices are named, near misses are unknown, prose is neither."""

import random

from tillroll.llm.licences import NOTICES, TERMS, scan_licences

DOCS = "doc_id long, text string, family string, words string"


def test_notices_in_documents(spark):
    # Invented prose around common notices.
    rng = random.Random(4)
    vocabulary = "the of river and under to house version walk light is general work a source free with".split()
    prose = lambda n: " ".join(rng.choice(vocabulary) + str(rng.randint(0, 9)) * rng.randint(0, 1) for _ in range(n)) + "."
    notices = {
        1: ("Released under the MIT license.", ["mit"]),
        2: ("  LICENSED UNDER THE APACHE LICENSE, VERSION 2.0", ["apache-2.0"]),
        3: ("This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.", ["cc-by-nc", "gpl"]),
        4: (f"{prose(80)} All rights reserved. {prose(80).capitalize()}", ["all-rights-reserved"]),
        5: ("Licensed under the Example Corp Source License, version 7.", ["unknown"]),
    }
    rows = [(i, "\n".join(prose(rng.randint(3, 90)) for _ in range(4)), None, "x") for i in range(10, 70)]
    rows += [(i, f"{prose(30)}\n{notice}\n{prose(9)}", None, "x") for i, (notice, _) in notices.items()]
    rows += [(90, None, None, None), (91, "", None, None), (None, "Released under the MIT license.", None, None), rows[-1]]
    found = [(r.doc_id, r.licences) for r in scan_licences(spark.createDataFrame(rows, DOCS)).collect()]
    assert len(found) == len(rows)
    expected = {i: licences for i, (_, licences) in notices.items()} | {None: ["mit"]}
    assert [(i, licences) for i, licences in found if licences != expected.get(i, [])] == []


def test_notices_inside_lines_and_between_other_marks(spark):
    # Invented prose and names around common notices.
    prose = "The river runs past the old mill and down to the harbour where boats wait for the morning"
    notices = {
        1: (f"{prose}. Licensed under CC BY 4.0.", ["cc-by"]),
        2: (f"{prose}: Released under the MIT License. {prose}.", ["mit"]),
        3: ("\u00a9 2024 Acme \u2014 All\u00a0rights\u00a0reserved.", ["all-rights-reserved"]),
        4: ("\u201cReleased under the MIT License\u201d", ["mit"]),
        5: ("SPDX-License-Identifier: Apache-2.0", ["apache-2.0"]),
    }
    rows = [(i, f"{prose} {i}. {prose[4:].capitalize()}.", None, None) for i in range(10, 60)] + [(i, text, None, None) for i, (text, _) in notices.items()]
    found = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: x for i, x in found.items() if x} == {i: x for i, (_, x) in notices.items()}


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], DOCS)).count() == 0


def test_every_notice_has_a_term():
    assert [n for notices in NOTICES.values() for n in notices if not any(t in n.lower() for t in TERMS)] == []


def test_notices_that_only_name_a_licence(spark):
    # Invented prose; "Mit" is also an ordinary German word.
    notices = {2: ("Available under the Apache 2.0", ["apache-2.0"]), 3: ("Mit.", []), 4: ("MIT!!", [])}
    rows = [(i, f"The boat number {i} waits in the harbour. It is old.", None, None) for i in range(10, 60)]
    rows += [(i, f"It rained all day.\n{notice}", None, None) for i, (notice, _) in notices.items()]
    found = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: [] for i in range(10, 60)} | {i: licences for i, (_, licences) in notices.items()}


def test_very_long_text(spark):
    # Made-up prose with a notice at its end.
    rows = [(i, f"The boat number {i} waits in the harbour. It is old.", None, None) for i in range(30)]
    rows.append((99, "It rained in the valley all day. " * 30_000 + "Released under the MIT License.", None, None))
    found = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: [] for i in range(30)} | {99: ["mit"]}
