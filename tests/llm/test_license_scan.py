"""Licence notices and their inheritance by directories."""

from __future__ import annotations

import textwrap

from kestrel.llm.license_scan import HEADERS, full_texts, scan_licences

SCHEMA = "path string, text string, folder string, licence int"


def test_notices_and_inheritance(spark):
    prose = "Some words about nothing in particular, and then a few more of the same kind"
    rows = [
        ("LICENSE", "Released under the MIT License.", "x", 1),
        ("a/COPYING", f"{prose}\n  licensed under the apache license, version 2.0\n{prose}", "x", 1),
        ("a/b/c/one.txt", prose, "x", 1),
        ("a/b/c/two.txt", f"{prose}\nThis work is licensed under the GNU General Public License, version 3.", "x", 1),
        ("a/b/NOTICE.md", prose, "x", 1), ("ab/three.txt", prose, "x", 1), ("four", None, "x", 1), ("four", None, "x", 1), (None, "", None, None),
        ("five.txt", "Under the license of the mayor, the version 2.0 of the statue was unveiled in the public square yesterday", "x", 1),
    ]
    got = {(r.path, r.licence, r.basis, r.licence_path) for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("LICENSE", "MIT", "notice", None), ("a/COPYING", "Apache-2.0", "notice", None), ("a/b/c/one.txt", "Apache-2.0", "inherited", "a/COPYING"),
        ("a/b/c/two.txt", "GPL-3.0", "notice", None), ("a/b/NOTICE.md", "Apache-2.0", "inherited", "a/COPYING"),
        ("ab/three.txt", "MIT", "inherited", "LICENSE"), ("four", "MIT", "inherited", "LICENSE"), (None, None, "none", None),
        ("five.txt", "MIT", "inherited", "LICENSE"),
    }
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_texts_and_standard_headers(spark):
    """The copyright holders are made up for the test."""
    rows, expected = [], {}
    for name, (text,) in full_texts().items():
        rows.append((f"{name}/LICENSE", f"Copyright (c) 2020 Jo Example\n\n{text}", "x", 1))
        rows.append((f"{name}/sub/plain.txt", "Nothing of interest", "x", 1))
        expected |= {f"{name}/LICENSE": name, f"{name}/sub/plain.txt": name}
    for name, texts in HEADERS.items():
        for i, text in enumerate(texts):
            header = "\n".join(f"# {line}" for line in ["Copyright 2021 The Example Authors", "", *textwrap.wrap(text, 70)])
            rows.append((f"src/{name}-{i}.py", f"#!/bin/python\n{header}\n\nprint('hello')\n" + "x = 1\n" * 50, "x", 1))
            expected[f"src/{name}-{i}.py"] = name
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected
