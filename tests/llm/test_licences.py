"""Notices of related licences are told apart, alone and among thousands of files."""

from __future__ import annotations

import pytest

from burdenkit.llm.licences import TEMPLATES, detect_licences


def gnu_notice(name: str, version: str) -> str:
    return (f"/* This program is free software; you can redistribute it and/or modify\n * it under the terms of the {name} as published by\n"
            f" * the Free Software Foundation; either version {version} of the License, or\n * (at your option) any later version.\n */\nint main;")


BSD = """Copyright (c) 2020, Somebody

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
STATED = [
    (gnu_notice("GNU General Public License", "2"), "GPL-2.0"), (gnu_notice("GNU General Public License", "3"), "GPL-3.0"),
    (gnu_notice("GNU Lesser General Public License", "2.1"), "LGPL-2.1"), (gnu_notice("GNU Lesser General Public License", "3"), "LGPL-3.0"),
    (gnu_notice("GNU Affero General Public License", "3"), "AGPL-3.0"), ("Licensed under the GPLv3.", "GPL-3.0"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("Text under CC BY 4.0.\nLicensed under CC BY 4.0.", "CC-BY-4.0"), ("This project is licensed under the MIT License.", "MIT"),
    ("This project is licensed under the Apache License, Version 2.0.", "Apache-2.0"), (BSD, "BSD-2-Clause"),
    (BSD + "\n* Neither the name of Somebody nor the names of its contributors may be used to endorse or promote products derived from\n"
           "  this software without specific prior written permission.\n", "BSD-3-Clause"),
    # no template has these, and none of their neighbours is named instead
    ("Licensed under the Boost License.", None), ("This work is licensed under the GNU General Public License, version 1.", None),
    ("Licensed under the Eclipse Public License, version 2.0.", None), ("A driving licence is needed.", None), ("", None), (None, None)]


@pytest.mark.parametrize("copies", [0, 3000])
def test_related_licences(spark, copies):
    files = [(str(i), text) for i, (text, _) in enumerate(STATED)]
    many = spark.range(copies).selectExpr("concat('copy', id) AS path", "concat('unit ', id, '.') AS text")
    notices = spark.createDataFrame([(t,) for t, _ in STATED[:3]], "notice string")
    many = many.join(notices).selectExpr("path", "concat(text, '\\n\\n', notice) AS text")
    found = {r["path"]: r["licence"] for r in detect_licences(spark.createDataFrame(files, "path string, text string").unionByName(many)).collect()}
    wrong = [(text, found.get(path)) for (path, text), (_, licence) in zip(files, STATED) if found.get(path) != licence]
    assert not wrong


def test_every_template_names_its_own_licence(spark):
    files = [(str(i), statement) for i, (_, statement) in enumerate(TEMPLATES)]
    found = {r["path"]: r["licence"] for r in detect_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    wrong = [(t, found.get(str(i))) for i, t in enumerate(TEMPLATES) if found.get(str(i)) != t[0]]
    assert not wrong
