"""Credential and licence scans on made-up texts; none of the credentials is real."""

from __future__ import annotations

import re

from dinestat.llm.licences import SENTENCES, find_licences
from dinestat.llm.secrets import find_secrets, find_spans

HEX = "0123456789abcdef01234567"
TEXTS = [
    None, "", "no secrets: here", "token: abcde", f'é Token = "{HEX}" and {HEX[:23]}', "secret: token: abcdef",
    "AKIA" + "A" * 15, "xAKIA" + "B" * 16, "AKIA" * 6, "api-key=abcdef api_key=abcdef APIKEY='abcdef'", f"ſecret: {HEX}",
    "password:= abcdefg passwd :\x20\x20abcdefg", f"中{HEX}{HEX}g{HEX}", "a" * 24 + "A" + "b" * 23,
]


def plain_spans(text: str | None) -> list[str]:
    rules = [
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.I | re.A, lambda m: len(m[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20),
        ("hex", "[0-9a-f]+", 0, lambda m: len(m[0]) >= 24)]
    found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern, flags, fits) in enumerate(rules)
             for m in re.finditer(pattern, text or "", flags) if fits(m)]
    return [f[2] for f in sorted(found)]


def test_spans():
    for text in TEXTS:
        got = [f"{kind}:{start}:{end}" for start, end, kind, _ in find_spans((text or "").encode())]
        assert got == plain_spans(text), text


def test_widely_held_values_are_told_from_live_ones(spark):
    shared, own = f"token={HEX}", "secret=" + "k" * 12
    rows = [(i, shared, f"owner{i}") for i in range(3)] + [(3, own, "owner1"), (3, own, "owner1"), (4, own, None), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sorted((r.doc_id, r.n_assign, r.n_hex, r.n_live, r.n_copied) for r in find_secrets(docs).collect())
    assert got == [(0, 1, 1, 0, 2), (1, 1, 1, 0, 2), (2, 1, 1, 0, 2), (3, 1, 0, 1, 0), (3, 1, 0, 1, 0), (4, 1, 0, 1, 0),
                   (5, 0, 0, 0, 0)]
    assert find_secrets(docs.where("false")).count() == 0


def test_values_in_many_repositories_of_one_owner_are_copied(spark):
    # Made-up values: one in twelve documents of one owner, one in twelve documents of one repository.
    rows = [(i, f"token={'c' * 9}", "hot", i) for i in range(12)] + [(20 + i, f"token={'d' * 9}", "hot", 99) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, repo long")
    by_repo = {r.doc_id: (r.n_live, r.n_copied) for r in find_secrets(docs, repository_col="repo").collect()}
    assert by_repo == {i: (0, 1) if i < 20 else (1, 0) for i, *_ in rows}
    assert {(r.n_live, r.n_copied) for r in find_secrets(docs).collect()} == {(0, 1)}


def test_keys_vendor_tokens_and_repeats_are_found(spark):
    # All of these credentials are made up.
    key = "-----BEGIN RSA PRIVATE KEY-----\nMIIabc\ndef\n-----END RSA PRIVATE KEY-----"
    vendor, value = "ghp_" + "Ab1" * 12, "Zk81-plmQ-7731"
    texts = [f"é {key} end", f"use {vendor}.", f"password: {value}", f"ü log in with {value}.", "see chapter-12-of-3", f"token={vendor}"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert [got[i].spans for i in range(6)] == [
        f"key:2:{2 + len(key)}", f"vendor:4:{4 + len(vendor)}", f"assign:0:{10 + len(value)}",
        f"repeat:14:{14 + len(value)}", "", f"assign:0:{6 + len(vendor)}"]
    assert [got[i].n_live for i in range(6)] == [1, 1, 1, 1, 0, 1]
    assert [got[i].n_assign for i in range(6)] == [0, 0, 1, 0, 0, 1]
    assert got[0].base_sha256 == got[3].base_sha256 == got[4].base_sha256


def test_licences(spark):
    grant = SENTENCES["mit-grant"].replace(" without limitation", "\n# without limitation")
    mit = f"# {grant}:\n#\n# {SENTENCES['mit-notice']}.\n"
    bsd = ". ".join(SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary")) + "."
    texts = {
        None: [], "": [], "Some words. The license is unclear.": [],
        "prose without a stop\nReleased under the MIT License.": ["MIT"],
        "Licensed under the Apache License, Version 2.0. LICENSED UNDER CC BY-NC 4.0!": ["Apache-2.0", "CC-BY-NC-4.0"],
        mit: ["MIT"], bsd: ["BSD-2-Clause"], bsd + " " + SENTENCES["bsd-names"] + ".": ["BSD-3-Clause"],
        SENTENCES["mit-notice"] + ".": [], "MIT License. Text. MIT License.": ["MIT"],
        "Licensed under the Apache License, Version 2.1.": [],
    }
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, found int")
    got = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    assert got == dict(enumerate(texts.values()))


NOTICES = {
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
""",
    "Apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
""",
    "GPL-2.0-or-later": """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.
""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
Software and associated documentation files (the "Software"), to deal in the
Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject
to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
}


def test_published_notices(spark):
    texts = [*NOTICES.items(), ("MPL-2.0", NOTICES["MPL-2.0"].replace("\n", "\r\n"))]
    got = find_licences(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.licences) for r in got] == [(name, [name]) for name, _ in texts]
    both = {r.doc_id: r.sentences for r in got}
    assert both["Apache-2.0"] == ["apache-notice", "apache-comply"] and both["GPL-2.0-or-later"] == ["gpl-free", "gpl-2-terms"]


BSD = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
       "conditions are\nmet:\n\n   * Redistributions of source code must retain the above copyright\nnotice, this list of conditions "
       "and the following disclaimer.\n   * Redistributions in binary form must reproduce the above\ncopyright notice, this list of "
       "conditions and the following disclaimer\nin the documentation and/or other materials provided with the\ndistribution.\n")
ENDORSE = "may be used to endorse or promote products derived from\nthis software without specific prior written permission.\n"
FREE = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""
SHOWN = [
    (BSD, ["BSD-2-Clause"]),
    (BSD + "   * Neither the name of Example Inc. nor the names of its\ncontributors " + ENDORSE, ["BSD-3-Clause"]),
    (BSD + "3. Neither the name of the copyright holder nor the names of its contributors " + ENDORSE, ["BSD-3-Clause"]),
    (BSD + "3. The name of the author may not be used to endorse or promote products derived from this software without "
           "specific prior written permission.", ["BSD-3-Clause"]),
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
    ("The code is available under the terms of the Apache License 2.0.", ["Apache-2.0"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("// SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note\n#include <a.h>", ["GPL-2.0-only"]),
    ("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */ int a;", ["MIT", "Apache-2.0"]),
    (FREE, ["LGPL-2.1-or-later"]),
    (FREE.replace("Lesser", "Affero").replace("2.1", "3"), ["AGPL-3.0-or-later"]),
    ("    GNU AFFERO GENERAL PUBLIC LICENSE\n       Version 3, 19 November 2007\n\n", ["AGPL-3.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("To the extent possible under law, Jo Doe has waived all copyright and\nrelated or neighboring rights to This Work.", ["CC0-1.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("Text. This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("It is released under GPLv2 or later.", ["GPL-2.0-or-later"]),
    ("Nobody is licensed under the Apache License, Version 2.1 or the old rules.", []),
    ("The MIT License and others were compared. The name of the game may not be used.", []),
]


def test_usual_notices(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SHOWN)], "doc_id int, text string")
    got = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    assert [(t, got[i]) for i, (t, _) in enumerate(SHOWN)] == SHOWN
    assert find_licences(docs.where("false")).collect() == []
