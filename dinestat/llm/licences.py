"""Licences of documents, recognised by their sentences.

A text is cut into sentences, and each sentence that a known licence consists
of is replaced by its identifier. Ordered rules then say which sequences of
identifiers make up which licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sentences that licences and their notices consist of. Three dots stand for
# up to GAP words that differ, such as the name of an organisation, and at the
# end for whatever follows.
SENTENCES = {
    "mit-name": "The MIT License",
    "mit-name-short": "MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution",
    "bsd-names": "Neither the name of ... may be used to endorse or promote products derived from this software "
                 "without specific prior written permission",
    "bsd-author": "The name of ... may not be used to endorse or promote products derived from this software "
                  "without specific prior written permission",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl-free": "This program is free software",
    "gpl-library": "This library is free software",
    "gpl-2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 "
                  "as published by the Free Software Foundation",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-waiver": "To the extent possible under law, ... has waived all copyright and related or neighboring rights to ...",
    "cc0-title": "CC0 1.0 Universal",
} | {f"{short}-{version}-terms": f"you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
                                 f"License as published by the Free Software Foundation, either version {version} of the "
                                 "License, or (at your option) any later version"
     for short, kind, version in (("gpl", "", "2"), ("gpl", "", "3"), ("lgpl", "Lesser ", "2.1"), ("lgpl", "Lesser ", "3"),
                                  ("agpl", "Affero ", "3"))}

# Licences by the sequence of sentences that shows them. Where several rules
# fit at one place, the first one counts.
RULES = [
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("Apache-2.0", ("apache-notice", "apache-comply")),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-title",)),
    ("GPL-2.0-or-later", ("gpl-2-terms",)),
    ("GPL-3.0-or-later", ("gpl-3-terms",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-terms",)),
    ("LGPL-3.0-or-later", ("lgpl-3-terms",)),
    ("AGPL-3.0-or-later", ("agpl-3-terms",)),
    ("GPL-2.0", ("gpl-2-only",)),
    ("GPL-2.0", ("gpl-2-title",)),
    ("GPL-3.0", ("gpl-3-title",)),
    ("LGPL-2.1", ("lgpl-2.1-title",)),
    ("LGPL-3.0", ("lgpl-3-title",)),
    ("AGPL-3.0", ("agpl-3-title",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-title",)),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-name-short",)),
]

# What licences are called in a notice such as "This work is licensed under the MIT License".
NAMES = {
    "MIT": ["MIT License", "MIT", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0"],
    "Unlicense": ["Unlicense"],
} | {f"{short}-{version}{later}": [
        f"{name}{form}{number}{words}" for name in (f"GNU {long}General Public License", f"GNU {short}", short)
        for form in (" version ", " v", "v", " ") for number in {version, version.removesuffix(".0")} for words in endings]
     for short, long, version in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"),
                                  ("AGPL", "Affero ", "3.0"))
     for later, endings in (("", [""]), ("-or-later", [" or later", " or any later version", " or (at your option) any later version"]))
} | {f"CC-{kind}-{version}": [f"CC {kind} {version}", *[f"Creative Commons {words} {version}{end}" for end in (
        "", " License", " International", " International License", " Unported", " Unported License")]]
     for kind, words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                         ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                         ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
     for version in ("3.0", "4.0")}
GAP = 20

# A sentence can end at a full stop, colon, semicolon, exclamation or question
# mark before a blank, at an empty line, and at a line end before a capitalised
# word. A licence's sentence begins and ends at such places, and may run over
# others: "v. 2.0" holds one, and so does a line wrapped before a name.
_SENTENCE_END = r"[.:;!?]+(?=\s|$)|\n(?=[^\p{L}\n]*(?:\n|$|\p{Lu}\p{Ll}))"
_END = "\x1e"
_BETWEEN_WORDS = rf"[^\p{{L}}\p{{N}}{_END}]+"


# A notice may begin with other words, and go on after the licence's name.
_UNDER = (r"(?:[^ \x1e]+ ){0,8}?(?:licensed|released|distributed|available|published|provided) under "
          r"(?:(?:the|a|an|terms|conditions|and|of|either) )*")
_GOES_ON = r"(?= (?:\x1e|see|or|and|for|as|which|by|https?|at) )"
# A line for tools: one licence, or several joined by operators.
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
_SPDX_LINE = rf"SPDX-License-Identifier:[ \t]*({_ID}(?: +(?:OR|AND|WITH) +{_ID})*)"


def normalised(sentence: str) -> str:
    """Lower-case words and numbers with one blank between them. What comes
    before a licence's name in a notice becomes "licensed under"."""
    words = " ".join(re.findall(r"[^\W_]+", sentence.lower()))
    return re.sub("^" + _UNDER, "licensed under ", words)


def _any_of(sentences: Iterable[str]) -> str:
    """One of the sentences, the longest that fits; each may run over sentence ends."""
    return "|".join(s.replace(" ", f" (?:{_END} )*+") for s in sorted(sentences, key=len, reverse=True))


def find_licences(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  sentences: Mapping[str, str] = SENTENCES, rules: Sequence[tuple[str, Sequence[str]]] = RULES,
                  names: Mapping[str, Sequence[str]] = NAMES) -> DataFrame:
    """One row per document: its id, ``licences`` (each once, in the order of
    the text, those that only a line for tools names last), ``n_licences`` and
    ``sentences``, the identifiers of all licence sentences in the text.

    Covered are the licence texts and usual notices of MIT, BSD (2 and 3 clauses),
    ISC, Zlib, Apache 2.0, GPL 2 and 3, LGPL 2.1 and 3, AGPL 3, MPL 2.0, CC0 and the
    Unlicense, and statements that something is licensed under one of these, the
    Boost, Eclipse or Creative Commons licences. ``SPDX-License-Identifier`` lines
    give any licence, as written there. Other licences are not found.

    Case, punctuation, comment marks and line breaks don't count. A null or
    empty text has no sentences, and an empty table gives an empty result. Other
    sentences may lie between those of a licence. Rows may repeat. A very long text
    takes a few times its size in memory.
    """
    spelled = {normalised(s): name for name, s in sentences.items()}
    notices = {normalised(f"licensed under {n}"): licence for licence, all_names in names.items() for n in all_names}
    end = F.lit(f" {_END} ")
    source = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    text = F.translate(source, _END, " ")
    words = F.regexp_replace(F.lower(F.concat(end, F.regexp_replace(text, F.lit(_SENTENCE_END), end), end)), _BETWEEN_WORDS, " ")
    # The words that may differ are taken out, so that the sentence reads as in the table.
    for before, after, *rest in [map(normalised, s.split("...")) for s in sentences.values() if "..." in s]:
        words = F.regexp_replace(words, f"({_any_of([before])}) (?:[^ ]+ ){{0,{GAP}}}?({_any_of([after])}) ",
                                 f"$1 $2 {_END} " if rest else "$1 $2 ")
    words = F.regexp_replace(words, f"(?<={_END} ){_UNDER}", "licensed under ")
    any_name = _any_of(n.removeprefix("licensed under ") for n in notices)
    words = F.regexp_replace(words, f"(licensed under (?:{any_name})) (?:or|and) (?:the )?(?=(?:{any_name}) )",
                             f"$1 {_END} licensed under ")
    found = F.regexp_extract_all(words, F.lit(
        f"{_END} ((?:{_any_of(spelled)})(?= {_END})|(?:{_any_of(notices)}){_GOES_ON})"), 1)
    known = docs.select(F.col(id_col), F.transform(found, lambda s: F.replace(s, F.lit(f"{_END} "), F.lit(""))).alias("found"),
                        F.regexp_extract_all(source, F.lit(_SPDX_LINE), 1).alias("tool_lines"))
    # A notice is a sentence of its own kind, named after its licence.
    spelled = {n: f"notice:{licence}" for n, licence in notices.items()} | spelled
    rules = [*rules, *[(licence, [f"notice:{licence}"]) for licence in names]]
    to_name = F.create_map(*[F.lit(x) for pair in spelled.items() for x in pair])
    to_licence = F.create_map(*[F.lit(x) for pair in {f"{' '.join(s)} ": name for name, s in reversed(rules)}.items()
                                for x in pair])
    named = known.withColumn("sentences", F.transform("found", lambda s: F.element_at(to_name, s)))
    # An alternation tries the rules in order at each place and goes on behind what fits.
    any_rule = "(?<![^ ])(" + "|".join(re.escape(f"{' '.join(s)} ") for _, s in rules) + ")"
    line = F.concat(F.array_join("sentences", " "), F.lit(" "))
    nothing = F.array().cast("array<string>")
    shown = F.when(F.size("sentences") > 0, F.regexp_extract_all(line, F.lit(any_rule), 1)).otherwise(nothing)
    # What stands behind WITH is an exception, not a licence.
    of_line = lambda s: F.split(F.translate(F.regexp_replace(s, " +WITH +[^ ]+", ""), "()", ""), " +(?:OR|AND) +")
    for_tools = F.when(F.size("tool_lines") > 0, F.flatten(F.transform("tool_lines", of_line))).otherwise(nothing)
    licences = F.array_distinct(F.concat(F.transform(shown, lambda s: F.element_at(to_licence, s)), for_tools))
    return named.withColumn("licences", licences).select(
        id_col, "licences", F.size("licences").cast("long").alias("n_licences"), "sentences")
