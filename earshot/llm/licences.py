"""Recognition of software and content licences in texts.

A text is cut into sentences, each normalised sentence is looked up among known licence
sentences, and the identifiers found are matched in order against the licences' rules.  A
rule matches when its identifiers follow one another with no other licence sentence between
them, so a licence that quotes part of another is told apart from it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.words import ALPHANUMERIC, LOWER, Words, run_hashes, text_blocks
from earshot.sources.tables import read_table

# Known licence sentences by identifier; case, punctuation and line breaks do not matter, nor
# does http or https.  Words in braces are an example: one to ``MOST_VARIABLE`` words of any
# kind may stand there, such as a holder's name.  Words in square brackets may be missing.  A
# sentence that ends with a comma or semicolon here may go on; others end where the text's
# sentence, paragraph or line does.
SENTENCES = {
    "apache-2-short": "Licensed under the Apache License[, Version] 2.0,",
    "apache-2-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-2-is": "{This project} is licensed under the [terms of the] Apache License[, Version] 2.0,",
    "apache-2-use": "you may not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "mit-short": "Released under the MIT License,",
    "mit-licensed": "Licensed under the MIT License,",
    "mit-is": "{This project} is licensed under the [terms of the] MIT License,",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies or substantial portions of the Software.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertise": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-endorse": "Neither the name of {the copyright holder} nor the names of {its contributors} may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-endorse-author": "The name of {the author} may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-zero-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "gpl-3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant-2-later": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; [either] version 2 of the License, or [(at your option)] any later version.",
    "gpl-grant-3-later": "{This program} is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, [either] version 3 of the License, or [(at your option)] any later version.",
    "gpl-2-short": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-grant-2-only": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "gpl-grant-2-only-of": "{This program} is free software; you can redistribute it and/or modify it under the terms of version 2 of the GNU General Public License as published by the Free Software Foundation.",
    "gpl-grant-2-only-license": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License.",
    "gpl-grant-2-only-either": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License.",
    "gpl-grant-3-only": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation.",
    "gpl-grant-3-only-of": "{This program} is free software; you can redistribute it and/or modify it under the terms of version 3 of the GNU General Public License as published by the Free Software Foundation.",
    "gpl-grant-3-only-license": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3 of the License.",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-grant-2-later": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; [either] version 2 of the License, or [(at your option)] any later version.",
    "lgpl-grant-2.1-later": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; [either] version 2.1 of the License, or [(at your option)] any later version.",
    "lgpl-grant-3-later": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, [either] version 3 of the License, or [(at your option)] any later version.",
    "lgpl-grant-2.1-only": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License version 2.1 as published by the Free Software Foundation.",
    "lgpl-grant-2.1-only-of": "{This program} is free software; you can redistribute it and/or modify it under the terms of version 2.1 of the GNU Lesser General Public License as published by the Free Software Foundation.",
    "lgpl-grant-2.1-only-license": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; version 2.1 of the License.",
    "lgpl-grant-3-only": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License version 3 as published by the Free Software Foundation.",
    "lgpl-grant-3-only-of": "{This program} is free software; you can redistribute it and/or modify it under the terms of version 3 of the GNU Lesser General Public License as published by the Free Software Foundation.",
    "lgpl-grant-3-only-license": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 3 of the License.",
    "lgpl-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-grant-3-later": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, [either] version 3 of the License, or [(at your option)] any later version.",
    "agpl-grant-3-only": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License version 3 as published by the Free Software Foundation.",
    "agpl-grant-3-only-of": "{This program} is free software; you can redistribute it and/or modify it under the terms of version 3 of the GNU Affero General Public License as published by the Free Software Foundation.",
    "agpl-grant-3-only-license": "{This program} is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3 of the License.",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "gpl-hope": "{This program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl-2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "cc-by-4": "Licensed under CC BY 4.0,",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0,",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0,",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-short": "Licensed under CC0 1.0,",
    "cc0-waiver": "To the extent possible under law, {the author has} waived all copyright and related or neighboring rights to {this work}.",
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
    "epl-1-terms": "{This program and the accompanying materials are} made available under the terms of the Eclipse Public License v1.0 {which accompanies this distribution}.",
    "epl-2-terms": "{This program and the accompanying materials are} made available under the terms of the Eclipse Public License 2.0 {which is available at https://www.eclipse.org/legal/epl-2.0/}.",
    "epl-1-title": "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    "epl-2-title": "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-short": "Distributed under the Boost Software License, Version 1.0.",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
}

MOST_VARIABLE = 20
# So many first words tell which sentences may begin at a place.
START = 3

# Identifiers that must follow one another for each licence; of rules that match at one place
# the longest counts.
RULES = [
    ("Apache-2.0", ["apache-2-short"]),
    ("Apache-2.0", ["apache-2-grant", "apache-2-use"]),
    ("Apache-2.0", ["apache-2-grant", "apache-2-use", "apache-2-copy", "apache-2-as-is"]),
    ("Apache-2.0", ["apache-2-is"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-is"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse-author"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise", "bsd-endorse"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise", "bsd-endorse-author"]),
    ("0BSD", ["bsd-zero-grant"]),
    ("GPL-3.0-only", ["gpl-3-short"]),
    ("GPL-2.0-or-later", ["gpl-grant-2-later"]),
    ("GPL-2.0-or-later", ["gpl-grant-2-later", "gpl-hope"]),
    ("GPL-3.0-or-later", ["gpl-grant-3-later"]),
    ("GPL-3.0-or-later", ["gpl-grant-3-later", "gpl-hope"]),
    ("GPL-2.0-only", ["gpl-grant-2-only"]),
    ("GPL-2.0-only", ["gpl-grant-2-only-of"]),
    ("GPL-2.0-only", ["gpl-grant-2-only-license"]),
    ("GPL-2.0-only", ["gpl-grant-2-only-either"]),
    ("GPL-3.0-only", ["gpl-grant-3-only"]),
    ("GPL-3.0-only", ["gpl-grant-3-only-of"]),
    ("GPL-3.0-only", ["gpl-grant-3-only-license"]),
    ("LGPL-2.1-only", ["lgpl-grant-2.1-only"]),
    ("LGPL-2.1-only", ["lgpl-grant-2.1-only-of"]),
    ("LGPL-2.1-only", ["lgpl-grant-2.1-only-license"]),
    ("LGPL-3.0-only", ["lgpl-grant-3-only"]),
    ("LGPL-3.0-only", ["lgpl-grant-3-only-of"]),
    ("LGPL-3.0-only", ["lgpl-grant-3-only-license"]),
    ("AGPL-3.0-only", ["agpl-grant-3-only"]),
    ("AGPL-3.0-only", ["agpl-grant-3-only-of"]),
    ("AGPL-3.0-only", ["agpl-grant-3-only-license"]),
    ("GPL-2.0-only", ["gpl-2-short"]),
    ("LGPL-2.0-or-later", ["lgpl-grant-2-later"]),
    ("LGPL-2.1-or-later", ["lgpl-grant-2.1-later"]),
    ("LGPL-3.0-or-later", ["lgpl-grant-3-later"]),
    ("AGPL-3.0-or-later", ["agpl-grant-3-later"]),
    # A whole licence ends with a model of the notice that programs under it carry.
    ("GPL-2.0-only", ["gpl-2-title"]),
    ("GPL-2.0-only", ["gpl-2-title", "gpl-grant-2-later"]),
    ("GPL-3.0-only", ["gpl-3-title"]),
    ("GPL-3.0-only", ["gpl-3-title", "gpl-grant-3-later"]),
    ("LGPL-2.1-only", ["lgpl-2.1-title"]),
    ("LGPL-2.1-only", ["lgpl-2.1-title", "lgpl-grant-2.1-later"]),
    ("AGPL-3.0-only", ["agpl-3-title"]),
    ("AGPL-3.0-only", ["agpl-3-title", "agpl-grant-3-later"]),
    ("LGPL-3.0-only", ["lgpl-3-title"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("MPL-2.0", ["mpl-2-terms", "mpl-2-copy"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-short"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense-domain"]),
    ("EPL-1.0", ["epl-1-terms"]),
    ("EPL-1.0", ["epl-1-title"]),
    ("EPL-2.0", ["epl-2-terms"]),
    ("EPL-2.0", ["epl-2-title"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-short"]),
    ("BSL-1.0", ["boost-title"]),
]

# One line names the licence of a source file by its SPDX identifier.
for _name in sorted({name for name, _ in RULES}):
    SENTENCES[f"spdx-{_name}"] = f"SPDX-License-Identifier: {_name}"
    RULES.append((_name, [f"spdx-{_name}"]))


def match_rules(found: list[str]) -> list[str]:
    """Licences of a sequence of sentence identifiers, each named once, in order."""
    licences, at = [], 0
    while at < len(found):
        fits = [(len(rule), name) for name, rule in RULES if found[at : at + len(rule)] == rule]
        length, name = max(fits, default=(1, None))
        if name and name not in licences:
            licences.append(name)
        at += length
    return licences


def _in_order(found: list[tuple[int, int, str]]) -> list[str]:
    """Identifiers by place; a sentence inside another one, or its beginning, doesn't count."""
    names, end = [], 0
    for at, minus_size, name in sorted(found):
        if at >= end:
            names.append(name)
            end = at - minus_size
    return names


def _wordings(text: str) -> list[str]:
    """The sentence with and without each part in square brackets."""
    before, *rest = re.split(r"\[(.*?)\]", text, maxsplit=1)
    return [before + part + end for part in (rest[0], "") for end in _wordings(rest[1])] if rest else [text]


class _Sentence:
    """A known sentence as the hashes of its fixed parts; the first or last may be empty."""

    def __init__(self, name: str, text: str):
        known = Words(pa.array(re.split(r"\{.*?\}", text)), ALPHANUMERIC, LOWER)
        parts = [_one_scheme(known.hash)[a:b].tolist() for a, b in zip(known.bounds, known.bounds[1:])]
        self.name, self.open_start, self.open_end = name, not parts[0], not parts[-1]
        self.parts = [part for part in parts if part]
        self.goes_on = text.endswith((",", ";"))

    def end(self, words: list[int], fresh: np.ndarray, closed: np.ndarray, at: int) -> int | None:
        """Where the sentence ends if it begins at word ``at``; ``words`` starts there."""
        place = 0
        for i, part in enumerate(self.parts):
            for skip in range(1, MOST_VARIABLE + 1) if i else (0,):
                if words[place + skip : place + skip + len(part)] == part:
                    place += skip + len(part)
                    break
            else:
                return None
        return at + place if self.open_end or (fresh if self.goes_on else closed)[at + place] else None


def _one_scheme(hashes: np.ndarray) -> np.ndarray:
    """Word hashes with that of "https" replaced by that of "http"."""
    plain, secure = Words(pa.array(["http https"])).hash
    return np.where(hashes == secure, plain, hashes)


def _recognise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[int, list[_Sentence]] = {}
    for sentence in (_Sentence(name, wording) for name, text in SENTENCES.items() for wording in _wordings(text)):
        start = np.array(sentence.parts[0][:START], np.uint64)
        known.setdefault(int(run_hashes(start, np.array([0]), np.array([START]))[0]), []).append(sentence)
    starts = np.array(list(known), np.uint64)
    longest = max(sum(map(len, s.parts)) + MOST_VARIABLE * len(s.parts) for like in known.values() for s in like)
    # Sentences wrap over lines, so one is looked for wherever its first words stand, and both
    # its ends must be marked by punctuation or a line break unless they are variable.  After a
    # comma or semicolon the text's sentence goes on, and may change what was said.
    stops = np.isin(np.arange(256), list(b".!?:;,\n\"()*#"))
    pauses = np.isin(np.arange(256), list(b",;"))
    for block in text_blocks(batches):
        words = Words(block.column("text"), ALPHANUMERIC, LOWER)
        words.hash = _one_scheme(words.hash)
        breaks = np.append(0, np.cumsum(stops[words.data]))
        fresh = np.ones(len(words) + 1, bool)
        fresh[1:-1] = breaks[words.start[1:]] > breaks[words.end[:-1]]
        paused = np.append(0, np.cumsum(pauses[words.data]))
        closed = fresh.copy()
        closed[1:-1] &= paused[words.start[1:]] == paused[words.end[:-1]]
        fresh[words.bounds] = closed[words.bounds] = True
        found: list[list[tuple[int, int, str]]] = [[] for _ in range(block.num_rows)]
        of = words.text
        first, runs = words.windows(START)
        hit = np.isin(runs, starts)
        for at, run in zip(first[hit].tolist(), runs[hit].tolist()):
            ahead = words.hash[at : min(at + longest, words.bounds[of[at] + 1])].tolist()
            for sentence in known[run]:
                if sentence.open_start or fresh[at]:
                    end = sentence.end(ahead, fresh, closed, at)
                    if end is not None:
                        found[of[at]].append((at, at - end, sentence.name))
        sequences = [_in_order(x) for x in found]
        strings = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(sequences, strings), pa.array([match_rules(x) for x in sequences], strings)],
            names=["doc_id", "sentences", "licences"],
        )


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentences`` (identifiers in order of appearance) and ``licences`` of each text.

    Licences carry their SPDX names.  A null or empty text has neither; a licence sentence that
    completes no rule is listed without a licence.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _recognise, "doc_id long, sentences array<string>, licences array<string>"
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return find_licences(read_table(spark, root, "documents"))
