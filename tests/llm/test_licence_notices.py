"""Common licence notices, written out as they stand in source files and read-me files."""

from __future__ import annotations

import pyarrow as pa
import pytest

from earshot.llm import licences

GNU = (
    "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public "
    "License as published by\nthe Free Software Foundation; "
)
ANY_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice (including the next
paragraph) shall be included in all copies or substantial portions of the
Software.
"""
APACHE = """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at
//
//     https://www.apache.org/licenses/LICENSE-2.0
"""


@pytest.mark.parametrize(
    "text, names",
    [
        (GNU + "either version 2 of the License, or\n(at your option) any later version.", ["GPL-2.0-or-later"]),
        (GNU + "version 2 of the License, or (at your option) any later version.", ["GPL-2.0-or-later"]),
        (GNU + "either version 2 of the License, or any later version.", ["GPL-2.0-or-later"]),
        (GNU + "version 2 of the License.", ["GPL-2.0-only"]),
        (ANY_USE + ".", ["0BSD"]),
        (ANY_USE + ", provided that the author is told.", []),
        (ANY_USE + ",\nprovided that the author is told.", []),
        (
            ANY_USE + ", provided that the above copyright notice and this permission notice appear in all copies.",
            ["ISC"],
        ),
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("This project is licensed under the terms of the MIT license, see LICENSE.", ["MIT"]),
        ("This project is not licensed under the MIT License.", []),
        ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
        (APACHE, ["Apache-2.0"]),
        (MIT, ["MIT"]),
        ("/* SPDX-License-Identifier: MIT */\nint x;", ["MIT"]),
        ("# SPDX-License-Identifier: GPL-2.0-or-later\nimport os", ["GPL-2.0-or-later"]),
    ],
)
def test_notice(text, names):
    (found,) = licences._recognise([pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})])
    assert found.column("licences").to_pylist() == [names]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, MIT), (1, MIT), (2, None)], "doc_id long, text string")
    found = licences.find_licences(docs).collect()
    assert sorted((r.doc_id, r.licences) for r in found) == [(1, ["MIT"]), (1, ["MIT"]), (2, [])]
    assert licences.find_licences(docs.limit(0)).count() == 0
