from pyspark.sql import functions as F

from pricekpi.llm import licenses
from pricekpi.llm.licenses import SENTENCES, find_licences

MIT = """Copyright (c) 2020 Someone Invented

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""


def found(spark, texts: list) -> set:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {tuple(r) for r in find_licences(docs).collect()}


def test_notices_and_full_texts(spark):
    texts = [
        "Some prose.\nReleased under the MIT License.",
        MIT,
        "no full stop before it\nLICENSED under   CC BY-NC 4.0.\nmore",
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
    ]
    expected = {(0, "MIT", 1), (1, "MIT", 3), (2, "CC-BY-NC-4.0", 1), (3, "MIT", 1), (3, "Apache-2.0", 1)}
    assert found(spark, texts) == expected


def test_common_notices(spark):
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "Released under the GNU Lesser General Public License v2.1 or later.": "LGPL-2.1-or-later",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Distributed under the terms of the Mozilla Public License 2.0": "MPL-2.0",
        "License: ISC": "ISC",
        "The data are available under CC0 1.0.": "CC0-1.0",
        "Licensed under the GNU AGPLv3": "AGPL-3.0",
    }
    assert found(spark, list(notices)) == {(i, name, 1) for i, name in enumerate(notices.values())}
    assert found(spark, ["This is not licensed under the MIT License.", "He came under the MIT bridge."]) == set()


def test_headers_in_comments(spark):
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
    gpl = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the
License, or (at your option) any later version."""
    marked = [mark + text.replace("\n", f"\n{mark}") for text in (apache, gpl) for mark in ("# ", " * ", "// ")]
    expected = {(i, "Apache-2.0", 3) for i in range(3)} | {(i, "GPL-2.0-or-later", 1) for i in range(3, 6)}
    assert found(spark, marked) == expected


def test_rules_need_all_sentences_in_order(spark):
    bsd = [SENTENCES[i] for i in (16, 17, 18, 19)]
    texts = ["\n".join(bsd), "\n\n".join([*bsd[:2], "Between them.", bsd[2]]), "\n".join(bsd[::-1]), bsd[0]]
    texts += [texts[0].replace("the copyright holder", owner) for owner in ("Example Inc.", "the University of Somewhere")]
    texts.append(texts[0] + "\n\n" + "\n".join(bsd[:3]))  # one text of each
    expected = {(i, "BSD-3-Clause", 4) for i in (0, 4, 5, 6)} | {(i, "BSD-2-Clause", 3) for i in (1, 6)}
    assert found(spark, texts) == expected


def test_notices_of_several_licences(spark):
    both = {"MIT", "Apache-2.0"}
    texts = {
        "# SPDX-License-Identifier: MIT OR Apache-2.0": both,
        "This crate is dual-licensed under MIT or Apache-2.0.": both,
        "Licensed under the MIT License and the Apache License, Version 2.0.": both,
        "The code is MIT licensed.": {"MIT"},
        "Licensed under GPL-2.0 or later.": {"GPL-2.0-or-later"},
        "He is fully licensed.": set(),
    }
    assert found(spark, list(texts)) == {(i, name, 1) for i, names in enumerate(texts.values()) for name in names}


def test_odd_rows(spark):
    text = "Released under the MIT License."
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "b"), (None, text, "c"), (2, None, "d"), (3, "", "e"), (4, "x " * 10**6, "f")], "doc_id long, text string, licence string")
    assert [(r.doc_id, r.licence) for r in find_licences(docs).collect()] == [(1, "MIT")]
    assert find_licences(docs.limit(0)).count() == 0


def test_every_known_sentence_passes_the_first_look(spark):
    known = [*licenses.notices(), *licenses._gnu_headers(), *licenses.SENTENCES.values()]
    texts = spark.createDataFrame([(t,) for t in [*known, "Nothing of the kind."]], "text string")
    missed = texts.where(~licenses._may_match(F.col("text"))).collect()
    assert [r.text for r in missed] == ["Nothing of the kind."]
