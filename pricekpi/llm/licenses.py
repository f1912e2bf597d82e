"""Recognises software and content licences in texts by their sentences.

Texts are cut into sentences, which are normalised and looked up among known licence sentences. A rule
is a list of sentence ids; a licence is found where a text has its sentences in that order, with other
sentences between them allowed. One-line notices ("This project is licensed under the MIT License") and
SPDX identifiers are recognised by the licence's name. Marks of source comments are taken off first, and
texts are cut twice: with lines as they stand, and with the lines of each paragraph joined.

Null and empty texts and texts without known sentences return no row. A text returns one row for each
licence. Rows with equal ids are treated as one document. Only id and text are read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known licence sentences by id.
SENTENCES = {
    3: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions:",
    4: "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software.",
    5: 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    7: 'Licensed under the Apache License, Version 2.0 (the "License");',
    8: "you may not use this file except in compliance with the License.",
    9: "Unless required by applicable law or agreed to in writing, software distributed under the License is "
    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    16: "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    17: "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    18: "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    19: "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
    20: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    21: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted.",
    22: "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    23: "This is free and unencumbered software released into the public domain.",
    24: "This software is provided 'as-is', without any express or implied warranty.",
    25: "The origin of this software must not be misrepresented;",
    26: "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
    'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
    "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties "
    "to whom the Software is furnished to do so, all subject to the following:",
    27: "Apache License",
    28: "Version 2.0, January 2004",
    29: "Mozilla Public License Version 2.0",
    30: "GNU GENERAL PUBLIC LICENSE",
    31: "GNU LESSER GENERAL PUBLIC LICENSE",
    32: "GNU AFFERO GENERAL PUBLIC LICENSE",
    33: "Version 2, June 1991",
    34: "Version 3, 29 June 2007",
    35: "Version 2.1, February 1999",
    36: "Version 3, 19 November 2007",
}

# Each licence's rules: sentence ids in the order in which they stand in a text.
RULES = [
    ("MIT", [3, 4, 5]),
    ("Apache-2.0", [7, 8, 9]),
    ("Apache-2.0", [27, 28]),
    ("BSD-2-Clause", [16, 17, 18]),
    ("BSD-3-Clause", [16, 17, 18, 19]),
    ("ISC", [20]),
    ("0BSD", [21]),
    ("MPL-2.0", [22]),
    ("MPL-2.0", [29]),
    ("Unlicense", [23]),
    ("Zlib", [24, 25]),
    ("BSL-1.0", [26]),
    ("GPL-2.0", [30, 33]),
    ("GPL-3.0", [30, 34]),
    ("LGPL-2.1", [31, 35]),
    ("LGPL-3.0", [31, 34]),
    ("AGPL-3.0", [32, 36]),
]

# Names under which notices mention a licence, besides its identifier.
NAMES = {
    "MIT": ["MIT License", "Expat License", "MIT/Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2", "Apache v2"],
    "BSD-2-Clause": ["2-Clause BSD License", "BSD 2-Clause License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v2.0", "MPLv2"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2", "European Union Public Licence, Version 1.2", "EUPL v1.2"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "OFL-1.1": ["SIL Open Font License 1.1", "SIL Open Font License, Version 1.1"],
    "ODbL-1.0": ["Open Database License", "Open Database License 1.0", "ODbL"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
}
_GNU = {"GPL": ("General", ["2.0", "3.0"]), "LGPL": ("Lesser General", ["2.1", "3.0"]), "AGPL": ("Affero General", ["3.0"])}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def notices() -> dict[str, str]:
    """Licences by the text of a notice."""
    found = {name: licence for licence, names in NAMES.items() for name in [licence, *names]}
    for code, (kind, versions) in _GNU.items():
        title = f"{kind} Public License"
        for version in versions:
            numbers = {version, version.removesuffix(".0")}
            for name in (code, f"GNU {code}", title, f"GNU {title}", f"GNU {title} ({code})"):
                for full in (f"{name}{between}{n}" for n in numbers for between in (" ", " v", "v", " version ")):
                    found |= {full: f"{code}-{version}", f"{full} only": f"{code}-{version}"}
                    found |= {f"{full} {later}": f"{code}-{version}-or-later" for later in ("or later", "or any later version")}
                    found[f"{full}, or (at your option) any later version"] = f"{code}-{version}-or-later"
    for code, title in _CREATIVE_COMMONS.items():
        titles = {title, title.replace("NoDerivatives", "NoDerivs"), title.replace("ShareAlike", "Share Alike")}
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC {code} {version}"] = f"CC-{code}-{version}"
            for name in (f"Creative Commons {t} {version}{place}" for t in titles for place in ("", " International", " Unported", " Generic")):
                found |= {name: f"CC-{code}-{version}", f"{name} (CC {code} {version})": f"CC-{code}-{version}"}
    return {f"Licensed under {name}": licence for name, licence in found.items()}


def _gnu_headers() -> dict[str, str]:
    """Licences by the sentence that GNU programs have in the header of each file."""
    found = {}
    for code, (kind, versions) in _GNU.items():
        for version in versions:
            terms = f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
            number, by = version.removesuffix(".0"), "as published by the Free Software Foundation"
            found[f"{terms} {by}, either version {number} of the License, or (at your option) any later version."] = f"{code}-{version}-or-later"
            found |= {f"{terms} {by}, version {number}{end}.": f"{code}-{version}" for end in ("", " of the License")}
            found[f"{terms} version {number} {by}."] = f"{code}-{version}"
    return found


_COMMENT = r"(?m)^[ \t]*(?:#+|//+!?|/\*+|\*+/?|--+|;+|%+|<!--)[ \t]*"
_IDENTIFIER = r"(?im)(?:SPDX-License-Identifier|^[ \t]*Licen[sc]e)[ \t]*:[ \t]*"


def _cuts(text: Column) -> Column:
    """The text's sentences in order, once with lines as they stand and once with paragraphs joined.

    In the first cut, a line break ends a sentence unless the line goes on in the same case.
    """
    plain = F.regexp_replace(F.regexp_replace(text, _COMMENT, ""), _IDENTIFIER, "Licensed under ")
    # GNU headers have a semicolon or a comma before the version.
    plain = F.regexp_replace(plain, r"(Free\s+Software\s+Foundation);", "$1,")
    in_small, in_capitals = r"(?<=[\p{Ll},])[ \t]*\r?\n[ \t]*(?=[\p{Ll}(\"])", r"(?<=[A-Z]{2}|[A-Z],)\r?\n(?=[A-Z]{2})"
    lines = F.regexp_replace(plain, f"{in_small}|{in_capitals}", " ")
    paragraphs = F.regexp_replace(plain, r"(?<=\S)[ \t]*\r?\n[ \t]*(?=\S)", " ")
    return F.array(*(F.split(joined, r"(?<=[.;:!?])\s+|\s*\n\s*") for joined in (lines, paragraphs)))


_UNDER = r"^(?:(?:\S+ ){1,8}?(?:is|are) )?(?:made |dual )?(?:licensed|released|distributed|published|available|provided) under "
_UNDER += r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"


def _normalised(sentence: Column) -> Column:
    """Lower-case letters and digits only, words separated by one space; notices in one wording."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    named = F.regexp_replace(F.regexp_replace(plain, _UNDER, "under "), r"(?: licen[sc]e)?(?: see .*)?$", "")
    # "The code is MIT licensed"; the owner's name, which may also have cut the sentence in two ("Example Inc.").
    said = F.regexp_replace(plain, r"^(?:\S+ ){1,8}?(?:is|are) (.+) licensed$", "under $1")
    unnamed = F.regexp_replace(plain, r"^neither the names? of .* nor (?=the names? of )", "nor ")
    return (
        F.when(plain.rlike(_UNDER), named)
        .when(plain.endswith(" licensed"), said)
        .when(plain.startswith("neither "), unnamed)
        .otherwise(plain)
    )


def _alternatives(sentence: Column) -> Column:
    """A notice of several licences as one notice for each; other sentences as they are."""
    names = F.split(F.substring(sentence, len("under ") + 1, 10**6), r" (?:or|and) (?!later\b|any later\b|at your option\b)")
    each = F.transform(names, lambda n: F.concat(F.lit("under "), F.regexp_replace(n, r"^the | licen[sc]e$", "")))
    return F.when(sentence.startswith("under "), F.array_union(F.array(sentence), each)).otherwise(F.array(sentence))


# Each known sentence and notice has one of these; normalising leaves words whole.
_WORDS = ("under", "licen", "software", "redistribution", "version")


def _may_match(text: Column) -> Column:
    """Whether a text or sentence has any word without which nothing is found, a far cheaper question than the patterns."""
    lower = F.lower(text)
    return reduce(or_, (lower.contains(word) for word in _WORDS))


def _rule_pattern(ids: list[int]) -> str:
    """Matches the ids in order, unless the sentence that makes them another licence follows."""
    more = {other[len(ids)] for _, other in RULES if len(other) > len(ids) and other[: len(ids)] == ids}
    unless = "".join(f"(?!(?: (?!{ids[0]} )[0-9]+ )* {i} )" for i in more)
    return " " + " (.* )?".join(f"{i} " for i in ids) + unless


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, licence, n_sentences) for each licence whose sentences a text has in order."""
    spark: SparkSession = docs.sparkSession
    alone = notices() | _gnu_headers()
    rows = [(None, text, licence) for text, licence in alone.items()] + [(i, text, None) for i, text in SENTENCES.items()]
    known = spark.createDataFrame(rows, "sentence_id int, sentence string, licence string")
    known = known.select(_normalised(F.col("sentence")).alias("sentence"), "sentence_id", "licence").distinct()

    shortest = min(map(len, [*alone, *SENTENCES.values()])) // 2
    cuts = docs.where(F.col(id_col).isNotNull() & _may_match(F.col(text_col))).select(
        F.col(id_col).alias("doc"), F.posexplode(_cuts(F.col(text_col))).alias("cut", "sentences")
    )
    hits = (
        cuts.select("doc", "cut", F.posexplode("sentences").alias("at", "raw"))
        .where((F.length("raw") >= shortest) & _may_match(F.col("raw")))
        .select("doc", "cut", "at", F.explode(_alternatives(_normalised(F.col("raw")))).alias("sentence"))
        .join(F.broadcast(known), "sentence")
        .groupBy("doc", "cut")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("sentence_id").isNotNull(), F.struct("at", "sentence_id")))).alias("hits"),
            F.collect_set("licence").alias("named"),
        )
    )
    # Ids are matched as text: " 3  4  5 ".
    ids = F.array_join(F.transform("hits", lambda h: h["sentence_id"].cast("string")), "  ")
    sequences = hits.select("doc", "named", F.concat(F.lit(" "), ids, F.lit(" ")).alias("sequence"))

    def licence(name: Column, n: int) -> Column:
        return F.struct(name.alias("licence"), F.lit(n).alias("n_sentences"))

    rules = [(name, len(ids), _rule_pattern(ids)) for name, ids in RULES]
    by_rule = F.array(*(F.when(F.col("sequence").rlike(pattern), licence(F.lit(name), n)) for name, n, pattern in rules))
    matched = F.concat(F.transform("named", lambda name: licence(name, 1)), F.array_compact(by_rule))
    found = sequences.select("doc", F.explode(matched).alias("found"))
    return found.groupBy(F.col("doc").alias(id_col), F.col("found.licence").alias("licence")).agg(
        F.max("found.n_sentences").alias("n_sentences")
    )
