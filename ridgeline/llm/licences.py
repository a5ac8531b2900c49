"""Licence scans by canonical digests.

Texts are brought to a canonical form: lower case, no punctuation, no title
or copyright lines, and one spelling where several are equivalent. The digest
of a whole canonical text, or of a whole line of it, is then joined with the
digests of known licences: short notices, and the full texts in
``licence_texts``, one file per SPDX identifier.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).parent / "licence_texts"
#: What follows the licence itself in a full text, such as how to apply it, is often left out.
TERMS_END = "END OF TERMS AND CONDITIONS"

#: Short licence texts and notices, by SPDX identifier.
KNOWN = (
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
)

#: Spellings that mean the same in a licence, and the one that stands for them.
SPELLINGS = (
    (r"\b(?:this (?:work|software|program|file|document|text) is )?(?:released|distributed|available|licenced|licensed) under (?:the )?(?:terms of the )?", "licensed under "),
    (r"\blicence\b", "license"),
    (r"\b(?:version|v) ?(?=\d)", ""),
)

#: Canonical lines that name a licence and its version, as above its text.
TITLE = (
    r"(?:the )?(?:mit|expat|isc|apache|mozilla public|gnu (?:lesser |affero )?general public|(?:(?:new|modified|revised|simplified) )?bsd(?: [23] clause)?|[23] clause bsd) license(?: (?:mit|expat|isc))?(?: [\d ]+)?"
    r"|version [\d ]+(?:january|june|november) \d{4}|https? www apache org licenses"
    r"|creative commons legal code|cc0 1 0 universal|attribution(?: \w+)* 4 0 international"
)
#: Canonical lines that say whose the copyright is. Lines of a licence's own text can begin with the word too.
COPYRIGHT = (
    r"(?:copyright )*c \d{4}\b.*|copyright c .*|all rights reserved"
    r"|copyright (?!(?:also|and|are|as|disclaimer|doctrines|holders?|if|in|interests?|is|laws?|licenses?|like|line|notices?|on|or|owners?|ownership|patent|permission|rights?|statement|those|to|treaty|the (?:software|library|program))\b).+"
)


def canonical(text: Column) -> Column:
    """Lower case, single spaces for everything but letters and digits, one spelling of equivalents."""
    text = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    spelled = text
    for pattern, one in SPELLINGS:
        spelled = F.regexp_replace(spelled, pattern, one)
    return F.when(text.contains("licen") | text.contains("under "), spelled).otherwise(text)


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text, without blank, title and copyright lines."""
    lines = F.transform(F.split(F.replace(F.coalesce(text, F.lit("")), F.lit("©"), F.lit("(c)")), r"\n"), canonical)
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(f"^(?:{TITLE}|{COPYRIGHT})$"))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in notices and full texts: ``licence`` and ``text``."""
    full = [(file.stem, file.read_text("utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    terms = [(name, text[: text.index(TERMS_END) + shown]) for name, text in full if TERMS_END in text for shown in (0, len(TERMS_END))]
    plain = [(name, re.sub(r"(?m)^ *\d\. ", "", text)) for name, text in full]  # bullets instead of numbers
    return spark.createDataFrame([*KNOWN, *full, *terms, *plain], "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences stated by each document.

    ``docs`` has ``doc_id`` and ``text``, ``known`` has ``licence`` and
    ``text``; other columns are ignored. A document matches a licence if its
    whole canonical text, or one whole line of it, equals that of a known
    text. Returns one row per document and licence: ``doc_id``, ``licence``,
    ``whole_text`` (the document is nothing but the licence) and ``n_lines``
    (lines that state it). Null and empty texts match nothing.
    """
    digests = known.select("licence", F.sha2(F.array_join(canonical_lines(F.col("text")), " "), 256).alias("digest")).distinct()
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.array(F.struct(F.array_join("lines", " ").alias("unit"), F.lit(True).alias("whole_text")))
    units = lines.select("doc_id", F.explode_outer(F.concat(whole, F.transform("lines", lambda line: F.struct(line.alias("unit"), F.lit(False).alias("whole_text"))))).alias("of"))
    found = units.where("of.unit <> ''").select("doc_id", "of.whole_text", F.sha2("of.unit", 256).alias("digest")).join(digests, "digest")
    return found.groupBy("doc_id", "licence").agg(F.bool_or("whole_text").alias("whole_text"), F.count_if(~F.col("whole_text")).alias("n_lines"))
