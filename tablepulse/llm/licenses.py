"""Licence notices found by digests of normalised texts.

A text, each of its paragraphs and each of its lines are brought to one form:
lower case, no copyright lines, one spelling for words that licences spell in
several ways, no punctuation, single spaces.  The SHA-256 digest of that form
is looked up among those of known licences and notices, which get the same
treatment.  Only whole texts, paragraphs and lines match, never parts of them.
Of longer licences, each paragraph that no other licence has is known too, and
short ones are also looked up as the run of paragraphs that starts like them.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that count as equal, as pattern and replacement over lower-case text.
EQUIVALENT = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("https://", "http://"),
    ("www\\.", ""),
    ("creative commons", "cc"),
    ("\\bversion\\s+(?=[0-9])", "v"),
    ("\\bv\\.?\\s*(?=[0-9])", ""),
    ("(?<=[0-9])\\.0\\b", ""),
    ("&", " and "),
]

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_3 = _BSD_2.replace(
    "THIS SOFTWARE IS",
    """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS""",
)

#: SPDX identifiers with licence texts, and with the names that notices give the licences.
TEXTS = {"MIT": _MIT, "ISC": _ISC, "BSD-2-Clause": _BSD_2, "BSD-3-Clause": _BSD_3, "Apache-2.0": _APACHE, "GPL-3.0-or-later": _GPL}
TEXTS["GPL-2.0-or-later"] = _GPL.replace("either version 3", "either version 2")
NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2"],
    "GPL-3.0-only": ["GNU General Public License, version 3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
}
NOTICES = ["{}", "The {}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}"]
NOTICES += [f"{work} is {verb} under {the}{{}}" for work in ("This work", "This file", "This software", "This project") for verb in ("licensed", "released") for the in ("", "the ")]


#: Long licences, one file each, named by SPDX identifier.
FULL_TEXTS = Path(__file__).with_name("license_texts")
#: What follows the terms of a long licence: advice on how to apply it.
_ADVICE = re.compile(r"\n[ \t]*END OF TERMS AND CONDITIONS.*", re.S)
_BLANK_LINE = r"\n[ \t\r]*\n"
#: Shorter paragraphs, such as headings, do not tell licences apart.
PARAGRAPH_WORDS = 12

#: Every known licence and notice has one of these before normalisation too, in any letter case.
MARKERS = r"(?i)licen[cs]e|permission|redistribution|\bcc|creative\s+commons"
#: First words of the short licences, and the most paragraphs that they are divided into.
SHORT_START = r"(?i)^\W*(?:permission\s+is\s+hereby\s+granted|permission\s+to\s+use|redistribution\s+and\s+use)"
SHORT_PARAGRAPHS = 6


#: Lines that name a year or holder, not lines of a licence that happen to begin with the word.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright\b|\(c\)|©)(?=[\s:]*(?:\(c\)|©|[0-9\[<{]|by\b)|[^\n]*(?:[0-9]{4}|reserved))[^\n]*$"


def canonical(text: Column) -> Column:
    """The form under which equal licence texts are equal strings."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    for pattern, to in EQUIVALENT:
        text = F.regexp_replace(text, pattern, to)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def known_texts() -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
    """Whole licences and notices, with and without title, and the paragraphs of licences, each with its SPDX identifier."""
    whole = [(notice.format(name), spdx) for spdx, names in NAMES.items() for name in names for notice in NOTICES]
    paragraphs = []
    for spdx, text in TEXTS.items():
        titles = ["", *(the + name for name in NAMES.get(spdx, ()) for the in ("", "The "))]
        whole += [(f"{title}\n\n{rights}\n\n{text}", spdx) for title in titles for rights in ("", "All rights reserved.")]
        paragraphs += [(part, spdx) for part in re.split(_BLANK_LINE, text)]
    for file in sorted(FULL_TEXTS.glob("*.txt")):
        text, spdx = file.read_text("utf-8").strip(), file.stem
        terms = _ADVICE.sub("", text)
        for form in (text, terms, terms + "\n\nEND OF TERMS AND CONDITIONS"):
            whole += [(form, spdx), (re.split(_BLANK_LINE, form, maxsplit=1)[1], spdx)]
        paragraphs += [(part, spdx) for part in re.split(_BLANK_LINE, terms)]
    return whole, [(part, spdx) for part, spdx in paragraphs if len(part.split()) >= PARAGRAPH_WORDS]


def known_digests(frame: DataFrame) -> DataFrame:
    """``(digest, license_id)`` of the licences, notices and distinctive paragraphs known here, some thousand rows."""
    whole, paragraphs = known_texts()
    rows = [(text, spdx, True) for text, spdx in whole] + [(text, spdx, False) for text, spdx in paragraphs]
    known = frame.sparkSession.createDataFrame(rows, "text string, license_id string, whole boolean")
    known = known.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(
        F.min(F.when(F.col("whole"), F.col("license_id"))).alias("named"), F.min("license_id").alias("first"), F.max("license_id").alias("last")
    )
    return known.where("named is not null or first = last").select("digest", F.coalesce("named", "first").alias("license_id"))


def license_scan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, license_id, whole_text)`` for every licence found in a document.

    ``whole_text`` tells documents that are nothing but the licence from those
    that hold it as a paragraph or line.  The full GPL texts also hold the notice
    that they recommend, which is a find of its own.  NULL and empty texts match nothing;
    rows that repeat an id pool their finds.
    """
    text = F.col("text")
    paragraphs = F.split(text, _BLANK_LINE)

    def runs(paragraph: Column, place: Column) -> Column:
        lengths = F.when(paragraph.rlike(SHORT_START), F.sequence(F.lit(2), F.lit(SHORT_PARAGRAPHS))).otherwise(F.array().cast("array<int>"))
        return F.transform(lengths, lambda n: F.array_join(F.slice(paragraphs, place + 1, n), "\n\n"))

    parts = F.concat(F.array(text), paragraphs, F.split(text, r"\n"), F.flatten(F.transform(paragraphs, runs)))
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(text.rlike(MARKERS))
    parts = rows.select("id", "text", F.explode(parts).alias("part")).where(F.col("part").rlike(MARKERS))
    parts = parts.withColumn("whole_text", F.col("part") == text)
    found = parts.select("id", "whole_text", F.sha2(canonical(F.col("part")), 256).alias("digest"))
    # The known digests are a fixed table of this module.
    found = found.join(F.broadcast(known_digests(documents)), "digest")
    return found.groupBy(F.col("id").alias(id_col), "license_id").agg(F.max("whole_text").alias("whole_text"))
