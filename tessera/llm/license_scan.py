"""Recognise licence texts by the digest of their canonical form.

Texts are reduced to a canonical form that ignores case, punctuation, layout, copyright lines
and equivalent spellings, hashed, and joined to the digests of known licence texts. Both the
whole document and each of its lines are looked up, each as an entire text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import small_side, table

#: SPDX id and the names under which notices cite the licence.
LICENSE_NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "GPL-2.0-only": ["GNU General Public License, Version 2", "GPL-2.0"],
    "GPL-3.0-only": ["GNU General Public License, Version 3", "GPL-3.0"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, Version 2.1", "LGPL-2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, Version 3", "LGPL-3.0"],
    "AGPL-3.0-only": ["GNU Affero General Public License, Version 3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0",
                     "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: One-line notices that put a work under a licence.
NOTICES = ["{}", "Licensed under {}", "Released under {}", "Distributed under {}",
           "This work is licensed under {}", "This project is licensed under {}",
           "This file is licensed under {}", "SPDX-License-Identifier: {}"]
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.
"""
BSD_2_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
BSD_3_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
#: Digests of long licence texts in canonical form: the whole file as published and, where the
#: terms are followed by advice on applying them, the terms alone.
TEXT_DIGESTS = {
    "Apache-2.0": [
        "9d764d47d9375db1305a211958ca807f2a81d9bd957a0f6b9c17f9a0f447385f",
        "59769c5c7ffc226e04badd6560322b29c01ba5ed32ab47675404ae3734d323f6",
    ],
    "MPL-2.0": [
        "4bd53e5ba9a4d0ec7d9964eeeeb43f792349d59f7bf895ef26fa1b122b5ef1d5",
    ],
    "GPL-2.0-only": [
        "b511edde7a26e94d3e33351f3870decfcd46ff8cd4304d2d3b0d542ac440830a",
        "7be37721323c5a089217213a5e13b25d72e7b0ba7f00f07528a07d8743137bf2",
    ],
    "GPL-3.0-only": [
        "1d7d6e5c9ae78a2cdfdd2539b282fa097f723494f53d2a00c67fbfb050ee6b49",
        "1e6eddca0d5d7e5fa13add0716635d7d18d0d3a6029face480341e5a2b9ca85a",
    ],
    "LGPL-2.1-only": [
        "bdee285fd46a5b3f3dc5009663604afa8b42fbcc00a9f82f27f31880ff6ad179",
        "64801c29e7b629d04bdf7a6a4b73e5738ac3dd0df76e29140e37b38fb602d82b",
    ],
    "LGPL-3.0-only": [
        "c8f34e56d44629392415cee3cff8b69452c95915dfd403ed49f54ffae16da7fb",
    ],
    "CC0-1.0": [
        "5c8a81823751d937b2df490d8a979f52b040d97992e1b964609479caa95f4e30",
    ],
}
#: Spellings that mean the same, replaced in this order in lower-case text.
SPELLINGS = [("licence", "license"), ("sublicense", "sub license"),
             ("noncommercial", "non commercial"), ("sharealike", "share alike"),
             ("https://", ""), ("http://", ""), ("&", " and ")]
#: The same for patterns. None of them takes in a line break.
SPELLING_PATTERNS = [(r"\bcopyright(\s+)(?:holder|owner)s?\b", "copyright$1holder"),
                     (r"\b(?:version|v\.?) ?(?=\s?[0-9])", ""), (r"(?<=[0-9])\.0\b", "")]
COPYRIGHT_LINE = r"(?m)^\W*(?:copyright\b|\(c\)|©|all rights reserved).*$"


def canonical_lines(text: Column) -> Column:
    """The lines in lower case and one spelling, without articles and punctuation.

    Copyright lines and lines without words are left out.
    """
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for spelling, usual in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    for pattern, usual in SPELLING_PATTERNS:
        text = F.regexp_replace(text, pattern, usual)
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\r\n]+", " ")
    text = F.regexp_replace(text, r"(?m)(?:^| )(?:the|an?)(?= |$)", "")
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def digest(form: Column) -> Column:
    """SHA-256 of a canonical form; NULL if it is empty."""
    return F.when(form != "", F.sha2(form.cast("binary"), 256))


def canonical_digest(text: Column) -> Column:
    """Digest of a whole text's canonical form.

    Line breaks change it only where they make a line start like a copyright line.
    """
    return digest(F.array_join(canonical_lines(text), " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digests of licence texts and notices in columns ``license`` and ``known_digest``."""
    notices = [(spdx, notice.format(name)) for spdx, names in LICENSE_NAMES.items()
               for name in [spdx, *names] for notice in NOTICES]
    bodies = [("MIT", MIT_TEXT), ("ISC", ISC_TEXT), ("BSD-2-Clause", BSD_2_TEXT + BSD_DISCLAIMER),
              ("BSD-3-Clause", BSD_2_TEXT + BSD_3_CLAUSE + BSD_DISCLAIMER)]
    titled = [(spdx, f"{name}\n{body}") for spdx, body in bodies for name in LICENSE_NAMES[spdx]]
    texts = spark.createDataFrame([*notices, *bodies, *titled], "license string, text string")
    stored = [(spdx, known) for spdx, digests in TEXT_DIGESTS.items() for known in digests]
    return texts.select("license", canonical_digest(F.col("text")).alias("known_digest")).union(
        spark.createDataFrame(stored, "license string, known_digest string"))


def scan_licenses(documents: DataFrame, known: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Find the known licences that a document consists of or cites in a line of its own.

    ``known`` has columns ``license`` and ``known_digest`` (see ``canonical_digest``). Returns the id column, ``digest`` (of
    the whole text's canonical form; NULL for a NULL text or one without words), ``text_license``
    (the licence whose text the whole document is, else NULL) and ``line_licenses`` (sorted
    distinct licences of its lines, empty if none). If several licences share a canonical text,
    the first by name counts. There is one row for each input row, repeated rows included; other
    columns are not read.
    """
    digests = small_side(known.where("known_digest is not null")
                         .groupBy("known_digest").agg(F.min("license").alias("license")))
    rows = documents.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                            canonical_lines(F.col(text_column)).alias("lines"))
    looked_up = rows.select("id", "row", digest(F.array_join("lines", " ")).alias("digest"), "lines") \
        .select("id", "row", "digest", F.explode(F.concat(
            F.array(F.struct(F.lit(True).alias("whole"), F.col("digest").alias("part"))),
            F.coalesce(F.transform(F.array_distinct("lines"), lambda line: F.struct(
                F.lit(False).alias("whole"), digest(line).alias("part"))), F.array()))).alias("unit"))
    return (looked_up.join(digests, F.col("unit.part") == F.col("known_digest"), "left")
            .groupBy("row", "id", "digest").agg(
                F.max(F.when(F.col("unit.whole"), F.col("license"))).alias("text_license"),
                F.sort_array(F.collect_set(F.when(~F.col("unit.whole"), F.col("license"))))
                .alias("line_licenses"))
            .select(F.col("id").alias(id_column), "digest", "text_license", "line_licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document consists of or cites."""
    return scan_licenses(table(spark, data_dir, "documents"), known_licenses(spark))
