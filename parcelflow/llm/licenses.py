"""Licence scan by canonical digests.

A licence text or notice varies in case, punctuation, spacing, line breaks,
copyright line and spelling. Known texts and documents are brought to one
canonical form. A document's whole text and each of its lines are matched by
digest in a hash join. So is, wherever the first words of a known text occur,
the run that is as long as that text, however its lines are broken.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.published_licenses import PUBLISHED
from parcelflow.session import table_path

# Notices and short licence texts by SPDX identifier, as their authors publish them.
KNOWN_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("All-rights-reserved", "All rights reserved."),
]
# Spellings that count as one, written as canonical words.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
    "noninfringement": "non infringement", "merchantibility": "merchantability", "organisation": "organization",
    "v2": "version 2", "v3": "version 3", "creative commons attribution": "cc by", "https": "http",
}
# A sentence about copyright can begin a line too, and "(c)" can be an item of a
# list, so a holder's line needs a sign, a year or a place for one.
COPYRIGHT_LINE = r"(?i)^[^\p{L}(©]*(copyright\W*(\(c\)|©|\d{4}|[<\[{])|\(c\)\W*(copyright\b|\d{4}|[<\[{])|©)"
# Words that mark the start of a known text. Texts of fewer than RUN_WORDS words
# are notices and count only as whole lines, since prose uses such phrases too.
FIRST_WORDS, RUN_WORDS = 8, 20


def canonical_line(line: Column) -> Column:
    """``line`` without punctuation, case and spelling variants, its words
    separated by single spaces; empty for a copyright line."""
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, usual in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.when(line.rlike(COPYRIGHT_LINE), "").otherwise(F.trim(F.regexp_replace(plain, "  +", " ")))


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line that has any words."""
    return F.filter(F.transform(F.split(text, "\n"), canonical_line), lambda line: line != "")


def described(known: DataFrame) -> DataFrame:
    """(license, first, size, digest) of each text of ``known`` (license, body):
    its first words, or null for a notice, and length and digest of its canonical form."""
    plain = known.select("license", F.array_join(canonical_lines(F.col("body")), " ").alias("plain"))
    words = F.split("plain", " ")
    return plain.select("license", F.when(F.size(words) >= RUN_WORDS, F.array_join(F.slice(words, 1, FIRST_WORDS), " ")).alias("first"),
                        F.length("plain").alias("size"), F.sha2("plain", 256).alias("digest")).distinct()


def runs(lines: str, texts: dict[str, list[tuple[int, str]]]) -> list[str]:
    """Digests of the known texts in ``lines``, canonical lines, that are neither
    one line nor all lines. ``texts`` has (size, digest) by first words. Of texts
    that overlap the first counts, and the longest of those that start together."""
    plain, found = lines.replace("\n", " "), []
    for first, ends in texts.items():
        at = plain.find(first)
        while at >= 0:
            if at == 0 or plain[at - 1] == " ":
                for size, digest in ends:
                    end = at + size
                    if plain[end:end + 1] in ("", " ") and hashlib.sha256(plain[at:end].encode()).hexdigest() == digest:
                        found.append((at, -end, digest))
            at = plain.find(first, at + 1)
    kept, done = [], 0
    for at, end, digest in sorted(found):
        if at >= done:
            done = -end
            line = "\n" not in lines[at:done] and lines[at - 1:at] in ("", "\n") and lines[done:done + 1] in ("", "\n")
            if not line and (at, done) != (0, len(lines)):
                kept.append(digest)
    return kept


def scan_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, license, whole_text, times) for every licence that a document
    states: as its whole text, or ``times`` within it.

    ``known`` has ``license`` and ``body`` of texts to look for besides the
    published ones. Null and empty texts state none.
    """
    table = docs.sparkSession.createDataFrame(PUBLISHED, "license string, first string, size int, digest string")
    table = table.union(described(known)).distinct()
    texts: dict[str, list[tuple[int, str]]] = {}
    for row in table.where("first is not null").select("first", "size", "digest").distinct().collect():
        texts.setdefault(row.first, []).append((row.size, row.digest))

    @F.arrow_udf("array<string>")
    def inside(bodies: pa.Array) -> pa.Array:
        return pa.array([runs(x.as_py() or "", texts) for x in bodies], pa.list_(pa.string()))

    lines = docs.select(F.col(key).alias("k"), canonical_lines(F.col(text)).alias("lines"))
    lines = lines.select("k", "lines", inside(F.array_join("lines", "\n")).alias("inside"))
    digests = F.concat(F.array(F.sha2(F.array_join("lines", " "), 256)), F.transform("lines", lambda line: F.sha2(line, 256)), F.col("inside"))
    found = lines.select("k", F.posexplode(digests).alias("at", "digest")).join(table.select("license", "digest").distinct(), "digest")
    return found.groupBy(F.col("k").alias(key), "license").agg(
        F.max(F.col("at") == 0).alias("whole_text"), F.count_if(F.col("at") > 0).alias("times"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence that a document states: a notice as a whole line, a text anywhere."""
    known = spark.createDataFrame(KNOWN_TEXTS, "license string, body string")
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")), known)
