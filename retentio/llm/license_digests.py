"""Recognise licence texts and notices by the digest of their canonical form.

The canonical form ignores what may vary between copies of one licence:
case, punctuation, white space, titles, copyright lines, equivalent spellings
and, in licences of the BSD kind, the names of the owners.
Whole documents, and single lines for one-line notices, are hashed and
joined with the digests of the known texts.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.decontamination import small_enough

#: Spellings that licence comparison treats as the same word.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "favourite": "favorite",
    "https": "http",
    "gnu library general": "gnu lesser general",
    "fulfill": "fulfil",
    "initialise": "initialize",
    "labelling": "labeling",
    "judgement": "judgment",
    "licence": "license",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

#: A line that states who owns the copyright. Those of the GNU licences may run on into the terms.
OWNER_LINE = (r"(?m)^[^\p{L}\p{N}\n©]*(©|copyright[^\p{L}\p{N}\n©]*(\(c\)|©|\d|yyyy))"
              r"(?!.*\s*free\s+software\s+foundation).*$")

#: Canonical words that copies of one licence have or leave out, wherever their lines break.
OPTIONAL_WORDS = (r"(copyrightc?)?\d*freesoftwarefoundationinc|httpfsforg|allrightsreserved"
                  r"|(51franklinst(reet)?|59templeplace|675massave)(fifthfloor|suite330)?(boston|cambridge)ma\d+(usa)?")

_BSD_KIND = r"(\d?clause|new|old|revised|simplified|modified|original|style)*"

#: Canonical titles, which count only at the start of a text.
TITLES = (rf"^((the)?(mit|expat|x11|isc|{_BSD_KIND}bsd{_BSD_KIND})license(mit|expat|x11|isc|bsd{_BSD_KIND})?"
          r"|(gnu\w{0,20}publiclicense|gnufreedocumentationlicense|apachelicense)(version\d+[a-z]+\d{4})?"
          r"|mozillapubliclicense(version\d+)?|httpwwwapacheorglicenses)+")

#: Words that only licences of the BSD kind have, and their parts that name the owner or number a clause.
BSD_WORDS = "redistributionanduseinsourceandbinaryforms"
BSD_VARIABLE_PARTS = {
    r"\d?(redistributionsofsource|redistributionsinbinary|alladvertisingmaterials|neitherthename)": "$1",
    r"softwaredevelopedby.+?neitherthename": "softwaredevelopedbyneitherthename",
    r"neitherthenames?of.+?contributorsmaybeused": "neitherthenameofcontributorsmaybeused",
    r"softwareisprovidedby.+?asisandany": "softwareisprovidedbyasisandany",
    r"innoeventshall.+?beliable": "innoeventshallbeliable",
}

#: Words after the terms of long licences; advice on how to apply them may follow, and its wording varies.
END_OF_TERMS = "endoftermsandconditions"
ADVICE = END_OF_TERMS + r"((appendix)?howtoapply.*)?$"

#: Notices that name a licence in one line, and short licences in full; longer ones are in licenses/.
KNOWN_LICENSES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License");'],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "MIT": ["Released under the MIT License.", """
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
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""],
    "ISC": ["""
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""],
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """The bundled licences as rows (license_id, text)."""
    rows = [(name, text) for name, texts in KNOWN_LICENSES.items() for text in texts]
    for file in resources.files(__package__).joinpath("licenses").iterdir():
        rows.append((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")))
    return spark.createDataFrame(rows, "license_id string, text string")


def _same_spelling(plain: Column) -> Column:
    """One spelling for words that differ between copies; `plain` has no blanks or punctuation."""
    for spelling, same in EQUIVALENT_SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling.replace(" ", "")), F.lit(same.replace(" ", "")))
    return plain


def canonical_lines(text: Column) -> Column:
    """Canonical form of each line: its letters and digits; empty for a mere title."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\n]+", "")
    return F.transform(F.split(_same_spelling(plain), "\n"),
                       lambda line: F.when(line.rlike(TITLES + "$"), "").otherwise(line))


def canonical_text(text: Column) -> Column:
    """Canonical form of a whole text, the same wherever its lines break."""
    terms = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), OWNER_LINE, "")
    whole = _same_spelling(F.regexp_replace(terms, r"[^\p{L}\p{N}]+", ""))
    whole = F.regexp_replace(F.regexp_replace(whole, OPTIONAL_WORDS, ""), TITLES, "")
    general = whole
    for part, same in BSD_VARIABLE_PARTS.items():
        general = F.regexp_replace(general, part, same)
    return (F.when(F.contains(whole, F.lit(BSD_WORDS)), general)
            .when(F.contains(whole, F.lit(END_OF_TERMS)), F.regexp_replace(whole, ADVICE, ""))
            .otherwise(whole))


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Known licences that documents consist of or state in a line of their own.

    `docs` has doc_id and text, `licenses` license_id and text. Returns one
    row per document and licence: doc_id, license_id, whole_text (the entire
    document is the licence) and lines (matching lines; 0 where only the
    whole text matches). A null text, or one without letters and digits, has
    no licence. Repeated licence texts count once. Other columns are not read.
    """
    known = (licenses.select("license_id", F.sha2(canonical_text(F.col("text")), 256)
                             .alias("digest"))
             .where(F.col("digest") != F.sha2(F.lit(""), 256)).distinct())
    if small_enough(known):
        known = F.broadcast(known)
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"),
                        canonical_text(F.col("text")).alias("text"))
    whole = F.array(F.struct(F.col("text").alias("unit"), F.lit(True).alias("whole")))
    each = F.transform("lines", lambda line: F.struct(line.alias("unit"), F.lit(False).alias("whole")))
    units = (lines.select("doc_id", F.inline(F.concat(whole, each)))
             .where(F.col("unit") != "")
             .select("doc_id", "whole", F.sha2("unit", 256).alias("digest")))
    return (units.join(known, "digest")
            .groupBy("doc_id", "license_id")
            .agg(F.max("whole").alias("whole_text"),
                 F.count_if(~F.col("whole")).alias("lines")))
