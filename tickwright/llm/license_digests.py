"""Recognises licence texts by the digest of their canonical form.

A text's canonical form has no capitals, no lines that only claim a copyright,
one spelling of words that are spelt in two ways, and one space for all that
is not a letter or digit. Its digest is looked up by a hash join, for each
whole text and for each of its lines, where short notices stand.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.stored import stored

#: What stands before a licence's name in one-line notices.
LEADS = tuple(f"{what}{how} under{the}" for what in ("", "This work is ", "This software is ", "This project is ", "This program is ", "This file is ", "This code is ", "This document is ")
              for how in ("licensed", "released", "distributed", "published", "available", "made available") for the in ("", " the", " the terms of the"))
#: Names of well-known licences.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"), "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "ISC": ("ISC License",), "MIT": ("MIT License", "MIT"), "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
} | {f"{short}-{v}": tuple(f"{name}{at}{n}" for name in (f"GNU {long}", long, f"GNU {short}", short) for at in (", version ", " v", " ") for n in dict.fromkeys((v, v.removesuffix(".0"))))
     for short, long, versions in (("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")), ("AGPL", "Affero General Public License", ("3.0",)))
     for v in versions} | {
    f"CC-{short}-{v}": tuple(f"{name} {v}{end}" for name in (f"CC {short}", f"Creative Commons {long}") for end in ("", " License", " International", " International License"))
    for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")) for v in ("3.0", "4.0")}
#: Identifiers in SPDX lines.
SPDX = tuple(x for name in NAMES for x in ((f"{name}-only", f"{name}-or-later", name) if "GPL" in name else (name,)))
#: (license, notice): one-line forms in use for well-known licences.
NOTICES = (*((one, f"{lead} {name}") for one, names in NAMES.items() for name in names for lead in LEADS), *((one, f"SPDX-License-Identifier: {one}") for one in SPDX))
#: The line that ends some licences' terms; what follows it is often left out.
END = "END OF TERMS AND CONDITIONS"
#: (spelling, the one it counts as), in lower case.
SPELLINGS = (("licence", "license"), ("sub-license", "sublicense"), ("non-infringement", "noninfringement"), ("non-commercial", "noncommercial"),
             ("organisation", "organization"), ("favour", "favor"), ("https://", "http://"), ("copyright owner", "copyright holder"))


def canonical(text: Column) -> Column:
    """The canonical form of a text, its lines kept apart by one line break."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[ \t]*(?:copyright\b(?! (?:notice|holder|owner))|\(c\)|©).*$", "")
    for spelling, one in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(one))
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", " "), r" ?\n[ \n]*+", "\n"), F.lit(" \n"))


def _one_line(text: Column) -> Column:
    return F.translate(text, "\n", " ")


def known_licenses(spark: SparkSession) -> DataFrame:
    """The library's own licence texts and notices: license and text."""
    texts = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]
    terms = [(name, text[:text.index(END)] + end) for name, text in texts if END in text for end in ("", END)]
    return spark.createDataFrame([*texts, *terms, *NOTICES], "license string, text string")


def license_scan(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The licences of every document (doc_id, text), looked up among ``known`` texts (license, text).

    Returns per row: doc_id, text_digest (of the whole canonical text),
    license (whose text it is, else null; the first by name of several),
    notices (the licences that single lines state, in order of name) and
    licensed (whether either names one). A null text counts as empty, and an
    empty one states nothing. Other columns are ignored.
    """
    known = known_licenses(documents.sparkSession) if known is None else known
    digest = F.sha2(_one_line(canonical(F.col("text"))), 256)
    known = known.where(_one_line(canonical(F.col("text"))) != "").groupBy(digest.alias("digest")).agg(
        F.min("license").alias("license"), F.max(F.char_length(_one_line(canonical(F.col("text"))))).alias("chars"))
    known = stored(known, "licenses")
    sizes = [r.chars for r in known.select("chars").distinct().collect()]

    lines = F.filter(F.split("form", "\n"), lambda x: F.char_length(x).isin(sizes))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), canonical(F.coalesce("text", F.lit(""))).alias("form"))
    rows = stored(rows.select("doc_id", F.sha2(_one_line(F.col("form")), 256).alias("text_digest"),
                              F.array_distinct(F.transform(lines, lambda x: F.sha2(x, 256))).alias("lines")), "license-digests")
    stated = (rows.select("text_digest", F.explode("lines").alias("digest")).distinct().join(known, "digest")
              .groupBy("text_digest").agg(F.sort_array(F.collect_set("license")).alias("notices")))
    return (rows.join(known.select(F.col("digest").alias("text_digest"), "license"), "text_digest", "left").join(stated, "text_digest", "left")
            .select("doc_id", "text_digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
                    (F.col("license").isNotNull() | F.col("notices").isNotNull()).alias("licensed")))
