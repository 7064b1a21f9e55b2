"""Finds the licence of each file in a tree of files.

Lines of a file are compared with templates of licence notices by the cosine of their
TF-IDF vectors. Only terms of the templates need storing: a line enters with those it
shares and with its length. Licence files and the comments that open a file are also
compared as a whole, with full licence texts and with notices of several lines. A file
without a notice inherits from the licence file in the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.llm.shared import stored

COSINE = 0.7
TERM = "[a-z0-9.]*[a-z0-9]"

# Notices as their licences' stewards recommend them, and short forms in common use.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "SPDX-License-Identifier: GPL-3.0", "it under the terms of the GNU General Public License version 3"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "SPDX-License-Identifier: GPL-2.0"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}

# Comments that follow each other from the start of a file, each one match.
OPENING = r"""\G\s*(?:(?s:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3})|(?:#|//|--|;|%)[^\n]*)"""


def whole_texts() -> list[tuple[str, str]]:
    """Licences and their full texts or notices of several lines, from the files in license_texts."""
    files = (f for f in resources.files("headway.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return sorted((f.name.removesuffix(".txt").split("_")[0], f.read_text("utf-8")) for f in files)


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"), F.lit(1))


def _template_counts(templates: dict[str, list[str]]) -> list[tuple[int, str, dict[str, int]]]:
    notices = [(name, re.findall(TERM, text.lower())) for name, texts in templates.items() for text in texts]
    return [(i, name, {t: terms.count(t) for t in terms}) for i, (name, terms) in enumerate(notices)]


def notice_lines(files: DataFrame, templates: dict[str, list[str]]) -> DataFrame:
    """Lines of ``files`` (row, text) that hold a term of the templates: row, terms, shared.

    ``terms`` is the number of terms in the line, ``shared`` has those of the templates.
    """
    known = F.array(*[F.lit(t) for t in sorted({t for _, _, c in _template_counts(templates) for t in c})])
    line = F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")
    return (files.select("row", line).select("row", _terms(F.col("line")).alias("all"))
            .select("row", F.size("all").alias("terms"),
                    F.filter("all", lambda t: F.array_contains(known, t)).alias("shared"))
            .where(F.size("shared") > 0))


def own_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, cosine: float = COSINE) -> DataFrame:
    """The best licence of each file in ``files`` (row, text) with a notice: row, license, cosine.

    The weight of a term is its count times the logarithm of lines by lines with it, over
    all lines that hold template terms; terms outside the templates weigh like the rarest.
    """
    lines = stored(notice_lines(files, templates))
    # As many rows as the templates have terms.
    found = {r.term: r.n for r in lines.select(F.explode(F.array_distinct("shared")).alias("term"))
             .groupBy("term").agg(F.count("*").alias("n")).collect()}
    total = lines.count()
    weight = lambda term: math.log((1 + total) / (1 + found.get(term, 0))) + 1
    rarest = weight("")
    notices = []
    for number, name, counts in _template_counts(templates):
        norm = math.sqrt(sum((n * weight(t)) ** 2 for t, n in counts.items()))
        notices += [(number, name, t, n * weight(t) / norm) for t, n in counts.items()]
    spark = files.sparkSession
    vectors = spark.createDataFrame(notices, "notice int, license string, term string, part double")
    # A line needs shared terms with a squared share of cosine**2 in the template to reach the cosine,
    # so it must hold one of the heaviest terms: the others together fall short.
    heavy = set()
    for number in {n for n, *_ in notices}:
        parts, rest = sorted(((p, t) for n, _, t, p in notices if n == number), reverse=True), 1.0
        for part, term in parts:
            if rest < cosine ** 2:
                break
            heavy.add(term)
            rest -= part ** 2
    weights = F.create_map(*[F.lit(x) for t in sorted({t for *_, t, _ in notices}) for x in (t, weight(t))])
    likely = (lines.where(F.arrays_overlap("shared", F.array(*[F.lit(t) for t in sorted(heavy)])))
              .withColumn("line", F.monotonically_increasing_id()))
    terms = (likely.select("row", "line", (F.col("terms") - F.size("shared")).alias("others"), F.explode("shared").alias("term"))
             .groupBy("row", "line", "others", "term").agg((F.count("*") * F.first(weights[F.col("term")])).alias("w")))
    norms = terms.groupBy("line").agg(F.sqrt(F.sum(F.col("w") ** 2) + F.first("others") * rarest ** 2).alias("norm"))
    return (terms.join(F.broadcast(vectors), "term").groupBy("row", "line", "notice", "license")
            .agg(F.sum(F.col("w") * F.col("part")).alias("dot")).join(norms, "line")
            .withColumn("cosine", F.col("dot") / F.col("norm")).where(F.col("cosine") >= cosine)
            .groupBy("row").agg(F.max(F.struct("cosine", "license")).alias("x")).select("row", "x.license", "x.cosine"))


def whole_licenses(blocks: DataFrame, texts: list[tuple[str, str]] | None = None, cosine: float = COSINE) -> DataFrame:
    """The best licence of each of ``blocks`` (row, its key, and text) that is a licence as a whole: row, license, cosine.

    A term weighs one plus the logarithm of its count, times the logarithm of licence
    texts by texts with it. The words that all licences share thus count for little, and
    the result for a file does not depend on the other files.
    """
    counts = [(name, Counter(re.findall(TERM, text.lower()))) for name, text in texts or whole_texts()]
    found = Counter(t for _, c in counts for t in c)
    weight = lambda term: math.log((1 + len(counts)) / (1 + found[term])) + 1
    parts = []
    for name, c in counts:
        parts_of = {t: (1 + math.log(n)) * weight(t) for t, n in c.items()}
        norm = math.sqrt(sum(w ** 2 for w in parts_of.values()))
        parts.append((name, {t: w / norm for t, w in parts_of.items()}))
    # One row for each term of the texts, with its share in each text that has it.
    vectors = blocks.sparkSession.createDataFrame(
        [(t, weight(t), [(i, name, p[t]) for i, (name, p) in enumerate(parts) if t in p]) for t in sorted(found)],
        "term string, weight double, texts array<struct<notice int, license string, part double>>")
    terms = (blocks.select("row", F.explode(_terms(F.col("text"))).alias("term"))
             .groupBy("row", "term").agg(F.count("*").alias("n"))
             .join(F.broadcast(vectors), "term", "left")
             .withColumn("w", (1 + F.log("n")) * F.coalesce("weight", F.lit(weight("")))))
    terms = stored(terms.select("row", "w", "texts"))
    norms = terms.groupBy("row").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    return (terms.select("row", "w", F.explode("texts").alias("t")).groupBy("row", "t.notice", "t.license")
            .agg(F.sum(F.col("w") * F.col("t.part")).alias("dot")).join(norms, "row")
            .withColumn("cosine", F.col("dot") / F.col("norm")).where(F.col("cosine") >= cosine)
            .groupBy("row").agg(F.max(F.struct("cosine", "license")).alias("x")).select("row", "x.license", "x.cosine"))


def license_scan(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, cosine: float = COSINE) -> DataFrame:
    """Licence of each of ``files`` (path, text and any others).

    Adds license, cosine and license_from: 'notice' for a notice or a full licence text in
    the file (in its opening comments, or all of it if it is a licence file), 'directory'
    for a licence file (LICENSE, LICENCE, COPYING or UNLICENSE, with any ending) in the
    nearest directory above that has one, 'none' otherwise. Of equally close templates the
    last by name counts, as among several licence files in a directory. Null or empty
    texts hold no notice, a null path inherits nothing, repeated rows are treated alike,
    no rows give no rows, and input columns with these three names are replaced.
    """
    files = files.drop("license", "cosine", "license_from")
    key = F.xxhash64("path", "text")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    is_license = F.lower(F.regexp_extract("path", "([^/]*)$", 1)).rlike(r"^(licen[cs]e|copying|unlicense)([.\-_].*)?$")
    opening = F.array_join(F.regexp_extract_all("text", F.lit(OPENING), F.lit(0)), "\n")
    blocks = (files.select(key.alias("row"), F.when(is_license, F.col("text")).otherwise(opening).alias("text"))
              .where("text != ''").dropDuplicates(["row"]))
    own = stored(own_licenses(files.select(key.alias("row"), "text"), templates, cosine)
                 .unionByName(whole_licenses(blocks, cosine=cosine))
                 .groupBy("row").agg(F.max(F.struct("cosine", "license")).alias("x")).select("row", "x.license", "x.cosine"))
    named = (files.where(is_license).select(key.alias("row"), folder.alias("above")).join(own, "row")
             .groupBy("above").agg(F.max(F.struct("cosine", "license")).alias("x")))
    folders = files.select(folder.alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    inherited = (folders.select("folder", F.explode(above).alias("a")).select("folder", "a.*").join(named, "above")
                 .groupBy("folder").agg(F.max(F.struct("depth", "x")).alias("best"))
                 .select("folder", F.col("best.x").alias("inherited")))
    noticed = own.select(F.col("row").alias("_row"), F.struct("cosine", "license").alias("_own"))
    full = (files.withColumn("_row", key).withColumn("_folder", folder).join(noticed, "_row", "left")
            .join(inherited.select(F.col("folder").alias("_folder"), F.col("inherited").alias("_above")), "_folder", "left"))
    best = F.coalesce("_own", "_above")
    return full.select(*files.columns, best["license"].alias("license"), best["cosine"].alias("cosine"),
                       F.when(F.col("_own").isNotNull(), "notice").when(F.col("_above").isNotNull(), "directory")
                       .otherwise("none").alias("license_from"))


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences of all ``documents``, filed by source and language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string"))
    return license_scan(docs.select("doc_id", path.alias("path"), "text")).drop("text")
