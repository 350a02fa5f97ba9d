"""Licence detection in a file tree: header similarity, then inheritance from the nearest directory.

Sentences that speak of a licence are compared with template statements by the cosine of their TF-IDF
vectors. A file without a licence of its own takes that of the licence file in the nearest directory above.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.session import materialize

# Licences of the GNU family: identifier, name, version.
GNU = [("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
       ("LGPL-2.0", "GNU Library General Public License", "2"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
       ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3")]
# Conditions of the Creative Commons licences besides attribution: short and long form.
CREATIVE = [("", ""), ("-SA", "-ShareAlike"), ("-ND", "-NoDerivatives"), ("-NC", "-NonCommercial"),
            ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives")]
# Licences that are mostly named and not quoted.
NAMED = [("Apache-2.0", "Apache License, Version 2.0"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
         ("MIT", "MIT License"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
         *[(licence, f"{name}, version {version}") for licence, name, version in GNU],
         *[(licence, licence.replace("-", "v").replace(".0", "")) for licence, _, _ in GNU]]
# Statements by which files declare common licences.
TEMPLATES = [
    *[(licence, statement.format(name)) for licence, name in NAMED for statement in
      ("{}.", "Licensed under the {}.", "Released under the {}.", "This project is licensed under the {}.", "This work is licensed under the {}.")],
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Use of this source code is governed by an Apache 2.0 license."),
    ("Apache-2.0 OR MIT", "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission."),
    ("MIT", "Use of this source code is governed by an MIT-style license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[(licence, f"You can redistribute it and/or modify it under the terms of the {name}, version {version}.") for licence, name, version in GNU],
    *[(licence, f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
                f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
      for licence, name, version in GNU],
    *[(f"CC-BY{short}-{version}", statement) for short, long in CREATIVE for version in ("3.0", "4.0") for statement in
      (f"Licensed under CC BY{short} {version}.",
       f"This work is licensed under a Creative Commons Attribution{long} {version} International License.")],
]
#: Words that tell licences apart, besides their versions. A statement has to name exactly those of its template.
TELLING = ("apache bsd mit mozilla gnu library lesser affero cc creative nc nd sa noncommercial noderivatives noderivs sharealike "
           "gplv2 gplv3 lgplv2 lgplv2.1 lgplv3 agplv3").split()
VERSION = r"^v?(\d(?:\.[1-9])?)(?:\.0)?$"
#: A licence whose text holds all of another's, and that other.
FULLER = ("BSD-3-Clause", "BSD-2-Clause")
#: Every template holds one of these, and a sentence without any is no licence statement.
CUE = "(?i)licen[sc]e|redistribut|hereby|endorse or promote|gplv"
#: What stands before the words of a line: indentation and comment marks.
LINE_START = r"(^|\n)[^\p{L}\p{N}\n]*(?:(?i:dnl|rem)[ \t]+)?"
#: A blank line, or a stop that is not that of "v. 2.0". Where the licence can be found does not tell which one it is.
SENTENCE_END = r"\n{2,}|(?<=[.!?])(?<!\b[vV]\.)\s+|\s+(?=(?:(?:that|which)\s+can\s+be\s+)?found\s+in\s)"
#: Lines of a sentence that are also compared without the rest, as a title or code without a stop may stand next to them.
LINES_TOGETHER = 4
LEAST_SIMILARITY = 0.6
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"


def _words(text):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda w: w != "")


def _marks(text):
    """The telling words and versions of a statement, each once and in order, as one text."""
    versions = F.transform(_words(text), lambda w: F.regexp_replace(w, VERSION, "$1"))
    return F.array_join(F.array_sort(F.array_distinct(F.filter(versions, lambda w: w.isin(*TELLING) | w.rlike(VERSION)))), " ")


def _parent(path):
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _statements(text):
    """Sentences of ``text`` that hold a cue, over line breaks, and the runs of their lines that hold one."""
    def runs(sentence):
        lines = F.split(sentence, "\n")
        some = F.transform(F.sequence(F.lit(1), F.size(lines)), lambda first: F.transform(
            F.sequence(F.lit(1), F.lit(LINES_TOGETHER)), lambda n: F.array_join(F.slice(lines, first, n), " ")))
        return F.when(F.contains(sentence, F.lit("\n")), F.concat(F.array(F.array_join(lines, " ")), F.flatten(some))).otherwise(F.array(sentence))

    sentences = F.filter(F.split(F.regexp_replace(text, LINE_START, "$1"), SENTENCE_END), lambda s: s.rlike(CUE))
    return F.array_distinct(F.filter(F.flatten(F.transform(sentences, runs)), lambda s: s.rlike(CUE)))


def detect_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                    similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """(path, licence, similarity) of the files that state a licence: their closest template.

    Only templates with the same telling words and versions count, so a licence without a template is not taken for its
    neighbour: a notice of the Lesser GPL may otherwise be as close to the GPL's as one of the GPL itself.
    Inverse document frequencies count all licence sentences of ``files`` for the templates' words; other words
    weigh as if they occurred once. Equal similarities go to the licence first in the alphabet.
    """
    spark = files.sparkSession
    sentences = files.where(F.col("text").rlike(CUE)).select(
        "path", F.explode(_statements(F.col("text"))).alias("sentence"))
    # a sentence that stands in many files is compared once
    distinct = materialize(sentences.groupBy("sentence").agg(F.count(F.lit(1)).alias("files"))
                           .withColumn("marks", _marks(F.col("sentence"))), "licence_sentences")
    total = distinct.agg(F.sum("files")).first()[0] or 0

    def counted(df, *key):
        return df.groupBy(*key, "word").agg(F.count(F.lit(1)).alias("tf"))

    texts = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, statement string")
    template = ["template", "licence", "marks"]
    in_templates = counted(texts.withColumn("marks", _marks(F.col("statement"))).select(
        *template, F.explode(_words(F.col("statement"))).alias("word")), *template)
    terms = distinct.select("sentence", "marks", "files", F.explode(_words(F.col("sentence"))).alias("word"))
    # tables of the templates' words are bounded by the templates
    seen = (terms.join(F.broadcast(in_templates.select("word").distinct()), "word").groupBy("word", "sentence")
            .agg(F.first("files").alias("files")).groupBy("word").agg(F.sum("files").alias("df")))
    rarity = materialize(in_templates.select("word").distinct().join(seen, "word", "left").select(
        "word", (F.log((F.lit(total) + 1.0) / (F.coalesce("df", F.lit(0)) + 1.0)) + 1).alias("idf")), "licence_words")
    weighted = in_templates.join(F.broadcast(rarity), "word").select(*template, "word", (F.col("tf") * F.col("idf")).alias("weight"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    weighted = materialize(weighted.join(norms, "template").select(*template, "word", (F.col("weight") / F.col("norm")).alias("weight")), "licence_templates")

    rare = F.log(F.lit(total) + 1.0) + 1
    vectors = counted(terms, "sentence", "marks").join(F.broadcast(rarity), "word", "left").select(
        "sentence", "marks", "word", (F.col("tf") * F.coalesce("idf", rare)).alias("own"))
    lengths = vectors.groupBy("sentence").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("length"))
    products = (vectors.join(F.broadcast(weighted), ["word", "marks"]).groupBy("sentence", "template", "licence")
                .agg(F.sum(F.col("own") * F.col("weight")).alias("dot")))
    closest = F.min(F.struct((-F.round(F.col("dot") / F.col("length"), 9)).alias("far"), "licence")).alias("best")
    matched = materialize(products.join(lengths, "sentence").groupBy("sentence").agg(closest)
                          .where(-F.col("best.far") >= similarity), "licence_matches")
    fuller, other = FULLER
    stated = sentences.join(matched, "sentence").groupBy("path").agg(
        F.min("best").alias("best"), F.bool_or(F.col("best.licence") == fuller).alias("fuller"))
    licence = F.when(F.col("fuller") & (F.col("best.licence") == other), fuller).otherwise(F.col("best.licence"))
    return stated.select("path", licence.alias("licence"), (-F.col("best.far")).alias("similarity"))


def scan_licences(files: DataFrame) -> DataFrame:
    """``files`` with own_licence, similarity, licence and inherited_from for every row.

    ``files`` has path (parts split by ``/``) and text. A file named like LICENSE or COPYING speaks for its directory
    and all below that have no nearer one; ``inherited_from`` is its path where a file takes its licence from there.
    NULL and empty texts state nothing, and a NULL path inherits nothing. Rows that repeat a path share what the path
    states. Columns with the names of the new ones are replaced.
    """
    found = materialize(detect_licences(files), "licences")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    in_directory = (found.where(name.rlike(LICENCE_FILE)).groupBy(_parent(F.col("path")).alias("above"))
                    .agg(F.min(F.struct("path", "licence")).alias("file")))
    directories = files.where(F.col("path").isNotNull()).select(_parent(F.col("path")).alias("_directory")).distinct()
    parts = F.split("_directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = materialize(
        directories.select("_directory", F.posexplode(ancestors).alias("depth", "above")).join(in_directory, "above")
        .groupBy("_directory").agg(F.max(F.struct("depth", "file")).alias("near"))
        .select("_directory", F.col("near.file.path").alias("_from"), F.col("near.file.licence").alias("_inherited")), "directories")
    own = found.select(F.col("path").alias("_path"), F.col("licence").alias("own_licence"), "similarity")
    base = files.drop("own_licence", "similarity", "licence", "inherited_from").withColumn("_directory", _parent(F.col("path")))
    return (base.join(own, F.col("path") == F.col("_path"), "left").join(nearest, "_directory", "left")
            .withColumn("licence", F.coalesce("own_licence", "_inherited"))
            .withColumn("inherited_from", F.when(F.col("own_licence").isNull(), F.col("_from")))
            .drop("_directory", "_path", "_from", "_inherited"))
