"""Licences of source files, from their own headers or from the nearest licence file above them.

SPDX lines name their licence. Other lines that speak of licences, alone and together with the lines around them, are
compared with licence templates by the cosine of sparse TF-IDF vectors. A file without a header of its own inherits the
licence of the nearest directory on its path that has a licence file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import let, staged, text_session

# GNU licences by identifier, with what tells them apart in their common wording.
_GNU = (("GPL-3.0", "", "3"), ("GPL-2.0", "", "2"), ("LGPL-3.0", "Lesser ", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
        ("AGPL-3.0", "Affero ", "3"))

#: Notices by SPDX identifier, as they stand in file headers and licence files.
TEMPLATES = (
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General "
             f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
             "your option) any later version.") for name, kind, version in _GNU),
    *((name, f"GNU {kind}General Public License Version {version}") for name, kind, version in _GNU),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("BSD-3-Clause", "Released under the BSD License."),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Proprietary", "All rights reserved."),
)
#: Licences that count only in files without another or later one: their words also begin or accompany other notices.
GENERAL = ("Proprietary", "BSD-2-Clause")
NOTICE = (r"(?i)licen[sc]e|copying|redistribut|permission is hereby|hereby granted|endorse or promote|all rights reserved|spdx|"
          "creative commons")
AROUND = 4  # lines read together
_COMMENT = r"^[\s/*#;%<!-]+|[\s*/>-]+$"  # signs around the text of a comment line
#: An SPDX line with its identifier, or several joined by operators.
SPDX = (r"(?i)spdx-license-identifier:\s*(\(*[a-z0-9][a-z0-9.+:-]*\)*"
        r"(?:\s+(?:and|or|with)\s+\(*[a-z0-9][a-z0-9.+:-]*\)*)*)")
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense|notice)([.-].*)?$"
THRESHOLD = 0.6


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda t: t != "")


def score_notices(notices: DataFrame, templates=TEMPLATES) -> DataFrame:
    """``notice, licence, score`` with the most similar template for each distinct text in ``notices`` (notice).

    An SPDX line gets the licence it names, with score 1. Terms are weighted by how few of all distinct notices and
    templates have them. Terms of no template, such as names of owners and projects, say nothing about which licence it
    is and are left out. Ties go to one of the templates by name.
    """
    distinct = notices.where("notice is not null").select("notice").distinct().withColumn(
        "named", F.regexp_extract("notice", SPDX, 1))
    # numbered, as a licence has several templates
    known = notices.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(f"{k}:{name}").alias("licence"), F.lit(text).alias("notice"), F.lit("").alias("named"))
        for k, (name, text) in enumerate(templates)])))
    texts = staged(distinct.select(F.lit(None).cast("string").alias("licence"), "notice", "named").union(known), "licences")
    terms = staged(texts.select("licence", "notice", F.explode(_terms(F.col("notice"))).alias("term")).groupBy(
        "licence", "notice", "term").count(), "licences")
    total = texts.count()
    # as few rows as the templates have terms, whatever the number of notices
    spread = terms.groupBy("term").agg(F.count("*").alias("n"), F.count("licence").alias("known")).where("known > 0")
    weighted = terms.join(F.broadcast(spread), "term").withColumn(
        "weight", F.col("count") * F.log((total + 1) / (F.col("n") + 0.5)))
    unit = weighted.groupBy("licence", "notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    unit = unit.withColumn("norm", F.greatest("norm", F.lit(1e-9)))
    own = weighted.where("licence is null").select("notice", "term", "weight")
    theirs = weighted.where("licence is not null").join(
        unit.where("licence is not null").drop("notice"), "licence").select(
        "licence", "term", (F.col("weight") / F.col("norm")).alias("part"))
    dots = own.join(F.broadcast(theirs), "term").groupBy("notice", "licence").agg(
        F.sum(F.col("weight") * F.col("part")).alias("dot"))
    scored = dots.join(unit.where("licence is null").drop("licence"), "notice").withColumn(
        "score", F.round(F.col("dot") / F.col("norm"), 9))  # equal texts tie, whatever the order of the sum
    best = scored.groupBy("notice").agg(F.max(F.struct("score", "licence")).alias("best")).select(
        "notice", F.regexp_replace("best.licence", r"^\d+:", "").alias("licence"), "best.score")
    spdx = texts.where("named != ''").select("notice", F.col("named").alias("licence"), F.lit(1.0).alias("score"))
    return best.join(spdx.select("notice"), "notice", "left_anti").union(spdx)


#: The terms of all templates.
KNOWN = sorted({t for _, text in TEMPLATES for t in re.split(r"[^a-z0-9.]+|\.(?!\d)", text.lower()) if t})


def notices(text: Column) -> Column:
    """Distinct lines that speak of licences, each alone, with the lines after it, and with those on both sides.

    SPDX lines stay as they are. Of others only terms of templates are left, since no others count in the comparison.
    """
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.regexp_replace(line, _COMMENT, ""))

    def found(lines):
        at = F.filter(F.transform(lines, lambda line, i: F.struct(line.alias("line"), i.alias("i"))),
                      lambda x: x.line.rlike(NOTICE))
        texts = F.transform(at, lambda x: F.array(x.line, *[F.array_join(F.slice(lines, start, F.lit(AROUND)), " ") for start in (
            x.i + 1, F.greatest(x.i, F.lit(1)))]))
        short = F.transform(F.flatten(texts), lambda t: F.when(t.rlike(SPDX), t).otherwise(
            F.array_join(F.filter(_terms(t), lambda term: term.isin(KNOWN)), " ")))
        return F.array_remove(F.array_distinct(short), "")

    return let(lines, found)


def find_licences(files: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, path, licence, origin, score`` for each row of ``files`` (doc_id, path, text).

    ``origin`` is ``header`` for a file's own notice, ``inherited`` for that of the nearest licence file in its
    directory or above, else NULL like licence and score. Of several notices in a file the most similar one counts, but
    one of a general kind only where there is no other. NULL
    paths inherit nothing. Rows that repeat doc_id and path share the best notice. Other columns are ignored.
    """
    text_session(files.sparkSession)
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    rows = staged(files.select(
        "doc_id", "path", directory.alias("directory"), notices(F.col("text")).alias("notices"),
        F.coalesce(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE), F.lit(False)).alias("is_licence")),
        "licences")
    noted = rows.select("doc_id", "path", "directory", "is_licence", F.explode("notices").alias("notice"))
    scores = staged(score_notices(noted.select("notice").distinct()).where(F.col("score") >= threshold), "licences")
    general = F.array_position(F.array(*map(F.lit, GENERAL)), F.col("licence"))
    special = F.when(general == 0, len(GENERAL) + 1).otherwise(general)
    own = staged(noted.join(scores, "notice").groupBy("doc_id", "path", "directory", "is_licence").agg(
        F.max(F.struct(special.alias("special"), "score", "licence")).alias("own")), "licences")

    # directories with a licence file, then for each directory in use the nearest of them on its path
    granted = own.where("is_licence and directory is not null").groupBy("directory").agg(
        F.max("own").alias("granted")).withColumnRenamed("directory", "ancestor")
    levels = F.split("directory", "/")
    ancestors = rows.where("directory is not null").select("directory").distinct().select(
        "directory", F.explode(F.transform(F.sequence(F.lit(0), F.size(levels)), lambda n: F.array_join(
            F.slice(levels, F.lit(1), n), "/"))).alias("ancestor")).distinct()
    nearest = ancestors.join(granted, "ancestor").groupBy("directory").agg(
        F.max_by("granted", F.length("ancestor")).alias("granted"))
    found = rows.select("doc_id", "path", "directory").join(
        own.select(F.col("doc_id").alias("i"), F.col("path").alias("p"), "own"),
        F.col("doc_id").eqNullSafe(F.col("i")) & F.col("path").eqNullSafe(F.col("p")), "left").join(
        nearest, "directory", "left")
    used = F.coalesce("own", "granted")
    return found.select("doc_id", "path", used.licence.alias("licence"), F.when(F.col("own").isNotNull(), "header").when(
        F.col("granted").isNotNull(), "inherited").alias("origin"), used.score.alias("score"))
