"""Licences of files, from their own notices or the nearest licence file above them.

Notices are compared with templates by pairs of neighbouring words, whatever
the line breaks and comment signs between them. A pair weighs the more, the
fewer licences use it, and the similarity is the share of a template's weight
that a stretch of the file holds: other words around a notice do not lower it.
A file without a notice of its own takes the licence of the nearest folder
above it that holds a licence file.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinrows.llm.tables import stored

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_NAMES = "the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by"

# Licence, the pairs of words that a notice must have (its name and version), and wording by which the licence announces itself.
TEMPLATES = (
    ("Apache-2.0", ("apache license", "version 2"), "under the Apache License, Version 2.0"),
    ("Apache-2.0", ("apache license", "version 2"), "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", ("apache license", "license 2"), "under the Apache License 2.0"),
    ("Apache-2.0", ("apache 2",), "under the Apache 2.0 license"),
    ("MIT", ("mit license",), "under the MIT License"),
    ("MIT", ("deal in",), "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("ISC", ("isc license",), "under the ISC License"),
    ("ISC", ("without fee",), "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", ("gnu general", "version 3"), "under the GNU General Public License, version 3"),
    ("GPL-3.0", ("gnu general", "license v3"), "under the GNU General Public License v3"),
    ("GPL-3.0", ("gnu general", "version 3"), "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", ("gnu general", "version 3"), _GNU.format("General Public License", 3)),
    ("GPL-2.0", ("gnu general", "version 2"), "under the GNU General Public License, version 2"),
    ("GPL-2.0", ("gnu general", "license v2"), "under the GNU General Public License v2"),
    ("GPL-2.0", ("gnu general", "version 2"), "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", ("gnu general", "version 2"), _GNU.format("General Public License", 2)),
    ("LGPL-3.0", ("lesser general", "version 3"), "under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", ("lesser general", "version 3"), "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", ("lesser general", "version 3"), _GNU.format("Lesser General Public License", 3)),
    ("LGPL-2.1", ("lesser general", "version 2", "2 1"), "under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", ("lesser general", "version 2", "2 1"), "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", ("lesser general", "version 2", "2 1"), _GNU.format("Lesser General Public License", 2.1)),
    ("LGPL-2.0", ("library general", "version 2"), "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.0", ("library general", "version 2"), _GNU.format("Library General Public License", 2)),
    ("AGPL-3.0", ("affero general", "version 3"), "under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", ("affero general", "version 3"), "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", ("affero general", "version 3"), _GNU.format("Affero General Public License", 3)),
    ("BSD-2-Clause", ("bsd 2", "2 clause"), "under the BSD 2-Clause License"),
    ("BSD-2-Clause", ("binary form",), _BSD),
    ("BSD-3-Clause", ("bsd 3", "3 clause"), "under the BSD 3-Clause License"),
    ("BSD-3-Clause", ("endorse or",), f"{_BSD} {_NAMES}"),
    ("BSD-4-Clause", ("endorse or", "advertising materials"), f"{_BSD} {_ADVERTISING} {_NAMES}"),
    ("MPL-2.0", ("mozilla public", "v 2"), "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", ("mozilla public", "version 2"), "under the Mozilla Public License, version 2.0"),
    ("MPL-2.0", ("mozilla public", "version 2"), "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC-BY-4.0", ("cc by", "by 4"), "under CC BY 4.0"),
    ("CC-BY-4.0", ("commons attribution", "attribution 4"), "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", ("by sa", "sa 4"), "under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", ("attribution sharealike", "sharealike 4"), "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", ("by nc", "nc 4"), "under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", ("attribution noncommercial", "noncommercial 4"), "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC0-1.0", ("cc0 1",), "public domain under CC0 1.0"),
    ("CC0-1.0", ("cc0 1",), "Creative Commons Legal Code CC0 1.0 Universal"),
    ("Python-2.0", ("software foundation", "version 2"), "Python Software Foundation License Version 2"),
    ("Unlicense", ("unencumbered software",), "This is free and unencumbered software released into the public domain."),
)
# Names that announce a licence where they stand alone on a line, or over two.
TITLES = (
    ("MIT", r"mit licen[cs]e(?: mit)?"),
    ("ISC", r"isc licen[cs]e(?: isc)?"),
    ("Apache-2.0", r"apache licen[cs]e(?: version)? 2 0"),
    ("BSD-2-Clause", r"(?:bsd 2 clause|simplified bsd)(?: licen[cs]e)?"),
    ("BSD-3-Clause", r"(?:bsd 3 clause|new bsd|modified bsd)(?: licen[cs]e)?"),
    ("MPL-2.0", r"mozilla public licen[cs]e(?: version| v)? 2 0"),
    ("AGPL-3.0", r"gnu affero general public licen[cs]e(?: version 3| v3)(?: 0)?"),
    ("LGPL-3.0", r"gnu lesser general public licen[cs]e(?: version 3| v3)(?: 0)?"),
    ("LGPL-2.1", r"gnu lesser general public licen[cs]e(?: version 2| v2) 1"),
    ("GPL-3.0", r"gnu general public licen[cs]e(?: version 3| v3)(?: 0)?"),
    ("GPL-2.0", r"gnu general public licen[cs]e(?: version 2| v2)(?: 0)?"),
    ("CC0-1.0", r"cc0 1 0 universal"),
)
_TITLE = r"(?im)^[^\w\n]{0,80}+(?:the\W{1,9})?(" + "|".join(form.replace(" ", r"\W{1,80}") for _, form in TITLES) + r")[^\w\n]*$"
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
_TAG = rf"(?i)SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
# Texts without any of these say nothing about a licence.
NOTICE = r"(?i)licen[cs]e|copyright|permission|redistribut|public\W+domain|creative\W+commons|\bcc0\b|\bcc\W+by\b|bsd"
LICENCE_FILE = r"(?i)(^|/)(un)?licen[cs]e[^/]*$|(^|/)copying[^/]*$"
LEAST_SIMILARITY = 0.75


def _template_pairs() -> list[tuple[int, str, int, float, int, str, int, bool]]:
    """Rows of template, licence, words, weight, number of needed pairs, pair, its weight and whether it is needed."""
    pairs = []
    for _, _, wording in TEMPLATES:
        words = re.findall(r"[^\W_]+", wording.lower())
        pairs.append({f"{a} {b}" for a, b in zip(words, words[1:])})
    users = {}
    for (name, _, _), own in zip(TEMPLATES, pairs):
        for pair in own:
            users.setdefault(pair, set()).add(name)
    names = len({name for name, _, _ in TEMPLATES})
    # Whole numbers, so that sums do not depend on their order.
    weights = {pair: round(100 * (1 + math.log(names / len(having)))) for pair, having in users.items()}
    rows = []
    for i, ((name, needed, wording), own) in enumerate(zip(TEMPLATES, pairs)):
        total = sum(weights[pair] for pair in own)
        rows += [(i, name, len(wording.split()), total, len(needed), pair, weights[pair], pair in needed) for pair in sorted(own)]
    return rows


def worded(files: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``(doc_id, path, license, similarity, place)`` of the best notice in each of ``files(doc_id, path, text)`` that has one.

    ``place`` is the number of words before it. Where notices overlap, the one
    of which the file holds more counts, as the longer licences repeat the
    wording of shorter ones.
    """
    schema = "template int, license string, length int, total long, n_needed int, pair string, weight long, needed boolean"
    templates = files.sparkSession.createDataFrame(_template_pairs(), schema)
    words = F.array_remove(F.split(F.regexp_replace(F.lower("text"), "licence", "license"), r"[^\p{L}\p{N}]+"), "")
    both = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    # Rows may repeat an id and path with another text.
    file = ["doc_id", "path", "version"]
    pairs = files.select("doc_id", "path", F.xxhash64("text").alias("version"), words.alias("words")).distinct().select(*file, F.posexplode(both).alias("place", "pair"))
    hits = pairs.join(F.broadcast(templates), "pair")

    # A notice may be half as long again as its template, and eight words more.
    reach = Window.partitionBy(*file, "template").orderBy(F.col("place") / (F.col("length") * 1.5 + 8)).rangeBetween(0, 1)
    held = hits.select(*file, "template", "license", "total", "n_needed", "place", F.collect_set(F.struct("pair", "weight", "needed")).over(reach).alias("held"), F.max("place").over(reach).alias("end"))
    weight = F.aggregate("held", F.lit(0).cast("long"), lambda sum, pair: sum + pair.weight)
    held = held.where(F.size(F.filter("held", lambda pair: pair.needed)) == F.col("n_needed")).withColumn("weight", weight)
    held = held.withColumn("similarity", F.col("weight") / F.col("total")).where(F.col("similarity") >= least)
    best = F.max(F.struct("weight", -F.col("place"), "place", "end", "similarity", "license")).alias("best")
    found = held.groupBy(*file, "template").agg(best).groupBy(*file).agg(F.collect_list("best").alias("all"))
    covered = lambda one: F.exists("all", lambda other: (other.weight > one.weight) & (other.place <= one.end) & (one.place <= other.end))
    order = lambda one: F.struct(one.similarity.alias("similarity"), (-one.place).alias("before"), one.weight.alias("weight"), one.license.alias("license"))
    top = F.array_max(F.transform(F.filter("all", lambda one: ~covered(one)), order)).alias("top")
    return found.select("doc_id", "path", top).select("doc_id", "path", "top.license", "top.similarity", (-F.col("top.before")).alias("place"))


def declared(files: DataFrame) -> DataFrame:
    """``(doc_id, path, tag, title)`` of ``files(doc_id, path, text)``: the first SPDX tag and the licence of the first title line, null where there is none.

    A tag may name any licence or an expression of several. Names that the
    templates have are written as there, without ``-only``, ``-or-later`` or ``+``.
    """
    tag = F.regexp_extract("text", _TAG, 1)
    for name in sorted({name for name, _, _ in TEMPLATES}):
        tag = F.regexp_replace(tag, rf"(?i)(?<![\w.+-]){re.escape(name)}(?:-only|-or-later|\+)?(?![\w.+-])", name)
    line = F.trim(F.regexp_replace(F.lower(F.regexp_extract("text", _TITLE, 1)), r"\W+", " "))
    title = F.coalesce(*[F.when(line.rlike(f"^(?:{form})$"), name) for name, form in TITLES])
    return files.select("doc_id", "path", F.nullif(tag, F.lit("")).alias("tag"), title.alias("title"))


def file_licenses(files: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The licence of every row of ``files(doc_id, path, text)``.

    Result: ``doc_id``, ``path``, ``license`` (null if none is known),
    ``similarity`` to its template (1 for SPDX tags and titles), ``origin`` (``own`` notice, ``inherited``
    or null) and ``license_path`` (the file that holds the notice). An SPDX tag
    goes before other notices, and these before a mere title. Of several
    notices in a file the most similar one counts, then the first; of several
    licence files in a folder likewise, then the smallest path. A null text has
    no notice, a null path no folders. Rows that repeat an id and path get one
    answer each; other columns are ignored.
    """
    files = files.select("doc_id", F.col("path").cast("string"), F.col("text").cast("string"))
    notices = stored(files.where(F.col("text").rlike(NOTICE)), "notices")
    by_wording = worded(notices, least).select("doc_id", "path", F.lit(1).alias("rank"), "similarity", (-F.col("place")).alias("before"), "license")
    names = F.explode(F.array(F.struct(F.lit(2).alias("rank"), F.col("tag").alias("license")), F.struct(F.lit(0).alias("rank"), F.col("title").alias("license"))))
    by_name = declared(notices).select("doc_id", "path", names.alias("name")).where("name.license is not null")
    by_name = by_name.select("doc_id", "path", "name.rank", F.lit(1.0).alias("similarity"), F.lit(0).alias("before"), "name.license")
    best = F.max(F.struct("rank", "similarity", "before", "license")).alias("best")
    own = by_wording.union(by_name).groupBy("doc_id", "path").agg(best).select("doc_id", "path", "best.license", "best.similarity")
    own = stored(own, "own-licenses")

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    winner = F.max_by(F.struct("license", "similarity", F.col("path").alias("license_path")), F.struct("similarity", -F.crc32(F.col("path").cast("binary"))))
    licensed = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(winner.alias("taken"))

    # Every folder with all folders above it; the nearest one that has a licence file counts.
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    ways = folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = ways.join(licensed, "above").groupBy("folder").agg(F.max_by("taken", F.length("above")).alias("taken"))

    rest = files.select("doc_id", "path", folder.alias("folder")).join(own, ["doc_id", "path"], "left").join(nearest, "folder", "left")
    inherited = F.col("license").isNull()
    origin = F.when(~inherited, "own").when(F.col("taken").isNotNull(), "inherited")
    return rest.select(
        "doc_id",
        "path",
        F.coalesce("license", "taken.license").alias("license"),
        F.coalesce("similarity", "taken.similarity").alias("similarity"),
        origin.alias("origin"),
        F.when(inherited, F.col("taken.license_path")).otherwise(F.col("path")).alias("license_path"),
    )
