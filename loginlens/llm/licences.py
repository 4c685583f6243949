"""Licence notices in texts, by the similarity of word pairs, in Spark's built-in functions.

Runs of words are compared with notice templates: both are lowered, stripped of punctuation and turned into
sets of word pairs, and their similarity is the Dice coefficient of the sets.
A run may begin and end anywhere in a line and go on over line breaks, so that wrapped notices and those inside a
paragraph are found.  It begins and ends with a pair of the template, and only where enough of the template's pairs
stand close together are runs compared at all.

Notices of different licences often differ in one word or number.  So each template has key phrases, the name and
version that tell it from its neighbours, and a run without all of them is not its notice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.75

# Notices as they commonly stand in texts: SPDX identifier, key phrases and text. A notice that names no version, or a
# text that several versions share, has the name of the family.
TEMPLATES = [
    ("MIT", ["MIT License"], "Released under the MIT License."),
    ("MIT", ["MIT license"], "This project is licensed under the terms of the MIT license."),
    ("MIT", ["free of charge", "obtaining a copy"],
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
     "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
     "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", ["ISC License"], "Released under the ISC License."),
    ("ISC", ["ISC license"], "This project is licensed under the terms of the ISC license."),
    ("ISC", ["with or without fee", "hereby granted"],
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", ["Apache License Version 2.0"], "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", ["Apache License Version 2.0"],
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
     "with the License."),
    ("GPL", ["GNU General Public License"], "This work is licensed under the GNU General Public License."),
    ("GPL-2.0", ["GNU General Public License", "version 2"],
     "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", ["GNU General Public License", "version 3"],
     "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", ["GNU General Public License", "either version 2 of"],
     "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
     "later version."),
    ("GPL-3.0", ["GNU General Public License", "either version 3 of"],
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
     "later version."),
    ("LGPL", ["Lesser General Public License"], "Licensed under the GNU Lesser General Public License."),
    ("LGPL-2.1", ["Lesser General Public License", "version 2.1"],
     "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", ["Lesser General Public License", "version 3"],
     "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", ["Affero General Public License", "version 3"],
     "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", ["Mozilla Public License", "2.0"],
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", ["source and binary forms", "following conditions"],
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met:"),
    ("BSD-2-Clause", ["BSD 2-Clause"], "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", ["BSD 3-Clause"], "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", ["endorse or promote products"],
     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
     "products derived from this software without specific prior written permission."),
    ("Unlicense", ["into the public domain"], "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", ["waived all copyright"],
     "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    *[(f"CC-{short}-{version}", [f"CC {short} {version}"], f"Licensed under CC {short} {version}.")
      for short in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")],
    *[(f"CC-{short}-4.0", [f"Attribution{name} 4.0"],
       f"This work is licensed under a Creative Commons Attribution{name} 4.0 International License.")
      for short, name in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-ND", "-NoDerivatives"), ("BY-NC", "-NonCommercial"),
                          ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives"))],
]


def _let(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once for each row."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _pairs(text: Column) -> Column:
    """The hashed word pairs of a text in their order, and the line in which each begins."""
    lines = F.transform(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "), "\n"),
                        lambda line: F.filter(F.split(line, " "), lambda word: word != ""))
    return _let(lines, lambda lines: F.struct(
        _let(F.flatten(lines), lambda words: F.slice(
            F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))),
            1, F.greatest(F.size(words) - 1, F.lit(0)))).alias("pairs"),
        F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.size(line)))).alias("lines")))


def _best_run(hits: Column, first: Column, size: Column, most: Column, keys: Column) -> Column:
    """The most similar run that begins with the hit of number ``first``: dice, common pairs and last place.

    A run without all ``keys`` has no similarity.
    """
    start = F.get(hits, first)["place"]

    def runs(near):
        def run(hit, i):
            found = F.slice(near["pair"], 1, i + 1)
            common = F.size(F.array_distinct(found))
            # Pairs of the template that occur again count once.
            length = hit["place"] - start + 1 - (i + 1 - common)
            dice = F.when(F.size(F.array_except(keys, found)) == 0, 2 * common / (length + size)).otherwise(0.0)
            return F.struct(dice.alias("dice"), common.alias("common"),
                            hit["place"].alias("end"))
        return F.array_max(F.transform(near, run))

    return _let(F.filter(F.slice(hits, first + 1, most), lambda hit: hit["place"] < start + most), runs)


def _without_overlaps(runs: Column) -> Column:
    """Of runs in the order of their places, the better one wherever one overlaps the last that was kept."""
    def rank(run):
        return F.struct(run["common"], run["dice"])

    def add(kept, run):
        last = F.element_at(kept, -1)
        same = run["template"] == last["template"]
        better = F.when(same, run["dice"] > last["dice"]).otherwise(
            (rank(run) > rank(last)) | (rank(run) == rank(last)) & (run["licence"] < last["licence"]))
        return (F.when(F.size(kept) == 0, F.array(run))
                .when(F.get(kept, F.size(kept) - 1)["end"] < run["place"], F.concat(kept, F.array(run)))
                .when(better, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(run))).otherwise(kept))

    return F.aggregate(runs, F.slice(runs, 1, 0), add)


def licence_notices(documents: DataFrame, templates: list[tuple[str, list[str], str]] = TEMPLATES,
                    doc_column: str = "doc_id", text_column: str = "text",
                    min_dice: float = MIN_DICE) -> DataFrame:
    """The licence notices in all texts: one row for each notice.

    Returns the id, ``line`` (from 0), in which the notice begins, ``licence``,
    the identifier of its template, and ``dice``.  Where templates match
    overlapping words, the one with most word pairs in common counts, then the
    most similar one, then the identifier that comes first.  Null and empty
    texts match nothing, and a row that occurs again with the same id and text
    gives no second result.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame(
        [(i, name, [text, *keys]) for i, (name, keys, text) in enumerate(templates)],
        "template int, licence string, texts array<string>")
    known = known.select("template", "licence", F.posexplode("texts").alias("number", "text")).withColumn(
        "pairs", _pairs(F.col("text"))["pairs"])
    keys = known.where("number > 0").groupBy("template").agg(F.flatten(F.collect_list("pairs")).alias("keys"))
    known = known.where("number = 0").join(keys, "template")
    # 2 min(a, b) / (a + b) bounds the similarity of sets with a and b pairs.
    ratio = (2 - min_dice) / min_dice
    known = known.select(
        "template", "licence", "keys", F.size(F.array_distinct("pairs")).alias("size"),
        F.floor(F.size("pairs") * ratio).cast("int").alias("most"), F.explode(F.array_distinct("pairs")).alias("pair"))

    found = documents.select(F.col(doc_column).alias("doc"), F.xxhash64(text_column).alias("row"),
                             _pairs(F.col(text_column)).alias("found"))
    hits = (found.select("doc", "row", "found.lines", F.posexplode("found.pairs").alias("place", "pair"))
            .join(F.broadcast(known), "pair").withColumn("line", F.get("lines", F.col("place"))).drop("lines")
            .groupBy("doc", "row", "template", "licence", "size", "most", "keys")
            .agg(F.sort_array(F.collect_set(F.struct("place", "pair", "line"))).alias("hits")))
    # A similar run has at least so many pairs of the template, at most so far apart.
    least = F.ceil(F.col("size") / ratio).cast("int")
    hits = hits.where((F.size("hits") >= least) & (F.size(F.array_except("keys", "hits.pair")) == 0))
    starts = hits.withColumn("first", F.explode(F.filter(
        F.sequence(F.lit(0), F.size("hits") - least), lambda i: F.get("hits", i + least - 1)["place"]
        - F.get("hits", i)["place"] < F.col("most"))))
    runs = starts.select(
        "doc", "row", "template", "licence", F.get("hits", F.col("first")).alias("hit"),
        _best_run(F.col("hits"), F.col("first"), F.col("size"), F.col("most"), F.col("keys")).alias("run")
    ).where(F.col("run.dice") >= min_dice)
    notices = runs.groupBy("doc", "row").agg(F.sort_array(F.collect_list(F.struct(
        "hit.place", "run.end", "run.common", "run.dice", "template", "licence", "hit.line"))).alias("runs"))
    return notices.select("doc", F.explode(_without_overlaps(F.col("runs"))).alias("run")).select(
        F.col("doc").alias(doc_column), F.col("run.line").cast("bigint").alias("line"), "run.licence", "run.dice")
