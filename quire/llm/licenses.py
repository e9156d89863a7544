"""Licence notices in text, by similarity to templates.

Passages of a text's word sequence, across line breaks, are compared with a template by the Dice
coefficient of their word bigrams.  The coefficient bounds how far the sizes of two similar
passages can differ and how many bigrams they share, so most texts are ruled out at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, packed

_GNU = ("This {what} is free software{sep} you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        "the Free Software Foundation{end} either version {version} of the License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
        " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
        " in the documentation and/or other materials provided with the distribution.",
        " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission.")
_CC = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-SA": "Attribution-ShareAlike"}


def _gnu(license: str, name: str, version: str, what: str = "program") -> list[tuple[str, str, str]]:
    """The standard notice and a short one."""
    old = version.startswith("2")
    notice = _GNU.format(what=what, name=name, version=version, sep=";" if old else ":", end=";" if old else ",")
    return [(license, f"GNU {name}", notice), (license, f"GNU {name}", f"This work is licensed under the GNU {name}, version {version}.")]


# Licence identifiers, words that a passage must hold to be told from sister licences, and the
# notices that usually declare the licence.
TEMPLATES = [
    *_gnu("AGPL-3.0", "Affero General Public License", "3"),
    ("Apache-2.0", "", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    # The opening alone does not tell how many clauses follow.
    ("BSD", "", _BSD[0]),
    ("BSD-2-Clause", "", "".join(_BSD[:2])),
    ("BSD-3-Clause", "Neither the name", "".join(_BSD)),
    ("BSL-1.0", "Boost Software", "Distributed under the Boost Software License, Version 1.0."),
    *[(f"CC-{code}-4.0", f"{name} 4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for code, name in _CC.items()],
    *[(f"CC-{code}-4.0", f"CC {code} 4.0", f"Licensed under CC {code} 4.0.") for code in _CC],
    ("CC0-1.0", "", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("EPL-2.0", "Eclipse Public", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    *_gnu("GPL-2.0", "General Public License", "2"),
    *_gnu("GPL-3.0", "General Public License", "3"),
    ("ISC", "", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    *_gnu("LGPL-2.1", "Lesser General Public License", "2.1", "library"),
    *_gnu("LGPL-3.0", "Lesser General Public License", "3", "library"),
    ("MIT", "MIT License", "Released under the MIT License."),
    ("MIT", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MIT", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "Mozilla Public", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("proprietary", "", "All rights reserved."),
]


def bigrams(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in order; lower case, letters, digits and inner
    dots only."""
    clean = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![0-9])", " "))
    return let(F.split(clean, " +"), lambda w: F.transform(
        F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.xxhash64(F.get(w, i), x)))


def best_passage(grams: Column, template: Column) -> Column:
    """The passage of ``grams`` most similar to ``template``: ``similarity``, ``start``, ``length``, and ``fit``,
    the shared bigrams less those that only one side has.  The best passage starts and ends with
    bigrams of the template."""
    wanted, least = template["grams"], template["least"]

    def from_start(passage: Column, start: Column) -> Column:
        ends = F.filter(F.sequence(least, F.size(passage)), lambda n: F.array_contains(wanted, F.get(passage, n - 1)))

        def score(n: Column) -> Column:
            return let(F.array_distinct(F.slice(passage, 1, n)), lambda g: let(F.size(F.array_intersect(g, wanted)), lambda shared: F.struct(
                (2.0 * shared / (F.size(g) + template["size"])).alias("similarity"), (3 * shared - F.size(g) - template["size"]).alias("fit"),
                start.alias("start"), n.alias("length"), (F.size(F.array_intersect(g, template["needs"])) == F.size(template["needs"])).alias("told"))))

        return F.when(F.size(F.array_intersect(passage, wanted)) >= least, F.array_max(F.transform(ends, score)))

    starts = F.filter(F.sequence(F.lit(1), F.size(grams)), lambda i: F.array_contains(wanted, F.get(grams, i - 1)))
    return F.array_max(F.transform(starts, lambda i: let(F.slice(grams, i, template["most"]), lambda p: from_start(p, i))))


def _beaten(a: Column, b: Column) -> Column:
    """Whether ``b`` explains the words of ``a``'s passage better."""
    overlap = (a["start"] < b["start"] + b["length"]) & (b["start"] < a["start"] + a["length"])
    return overlap & ((b["fit"] > a["fit"]) | ((b["fit"] == a["fit"]) & (b["license"] < a["license"])))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str, str]] | None = None, text_col: str = "text",
                  threshold: float = 0.8) -> DataFrame:
    """Columns ``row`` (the input row) and ``licenses``: an array of (license, similarity), the
    best similarity of each licence found, by name.

    Every passage is compared with every template of possible size, wherever it starts and
    however its lines are wrapped; a Dice coefficient of ``threshold`` or more counts.  Of
    templates whose passages overlap, only the best fit counts, so that sister licences are told
    apart.  ``templates`` holds (license, words that must be there, text); those of fewer than two words are ignored; null and empty texts have no licences."""
    spark = docs.sparkSession
    known = spark.createDataFrame(TEMPLATES if templates is None else templates, "license string, needs string, text string")
    listed = known.select("license", F.array_distinct(bigrams(F.col("needs"))).alias("needs"), F.array_distinct(bigrams(F.col("text"))).alias("grams")).where(F.size("grams") > 0).collect()
    rows = packed(docs, text_col)
    empty = F.array().cast("array<struct<license:string,similarity:double>>")
    if not listed:
        return rows.select("row", empty.alias("licenses"))
    # A similar passage has at least this share of the template's bigrams, and at most the inverse of it in size.
    share = threshold / (2 - threshold)
    stored = F.array(*[F.struct(
        F.lit(t["license"]).alias("license"), F.lit(len(t["grams"])).alias("size"), F.lit(math.ceil(len(t["grams"]) * share - 1e-9)).alias("least"),
        F.lit(math.floor(len(t["grams"]) / share + 1e-9)).alias("most"), F.array(*map(F.lit, t["grams"])).alias("grams"),
        F.array(*map(F.lit, t["needs"])).cast("array<bigint>").alias("needs")) for t in listed])
    every = F.array(*map(F.lit, sorted({g for t in listed for g in t["grams"]})))

    def compare(grams: Column) -> Column:
        possible = let(F.array_intersect(grams, every), lambda known: F.filter(
            stored, lambda t: F.size(F.array_intersect(known, t["grams"])) >= t["least"]))
        scored = F.transform(possible, lambda t: let(best_passage(grams, t), lambda p: F.struct(
            t["license"].alias("license"), *[p[c].alias(c) for c in ("similarity", "fit", "start", "length", "told")])))
        alike = F.filter(scored, lambda t: (t["similarity"] >= threshold) & t["told"])
        return let(alike, lambda every: F.filter(every, lambda a: ~F.exists(every, lambda b: _beaten(a, b))))

    found = let(bigrams(F.col("text")), compare)

    def best(all_found: Column) -> Column:
        names = F.array_sort(F.array_distinct(F.transform(all_found, lambda t: t["license"])))
        return F.transform(names, lambda n: F.struct(n.alias("license"), F.array_max(F.transform(
            F.filter(all_found, lambda t: t["license"] == n), lambda t: t["similarity"])).alias("similarity")))

    return rows.select("row", F.coalesce(let(found, best), empty).alias("licenses"))
