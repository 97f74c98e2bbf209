"""Which licence each file of a source tree is under.

A file's own notice is found by the TF-IDF cosine of its passages with the
notices of known licences.  A file without one inherits the licence of the
nearest directory above it that has a licence file; if that file's licence
is not recognised, the file's is unknown.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)


def _gnu(name: str, short: str, version: str) -> list[str]:
    return [
        f"This work is licensed under the GNU {name} License, version {version}", f"GNU {name} License version {version}",
        f"Licensed under the {short}v{version}", _GNU_HEADER.format(name, version), f"SPDX-License-Identifier: {short}-{float(version)}",
    ]


# Notices by which files declare a licence, by its SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "ISC": ["Released under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "GPL-2.0": _gnu("General Public", "GPL", "2"),
    "GPL-3.0": _gnu("General Public", "GPL", "3"),
    "LGPL-2.1": _gnu("Lesser General Public", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public", "LGPL", "3"),
    "AGPL-3.0": _gnu("Affero General Public", "AGPL", "3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License"],
}
LICENCE_FILES = ("license", "licence", "copying", "unlicense")
LEAST_COSINE = 0.75
# Words of notices that say nothing by themselves and never start a passage.
PLAIN_WORDS = {"a", "and", "any", "are", "as", "at", "by", "can", "either", "for", "form", "free", "in", "is", "it", "of", "or", "person", "the", "this", "to", "under", "use", "with", "without", "work", "you", "your"}
GAP = 3  # words between a passage's telling words, at most
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def word_shares(files: DataFrame, notices: dict[str, list[str]] = NOTICES) -> dict[str, float]:
    """For each word of the notices, the share of all texts that hold it."""
    vocabulary = sorted({w for texts in notices.values() for t in texts for w in _words(t)})

    def count(batches):
        known = set(vocabulary)
        for batch in batches:
            held = [w for v in batch.column(0) if v.is_valid for w in known.intersection(_words(v.as_py()))]
            words, n = np.unique(np.array(held, object), return_counts=True) if held else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    texts = max(1, files.count())
    found = files.select(F.col("text").cast("string")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n")).collect()
    return {w: 0.0 for w in vocabulary} | {r[0]: r[1] / texts for r in found}


class Matcher:
    """Sparse TF-IDF vectors of the notices."""

    def __init__(self, shares: dict[str, float], notices: dict[str, list[str]]):
        self.weight = {w: -np.log(s + 1e-4) + 0.1 for w, s in shares.items()}
        self.other = max(self.weight.values(), default=1.0)
        self.telling = shares.keys() - PLAIN_WORDS
        # A notice's version must be in the passage: another version is another licence.
        self.notices = [
            (name, self.vector(words), {w for w in words if re.search("[0-9]", w)})
            for name, texts in notices.items() for words in map(_words, texts)
        ]

    def vector(self, words: list[str]) -> dict[str, float]:
        found: dict[str, float] = {}
        for w in words:
            found[w] = found.get(w, 0.0) + self.weight.get(w, self.other)
        norm = np.sqrt(sum(v * v for v in found.values())) or 1.0
        return {w: v / norm for w, v in found.items()}

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence of the passage most like a notice, and the cosine."""
        words = _words(text) if text else []
        hits = [i for i, w in enumerate(words) if w in self.telling]
        name, most = None, 0.0
        start = 0
        for at in range(1, len(hits) + 1):
            if at < len(hits) and hits[at] - hits[at - 1] <= GAP + 1:
                continue
            first, last = hits[start], hits[at - 1] + 1
            while first and first > hits[start] - GAP and words[first - 1] in self.weight:
                first -= 1
            start, passage = at, self.vector(words[first:last])
            for licence, notice, versions in self.notices:
                if not versions <= passage.keys():
                    continue
                cosine = sum(v * notice.get(w, 0.0) for w, v in passage.items())
                if cosine > most:
                    name, most = licence, cosine
        return (name, float(most)) if most >= LEAST_COSINE else (None, float(most))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan(files: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per row of ``files`` (``path``, ``text`` and others): its other
    columns with ``own`` (the licence of its own notice), ``cosine``,
    ``licence`` and ``inherited_from`` (the directory whose licence file
    decides; null for a file with its own notice).

    ``licence`` is null where neither the text nor a directory above names
    one, or the nearest licence file is not recognised.  Of several licence
    files in a directory the first recognised one by path decides, then the
    first licence by name.  Null texts have no notice; rows without
    a path inherit nothing.
    """
    shares = word_shares(files, notices)

    @F.arrow_udf("own string, cosine double")
    def match(texts: pa.Array) -> pa.Array:
        matcher = Matcher(shares, notices)
        found = [matcher.best(v.as_py()) for v in texts]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.string()), pa.array([c for _, c in found], pa.float64())], ["own", "cosine"]
        )

    others = [c for c in files.columns if c not in ("text", "own", "cosine", "licence", "inherited_from")]
    own = cut_lineage(files.withColumn("__m", match(F.col("text").cast("string"))).select(*others, "__m.own", "__m.cosine"))
    directory = _directory(F.col("path"))
    name = F.lower(F.regexp_extract("path", r"([^/.]*)[^/]*$", 1))
    decided = own.where(name.isin(*LICENCE_FILES)).groupBy(directory.alias("above")).agg(
        F.min(F.struct(F.col("own").isNull(), "path", "own"))["own"].alias("given")
    )
    # Every directory once, with all directories above it.
    parts = F.split("directory", "/")
    above = own.where("path is not null").select(directory.alias("directory")).distinct().select(
        "directory", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"), parts.alias("parts")
    ).select("directory", "depth", F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/").alias("above"))
    nearest = above.join(decided, "above").groupBy("directory").agg(F.max(F.struct("depth", "above", "given")).alias("n"))
    inherits = F.col("own").isNull()
    return own.withColumn("__d", directory).join(
        nearest.select(F.col("directory").alias("__d"), "n.above", "n.given"), "__d", "left"
    ).select(
        *others, "own", "cosine", F.coalesce("own", "given").alias("licence"), F.when(inherits, F.col("above")).alias("inherited_from")
    )
