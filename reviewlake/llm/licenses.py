"""Which licence applies to each file of a source tree.

An SPDX tag states a file's licence outright.  Otherwise each line of a file,
and each passage as long as a template, across line breaks and comment signs,
is compared with licence templates by the cosine of their sparse TF-IDF
vectors.  Document frequencies
are counted over the whole corpus, for the templates' terms only, so what is
kept of them is bounded by the templates.  A file without a licence of its own
takes that of the licence file in the nearest directory above it, found by
joining its ancestors with the directories that have one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.tables import stored, text_or_empty
from reviewlake.session import work_dir

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License"
    " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)
# Statements as they stand in file headers and licence files.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        GNU_HEADER.format("General Public", "3"),
    ],
    "GPL-2.0": [GNU_HEADER.format("General Public", "2")],
    "LGPL-3.0": [GNU_HEADER.format("Lesser General Public", "3")],
    "LGPL-2.1": [GNU_HEADER.format("Lesser General Public", "2.1")],
    "AGPL-3.0": [GNU_HEADER.format("Affero General Public", "3")],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
}
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)?")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({SPDX_ID}(?: (?:AND|OR|WITH) {SPDX_ID})*)")
SIMILAR = 0.75


def terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


class Templates:
    """Template vectors, inverted by term."""

    def __init__(self, templates: dict[str, list[str]], found: dict[str, int], documents: int) -> None:
        self.rare = math.log(documents + 1) + 1
        self.idf = {t: math.log((documents + 1) / (found.get(t, 0) + 1)) + 1 for t in vocabulary(templates)}
        self.names, self.by_term, self.passages = [], {}, []
        for name, texts in templates.items():
            for text in texts:
                vector = {t: n * self.idf[t] for t, n in Counter(terms(text)).items()}
                length = math.sqrt(sum(w * w for w in vector.values()))
                for term, weight in vector.items():
                    self.by_term.setdefault(term, []).append((len(self.names), weight / length))
                self.names.append(name)
                self.passages.append(({t: w / length for t, w in vector.items()}, len(terms(text))))

    def nearest(self, text: str) -> tuple[float, str | None]:
        """The highest cosine and its licence; terms that no template has
        count as rare ones."""
        counts = Counter(terms(text))
        dots, square = [0.0] * len(self.names), 0.0
        for term, n in counts.items():
            weight = n * self.idf.get(term, self.rare)
            square += weight * weight
            for template, share in self.by_term.get(term, ()):
                dots[template] += weight * share
        best = max(dots, default=0.0)
        return (best / math.sqrt(square), self.names[dots.index(best)]) if best else (0.0, None)

    def nearest_passage(self, text: str, least: float) -> tuple[float, str | None]:
        """The highest cosine, from ``least`` on, of a passage as long as some
        template, and its licence.

        Running sums bound the cosines of all passages from above: they count a
        repeated term's square too low.  Only passages whose bound is high
        enough get a vector.
        """
        found, best = terms(text), (0.0, None)
        weights = np.array([self.idf.get(t, self.rare) for t in found])
        squares = np.concatenate([[0.0], np.cumsum(weights**2)])
        for shares, size in self.passages:
            size = min(size, len(found))
            sums = np.concatenate([[0.0], np.cumsum(weights * np.array([shares.get(t, 0.0) for t in found]))])
            bounds = (sums[size:] - sums[:-size]) / np.sqrt(squares[size:] - squares[:-size]) + 1e-9
            high = np.flatnonzero(bounds >= least)
            for at in high[np.argsort(-bounds[high], kind="stable")]:
                if bounds[at] < max(least, best[0]):
                    break
                best = max(best, self.nearest(" ".join(found[at : at + size])), key=lambda x: x[0])
        return best


def vocabulary(templates: dict[str, list[str]]) -> set[str]:
    return {t for texts in templates.values() for text in texts for t in terms(text)}


def term_counts(files: DataFrame, templates: dict[str, list[str]]) -> tuple[dict[str, int], int]:
    """In how many files each template term occurs, and the number of files."""
    wanted = vocabulary(templates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(wanted.intersection(terms(text.as_py())))
                found[""] += 1
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    totals = files.select(text_or_empty().alias("text")).mapInArrow(count, "term string, n long")
    rows = {r.term: r.n for r in totals.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return rows, rows.pop("", 0)


def directory(path: str = "path") -> Column:
    """The directory of a path; empty at the top."""
    return F.regexp_extract(path, r"^([\s\S]*)/", 1)


def ancestors() -> Column:
    """The column ``directory`` and all directories above it, up to the empty
    one at the top."""
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.array_distinct(F.array_append(above, F.lit("")))


def own_licences(files: DataFrame, templates: dict[str, list[str]], similar: float) -> DataFrame:
    """``files`` with own (its licence or null), similarity and is_licence_file."""
    model = Templates(templates, *term_counts(files, templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, whole in zip(batch.column("text"), batch.column("is_licence_file"), strict=True):
                found.append(_statement(text.as_py(), whole.as_py(), model, similar))
            names = [name if cosine >= similar else None for cosine, name in found]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "path", "is_licence_file")), pa.array(names, pa.string()),
                 pa.array([cosine for cosine, _ in found], pa.float64())],
                ["doc_id", "path", "is_licence_file", "own", "similarity"],
            )

    kind = files.schema["doc_id"].dataType.simpleString()
    return files.select(
        "doc_id", F.coalesce("path", F.lit("")).alias("path"),
        F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False)).alias("is_licence_file"), text_or_empty().alias("text"),
    ).mapInArrow(scan, f"doc_id {kind}, path string, is_licence_file boolean, own string, similarity double")


def _statement(text: str, whole: bool, model: Templates, similar: float) -> tuple[float, str | None]:
    """The similarity and licence of the text's clearest statement; ``whole``
    also compares the text as one."""
    if not _promising(text):
        return 0.0, None
    if tag := SPDX.search(text):
        return 1.0, re.sub(r"(-only|-or-later|\+)(?![\w.-])", "", tag[1])
    lines = [text, *text.split("\n")] if whole else text.split("\n")
    best = max((model.nearest(p) for p in lines if _promising(p)), default=(0.0, None), key=lambda x: x[0])
    return max(best, model.nearest_passage(text, max(similar, best[0])), key=lambda x: x[0])


def _promising(passage: str) -> bool:
    """Whether the passage can be a statement: it names a licence, or grants
    permission or redistribution.  Saves a vector for each line of prose."""
    lowered = passage.lower()
    return any(word in lowered for word in ("licen", "permi", "redistribut"))


def scan_licences(files: DataFrame, templates: dict[str, list[str]] | None = None, similar: float = SIMILAR) -> DataFrame:
    """One row per file: doc_id, path, licence, origin and similarity.

    ``origin`` is "own", "inherited" or null where no licence was found.  If a
    directory has several licence files, the most similar one counts, then the
    first licence by name.  A null path counts as a file at the top, a null
    text as empty.
    """
    own = stored(own_licences(files, templates or TEMPLATES, similar), f"{work_dir(files.sparkSession, 'licences')}/own")
    directories = (
        own.filter("is_licence_file and own is not null").groupBy(directory().alias("above"))
        .agg(F.min(F.struct(-F.col("similarity"), "own"))["own"].alias("given"))
    )
    nearest = (
        own.filter("own is null").select(directory().alias("directory")).distinct()
        .select("directory", F.explode(ancestors()).alias("above"))
        .join(directories, "above")
        .groupBy("directory").agg(F.max(F.struct(F.length("above"), "given"))["given"].alias("given"))
    )
    return (
        own.withColumn("directory", directory()).join(nearest, "directory", "left")
        .select(
            "doc_id", "path", F.coalesce("own", "given").alias("licence"),
            F.when(F.col("own").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited").alias("origin"),
            "similarity",
        )
    )
