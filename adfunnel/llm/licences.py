"""Finding licence notices in documents with a trained paragraph classifier.

A softmax regression over hashed word n-grams tells licence families and ordinary paragraphs
apart.  It learns from variants of the notices below and from a bounded sample of the corpus's
own paragraphs; a temperature fitted on rows kept back calibrates its probabilities.  A
paragraph is read line by line and, as notices are wrapped at any width, sentence by sentence
across its lines.  A prediction counts once the passage also resembles one of the family's notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.tables import read, sampled
from adfunnel.llm.words import chunks, shingles_of, words_of

# Usual wordings of licence notices, by family.
NOTICES = {
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "epl-2.0": [
        "Licensed under the Eclipse Public License 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "mpl-2.0": ["Licensed under the Mozilla Public License 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "proprietary": ["All rights reserved", "Copyright. All rights reserved. No part may be reproduced without permission"],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "Dedicated to the public domain under CC0 1.0 Universal",
    ],
}
FAMILIES = ["unknown", *NOTICES]
SLOTS = 1 << 16
SAMPLE_DOCUMENTS = 2_500
VARIANTS = 60
RESEMBLANCE = 0.6


def passages(text: str) -> list[str]:
    """The lines of a text, and the sentences of each paragraph with its line breaks undone."""
    found = dict.fromkeys(text.split("\n"))
    for paragraph in re.split(r"\n\s*\n", text):
        found |= dict.fromkeys(re.split(r"(?<=[.!?:;])\s+", paragraph.replace("\n", " ")))
    return list(found)


def _features(paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot and paragraph of every word, word pair and triple, and the weight of each paragraph's n-grams."""
    words = words_of(paragraphs)
    counts = np.bincount(words.owner, minlength=len(paragraphs))
    slots, owners = [], []
    for n in (1, 2, 3):
        hashes, of = shingles_of(words, n)
        whole = counts[of] >= n
        slots.append((hashes[whole] % np.uint64(SLOTS)).astype(np.int64))
        owners.append(of[whole])
    return np.concatenate(slots), np.concatenate(owners), 1 / np.sqrt(np.maximum(counts, 1))


def _scores(weights: np.ndarray, paragraphs: list[str]) -> np.ndarray:
    slots, of, scale = _features(paragraphs)
    order = np.argsort(of, kind="stable")
    slots, of = slots[order], of[order]
    out = np.zeros((len(paragraphs), weights.shape[1]), np.float32)
    owners, start = np.unique(of, return_index=True)
    if len(owners):
        out[owners] = np.add.reduceat(weights[slots], start) * scale[owners, None]
    return out + np.eye(1, weights.shape[1], dtype=np.float32) * (scale[:, None] >= 1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _pairs(text: str) -> set[int]:
    return set(shingles_of(words_of([text]), 2)[0].tolist())


@cache
def _notice_pairs(family: str) -> list[set[int]]:
    return [_pairs(notice) for notice in NOTICES[family]]


def resemblance(paragraph: str, families: Iterable[str]) -> float:
    """Largest share of a notice's word pairs that the paragraph holds."""
    own = _pairs(paragraph)
    return max(len(own & notice) / len(notice) for family in families for notice in _notice_pairs(family))


def train(ordinary: list[str], seed: int = 7) -> np.ndarray:
    """Weights by slot and family; variants drop words of a notice and add ordinary ones around it."""
    rng = np.random.default_rng(seed)
    ordinary = [p for p in ordinary if resemblance(p, NOTICES) < RESEMBLANCE] or ["the"]
    texts, labels = list(ordinary), [0] * len(ordinary)
    for label, family in enumerate(FAMILIES[1:], 1):
        for notice in NOTICES[family]:
            for k in range(VARIANTS):
                words = [w for w in notice.split() if k == 0 or rng.random() > 0.08]
                around = ordinary[rng.integers(len(ordinary))].split()[: rng.integers(0, 8)] if k % 2 else []
                texts.append(" ".join([*words, *around] if k % 4 == 1 else [*around, *words]))
                labels.append(label)
    labels = np.array(labels)
    kept_back = rng.random(len(texts)) < 0.2
    slots, of, scale = _features(texts)
    use = ~kept_back[of]
    slots, of = slots[use], of[use]
    target = np.eye(len(FAMILIES), dtype=np.float32)[labels]
    balance = (1 / np.sqrt(np.bincount(labels, minlength=len(FAMILIES)) + 1))[labels][:, None]
    weights, seen = np.zeros((SLOTS, len(FAMILIES)), np.float32), np.full((SLOTS, len(FAMILIES)), 1e-6, np.float32)
    for _ in range(40):
        error = (_softmax(_scores(weights, texts)) - target) * balance * scale[:, None]
        gradient = np.stack([np.bincount(slots, error[of, k], SLOTS) for k in range(len(FAMILIES))], axis=1).astype(np.float32)
        seen += gradient**2
        weights -= 0.5 * gradient / np.sqrt(seen)
    scores = _scores(weights, [t for t, k in zip(texts, kept_back, strict=True) if k])
    loss = lambda t: -np.log(_softmax(scores * t)[np.arange(len(scores)), labels[kept_back]] + 1e-9).mean()
    return weights * min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss) if len(scores) else weights


def licences(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, licences, probability) for every row: families found in its passages, most likely first.

    ``probability`` is that of the first; documents without a notice have an empty list and null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def classify(batches):
        for batch in batches:
            found: list[dict[str, float]] = [{} for _ in range(batch.num_rows)]
            for first, part in chunks(batch.column(1).to_pylist()):
                lines = [(first + i, line) for i, text in enumerate(part) for line in passages(text)]
                likely = _softmax(_scores(shared.value, [line for _, line in lines]))
                for k in np.flatnonzero(likely.argmax(axis=1) > 0):
                    (i, line), family = lines[k], FAMILIES[likely[k].argmax()]
                    if resemblance(line, [family]) >= RESEMBLANCE:
                        found[i][family] = max(found[i].get(family, 0.0), float(likely[k].max()))
            names = [sorted(f, key=lambda x, f=f: (-f[x], x)) for f in found]
            best = [max(f.values()) if f else None for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.list_(pa.string())), pa.array(best, pa.float64())], ["id", "licences", "probability"]
            )

    rows = docs.select(F.col(id_column).cast("long"), text_column)
    return rows.mapInArrow(classify, "id long, licences array<string>, probability double").withColumnRenamed("id", id_column)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families of every document; learns from two lines each of ``SAMPLE_DOCUMENTS`` documents."""
    docs = read(spark, folder, "documents")
    lines = F.explode(F.slice(F.shuffle(F.split("text", "\n"), 7), 1, 2))
    sample = sampled(docs.select("doc_id", "text"), SAMPLE_DOCUMENTS, "doc_id").select(lines.alias("line")).where("line != ''")
    return licences(docs, train([r["line"] for r in sample.collect()]))
