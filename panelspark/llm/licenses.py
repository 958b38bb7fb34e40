"""Licence notices in texts, found by the places of their rarest words."""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A word is a run of 0-9, a-z and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Of each template, the words whose places are looked up.
ANCHORS = 3
# Share of a template's words that must stand at their places.
MIN_SHARE = 0.7


class Template(NamedTuple):
    """A notice in lower-case words; the words of ``key`` must all be in
    place. ``phrase`` marks templates that are short names of a licence."""

    label: str
    text: str
    key: str
    phrase: bool = False


TEMPLATES = [
    Template("mit", "under the mit license", "under the mit license", True),
    Template("apache-2", "apache license version 2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", "cc by nc", True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person obtaining a copy"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl-2", "mozilla public license v 2", "mozilla public license v 2"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("cc0", "public domain under cc0", "public domain under cc0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
]
# Names and sentences that only count when every word is in place. The GNU ones
# are from the headers of source files, where the version comes last.
GNU_HEADER = "as published by the free software foundation either version"
WHOLE_NOTICES = {
    "mit license": "mit",
    "apache license 2 0": "apache-2",
    "mozilla public license version 2": "mpl-2",
    "gnu affero general public license": "agpl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    f"gnu general public license {GNU_HEADER} 2 of the license": "gpl-2",
    f"gnu general public license {GNU_HEADER} 3 of the license": "gpl-3",
}
# Identifiers of "SPDX-License-Identifier:" lines, as words.
SPDX_NAMES = {
    "mit": "mit",
    "apache 2 0": "apache-2",
    "isc": "isc",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "gpl 2 0": "gpl-2",
    "gpl 3 0": "gpl-3",
    "lgpl 2 1": "lgpl",
    "lgpl 3 0": "lgpl",
    "agpl 3 0": "agpl",
    "mpl 2 0": "mpl-2",
    "cc by 4 0": "cc-by",
    "cc0 1 0": "cc0",
    "unlicense": "unlicense",
}
TEMPLATES += [Template(label, text, text) for text, label in WHOLE_NOTICES.items()]
TEMPLATES += [Template(label, f"spdx license identifier {name}", f"spdx license identifier {name}") for name, label in SPDX_NAMES.items()]


def rarest_words(templates: list[Template]) -> dict[str, list[int]]:
    """Index of the templates: each anchor word with the codes
    ``1000 * place + template`` of where it stands. Anchors are the words of a
    template with the highest inverse document frequency among all templates."""
    df = Counter(w for t in templates for w in set(t.text.split()))
    index: dict[str, list[int]] = {}
    for number, template in enumerate(templates):
        words = template.text.split()
        rare = sorted(set(words), key=lambda w: (-math.log(len(templates) / df[w]), -len(w), w))[:ANCHORS]
        for word in rare:
            index.setdefault(word, []).extend(1000 * place + number for place, w in enumerate(words) if w == word)
    return index


def scan_licenses(documents: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score`` for every row of ``documents`` (``doc_id``, ``text``; further
    columns are ignored).

    ``n_base`` counts the places of licence names (templates marked
    ``phrase``), ``first_word`` and ``last_word`` are the smallest and largest
    of them, counted in words from 0, null without one. ``labels`` joins all
    distinct labels found with commas, ``base_labels`` those of licence names.
    ``score`` is the share of the best notice's words that are in place.
    Null and empty texts have no words and no labels.

    The rarest words of the templates are looked up in each text. Every hit
    proposes where its templates would begin; a proposal holds if the key
    phrase and enough of the other words are at their places. All of this
    happens inside the row, so nothing is shuffled."""
    index = rarest_words(templates)
    lower = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    rows = documents.select("doc_id", F.array_remove(F.split(lower, BETWEEN_WORDS), "").alias("words"))

    postings = F.create_map(*[F.lit(x) for word, codes in index.items() for x in (word, codes)])
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(list(index)), i)), lambda i: i.isNotNull())
    rows = rows.withColumn("hits", hits)

    def starts(i: Column) -> Column:
        codes = F.element_at(postings, F.get("words", i))
        return F.transform(codes, lambda c: (i - F.floor(c / 1000)) * 1000 + c % 1000)

    rows = rows.withColumn("proposed", F.array_distinct(F.flatten(F.transform("hits", starts))))

    texts = [t.text.split() for t in templates]
    listed = F.array(*[F.struct(F.lit(t.label).alias("label"), F.lit(t.phrase).alias("phrase"), F.lit(w).alias("words"), _key_places(t).alias("key")) for t, w in zip(templates, texts)])

    def judged(p: Column) -> Column:
        start, template = F.floor(p / 1000).cast("int"), F.get(listed, F.pmod(p, F.lit(1000)).cast("int"))
        # A notice may begin before the text does; places outside have no word.
        same = F.transform(template["words"], lambda w, i: F.coalesce((F.get("words", start + i) == w).cast("int"), F.lit(0)))
        in_key = F.forall(template["key"], lambda k: F.coalesce(F.get(same, k) == 1, F.lit(False)))
        share = F.aggregate(same, F.lit(0), lambda a, b: a + b) / F.size(template["words"])
        return F.struct(start.alias("start"), template["label"].alias("label"), template["phrase"].alias("phrase"), F.when(in_key, share).otherwise(0.0).alias("share"))

    found = F.filter(F.transform("proposed", judged), lambda m: F.when(m["phrase"], m["share"] == 1).otherwise(m["share"] >= MIN_SHARE))
    rows = rows.withColumn("found", F.when(F.size("proposed") > 0, found)).withColumn("base", F.filter("found", lambda m: m["phrase"]))
    joined = lambda c: F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.col(c)["label"])), ","), F.lit(""))
    return rows.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.coalesce(F.when(F.col("base").isNotNull(), F.size("base")), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(F.col("base")["start"]).cast("bigint").alias("first_word"),
        F.array_max(F.col("base")["start"]).cast("bigint").alias("last_word"),
        joined("base").alias("base_labels"),
        joined("found").alias("labels"),
        F.coalesce(F.array_max(F.col("found")["share"]), F.lit(0.0)).alias("score"),
    )


def _key_places(template: Template) -> Column:
    words, key = template.text.split(), template.key.split()
    at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
    return F.lit(list(range(at, at + len(key))))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in ``documents``."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
