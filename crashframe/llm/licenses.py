"""Licence notices in texts: exact phrases, and blocks that contain a template.

A block is a line of a text, or a run of words about as long as a template
wherever its lines break. It counts as a notice when it holds at least
``CONTAINMENT`` of the template's distinct words. The search is an exact
set-similarity join. Words of the templates are ordered by the number of texts
that hold them, rarest first. A block that reaches the threshold must share one
of the template's first few words in that order (prefix filter), must have
enough template words at all (length filter), and must have enough of them left
after the first shared word (positional filter). Only blocks that pass are
compared word by word. Runs are only looked at around prefix words.

The Creative Commons licences differ in a word or two, which containment can't
tell apart, so their names are read as they stand.

Texts without any prefix word are never cut into blocks, and only the
templates, whose number doesn't depend on the corpus, are broadcast.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.text import ascii_lower, filled

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
CONTAINMENT = 0.9
#: Opening sentences and usual short notices of common licences.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
#: Names of the Creative Commons licences among single-spaced words, with their conditions as the group.
COMMONS = (
    r" (?:under (?:a |the )?cc by|cc by(?= (?:nc|sa|nd|licen[cs]e|[1-4] [0-9]) )|creative commons (?:attribution|by)|creativecommons org licenses by)"
    r"((?: (?:nc|sa|nd|non ?commercial|share ?alike|no ?deriv(?:ative)?s))*)(?= )"
)
#: What separates words, once A to Z are lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> list[str]:
    return sorted(set(re.sub(BETWEEN, " ", text.lower()).split()))


def _width(text: str, containment: float) -> int:
    """Words of a run that holds a template and as much else as may be missing."""
    return math.ceil(len(re.sub(BETWEEN, " ", text).split()) / containment)


def _strings(values: list[str]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _names(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _template_prefixes(padded: DataFrame, templates: list[tuple[str, str]], containment: float) -> tuple[list[str], list[dict]]:
    """Template words, rarest first, and a row for each prefix word."""
    sets = [(label, _words(text), _width(text, containment)) for label, text in templates]
    words = sorted({w for _, own, _ in sets for w in own})
    held = padded.select(F.explode(F.array_intersect(F.split("padded", " "), _strings(words))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # template words only
    order = sorted(words, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for label, own, width in sets:
        ranked = sorted(own, key=order.index)
        need = math.ceil(containment * len(ranked) - 1e-9)
        rows += [
            {"word": w, "label": label, "words": ranked, "need": need, "left": len(ranked) - i, "width": width}
            for i, w in enumerate(ranked[: len(ranked) - need + 1])
        ]
    return order, rows


def licence_blocks(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text_hash, block, label, containment) of every matching block.

    ``block`` is the number of a line, or null for a run of words.
    """
    text = ascii_lower(filled(text_column))
    spaced = F.concat(F.lit(" "), F.regexp_replace(text, BETWEEN, " "), F.lit(" "))
    order, rows = _template_prefixes(docs.select(spaced.alias("padded")), templates, containment)
    prefixes = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(rows)), "array<struct<word:string,label:string,words:array<string>,need:int,left:int,width:int>>")))
    first = sorted({r["word"] for r in rows})
    likely = docs.where(F.arrays_overlap(F.split(spaced, " "), _strings(first)))
    blocks = (
        likely.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("block", "line"))
        # In the templates' order: the intersection follows its first argument.
        .select("doc_id", "text_hash", "block", F.array_intersect(_strings(order), F.split(F.regexp_replace("line", BETWEEN, " "), " ")).alias("own"))
    )
    place = F.array_position("own", F.col("word"))
    shared = F.size(F.array_intersect("own", "words"))
    lines = (
        blocks.select("*", F.explode(F.array_intersect("own", _strings(first))).alias("word"))
        .join(F.broadcast(prefixes), "word")
        .where((F.size("own") >= F.col("need")) & (F.least(F.size("own") - place + 1, F.col("left")) + (F.size("words") - F.col("left")) >= F.col("need")))
        .where(shared >= F.col("need"))
        .select("doc_id", "text_hash", "block", "label", (shared / F.size("words")).alias("containment"))
    )
    reach = max((r["width"] for r in rows), default=1)

    def around(word: Column, i: Column) -> Column:
        return F.when(F.array_contains(_strings(first), word), F.struct(
            word.alias("word"), F.slice("all", F.greatest(i - reach + 2, F.lit(1)), 2 * reach - 1).alias("near")))

    most = F.array_max(F.transform("near", lambda _, i: F.size(F.array_intersect(F.slice("near", i + 1, F.col("width")), "words"))))
    runs = (
        likely.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), F.split(F.trim(spaced), " ").alias("all"))
        .select("doc_id", "text_hash", F.inline(F.filter(F.transform("all", around), lambda x: x.isNotNull())))
        .join(F.broadcast(prefixes), "word")
        .where(F.size(F.array_intersect("near", "words")) >= F.col("need"))
        .select("doc_id", "text_hash", F.lit(None).cast("int").alias("block"), "label", "need", (most / F.size("words")).alias("containment"), most.alias("most"))
        .where("most >= need").drop("need", "most")
    )
    return lines.union(runs)


def _commons(padded: Column) -> Column:
    """Labels such as ``cc-by-nc`` of the Creative Commons licences that a text names."""

    def label(conditions: Column) -> Column:
        for long, short in ((" non ?commercial", "-nc"), (" share ?alike", "-sa"), (" no ?deriv(?:ative)?s", "-nd"), (" ", "-")):
            conditions = F.regexp_replace(conditions, long, short)
        return F.concat(F.lit("cc-by"), conditions)

    named = padded.contains(" cc by ") | padded.contains(" creative commons ") | padded.contains(" creativecommons ")
    found = F.transform(F.regexp_extract_all(padded, F.lit(COMMONS), F.lit(1)), label)
    return F.when(named, found).otherwise(F.array().cast("array<string>"))


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and notices of every document.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (first words of the first and last such
    place, counted from 0, or null), ``base_labels`` and ``labels`` (with those
    of template blocks and Creative Commons names; sorted, comma-joined, empty if
    none) and ``score``: 1 with a phrase or such a name, else the best containment of a template. Null text counts as
    empty; repeated rows give repeated results; other columns are ignored.
    """
    found = licence_blocks(docs, id_column=id_column, text_column=text_column).groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("best"))
    words = F.trim(F.regexp_replace(ascii_lower(filled(text_column)), BETWEEN, " "))
    padded = F.col("padded")
    places = [F.when(padded.contains(f" {p} "), F.regexp_count(padded, F.lit(f"(?= {p} )"))).otherwise(0) for p in PHRASES]
    any_phrase = f" (?:{'|'.join(PHRASES)}) "
    base = (
        docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"),
                    F.concat(F.lit(" "), words, F.lit(" ")).alias("padded"))
        .select(
            "doc_id", "text_hash",
            F.when(padded == "  ", 0).otherwise(_spaces(padded) - 1).cast("bigint").alias("n_words"),
            sum(places[1:], places[0]).cast("bigint").alias("n_base"),
            F.when(padded.contains(" license "), _spaces(F.regexp_extract(padded, f"(?s)^(.*?){any_phrase}", 1))).cast("bigint").alias("first_word"),
            F.when(padded.contains(" license "), _spaces(F.regexp_extract(padded, f"(?s)^(.*){any_phrase}", 1))).cast("bigint").alias("last_word"),
            F.array_compact(F.array(*(F.when(padded.contains(f" {p} "), F.lit(label)) for p, label in PHRASES.items()))).alias("base"),
            _commons(padded).alias("commons"),
        )
    )
    joined = base.alias("b").join(found.alias("f"), F.col("b.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("b.text_hash") == F.col("f.text_hash")), "left")
    some = F.col("n_base") > 0
    return joined.select(
        "b.doc_id", "n_words", "n_base", F.when(some, F.col("first_word")).alias("first_word"),
        F.when(some, F.col("last_word")).alias("last_word"), _names(F.col("base")).alias("base_labels"),
        _names(F.concat("base", "commons", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(some | (F.size("commons") > 0), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
