"""License scans: find the notices that say under which license a text may be used.

Two searches run over every whole text.  Fixed phrases are found word by word.  Notices that were reworded, cut
or wrapped are found by an exact set-similarity join between text blocks and a table of notices.  A block is any run of words up to about
the length of the notice, over the ends of lines and sentences; it matches if it holds at least a given share of the notice's words.

Words are put in order of their frequency in the corpus, rarest first.  Each notice is listed under the few words that can be the rarest one
that a matching block holds (prefix filter), and texts look up only these.  Around such a word there must be enough words of the notice
(length filter) that aren't rarer than it (positional filter) before any blocks are compared.  So nearly all blocks are ruled out, and none
wrongly.  The list grows with the notices, not with the texts, and travels to the tasks; no text is shuffled.
"""

from __future__ import annotations

import json
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import let

#: Phrases that name a license outright, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Well-known license notices, as (label, text).  A text that holds a notice also holds the shorter ones within it, and gets their labels too.
TEMPLATES = (
    ("all-rights-reserved", "All rights reserved"),
    ("all-rights-reserved", "All rights reserved. No part of this publication may be reproduced without permission"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
                   "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
            "documentation and/or other materials provided with the distribution."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-sa", "licensed under the Creative Commons Attribution-ShareAlike License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
            "above copyright notice and this permission notice appear in all copies."),
    ("lgpl", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
            "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, version 2.0"),
)

#: ASCII characters other than digits and small letters separate words.
SEPARATORS = "".join(chr(i) for i in range(128) if not (chr(i).isdigit() or chr(i).islower()))
SEPARATOR_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MATCHES = "array<struct<label:string,share:double>>"


def small_letters(text: Column) -> Column:
    """``text`` with A to Z in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # Of all other letters, only the Kelvin sign and the dotted capital I have a lower case with an ASCII letter.
    rare = text.contains("K") | text.contains("İ")
    return F.when(rare, F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lower(text))


def license_words(lowered: Column) -> Column:
    """The words of a lower-cased text, in order."""
    trimmed = F.btrim(lowered, F.lit(SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SEPARATOR_RUN))


def _plain_words(text: str) -> list[str]:
    return "".join(" " if c in SEPARATORS else c for c in text.lower()).split()


def phrase_places(tokens: Column, phrases: dict[str, str]) -> Column:
    """An array of ``(place, label)``: where in ``tokens`` the words of each phrase stand one after another."""
    listed = [(phrase.split(), label) for phrase, label in phrases.items()]
    heads = sorted({words[0] for words, _ in listed})
    starts = F.filter(F.transform(tokens, lambda w, i: F.when(w.isin(*heads), i)), lambda i: i.isNotNull())

    def places(starts: Column, words: list[str], label: str) -> Column:
        whole = F.filter(starts, lambda i: F.slice(tokens, i + 1, len(words)) == F.array(*map(F.lit, words)))
        return F.transform(whole, lambda i: F.struct(i.cast("bigint").alias("place"), F.lit(label).alias("label")))

    return let(starts, lambda s: F.concat(*[places(s, words, label) for words, label in listed]))


def by_frequency(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` with the words that the fewest documents hold first."""
    held = F.array_intersect(F.lit(vocabulary), license_words(small_letters(F.col("text"))))
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def by_rarest_word(templates: tuple[tuple[str, str], ...], ordered: list[str], share: float) -> dict[str, list[dict]]:
    """The templates under each word that can be the rarest one in a matching run, with their words from that one on.

    ``least`` of a template's ``size`` different words make a match, in a run of at most ``length`` words.
    """
    listed, rank = {}, {word: i for i, word in enumerate(ordered)}
    for label, text in templates:
        plain = _plain_words(text)
        words = sorted(set(plain), key=rank.get)
        least = ceil(share * len(words) - 1e-9)
        for i, word in enumerate(words[: len(words) - least + 1]):
            listed.setdefault(word, []).append({"label": label, "words": words[i:], "least": least, "size": len(words), "length": int(len(plain) / share + 1e-9)})
    return listed


def template_matches(tokens: Column, listed: dict[str, list[dict]]) -> Column:
    """An array of ``(label, share)``: for each place of a listed word, the templates that a run around it matches, and the largest share."""
    templates = F.from_json(F.lit(json.dumps(listed)), "map<string,array<struct<label:string,words:array<string>,least:int,size:int,length:int>>>")

    def held(template: Column, start: Column, length: Column) -> Column:
        return F.size(F.array_intersect(template["words"], F.slice(tokens, start + 1, length)))

    def match(place: Column, template: Column) -> Column:
        start = F.greatest(place - template["length"] + 1, F.lit(0))
        most = F.array_max(F.transform(F.sequence(start, place), lambda s: held(template, s, template["length"])))
        near = held(template, start, 2 * template["length"] - 1) >= template["least"]
        found = let(F.when(near, most), lambda n: F.when(n >= template["least"], n / template["size"]))
        return F.struct(template["label"].alias("label"), found.alias("share"))

    places = F.filter(F.transform(tokens, lambda w, i: F.when(w.isin(*listed), i)), lambda i: i.isNotNull())
    tested = F.transform(places, lambda i: F.transform(F.element_at(templates, F.get(tokens, i)), lambda t: match(i, t)))
    return F.array_distinct(F.filter(F.flatten(tested), lambda m: m["share"].isNotNull())).cast(MATCHES)


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, share: float = 0.8) -> DataFrame:
    """The licenses that each whole text names, a row per document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases; ``labels`` adds the templates of which
    some run of words holds at least ``share`` of the words, and ``score`` is the largest share found (1 for a phrase, 0 for
    nothing).  A null text has no words; extra columns are ignored.
    """
    ordered = by_frequency(docs, sorted({w for _, text in templates for w in _plain_words(text)}))
    listed = by_rarest_word(templates, ordered, share)

    def scanned(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            phrase_places(tokens, PHRASES).alias("phrases"),
            template_matches(tokens, listed).alias("blocks"),
        )

    found = let(license_words(small_letters(F.col("text"))), scanned)
    places, names = F.col("s.phrases.place"), lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return docs.select("doc_id", found.alias("s")).select(
        "doc_id",
        "s.n_words",
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        names(F.col("s.phrases.label")).alias("base_labels"),
        names(F.concat("s.phrases.label", "s.blocks.label")).alias("labels"),
        F.when(F.size(places) > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("s.blocks.share"), F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses named in every document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
