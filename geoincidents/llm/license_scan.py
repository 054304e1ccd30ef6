"""License notices found by set containment of known lines, and by name.

A notice may be wrapped anywhere, so line breaks count for nothing: each text
is cut into overlapping runs of words, which are compared, as sets, with the
lines of known license notices. Words are put in order of how many runs of the
whole corpus hold them, rarest first. A run that contains enough of a template
must then share one of the template's first words, which an equi-join finds;
the sizes and the places of the shared word rule out most of the rest. What
decides is a stretch of the run, at most ``SPREAD`` times as long as the
template, which must also hold what tells the license from others. All steps
are DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.llm.storage import stored
from geoincidents.sources.tables import read_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _named(name: str) -> str:
    return rf"\b(under (the |an? )?{name}|{name} (\w+ ){{0,3}}license)\b"


TEMPLATES = [
    # Label, a line that notices of this license hold, and a pattern of what tells them from those of
    # other licenses. It is searched in lower-case words with one space between them.
    ("mit", "Released under the MIT License.", _named("mit")),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", _named("apache")),
    ("gpl", "This work is licensed under the GNU General Public License, version 3.", r"\b(general public|gnu|a?gpl)\b"),
    ("gpl", "This program is free software: you can redistribute it and/or modify", ""),
    ("gpl", "it under the terms of the GNU General Public License as published by", r"\b(general public|gnu|a?gpl)\b"),
    ("bsd", "Redistribution and use in source and binary forms, with or without", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public", r"\bmozilla\b"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     r"\battribution (?!non|share|no ?deriv)\w"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     r"\battribution (non ?commercial )?share ?alike\b"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     r"\battribution non ?commercial\b"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", r"\bby nc\b"),
    ("unlicense", "This is free and unencumbered software released into the public domain.", ""),
    ("bsd", "Released under the BSD License.", _named("bsd")),
    ("cc-by", "Licensed under CC BY 4.0.", r"\bcc by (?!(nc|sa|nd)\b)\w"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", r"\bby (nc )?sa\b"),
]
CONTAINMENT = 0.8
"""Share of a template's distinct words that a notice must hold."""
SPREAD = 2
"""How many times as many words as the template a notice may take, with words put in between."""

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
"""Words are runs of letters, digits and all characters beyond ASCII."""
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: Column) -> Column:
    # Splitting is many times as fast here as extracting the words by their own pattern.
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def _lowered(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Places, from 0, where the phrase's words stand one after the other."""
    parts = phrase.split()
    last = F.size(words) - len(parts)

    def stands(at: Column) -> Column:
        found = F.get(words, at) == parts[0]
        for i, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, at + i) == part)
        return found

    return F.when(last >= 0, F.filter(F.sequence(F.lit(0), last), stands)).otherwise(F.array().cast("array<int>"))


def _least(words: list[str], containment: float) -> int:
    return max(1, math.ceil(containment * len(words) - 1e-9))


def license_notices(docs: DataFrame, templates: list[tuple[str, ...]] | None = None, containment: float = CONTAINMENT,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of words with a stretch that holds at least ``containment`` of a template's distinct words and its pattern.

    Returns the id column, ``run_no`` (from 0), ``label``, ``template`` (its
    number) and ``containment``, one row per run and template. Runs overlap,
    so a notice can be in two of them. A null text has no runs; templates
    without a word are ignored.
    """
    spark = docs.sparkSession
    # The pattern can be left out.
    rows = [(n, label, line, "".join(mark)) for n, (label, line, *mark) in enumerate(TEMPLATES if templates is None else templates)]
    known = (spark.createDataFrame(rows, "template int, label string, line string, mark string")
             .select("template", "label", "mark", _words(_lowered(F.col("line"))).alias("line"))
             .select("template", "label", "mark", F.size("line").alias("length"), F.array_distinct("line").alias("words"))
             .where("size(words) > 0").collect())
    vocabulary = sorted({word for row in known for word in row["words"]})
    if not vocabulary:
        return docs.sparkSession.createDataFrame(
            [], f"{id_column} {docs.schema[id_column].dataType.simpleString()}, run_no int, label string, template int, containment double")
    strings = lambda words: F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")

    fewest = min(_least(row["words"], containment) for row in known)
    # A stretch that begins in the first half of a run ends in it; the second half begins the next run.
    half = SPREAD * max(row["length"] for row in known)
    words = docs.select(F.col(id_column), _words(_lowered(F.col(text_column))).alias("words")).where("size(words) > 0")
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size("words") - 1) / half).cast("int")),
                       lambda n: F.slice("words", n * half + 1, 2 * half))
    # One pass over the texts leaves the runs with enough template words; all else works on those.
    runs = stored(words.select(id_column, F.posexplode(runs).alias("run_no", "run"))
                  .withColumn("held", F.array_intersect("run", strings(vocabulary)))
                  .where(F.size("held") >= fewest), "license-words")
    # How many runs hold each template word: as many rows as the templates have words.
    held = runs.select(F.explode("held").alias("word")).groupBy("word").count().collect()
    counts = {row["word"]: row["count"] for row in held}
    ordered = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))

    index = []
    for row in known:
        words = [word for word in ordered if word in row["words"]]
        least = _least(words, containment)
        index += [(word, at, len(words), least, SPREAD * row["length"], row["template"], row["label"], row["mark"], words)
                  for at, word in enumerate(words[:len(words) - least + 1])]
    prefixes = F.array(*[F.struct(F.lit(word).alias("word"), F.lit(at).alias("at"), F.lit(size).alias("size"),
                                  F.lit(least).alias("least"), F.lit(span).alias("span"), F.lit(template).alias("template"),
                                  F.lit(label).alias("label"), F.lit(mark).alias("mark"), strings(words).alias("words"))
                         for word, at, size, least, span, template, label, mark, words in index])
    # Built from a literal, the index has the size of the templates, and Spark knows it.
    prefixes = spark.range(1).select(F.inline(prefixes))

    sets = runs.select(id_column, "run_no", "run", F.array_intersect(strings(ordered), F.col("held")).alias("held"))
    places = sets.select(id_column, "run_no", "run", "held", F.posexplode(F.slice("held", F.lit(1), F.size("held") - fewest + 1))
                         .alias("held_at", "word"))
    stretches = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("run") - F.col("span") + 1)),
                            lambda at: F.slice("run", at, F.col("span")))
    # Enough shared words make a candidate; the word that two licenses differ in may be the missing one.
    marked = F.filter(stretches, lambda stretch: (F.size(F.array_intersect(stretch, F.col("words"))) >= F.col("least"))
                      & F.regexp_like(F.array_join(stretch, " "), F.col("mark")))
    shared = F.array_max(F.transform(marked, lambda stretch: F.size(F.array_intersect(stretch, F.col("words")))))
    return (places.join(F.broadcast(prefixes), "word")
            .where(F.size("held") >= F.col("least"))
            .where(F.least(F.col("size") - F.col("at"), F.size("held") - F.col("held_at")) >= F.col("least"))
            .where(F.size(F.array_intersect("held", "words")) >= F.col("least"))
            .withColumn("shared", shared).where("shared >= least")
            .select(id_column, "run_no", "label", "template", (F.col("shared") / F.col("size")).alias("containment"))
            .distinct())


def scan_licenses(docs: DataFrame, templates: list[tuple[str, ...]] | None = None, containment: float = CONTAINMENT,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License labels of every document, by name and by notice.

    Words are runs of letters, digits and non-ASCII characters, A to Z
    lower-cased. Returns one row per id: ``n_words``, ``n_base`` (places where
    a license is named), ``first_word`` and ``last_word`` (the smallest and
    largest such place, words from 0; else null), ``base_labels`` and
    ``labels`` (with those of ``license_notices``; distinct, sorted, joined by
    commas, empty if none) and ``score`` (1 where a license is named, else the
    highest containment of a notice, else 0).

    A null text counts as empty. Rows that repeat an id each get a row, with
    the notices of all of them; rows without an id get no notices. Other
    columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Only texts that hold the word at all need their letters lowered and their places searched.
    named = F.when(text.rlike("(?i)license"), _words(_lowered(text))).otherwise(F.array().cast("array<string>"))
    words = docs.select(F.col(id_column), F.size(_words(text)).alias("n_words"), named.alias("words"))
    places = (words.select(id_column, "n_words", F.struct(*[
        _phrase_starts(F.col("words"), phrase).alias(label) for phrase, label in PHRASES.items()]).alias("at"))
        .withColumn("places", F.concat(*[f"at.{label}" for label in PHRASES.values()]))
        .withColumn("base", F.array_compact(F.array(*[
            F.when(F.size(f"at.{label}") > 0, F.lit(label)) for label in PHRASES.values()]))))
    notices = (license_notices(docs, templates, containment, id_column, text_column)
               .groupBy(id_column).agg(F.collect_set("label").alias("found"), F.max("containment").alias("containment")))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (places.join(notices, id_column, "left")
            .select(id_column, F.col("n_words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
                    F.array_min("places").cast("long").alias("first_word"),
                    F.array_max("places").cast("long").alias("last_word"),
                    joined(F.col("base")).alias("base_labels"),
                    joined(F.concat("base", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
                    F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the standing templates."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
