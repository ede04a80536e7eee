"""License scan by diagonal voting.

All word pairs of the texts are hashed and joined to the places of the same pairs
in license templates. A pair at word ``i`` of a text and ``j`` of a template votes
for the diagonal ``i - j``: a copied passage gathers its votes on one diagonal, an
edited one on neighbouring diagonals, which are merged. Spans with enough votes are
verified by the share of the template's pairs that they hold.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.expressions import ascii_lower, let, row_key, words

#: Runs of digits, letters a to z and all characters beyond ASCII.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license, with its label; each place counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further names, found the same way but not counted as places.
NAMES = {"cc by": "cc", "creative commons": "cc", "bsd license": "bsd", "mozilla public license": "mpl"}
#: Notices by which files state their license, with its label.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
}


def template_pairs(spark: SparkSession, phrases: dict[str, str], names: dict[str, str],
                   notices: dict[str, str]) -> DataFrame:
    """Word pairs of all templates: ``template``, ``label``, ``base``, ``exact``, ``at``, ``pair``, ``n_pairs``."""
    rows = []
    for number, (text, label) in enumerate([*phrases.items(), *names.items(), *notices.items()]):
        word, exact = re.findall(LICENSE_WORD, text.lower()), number < len(phrases) + len(names)
        pairs = [f"{a} {b}" for a, b in zip(word, word[1:])]
        rows += [(number, label, number < len(phrases), exact, i, pair, len(pairs)) for i, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "template int, label string, base boolean, exact boolean, at int, pair string, n_pairs int")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, names: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None, least_share: float = 0.6, slack: int = 5) -> DataFrame:
    """Find license phrases and notices in every whole ``text``.

    Phrases and names must stand word for word; a notice counts from ``least_share`` of its
    word pairs on diagonals at most ``slack`` words apart. Returns ``doc_id``,
    ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word``
    (smallest and largest start of a phrase), ``base_labels``, ``labels`` (of phrases,
    names and notices) and ``score``, the largest share of a template found, 1 for a phrase.
    Null texts have no words; rows equal in id and text give one row. Templates
    are few and sent to every task.
    """
    spark = docs.sparkSession
    phrases, names, notices = (own if given is None else given for own, given in (
        (PHRASES, phrases), (NAMES, names), (NOTICES, notices)))
    templates = template_pairs(spark, phrases, names, notices).withColumn("hash", F.xxhash64("pair"))
    # One more entry per text, which meets a template of its own, brings its number of words.
    total = spark.createDataFrame([(-1, None, False, False, 0, "", 1)], templates.drop("hash").schema).withColumn("hash", F.xxhash64("pair"))
    pairs = let(words(ascii_lower(F.col("text")), LICENSE_WORD), lambda word: F.transform(
        F.sequence(F.lit(0), F.size(word)), lambda i: F.struct(
            i.alias("i"), F.when(i == F.size(word), "").when(i == F.size(word) - 1, None)
            .otherwise(F.concat_ws(" ", F.get(word, i), F.get(word, i + 1))).alias("words"))))
    hits = (docs.select("doc_id", row_key("doc_id", "text").alias("row"), F.explode(pairs).alias("own"))
            .withColumn("own_hash", F.xxhash64("own.words"))
            .join(F.broadcast(templates.union(total)), (F.col("own_hash") == F.col("hash")) & (F.col("own.words") == F.col("pair")))
            .groupBy("row", "doc_id", "template", "label", "base", "exact", "n_pairs",
                     F.when(F.col("template") < 0, F.lit(0)).otherwise(F.col("own.i") - F.col("at")).alias("diagonal"))
            .agg(F.collect_set("at").alias("found"), F.max("own.i").alias("last")))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.coalesce(F.lag("diagonal").over(order), F.col("diagonal")) > slack)
    spans = (hits.withColumn("span", F.sum(apart.cast("int")).over(order))
             .groupBy("row", "doc_id", "template", "label", "base", "exact", "n_pairs", "span")
             .agg(F.min("diagonal").alias("start"), F.max("last").alias("last"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("votes"))
             .withColumn("share", F.col("votes") / F.col("n_pairs"))
             .where(F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= least_share)))
    place = F.when(F.col("base"), F.col("start")).cast("bigint")
    real = F.col("template") >= 0
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(~real, F.col("last"))).cast("bigint").alias("n_words"), F.count(place).alias("n_base"),
        F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        joined(F.when(F.col("base"), F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
        F.coalesce(F.max(F.when(real, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")
