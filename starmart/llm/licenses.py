"""License notices in texts, found by voting on diagonals.

A notice that stands in a text at word d puts its word q at word d + q: all its
word pairs have the same difference between their place in the text and their
place in the template, the diagonal d. Joining the word pairs of all texts to
those of the templates and counting votes per diagonal finds every notice,
also one with changed words; words put in or left out move the rest of the
notice to a neighbouring diagonal, so neighbours are counted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a license; all their words must stand there.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices, of any length, of which most words must stand there.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
    " public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met": "bsd",
}
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and small letters parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), BETWEEN_WORDS), "")


def word_pairs(words: Column) -> Column:
    return F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b"))


def find_notices(docs: DataFrame, id_column: str, phrases: dict[str, str], notices: dict[str, str], share: float = 0.8, shift: int = 3) -> DataFrame:
    """The places of phrases and notices in texts.

    ``docs`` has ``id_column``, which tells the texts apart, and ``words``.
    Returns id_column, ``label``, ``phrase`` (whether it is one of the phrases),
    ``start`` and ``share`` of the template's word pairs that stand there: all
    of a phrase's, at least ``share`` of a notice's over diagonals up to
    ``shift`` words apart. Equal texts with one id count once.
    """
    spark = docs.sparkSession
    texts = [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in notices.items()]
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "template int, text string, label string, phrase boolean")
    cut = templates.select("*", license_words(F.col("text")).alias("words"))
    pairs = cut.select(
        "template", "label", "phrase", (F.size("words") - 1).alias("pairs"), F.posexplode(word_pairs(F.col("words"))).alias("q", "t")
    ).where("t.b is not null").withColumn("hash", F.xxhash64("t.a", "t.b"))
    grams = docs.select(id_column, F.posexplode(word_pairs(F.col("words"))).alias("p", "w")).withColumn("hash", F.xxhash64("w.a", "w.b"))
    votes = grams.join(F.broadcast(pairs), "hash").where("w.a = t.a and w.b = t.b")
    of_template = [id_column, "template", "label", "phrase", "pairs"]
    diagonals = votes.groupBy(*of_template, (F.col("p") - F.col("q")).alias("diagonal")).agg(
        F.collect_set("q").alias("seen")
    )
    near = Window.partitionBy(id_column, "template").orderBy("diagonal").rangeBetween(-shift, shift)
    joined = diagonals.withColumn("near", F.when(F.col("phrase"), F.col("seen")).otherwise(F.array_distinct(F.flatten(F.collect_list("seen").over(near)))))
    found = joined.withColumn("share", F.size("near") / F.col("pairs"))
    best = Window.partitionBy(id_column, "template").orderBy("diagonal").rangeBetween(-shift, -1)
    return (
        found.where(F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(share))
        .withColumn("again", ~F.col("phrase") & F.max("share").over(best).isNotNull())
        .where("not again")
        .select(id_column, "label", "phrase", F.col("diagonal").alias("start"), "share")
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, the places of license phrases, and all license labels.

    ``score`` is the share of the most complete notice, 0 where there is none.
    """
    words = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), license_words(F.col("text")).alias("words"))
    found = find_notices(words, "row", PHRASES, NOTICES).groupBy("row").agg(
        F.count_if("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    return words.select("doc_id", "row", F.size("words").cast("long").alias("n_words")).join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
