"""License phrases and notices in whole texts, found by voting on offset diagonals; built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license; each place where one stands word for word counts.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Opening sentences of license notices; most of their word pairs must stand nearly in place.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
)
#: Share of a notice's word pairs that its place must hold.
LEAST_SHARE = 0.8
#: Diagonals this far apart at most belong to one place: words put in or left out shift the rest.
DIAGONAL_GAP = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _word_pairs(found: Column) -> Column:
    """Each word with the one after it."""
    return F.arrays_zip(found.alias("word"), F.slice(found, 2, F.greatest(F.size(found), F.lit(1))).alias("next"))


def _templates(spark: SparkSession) -> DataFrame:
    """Word pairs of all phrases and notices with their places: a few hundred rows, set by the lists above."""
    rows = [F.struct(F.lit(k).alias("template"), F.lit(label).alias("label"), F.lit(k < len(PHRASES)).alias("base"), F.lit(text).alias("text")) for k, (label, text) in enumerate(PHRASES + NOTICES)]
    listed = spark.range(1).select(F.inline(F.array(*rows)))
    return (
        listed.withColumn("found", words(F.col("text")))
        .select("template", "label", "base", (F.size("found") - 1).alias("pairs"), F.posexplode(_word_pairs(F.col("found"))).alias("at", "pair"))
        .where("pair.next is not null")
        .select("template", "label", "base", "pairs", "at", F.xxhash64("pair.word", "pair.next").alias("key"), F.col("pair.word").alias("t_word"), F.col("pair.next").alias("t_next"))
    )


def license_scan(docs: DataFrame) -> DataFrame:
    """Find license phrases and notices in every text.

    ``docs`` needs ``doc_id`` (unique) and ``text`` (null reads as empty); other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word``
    and ``last_word`` (smallest and largest start among them, words from 0, else null), ``base_labels``
    (of phrases) and ``labels`` (also of notices), both distinct, sorted and comma-joined, and ``score``
    (the best share of a phrase or notice found, 0 without any).

    All rolling word pairs of the texts are joined to the template positions. Equal differences of
    position in text and template, the diagonals, are counted; neighbouring ones are merged, and a
    place counts if it holds a phrase whole or enough of a notice.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id"), words(F.col("text")).alias("found"))
    pairs = texts.select("doc_id", F.posexplode(_word_pairs(F.col("found"))).alias("place", "pair")).select(
        "doc_id", "place", F.col("pair.word").alias("word"), F.col("pair.next").alias("next")
    )
    keyed = pairs.where("next is not null").withColumn("key", F.xxhash64("word", "next"))
    hits = keyed.join(F.broadcast(_templates(spark)), "key").where("word = t_word and next = t_next")
    diagonals = hits.groupBy("doc_id", "template", "label", "base", "pairs", (F.col("place") - F.col("at")).alias("start")).agg(
        F.collect_set("at").alias("held")
    )
    phrases = diagonals.where("base and size(held) = pairs").select("doc_id", "label", "base", F.col("start").alias("first"), F.lit(1.0).alias("share"))
    by_start = Window.partitionBy("doc_id", "template").orderBy("start")
    apart = (F.col("start") - F.lag("start").over(by_start) > DIAGONAL_GAP).cast("int")
    notices = (
        diagonals.where("not base")
        .withColumn("apart", F.coalesce(apart, F.lit(0)))
        .withColumn("run", F.sum("apart").over(by_start))
        .groupBy("doc_id", "template", "label", "base", "pairs", "run")
        .agg(F.min("start").alias("first"), (F.size(F.array_distinct(F.flatten(F.collect_list("held")))) / F.first("pairs")).alias("share"))
        .where(F.col("share") >= LEAST_SHARE)
        .select("doc_id", "label", "base", "first", "share")
    )
    base_start = F.when(F.col("base"), F.col("first"))
    found = phrases.unionByName(notices).groupBy("doc_id").agg(
        F.count(base_start).alias("n_base"),
        F.min(base_start).cast("long").alias("first_word"),
        F.max(base_start).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    return texts.select("doc_id", F.size("found").cast("long").alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License scan of the whole ``documents`` table."""
    return license_scan(spark.read.parquet(f"{base_dir}/documents.parquet"))
