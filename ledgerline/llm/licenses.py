"""License notices in documents, by phrase and by similarity to known notices.

Phrases are looked up word by word.  Notices that are worded a little
differently are found by an exact set-similarity join of the texts with the known
notices: a run of words matches if it holds at least ``threshold`` of a notice's
distinct words, among them those that name the license, and is hardly longer than
the notice.  Line breaks don't matter, as most notices are wrapped.  Every match
holds one of a few words of its notice, the rarest ones or a naming one, so only
the surroundings of these words are compared.  A match is found from its rarest
word, so enough of its other words must come after that one in order of rarity.
Long texts are looked through in pieces that overlap by the longest notice.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What stands between words: ASCII characters but for digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Common notices, the license each stands for, and the words that tell it from others.
NOTICES = [
    ("released under the mit license", "mit", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", ""),
    ("licensed under the apache license version 2 0", "apache-2", "apache 2"),
    ("licensed under cc by nc 4 0", "cc-by-nc", "cc nc"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3", "gnu 3"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl", "gnu"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", ""),
    ("all rights reserved", "all-rights-reserved", ""),
]


#: Words of a text that are looked through at once.
PIECE = 1_024


def words_of(text: Column) -> Column:
    """The text's words, A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def phrase_places(words: Column, joined: Column, phrase: str) -> Column:
    """First word numbers of all places where the phrase's words stand together.

    ``joined`` holds the words with a space around each; only texts that
    contain the phrase at all are searched word by word.
    """
    wanted = phrase.split(" ")

    def here(i: Column) -> Column:
        found = F.get(words, i) == wanted[0]
        for k, word in enumerate(wanted[1:], 1):
            found = found & (F.get(words, i + k) == word)
        return F.coalesce(found, F.lit(False))

    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)
    return F.when(joined.contains(f" {phrase} "), places).otherwise(F.array().cast("array<int>"))


def notice_matches(texts: DataFrame, notices: Sequence[tuple[str, str, str]], threshold: float) -> DataFrame:
    """The places in texts that hold a notice, with its ``label`` and the ``share`` of its words there.

    ``texts`` has a column ``words``; its other columns stay.  A notice of n words
    must stand within n / ``threshold`` words, rounded up.  A place may be
    returned several times, equal places of a piece of text once.  The driver gets a count for each word of the notices.
    """
    spark = texts.sparkSession
    vocabulary = sorted({word for text, _, _ in notices for word in text.split(" ")})
    known = texts.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word"))
    counts = dict(map(tuple, known.groupBy("word").count().collect()))

    index = []
    for text, label, names in notices:
        own = sorted(set(text.split(" ")), key=lambda w: (counts.get(w, 0), w))
        least = math.ceil(threshold * len(own) - 1e-9)
        span = math.ceil(len(text.split(" ")) / threshold - 1e-9)
        needed = [w for w in own if w in names.split(" ")]
        first = [(needed[0], own)] if needed else [(own[i], own[i:]) for i in range(len(own) - least + 1)]
        index += [(word, label, own, rest, needed, least, span) for word, rest in first]
    rare, longest = sorted({x[0] for x in index}), max(x[-1] for x in index)
    index = spark.createDataFrame(index, "word string, label string, own array<string>, rest array<string>, needed array<string>, least int, span int")

    def piece(start: Column) -> Column:
        """The words from ``start`` on with the longest span around them, and where ``start`` is among these."""
        lead = F.least(start, F.lit(longest - 1))
        return F.struct(lead.alias("lead"), F.slice("words", start - lead + 1, lead + PIECE + longest - 1).alias("words"))

    has_rare = F.arrays_overlap("words", F.lit(rare))
    pieces = F.transform(F.sequence(F.lit(0), F.size("words") - 1, F.lit(PIECE)), piece)
    texts = texts.where(has_rare).withColumn("piece", F.explode(pieces)).drop("words").select("*", "piece.*").drop("piece")

    # The words up to the longest span before and after each rare word; ``at`` is its number among them.
    last = F.least(F.col("lead") + PIECE, F.size("words")) - 1
    places = F.filter(F.sequence("lead", last), lambda i: F.get("words", i).isin(rare))
    around = F.transform(places, lambda i: F.struct(
        F.get("words", i).alias("word"), F.least(i, F.lit(longest - 1)).alias("at"),
        F.slice("words", F.greatest(i - longest + 2, F.lit(1)), F.lit(2 * longest - 1)).alias("around")))
    near = texts.where(has_rare).withColumn("place", F.explode(F.array_distinct(around))).drop("words", "lead")
    near = near.select("*", "place.*").drop("place").join(F.broadcast(index), "word").where(
        F.size(F.array_intersect("around", "rest")) >= F.col("least"))

    def shared(start: Column) -> Column:
        run = F.slice("around", start + 1, F.col("span"))
        return F.when(F.size(F.array_except("needed", run)) == 0, F.size(F.array_intersect("own", run))).otherwise(0)

    starts = F.sequence(F.greatest(F.col("at") - F.col("span") + 1, F.lit(0)), "at")
    near = near.withColumn("shared", F.array_max(F.transform(starts, shared))).where("shared >= least")
    return near.withColumn("share", F.col("shared") / F.size("own")).drop(
        "word", "at", "around", "own", "rest", "needed", "least", "span", "shared")


def scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str, str]] = tuple(NOTICES),
         threshold: float = 0.8) -> DataFrame:
    """License phrases and notices of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, else
    null), ``base_labels``, ``labels`` (those of similar notices too; both
    sorted and joined by commas) and ``score``: 1 with a phrase, else the
    largest share of a notice that stands together, else 0.  A null text has no
    words; every row of ``docs`` gives one row, equal rows equal ones.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = F.xxhash64("doc_id", "text").alias("key")
    words = docs.select("doc_id", key, words_of(F.col("text")).alias("words"))
    similar = notice_matches(words, notices, threshold).groupBy("doc_id", "key").agg(
        F.collect_set("label").alias("similar"), F.max("share").alias("share")
    ).withColumnRenamed("doc_id", "same_id")

    joined = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    places = words.select("doc_id", "key", F.size("words").cast("long").alias("n_words"), *[
        phrase_places(F.col("words"), joined, phrase).alias(f"places_{i}") for i, phrase in enumerate(phrases)])
    columns = [F.col(f"places_{i}") for i in range(len(phrases))]
    labels = [F.when(F.size(c) > 0, F.lit(label)) for c, label in zip(columns, phrases.values(), strict=True)]
    found = places.select("doc_id", "key", "n_words", F.concat(*columns).alias("places"),
                          F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base"))
    both = found.join(similar, (found["key"] == similar["key"]) & found["doc_id"].eqNullSafe(similar["same_id"]), "left")
    none = F.array().cast("array<string>")
    return both.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("similar", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document, with a match threshold of 0.8."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
