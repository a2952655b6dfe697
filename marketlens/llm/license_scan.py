"""License mentions and notices, found by votes on diagonals.

Every run of k words in a text is hashed and joined to the places where the
same run stands in a template. A match at word w of the text and word t of
the template votes for the diagonal w - t: an unaltered copy of the template
puts all its votes on one diagonal, an edited copy on a few neighbouring
ones. Neighbouring diagonals are merged and the span counts as found when the
matching runs hold enough of the template's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license; every word must match, in order.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Openings of the licenses' own notices; edited copies count too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file "
    "except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms "
    "of the gnu general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by": "cc",
    "licensed under a creative commons attribution": "cc",
}

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_RUN, NOTICE_RUN = 2, 4


def license_words(text: Column) -> Column:
    """Letters-and-digits words; every character beyond ASCII belongs to a word.

    ``lower`` also folds letters beyond ASCII. That moves no word boundary and
    cannot create an ASCII word of the templates above.
    """
    return F.filter(F.split(F.lower(text), SEPARATORS), lambda w: w != "")


def _pair_hashes(items: Column, step: int) -> Column:
    """Hash of every item with the item ``step`` places on."""
    shifted = F.slice(items, F.lit(step + 1), F.greatest(F.size(items) - step, F.lit(0)))
    heads = F.slice(items, F.lit(1), F.greatest(F.size(items) - step, F.lit(0)))
    return F.zip_with(heads, shifted, lambda a, b: F.xxhash64(a, b))


def _runs(words: Column, run: int) -> Column:
    pairs = _pair_hashes(words, 1)
    return pairs if run == PHRASE_RUN else _pair_hashes(pairs, 2)


def _template_index(spark: SparkSession, templates: list[tuple[str, str, int]]) -> DataFrame:
    """Where each run of words stands: hash, template, place, runs, label, run."""
    texts = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)],
                                  "template int, words string, label string, run int")
    words = F.split("words", " ")
    hashes = F.when(F.col("run") == PHRASE_RUN, _runs(words, PHRASE_RUN)).otherwise(
        _runs(words, NOTICE_RUN))
    return (texts.withColumn("hashes", hashes)
            .select("template", "label", "run", F.size("hashes").alias("runs"),
                    F.posexplode("hashes").alias("place", "hash")))


def _hits(words: Column, run: int, wanted: list[int]) -> Column:
    """Places and hashes of the runs that stand in some template."""
    return F.filter(F.transform(_runs(words, run), lambda h, i: F.when(
        h.isin(wanted), F.struct(i.alias("word"), h.alias("hash")))), lambda x: x.isNotNull())


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None, min_cover: float = 0.6,
                  max_drift: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices of every text.

    A phrase (two words or more) is found where all its words stand in a row.
    A notice (four words or more) is found when at least ``min_cover`` of its
    words lie in runs that vote for diagonals at most ``max_drift`` words
    apart. One run alone is enough only for a notice of four words.
    A null or empty text has no words and no labels. Rows repeated whole get
    equal results; rows that share an id but not the text are judged apart.
    Other columns are ignored.

    Runs are compared by 64-bit hashes, so a false match needs a collision
    with one of the few hundred template runs.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (smallest and largest start of a phrase, from 0, null without
    one), base_labels and labels (sorted, comma-joined; labels adds notices)
    and score (best cover of any template, 0 without one).
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        license_words(text).alias("words"))
    document = ["doc_id", "text_key"]

    templates = ([(t, label, PHRASE_RUN) for t, label in phrases.items()]
                 + [(t, label, NOTICE_RUN) for t, label in notices.items()])
    index = _template_index(docs.sparkSession, templates)
    wanted = [r.hash for r in index.select("hash").distinct().collect()]
    hits = F.concat(_hits(F.col("words"), PHRASE_RUN, wanted),
                    _hits(F.col("words"), NOTICE_RUN, wanted))
    votes = (texts.select(*document, F.explode(hits).alias("hit"))
             .select(*document, "hit.word", "hit.hash")
             .join(F.broadcast(index), "hash")
             .select(*document, "template", "label", "run", "runs", "place",
                     (F.col("word") - F.col("place")).alias("diagonal")).distinct())

    # Phrases keep every diagonal apart; notices merge neighbouring ones.
    phrase = F.col("run") == PHRASE_RUN
    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(along)
    spans = (votes.withColumn("new", F.when(step <= F.when(phrase, 0).otherwise(max_drift), 0)
                              .otherwise(1))
             .withColumn("band", F.sum("new").over(along))
             .groupBy(*document, "template", "label", "run", "runs", "band")
             .agg(F.collect_set("place").alias("places"),
                  F.min("diagonal").cast("long").alias("start"))
             .withColumn("cover", F.size(F.array_distinct(F.flatten(F.transform(
                 "places", lambda p: F.sequence(p, p + F.col("run") - 1)))))
                 / (F.col("runs") + F.col("run") - 1))
             .where((F.col("cover") >= F.when(phrase, 1.0).otherwise(min_cover))
                    & (F.size("places") >= F.least(F.lit(2), "runs"))))

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    found = spans.groupBy(*document).agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("cover").alias("score"))
    rows = texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["text_key"] == found["text_key"])
    return rows.join(found, same, "left").select(
        rows["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word",
        "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
