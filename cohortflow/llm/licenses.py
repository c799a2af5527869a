"""Licence notices found by the Dice coefficient over word bigrams.

Texts are normalised (lower case, words only), and windows of words are compared
with templates wherever a notice stands: on its own line, inside a sentence or
wrapped over many lines.  A window and a template of a and b bigrams share at most
the smaller number, so their coefficient 2 * shared / (a + b) can reach the limit
only if a and b are close and most of the template's bigrams are there.  A few
bigrams of each template thus suffice to find every text worth comparing, and only
windows that begin and end with a bigram of the template can be the best.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DICE = 0.8

# Common notices and grants by SPDX licence identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def normalised(text: Column) -> Column:
    """Lower-case words separated by single blanks."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def bigrams(words: Column) -> Column:
    """The neighbouring pairs of an array of words, in their order."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def template_bigrams(spark: SparkSession, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> list[list[str]]:
    """The distinct bigrams of every template."""
    notices = F.array(*[F.lit(notice) for _, notice in templates])
    known = F.transform(notices, lambda notice: F.array_distinct(bigrams(F.split(normalised(notice), " "))))
    return spark.range(1).select(known).first()[0]


def best_windows(pairs: Column, template: Column, min_dice: float, longest: int) -> Column:
    """From each bigram of the template in ``pairs``, the window of at most
    ``longest`` bigrams that is most like it, if it reaches the limit."""
    starts = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda at: F.array_contains(template["known"], F.element_at(pairs, at)))
    ahead = F.transform(starts, lambda at: F.struct(at.alias("first"), F.slice(pairs, at, longest).alias("ahead")))
    # the n-th distinct bigram ends the shortest window with n of them
    ahead = F.transform(ahead, lambda w: F.struct(w["first"], w["ahead"], F.slice(F.array_distinct(w["ahead"]), 1, template["most"]).alias("distinct")))

    def best(w: Column) -> Column:
        shared = F.filter(F.sequence(F.lit(1), F.size(w["distinct"])), lambda n: F.array_contains(template["known"], F.element_at(w["distinct"], n)))
        return F.array_max(F.transform(shared, lambda n, before: F.struct((2 * (before + 1) / (n + F.size(template["known"]))).alias("dice"), n.alias("n"))))

    ranked = F.transform(ahead, lambda w: F.struct(w["first"], w["ahead"], w["distinct"], best(w).alias("best")))
    return F.transform(
        F.filter(ranked, lambda w: w["best"]["dice"] >= min_dice),
        lambda w: F.struct(
            w["best"]["dice"].alias("dice"),
            w["best"]["n"].alias("n"),
            (-template["number"]).alias("order"),
            template["license"].alias("license"),
            w["first"].alias("first"),
            (w["first"] + F.array_position(w["ahead"], F.element_at(w["distinct"], w["best"]["n"])).cast("int") - 1).alias("last"),
        ),
    )


def license_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_dice: float = MIN_DICE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and passage that match a licence: ``(id_col, license,
    dice, passage)``.

    A passage is the window of words most like a template; of overlapping ones the
    best stays, then the longest, then that of the first template.  Repeated
    passages and repeated rows count once.  Texts without a notice, empty and NULL
    texts give no row; other columns are not read.
    """
    sizes = [max(1, len(notice.split())) for _, notice in templates]
    longest = math.ceil(2 * max(sizes) * (2 - min_dice) / min_dice)  # words: punctuation may split one in two
    listed, marks = [], set()
    for number, ((name, _), known) in enumerate(zip(templates, template_bigrams(docs.sparkSession, templates))):
        least = max(1, math.ceil(len(known) * min_dice / (2 - min_dice) - 1e-9))
        most = math.floor(len(known) * (2 - min_dice) / min_dice + 1e-9)
        # a match lacks too few bigrams to be without all of these; long words are rare
        marks.update(sorted(known, key=len, reverse=True)[: len(known) - least + 1])
        fields = {"number": F.lit(number), "license": F.lit(name), "known": F.array(*map(F.lit, known)), "least": F.lit(least), "most": F.lit(most)}
        listed.append(F.struct(*[value.alias(field) for field, value in fields.items()]))
    marked = docs.select(F.col(id_col), normalised(F.col(text_col)).alias("text")).where(F.col("text").rlike(rf"(?:^| )(?:{'|'.join(sorted(marks))})(?: |$)"))
    rows = marked.select(id_col, F.split("text", " ").alias("words")).withColumn("pairs", bigrams(F.col("words")))
    likely = F.filter(F.array(*listed), lambda t: F.size(F.array_intersect(t["known"], F.col("pairs"))) >= t["least"])
    found = F.sort_array(F.flatten(F.transform(likely, lambda t: best_windows(F.col("pairs"), t, min_dice, longest))), asc=False)
    apart = F.aggregate(
        found,
        F.array().cast("array<struct<dice:double,n:int,order:int,license:string,first:int,last:int>>"),
        lambda kept, w: F.when(F.exists(kept, lambda k: (k["first"] <= w["last"]) & (w["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(w))),
    )
    passages = F.transform(apart, lambda w: F.struct(w["license"].alias("license"), w["dice"].alias("dice"), w["order"].alias("order"), F.array_join(F.slice(F.col("words"), w["first"], w["last"] - w["first"] + 2), " ").alias("passage")))
    scored = rows.select(id_col, F.explode(passages).alias("found")).select(id_col, "found.*")
    best = F.max_by(F.struct("license", "dice"), F.struct("dice", "order"))
    return scored.groupBy(id_col, "passage").agg(best.alias("best")).select(id_col, "best.*", "passage")
