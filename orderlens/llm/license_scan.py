"""Find licence statements in documents by diagonal voting.

Templates are licence phrases and notices, as words. Every run of three words of a document
is hashed and joined with the places of the same runs in the templates. A copy of a template
shows as many matches on one diagonal (place in the document less place in the template);
words put in or left out move it to a neighbouring diagonal. Matches are counted per
diagonal, and neighbouring diagonals are merged into spans. A span is then verified: around
its strongest diagonal, enough of the template's places must have a match, each counted once
however often its words recur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import lists, map_batches, passes, read, sieve, written
from orderlens.llm.words import grams, hash_words
from orderlens.session import new_run_dir

GRAM = 3

#: Phrases that name a licence by themselves, word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening sentences of common licences, which may be quoted with small changes.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except "
    "in compliance with the License": "apache-2",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This work is licensed under a Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "All rights reserved": "all-rights-reserved",
}

#: Whole short licences.
TEXTS = {
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all copies
    or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
    EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
    PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""": "mit",
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE
    COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
    TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
    EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
    WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""": "bsd",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
    SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
    ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
    DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
    PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
    WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""": "isc",
}


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``text``, ``label`` and whether the words must all match."""
    rows = [(t, name, True) for t, name in PHRASES.items()] + [(t, name, False) for t, name in (NOTICES | TEXTS).items()]
    return spark.createDataFrame(rows, "text string, label string, exact boolean")


def _places(df: DataFrame, flags: np.ndarray | None) -> DataFrame:
    """Per row its words and the places of its word runs, less those the sieve rules out."""
    kind = pa.struct([("at", pa.int64()), ("gram", pa.int64())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_words(batch["text"])
        run, inside = grams(words, GRAM)
        at = np.flatnonzero(inside if flags is None else inside & passes(flags, run))
        row = np.searchsorted(words.start, at, side="right") - 1
        spots = pa.StructArray.from_arrays([pa.array(at - words.start[row]), pa.array(run[at].view(np.int64))], fields=list(kind))
        return pa.record_batch({
            "id": batch["id"], "mark": batch["mark"], "n_words": pa.array(np.diff(words.start)),
            "runs": lists(spots, np.searchsorted(row, np.arange(batch.num_rows + 1))),
        })

    return map_batches(df, work, "id long, mark long, n_words long, runs array<struct<at:long,gram:long>>")


def find_templates(docs: DataFrame, templates: DataFrame, share: float = 0.7, drift: int = 3) -> DataFrame:
    """Find the places of ``templates`` in documents.

    ``docs`` needs ``doc_id`` and ``text``, ``templates`` ``text`` (three words or more),
    ``label`` and ``exact``; other columns are ignored. An exact template must stand word for
    word. Of any other, ``share`` of its different places must match, on diagonals whose
    neighbours are at most ``drift`` words apart, and no further from the strongest of them
    than ``drift`` or a tenth of the template. Returns one row per input row: ``doc_id``,
    ``n_words`` and ``spans``, a sorted list of (``first``, ``label``, ``exact``, ``score``),
    where ``first`` is the word at which the template starts, counted from 0, and ``score``
    the share of its runs found. Null texts have no words. Repeated templates count once.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "templates")
    templates = templates.select("text", "label", "exact").distinct().withColumn("id", F.xxhash64("text", "label", "exact"))
    runs = _places(templates.select("id", F.lit(0).cast("long").alias("mark"), "text"), None)
    model = written(
        runs.join(templates.drop("text"), "id")
        .select("label", "exact", F.col("id").alias("template"), F.size("runs").alias("votes_due"), F.explode("runs").alias("r"))
        .select("label", "exact", "template", "votes_due", F.col("r.at").alias("there"), F.col("r.gram").alias("gram")),
        f"{folder}/templates",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("mark"), "text")
    scanned = written(_places(texts, sieve(model, "gram")), f"{folder}/documents")
    row = ["id", "mark"]
    votes = (
        scanned.select(*row, F.explode("runs").alias("r"))
        .join(model, F.col("r.gram") == F.col("gram"))
        .groupBy(*row, "template", "label", "exact", "votes_due", (F.col("r.at") - F.col("there")).alias("diagonal"))
        .agg(F.collect_set("there").alias("places"))
        .withColumn("votes", F.size("places"))
    )
    # Neighbouring diagonals of one template form one span; exact templates use only their own.
    order = Window.partitionBy(*row, "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(order)
    begins = F.when(F.col("exact") | step.isNull() | (step > drift), 1).otherwise(0)
    votes = votes.withColumn("begins", begins).withColumn("span", F.sum("begins").over(order))
    strongest = F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).over(Window.partitionBy(*row, "template", "span"))
    near = F.abs(F.col("diagonal") - F.col("strongest")) <= F.greatest(F.lit(drift), F.col("votes_due") / 10)
    spans = (
        votes.withColumn("strongest", strongest).where(near)
        .groupBy(*row, "template", "span", "label", "exact", "votes_due")
        .agg(
            F.min_by("diagonal", F.array_min("places")).alias("first"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"),
        )
        .withColumn("score", F.col("votes") / F.col("votes_due"))
        .where(F.when(F.col("exact"), F.col("votes") == F.col("votes_due")).otherwise(F.col("score") >= share))
        .groupBy(*row).agg(F.sort_array(F.collect_set(F.struct(
            F.greatest("first", F.lit(0).cast("long")).alias("first"), "label", "exact", "score"
        ))).alias("spans"))
        .select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), "spans")
    )
    kind = "array<struct<first:bigint,label:string,exact:boolean,score:double>>"
    return scanned.join(spans, scanned.id.eqNullSafe(spans["_id"]) & (scanned.mark == spans["_mark"]), "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("spans", F.array().cast(kind)).alias("spans")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that the texts of ``documents`` name: exact phrases, and all labels found."""
    found = find_templates(read(spark, folder, "documents"), license_templates(spark))
    exact = F.filter("spans", lambda s: s["exact"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(exact, lambda s: s["first"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(exact).alias("base_labels"), names("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )
