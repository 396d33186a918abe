"""Find licence texts inside documents by comparing them with templates.

Texts and templates are normalised to words and compared by the Dice coefficient
over their word bigrams. A match shares at least two thirds of a template's
bigrams at the usual threshold, so a document that lacks too many of the rarest
can't hold one, and most documents end there. In the others, every line, block and
whole text of a fitting size is compared, and every window of a template's length.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stash


NOTICES = {
    "mit": "Released under the MIT License.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "shall be included in all copies or substantial portions of the Software."
    ),
}
"""Short notices and the granting clauses of common licences."""

GNU_HEADER = (
    "{what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software "
    "Foundation, either version {version} of the License, or (at your option) any later version. {what} is distributed in the hope that it will be "
    "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} "
    "for more details. You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
)

HEADERS = {
    "apache-2.0-header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may '
        "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See '
        "the License for the specific language governing permissions and limitations under the License."
    ),
    "mpl-2.0-header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "gpl-2.0-header": GNU_HEADER.format(what="This program", name="General Public License", version="2"),
    "gpl-3.0-header": GNU_HEADER.format(what="This program", name="General Public License", version="3"),
    "lgpl-2.1-header": GNU_HEADER.format(what="This library", name="Lesser General Public License", version="2.1"),
    "lgpl-3.0-header": GNU_HEADER.format(what="This library", name="Lesser General Public License", version="3"),
    "agpl-3.0-header": GNU_HEADER.format(what="This program", name="Affero General Public License", version="3"),
}
"""What the licences ask to be put at the top of a file."""


def notice_templates(spark: SparkSession) -> DataFrame:
    """Short notices, file headers and, from the folder ``licenses``, full texts."""
    full = {f"{path.stem}-text": path.read_text(encoding="utf-8") for path in sorted(Path(__file__).with_name("licenses").glob("*.txt"))}
    return spark.createDataFrame(list((NOTICES | HEADERS | full).items()), "license string, text string")


def normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(text: Column) -> Column:
    """Pairs of neighbouring words in order, as structs of a 64-bit hash and a length."""

    def pairs(words: Column) -> Column:
        follow = F.slice(words, F.lit(2), F.size(words))
        return F.zip_with(F.slice(words, F.lit(1), F.size(follow)), follow, lambda a, b: F.struct(F.xxhash64(a, b).alias("gram"), (F.length(a) + F.length(b)).alias("letters")))

    # the lambda binds the words, which would otherwise be split anew for every mention
    return F.get(F.transform(F.array(normal_words(text)), pairs), 0)


def _hashes(text: Column) -> Column:
    return F.transform(bigrams(text), lambda p: p["gram"])


def _candidates(docs: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """Documents that may hold a template: ``doc_id`` and ``licenses``.

    A match lacks at most ``spare`` of a template's bigrams. Of any more than that,
    here the longest and thus rarest, a document must have the rest.
    """
    spare = F.col("n") - F.ceil(F.col("n") * (threshold / (2 - threshold)) - 1e-9)
    in_order = Window.partitionBy("license").orderBy(F.desc("letters"), "gram")
    ranked = grams.select("license", "gram", spare.alias("spare"), F.row_number().over(in_order).alias("rank"), F.count(F.lit(1)).over(Window.partitionBy("license")).alias("different"))
    taken = F.least("different", F.col("spare") + 1 + F.floor(F.greatest(F.col("different") - F.col("spare"), F.lit(0)) / 2))
    rare = stash(ranked.filter(F.col("rank") <= taken).select("license", "gram", F.greatest(taken - F.col("spare"), F.lit(1)).alias("needed")), "license-rare-bigrams")
    each = docs.select("doc_id", F.explode(F.array_distinct(_hashes(F.col("text")))).alias("gram"))
    held = each.join(F.broadcast(rare), "gram").groupBy("doc_id", "license").agg(F.count(F.lit(1)).alias("held"), F.first("needed").alias("needed"))
    return stash(held.filter(F.col("held") >= F.col("needed")).groupBy("doc_id").agg(F.collect_list("license").alias("licenses")), "license-candidates")


def _best_windows(hits: DataFrame, threshold: float) -> DataFrame:
    """Most bigrams that a window of ``length`` shares with a template, and where.

    The i-th occurrence of a bigram that the template has ``times`` times counts in
    every window that holds it but not the occurrence ``times`` before. These are
    neighbouring windows, so a running sum over their ends gives all counts.
    """
    keys = ["row", "part", "license", "length"]
    placed = hits.groupBy(*keys, "n", "gram", "times").agg(F.sort_array(F.collect_list("at")).alias("places"))

    def ends(at: Column, i: Column) -> Column:
        before = F.when(i >= F.col("times"), F.get("places", i - F.col("times"))).otherwise(-(2**30))
        return F.array(F.struct((F.greatest(before, at - F.col("length")) + 1).alias("start"), F.lit(1).alias("change")), F.struct((at + 1).alias("start"), F.lit(-1).alias("change")))

    turns = placed.select(*keys, "n", F.explode(F.flatten(F.transform("places", ends))).alias("turn"))
    summed = turns.groupBy(*keys, "n").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    enough = (F.col("length") + F.col("n")) * (threshold / 2) - 1e-9
    zero = F.struct(F.lit(0).alias("now"), F.lit(0).alias("shared"), F.lit(0).alias("start"), F.lit(0).alias("places"), F.lit(-(2**30)).alias("free"))

    def step(acc: Column, turn: Column) -> Column:
        now = acc["now"] + turn["change"]
        new = (now >= enough) & (turn["start"] >= acc["free"])
        return F.struct(
            now.alias("now"), F.greatest(now, acc["shared"]).alias("shared"), F.when(now > acc["shared"], turn["start"]).otherwise(acc["start"]).alias("start"),
            (acc["places"] + new.cast("int")).alias("places"), F.when(new, turn["start"] + F.col("length")).otherwise(acc["free"]).alias("free"),
        )

    return summed.select(*keys, "n", F.aggregate("turns", zero, step).alias("best"))


def scan_licenses(docs: DataFrame, templates: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Licences found in each document: ``doc_id``, ``license``, ``dice``, ``passages``.

    Every line is a passage, every block between blank lines, the whole text, and
    every window of a template's length. ``dice`` is the best match and ``passages``
    the number of separate ones. Repeated bigrams count as often as both sides have
    them. Where several templates match the same words, such as two versions of one
    licence, only the best is named. Documents without a match have no row; null and
    empty texts never have one. ``templates`` has ``license`` (unique) and ``text``;
    templates of fewer than two words are ignored.
    """
    pairs = templates.select("license", bigrams(F.col("text")).alias("pairs")).filter(F.size("pairs") > 0)
    each = pairs.select("license", F.size("pairs").alias("n"), F.inline("pairs"))
    grams = stash(each.groupBy("license", "n", "gram").agg(F.max("letters").alias("letters"), F.count(F.lit(1)).cast("int").alias("times")), "license-bigrams")
    sizes = grams.select("license", "n").distinct()
    text = F.col("text")
    parts = F.concat(F.array(text), F.array_except(F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n"))), F.array(text)))
    held = docs.select("doc_id", "text").join(_candidates(docs, grams, threshold), "doc_id")
    rows = stash(held.select(F.monotonically_increasing_id().alias("row"), "doc_id", "licenses", F.transform(parts, _hashes).alias("parts")), "license-passages")
    passages = rows.select("row", "licenses", F.posexplode("parts").alias("part", "grams")).filter(F.size("grams") > 0)
    sized = passages.select("row", "part", "grams", F.size("grams").alias("size"), F.explode("licenses").alias("license")).join(F.broadcast(sizes), "license")
    fits = F.col("size").between(F.ceil(F.col("n") * (threshold / (2 - threshold)) - 1e-9), F.floor(F.col("n") * ((2 - threshold) / threshold) + 1e-9))
    # the whole text, part 0, is also searched by windows of the template's length
    lengths = F.array_distinct(F.concat(F.when(F.col("part") == 0, F.array("n")).otherwise(F.array().cast("array<int>")), F.when(fits, F.array("size")).otherwise(F.array().cast("array<int>"))))
    compared = sized.select("row", "part", "license", "grams", F.explode(lengths).alias("length")).select("row", "part", "license", "length", F.posexplode("grams").alias("at", "gram"))
    best = _best_windows(compared.join(F.broadcast(grams.drop("letters")), ["license", "gram"]), threshold)
    scored = best.select("row", "part", "license", "length", "n", (2.0 * F.col("best.shared") / (F.col("length") + F.col("n"))).alias("dice"), "best.start", "best.places")
    window = (F.col("part") == 0) & (F.col("length") == F.col("n"))
    matched = scored.groupBy("row", "license").agg(
        F.max("dice").alias("dice"), F.greatest(F.coalesce(F.sum(F.when(window, F.col("places"))), F.lit(0)), F.count_if(~window & (F.col("dice") >= threshold))).alias("passages"),
        F.max(F.when(window, F.col("start"))).alias("start"), F.max("n").alias("n"),
    ).filter(F.col("dice") >= threshold)
    rivals = matched.groupBy("row").agg(F.collect_list(F.struct("license", "dice", "passages", "start", "n")).alias("all"))

    def beaten(m: Column) -> Column:
        def by(o: Column) -> Column:
            common = F.least(m["start"] + m["n"], o["start"] + o["n"]) - F.greatest(m["start"], o["start"])
            return (o["dice"] > m["dice"]) & (2 * common > F.greatest(m["n"], o["n"]))

        return F.exists("all", by)

    named = rivals.select("row", F.inline(F.filter("all", lambda m: ~beaten(m))))
    return named.join(rows.select("row", "doc_id"), "row").groupBy("doc_id", "license").agg(F.max("dice").alias("dice"), F.sum("passages").alias("passages"))
