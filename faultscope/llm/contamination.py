"""Benchmark decontamination by templates.

Numbers, names and units in a text are replaced with typed placeholders, so a question keeps its
template when its figures or people are exchanged. Windows of words and of template words are joined by
hash with those of the benchmark items. Windows with the item's own words count as they are. Where
placeholders hide other values than the item's, the values must replace each other consistently over all
such windows of the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.common import free_names, read_table, words
from faultscope.session import cut_lineage

# Units of measurement and currency that may follow a number.
UNITS = ["mm", "cm", "m", "km", "g", "kg", "t", "ml", "l", "s", "min", "h", "kmh", "mph", "w", "kw", "v", "a", "hz",
         "inch", "inches", "feet", "miles", "pounds", "meters", "metres", "kilometers", "kilometres", "grams", "kilograms",
         "liters", "litres", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "dollars", "euros",
         "cents"]
WINDOW = 8
# A window matches by its template with this many words that are no placeholders, or lists of names and figures
# would match. With fewer, it matches by its words.
LITERALS = 5
# Tables of short rows (benchmark windows, IDs with a hit) are broadcast up to this many rows and shuffled beyond.
BROADCAST_ROWS = 1_000_000


def with_template(texts: DataFrame) -> DataFrame:
    """Add ``tokens``, ``bare`` (lower case, no edge punctuation) and ``template`` to texts (..., content).

    In the template, ``<n>`` stands for a word that starts with a digit, ``<u>`` for a unit after one, and
    ``<c>`` for a name, a capitalised word inside a sentence. Other words stand for themselves.
    """
    edge = F.lit(".,;:!?\"'()[]")
    digit = lambda word: F.substring(word, 1, 1).between("0", "9")

    def typed(word: Column, i: Column) -> Column:
        before, token = F.get("bare", i - 1), F.get("tokens", i)
        start = F.substring(F.btrim(token, edge), 1, 2)
        name = (F.substring(start, 1, 1) != F.substring(word, 1, 1)) & (F.substring(start, 2, 1) == F.substring(word, 2, 1))
        inside = ~F.substring(F.get("tokens", i - 1), -1, 1).isin(".", "!", "?", ":")
        return (F.when(digit(word), "<n>").when(word.isin(UNITS) & F.coalesce(digit(before), F.lit(False)), "<u>")
                .when(name & F.coalesce(inside, F.lit(False)), "<c>").otherwise(word))

    return (texts.withColumn("tokens", words("content"))
            .withColumn("bare", F.transform("tokens", lambda word: F.lower(F.btrim(word, edge))))
            .withColumn("template", F.transform("bare", typed)))


def with_windows(texts: DataFrame) -> DataFrame:
    """One row for every window, with its place ``at``, counted in words from 1, and ``hashes`` (template, bare).

    Short texts give no rows by a NULL array: a filter on their length would be moved below the
    template and compute it again for every word.
    """
    places = F.sequence(F.lit(1), F.size("template") - WINDOW + 1)
    part = lambda name: F.xxhash64(F.slice(name, F.col("at"), WINDOW)).alias(name)
    return (texts.withColumn("at", F.explode(F.when(F.size("template") >= WINDOW, places)))
            .withColumn("hashes", F.struct(part("template"), part("bare"))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc, version, item, windows): the benchmark items found in each document.

    ``version`` is the text's hash, so rows that repeat an ID are told apart by their text and equal rows are found
    once. Documents are searched at every word, which finds every shared passage of eight words or more, wherever it
    stands. Texts of fewer than eight words, empty and NULL ones match nothing.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("content"))
    items = with_template(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("content")))
    literal = F.size(F.filter(F.slice("template", F.col("at"), WINDOW), lambda word: ~word.startswith("<")))
    both = F.array_distinct(F.array("hashes.template", "hashes.bare"))
    asked = cut_lineage(with_windows(items).select(
        "item", F.col("at").alias("item_at"), F.slice("bare", F.col("at"), WINDOW).alias("item_words"),
        F.explode(F.when(literal >= LITERALS, both).otherwise(F.array("hashes.bare"))).alias("hash")))
    small = asked.count() <= BROADCAST_ROWS
    found = with_windows(with_template(texts).select("doc", "version", "bare", "template")).select(
        "doc", "version", "at", F.explode(both).alias("hash"))
    hits = cut_lineage(found.join(F.broadcast(asked) if small else asked, "hash").drop("hash"))

    # The values behind the placeholders are read again from the few texts with a hit.
    hit_docs = hits.select(F.col("doc").alias("hit_doc"), F.col("version").alias("hit_version")).distinct()
    hit_docs = F.broadcast(hit_docs) if hits.count() <= BROADCAST_ROWS else hit_docs
    same = F.col("doc").eqNullSafe(F.col("hit_doc")) & (F.col("version") == F.col("hit_version"))
    matched = with_template(texts.join(hit_docs, same, "left_semi").dropDuplicates(["doc", "version"]))
    matched = matched.select(F.col("doc").alias("hit_doc"), F.col("version").alias("hit_version"), "bare", "template")
    pairs = F.arrays_zip(F.slice("template", F.col("at"), WINDOW).alias("kind"), F.col("item_words").alias("ours"),
                         F.slice("bare", F.col("at"), WINDOW).alias("theirs"))
    # Windows with the item's own words have no slots to compare.
    equal = F.slice("bare", F.col("at"), WINDOW) == F.col("item_words")
    slots = hits.join(matched, same).select("doc", "version", "item", (F.col("at") - F.col("item_at")).alias("shift"), "at",
                                            equal.alias("equal"), F.explode_outer(F.filter(
                                                pairs, lambda p: ~equal & p["kind"].startswith("<"))).alias("slot"))
    # Among the other windows of one alignment of text and item, a value of the item always becomes the same value.
    alignment = ["doc", "version", "item", "shift", "equal"]
    values = slots.groupBy(*alignment, "slot.kind", "slot.ours").agg(
        F.min("slot.theirs").alias("least"), F.max("slot.theirs").alias("most"), F.collect_set("at").alias("windows"))
    return (values.groupBy(*alignment).agg(F.bool_and(F.col("least").eqNullSafe(F.col("most"))).alias("consistent"),
                                           F.size(F.array_distinct(F.flatten(F.collect_list("windows")))).alias("windows"))
            .filter("consistent").groupBy("doc", "version", "item").agg(F.sum("windows").alias("windows")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a passage of a benchmark item, as ``find_leaks`` defines it."""
    doc, version = free_names(docs.columns, "_doc", "_version")
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(F.col("doc").alias(doc), F.col("version").alias(version))
    return docs.join(leaks, F.col(id_col).eqNullSafe(F.col(doc)) & (F.xxhash64(text_col) == F.col(version)), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the items and the windows matched."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.groupBy(F.col("doc").alias("doc_id")).agg(
        F.array_join(F.sort_array(F.collect_set(F.col("item").cast("string"))), ",").alias("items"),
        F.sum("windows").alias("matched_windows"))
