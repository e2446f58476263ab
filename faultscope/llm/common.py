"""Helpers shared by the text operators: table reading, word splitting, folds and bounded samples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.sources.tables import table_path

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def free_names(taken: Iterable[str], *stems: str) -> list[str]:
    """Column names made from ``stems`` that clash with none of ``taken`` (compared without case)."""
    used, names = {name.lower() for name in taken}, []
    for stem in stems:
        name = stem
        while name.lower() in used:
            name = f"_{name}"
        used.add(name.lower())
        names.append(name)
    return names


def words(text: Column | str) -> Column:
    """The words of a text: maximal runs of characters other than ``WORD_SPACE``; NULL for a NULL text."""
    spaced = F.col(text) if isinstance(text, str) else text
    for character in WORD_SPACE[1:]:
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: CRC-32 of its ID as text is divisible by 5.

    A document without an ID counts as held out, so nothing is learned from it.
    """
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(True))


def sample_per_class(examples: DataFrame, class_col: str, id_col: str, per_class: int) -> DataFrame:
    """At most ``per_class`` IDs of each class, those with the smallest ID hashes, so reruns agree.

    ``examples`` holds (id, class); the result adds ``weight``, the number of examples of the
    class that each sampled one stands for.
    """
    ranked = examples.select(F.col(id_col).alias("id"), F.col(class_col).alias("class")).withColumn(
        "key", F.xxhash64("id"))
    sizes = ranked.groupBy("class").agg(F.count("*").alias("members"))
    order = Window.partitionBy("class").orderBy("key", "id")
    chosen = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_class)
    return chosen.join(sizes, "class").select(
        "id", "class", (F.col("members") / F.least(F.col("members"), F.lit(per_class))).alias("weight"))


def byte_pieces(texts: Iterable[str | None], most: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """UTF-8 texts (NULL as empty) in order, in groups of about ``most`` bytes: (row numbers, texts).

    A text longer than ``most`` forms a group of its own.
    """
    rows, group, size = [], [], 0
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if rows and size + len(data) > most:
            yield rows, group
            rows, group, size = [], [], 0
        rows.append(row)
        group.append(data)
        size += len(data)
    if rows:
        yield rows, group
