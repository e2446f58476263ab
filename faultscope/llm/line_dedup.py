"""Removal of repeated passages by overlapping windows of three lines.

Every three consecutive lines of every document are hashed, and a shorter document as a whole. Blank lines
do not count. A window that occurs more than once keeps its first occurrence; the lines that later
occurrences cover, blank ones between them included, are merged and removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.common import free_names, read_table

WINDOW = 3


def line_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(a, b, at): each window's 128-bit hash and its place (document, text hash, first and last line).

    White space around lines and blank lines do not count, so a heading between blank lines is no passage. A
    text of fewer than three other lines is one window.
    """
    lines = F.transform(F.split(text_col, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c")))
    placed = F.filter(F.transform(lines, lambda line, i: F.struct(line.alias("text"), i.alias("line"))), lambda x: x["text"] != "")
    hashed = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), F.transform(
        placed, lambda x: F.struct(F.xxhash64(x["text"]).alias("a"), F.xxhash64(F.lit(1), x["text"]).alias("b"), x["line"].alias("line"))
    ).alias("lines"))
    count = F.greatest(F.size("lines") - WINDOW + 1, F.least(F.size("lines"), F.lit(1)))
    # In a short text's window, the lines it lacks are NULL.
    shifted = [F.slice("lines", i + 1, count) for i in range(WINDOW)]
    windows = hashed.select("doc", "version", F.explode(F.arrays_zip(*[x.alias(f"l{i}") for i, x in enumerate(shifted)])).alias("w"))
    part = lambda name: [F.col(f"w.l{i}.{name}") for i in range(WINDOW)]
    return windows.select(
        F.xxhash64(*part("a")).alias("a"), F.xxhash64(*part("b")).alias("b"),
        F.struct("doc", "version", part("line")[0].alias("line"), F.coalesce(*part("line")[::-1]).alias("last")).alias("at"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without later occurrences of repeated windows, with ``n_lines`` and ``n_removed`` (long) added.

    Occurrences are ordered by document ID (NULL first) and line, so the first copy of a passage stays
    whole unless an earlier passage covers part of it; every removed line but blank ones has an equal line that stays.
    Rows with the same ID and text are one document: each keeps or loses the same lines. A document
    left with blank lines at most has an empty text. Texts without repeats, also NULL and empty ones, come back
    unchanged. Columns of ``docs`` named like the two counts are replaced.
    """
    docs = docs.drop(*({"n_lines", "n_removed"} - {id_col, text_col}))
    doc, version, covered, lines = free_names([*docs.columns, "n_lines", "n_removed"], "_doc", "_version", "_covered", "_lines")
    windows = line_windows(docs, id_col, text_col)
    repeated = (windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("at").alias("kept"))
                .filter(F.col("n") > 1).drop("n"))
    later = windows.join(repeated, ["a", "b"]).filter(F.col("at") != F.col("kept"))
    removed = (later.select("at.doc", "at.version", F.explode(F.sequence("at.line", "at.last")).alias("line"))
               .groupBy("doc", "version").agg(F.collect_set("line").alias(covered))
               .withColumnsRenamed({"doc": doc, "version": version}))
    matched = docs.join(removed, F.col(id_col).eqNullSafe(F.col(doc)) & (F.xxhash64(text_col) == F.col(version)), "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(covered))
    kept = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    kept = F.when(kept.rlike(r"[^ \t\r\n\x0b\x0c]"), kept).otherwise("")
    return matched.withColumn(lines, F.split(text_col, "\n")).withColumns({
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size(covered), F.lit(0)).cast("long"),
        text_col: F.when(F.col(covered).isNull(), F.col(text_col)).otherwise(kept),
    }).select(*docs.columns, "n_lines", "n_removed")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place of the corpus holds already."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
