"""A training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Every stage takes the documents its predecessor kept and returns those it keeps, in the same columns;
the last one adds how many words the mixture takes of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.common import free_names, read_table, words
from faultscope.llm.contamination import remove_leaks
from faultscope.llm.line_dedup import remove_repeated_lines
from faultscope.llm.mixing import mix_sources
from faultscope.llm.quality import quality_network, quality_score
from faultscope.llm.similar_documents import keep_one_of_each
from faultscope.session import run_folder

# Documents with a lower probability of being good go.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    return docs.filter(quality_score(quality_network(spark, data_dir), "text") >= LEAST_QUALITY)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that occurred before; a document of which nothing is left goes.

    ``n_chars``, where there is such a column, follows the shortened text.
    """
    found = remove_repeated_lines(docs).filter((F.col("n_removed") == 0) | (F.btrim("text") != ""))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the weighted mixture of sources takes, with ``taken``, the words it takes of each."""
    (count,) = free_names([*docs.columns, "size", "source_size", "target", "taken"], "_words")
    counted = docs.withColumn(count, F.array_size(words("text")))
    return mix_sources(counted, F.col(count)).drop(count).filter(F.col("taken") > 0)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("mixing sources to target weights", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written below the checkpoint folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
