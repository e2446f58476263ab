"""Stored tables: what they leave on disk."""

import time

from faultscope.session import path_exists, stored, stored_meanwhile


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}


def test_stored_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    table = stored(spark.range(1000).repartition(3, "id"))
    deadline = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < deadline:  # Spark removes them in the background
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert table.count() == 1000


def test_stored_meanwhile_removes_its_table(spark):
    with stored_meanwhile(spark.range(10)) as table:
        folder = table.inputFiles()[0].rsplit("/", 1)[0]
        assert table.count() == 10 and path_exists(spark, folder)
    assert not path_exists(spark, folder)
