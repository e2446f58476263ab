"""The text of real page layouts: what the labeller keeps against the blocks inside each page's article element."""

import os

import pandas as pd

from faultscope.llm import page_text


def test_articles_come_out_whole(data_root):
    """At least 999 of 1,000 pages keep exactly their article's blocks, short paragraphs included."""
    pages = pd.read_parquet(os.path.join(data_root, "sf0.1", "pages.parquet"))["html"].fillna("")
    labeller, paths, same = page_text.page_labeller(), {}, 0
    for begin in range(0, len(pages), 250):
        parsed = [page_text.blocks(page) for page in pages.iloc[begin : begin + 250]]
        chances = labeller.label([page_text.features(page, paths) for page in parsed])
        same += sum([chance >= 0.5 for chance in found] == ["<article>" in path for _, path, _ in page]
                    for page, found in zip(parsed, chances, strict=True))
    assert same >= 0.999 * len(pages)


def test_empty_tables_and_odd_pages(spark):
    labeller = page_text.BlockLabeller()
    frame = spark.createDataFrame([(None,), ("",), ("<p>",), ("no markup " * 100_000,), ("no markup " * 100_000,)], "html string")
    texts = [r[0] for r in frame.select(page_text.main_text(labeller, "html")).collect()]
    assert texts[:3] == ["", "", ""] and texts[3] == texts[4]
    assert frame.limit(0).select(page_text.main_text(labeller, "html")).count() == 0
