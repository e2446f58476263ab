"""Document fingerprints that are sensitive to edits: Order MinHash.

A text is taken as its k-mers, runs of ``K`` characters, each numbered by how often it occurred before. Every slot
of the fingerprint selects the ``PER_SLOT`` k-mers with the smallest hashes, puts them back into text order and hashes
the tuple. One hash gives each k-mer a slot and a rank there; only slots that stay short of k-mers, as in small texts,
look at further hashes of all k-mers, so the work does not grow with the number of slots. Two texts thus agree in a slot only where they share k-mers in the same order, and
the share of equal slots falls with their edit distance, also where moved passages leave the set of k-mers as it was.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.llm.common import read_table

K = 8
PER_SLOT = 2
SLOTS = 64

# k-mers of a text that are held and sorted at once.
PART = 1 << 20

MIX_1, MIX_2, STEP = (np.uint64(c) for c in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))
SLOT_SHIFT, ROUND_SHIFT = np.uint64(58), np.uint64(40)
KEY = (1 << 40) - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with all their bits mixed."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def kmer_hashes(text: str) -> np.ndarray:
    """The hash of the k-mer that starts at each character; short texts are filled up to ``PER_SLOT`` k-mers."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if len(points) < K + PER_SLOT - 1:
        points = np.pad(points + np.uint32(1), (0, K + PER_SLOT - 1 - len(points))) - np.uint32(1)
    hashes = np.empty(len(points) - K + 1, dtype=np.uint64)
    for start in range(0, len(hashes), PART):
        part = mixed(points[start : start + PART + K - 1].astype(np.uint64) + STEP)
        width = 1
        while width < K:
            part = part[:-width] * MIX_1 + (part[width:] ^ (part[width:] >> np.uint64(29)))
            width *= 2
        hashes[start : start + PART] = mixed(part)
    return hashes


def number_repeats(hashes: np.ndarray) -> None:
    """Give every later occurrence of a k-mer a hash of its own, which follows from the k-mer and its number.

    Long texts are worked off in parts that hold all occurrences of their k-mers.
    """
    parts = -(-len(hashes) // PART)
    chunks = [hashes[start : start + PART] for start in range(0, len(hashes), PART)]
    part_of = np.concatenate([((chunk >> np.uint64(7)) % np.uint64(parts)).astype(np.uint16) for chunk in chunks])
    for part in range(parts):
        places = np.flatnonzero(part_of == part) if parts > 1 else np.arange(len(hashes))
        # The hash without its last bits, and the place in those bits: equal k-mers end up side by side, in text order.
        bits = np.uint64(max(len(places).bit_length(), 20))
        kmers = hashes[places] >> bits
        order = np.sort(kmers << bits | np.arange(len(places), dtype=np.uint64))
        repeats = np.flatnonzero((order[1:] ^ order[:-1]) >> bits == 0) + 1
        if len(repeats):
            # Runs of consecutive repeats count up from 1.
            index = np.arange(len(repeats))
            start = np.r_[True, repeats[1:] != repeats[:-1] + 1]
            number = index - np.maximum.accumulate(np.where(start, index, 0)) + 1
            later = places[order[repeats] & ((np.uint64(1) << bits) - np.uint64(1))]
            hashes[later] = mixed(hashes[later] + number.astype(np.uint64) * STEP)


def selected(hashes: np.ndarray) -> np.ndarray:
    """The places of each slot's smallest k-mers, ``PER_SLOT`` columns in text order.

    Every hash of a k-mer names a slot (the first bits) and a key there. Slots take k-mers by hash number, then key.
    """
    n, wanted = len(hashes), 12 * SLOTS
    rounds, most = -(-wanted // n), KEY * min(1.0, wanted / n)
    while True:
        numbers = np.arange(rounds, dtype=np.uint64)[:, None]
        darts, places = [], []
        for start in range(0, n, PART):
            dart = mixed(hashes[start : start + PART] + (numbers + np.uint64(1)) * MIX_1)
            key = dart & np.uint64(KEY)
            dart = (dart >> SLOT_SHIFT << SLOT_SHIFT | numbers << ROUND_SHIFT | key).ravel()
            near = np.flatnonzero(key.ravel() <= most) if most < KEY else np.arange(dart.size)
            darts.append(dart[near])
            places.append(near % (len(dart) // rounds) + start)
        darts, places = np.concatenate(darts), np.concatenate(places)
        order = np.argsort(darts, kind="stable")
        slots, places = (darts[order] >> SLOT_SHIFT).astype(np.int64), places[order]
        if rounds > 1:  # a slot may meet a k-mer again
            met = np.argsort(slots * n + places, kind="stable")
            pairs = (slots * n + places)[met]
            fresh = np.sort(met[np.r_[True, pairs[1:] != pairs[:-1]]])
            slots, places = slots[fresh], places[fresh]
        starts = np.searchsorted(slots, np.arange(SLOTS + 1))
        if np.diff(starts).min() >= PER_SLOT:
            return np.sort(places[starts[:-1, None] + np.arange(PER_SLOT)], axis=1)
        rounds, most = (rounds, KEY) if most < KEY else (2 * rounds, KEY)


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text, eight hex digits a slot; a NULL text has that of an empty one."""
    hashes = kmer_hashes(text or "")
    number_repeats(hashes)
    tuples = np.arange(SLOTS, dtype=np.uint64)
    for column in selected(hashes).T:
        tuples = mixed(tuples * STEP + hashes[column])
    return (tuples >> np.uint64(32)).astype(">u4").tobytes().hex()


def text_fingerprint(text: Column | str) -> Column:
    """The fingerprint of every text; equal texts have equal ones, NULL counts as an empty text."""
    return F.pandas_udf(lambda texts: texts.map(fingerprint, na_action=None), "string")(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """The share of slots in which two fingerprints agree, from 0 to 1."""
    slot = lambda print_, number: F.substring(print_, number * 8 + 1, 8)
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    return F.aggregate(F.sequence(F.lit(0), F.lit(SLOTS - 1)), F.lit(0), lambda equal, number: equal + F.when(
        slot(one, number) == slot(other, number), 1).otherwise(0)) / SLOTS


def with_next_row(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (id, text, block, guest) placed so that the text which follows each one, by descending ID, is next to it.

    Rows are dealt into blocks of neighbouring IDs, a few for each shuffle partition, and sorted inside them. The first
    row of a block is copied to the end of the block before it, as a guest; that of the first block follows the last.
    Texts are shuffled once. Rows without an ID come last, rows with equal IDs by text.
    """
    rank = F.coalesce(F.col(id_col).cast("double"), F.lit(-float("inf")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), rank.alias("rank"))
    blocks = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.filter("id is not null").approxQuantile("rank", [i / blocks for i in range(1, blocks)], 0.1 / blocks)
    dealt = Bucketizer(splits=[-float("inf"), *(sorted(set(cuts)) or [0.0]), float("inf")], inputCol="rank", outputCol="block").transform(rows)
    # One row for each block.
    first = dealt.groupBy("block").agg(F.max("rank").alias("rank"))
    hosts = first.select("rank", F.coalesce(F.lag("block").over(Window.orderBy(F.desc("block"))),
                                            F.min("block").over(Window.partitionBy())).alias("host"))
    place = lambda block, guest: F.struct(F.col(block).alias("block"), F.lit(guest).alias("guest"))
    places = F.when(F.col("host").isNull(), F.array(place("block", False))).otherwise(
        F.array(place("block", False), place("host", True)))
    return (dealt.join(F.broadcast(hosts), "rank", "left").select("id", "text", "rank", F.inline(places))
            .repartition("block").sortWithinPartitions("block", "guest", F.desc("rank"), F.desc("id"), "text"))


def edited_prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row's own and edited fingerprint, and that of the row after it; guests end their blocks."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    held = None
    for batch in batches:
        found = []
        for row_id, text, block, guest in zip(batch["id"], batch["text"], batch["block"], batch["guest"], strict=True):
            if guest and (held is None or held[3] != block):
                continue
            text = text or ""
            own = fingerprint(text)
            if held is not None:
                before_id, before, before_print, _ = held
                kept = len(before) - len(before) // 3
                edited = before[:kept] + text[: len(before) - kept]
                digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                found.append((before_id, len(before), digest, before_print, fingerprint(edited), own))
            held = None if guest else (row_id, text, own, block)
        yield pd.DataFrame(found, columns=names)


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to edits: every document against a version of itself, and against the next document.

    The edited text has its last third, in whole characters, replaced by the beginning of the next document in
    descending order of the ID (the first one after the last). Returns (doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next). A NULL text counts as an empty one; rows without an ID come last,
    repeated rows count each for itself, and an empty table has no rows.
    """
    schema = ("doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "next_fingerprint string")
    # IDs travel as text: pandas would turn whole numbers beside a NULL into doubles.
    rows = with_next_row(docs, id_col, text_col).select(F.col("id").cast("string"), "text", "block", "guest")
    found = rows.mapInPandas(edited_prints, schema)
    return found.select(F.col("doc_id").cast(docs.schema[id_col].dataType), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
