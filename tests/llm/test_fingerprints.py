"""Order MinHash fingerprints against a direct selection of k-mers, on small made-up texts."""

import hashlib
import random

import numpy as np

from faultscope.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, n_chars long, id string, rank string, block string, guest string, host string"
WORDS = "the cat sat on a mat while rain fell over old houses near the quiet harbour and nobody minded".split()


def prose(seed, count):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(50)) for _ in range(count))


def direct_fingerprint(text):
    """Select every slot's k-mers one by one: by number of the hash, then by key, in text order."""
    hashes, seen = fp.kmer_hashes(text), {}
    for place, kmer in enumerate(hashes.tolist()):
        number = seen[kmer] = seen.get(kmer, -1) + 1
        if number:
            hashes[place] = fp.mixed(np.array([kmer], dtype=np.uint64) + np.array([number], dtype=np.uint64) * fp.STEP)[0]
    chosen, number = [[] for _ in range(fp.SLOTS)], 0
    while min(map(len, chosen)) < fp.PER_SLOT:
        number += 1
        darts = fp.mixed(hashes + np.array([number], dtype=np.uint64) * fp.MIX_1).tolist()
        for key, place in sorted((dart & fp.KEY, place) for place, dart in enumerate(darts)):
            slot = chosen[darts[place] >> 58]
            if len(slot) < fp.PER_SLOT and place not in slot:
                slot.append(place)
    tuples = np.arange(fp.SLOTS, dtype=np.uint64)
    for column in np.sort(np.array(chosen), axis=1).T:
        tuples = fp.mixed(tuples * fp.STEP + hashes[column])
    return "".join(f"{value >> 32:08x}" for value in tuples.tolist())


def near(one, other):
    return sum(one[i : i + 8] == other[i : i + 8] for i in range(0, len(one), 8)) / fp.SLOTS


def test_fingerprints_match_a_direct_selection(monkeypatch):
    texts = ["", "a", "äöü", "repeat " * 200, prose(1, 5), prose(2, 60), prose(3, 2000), "\0", "\U0001f600" * 30]
    assert [fp.fingerprint(text) for text in texts] == [direct_fingerprint(text) for text in texts]
    assert fp.fingerprint(None) == fp.fingerprint("") != fp.fingerprint("\0")
    whole = fp.fingerprint(texts[6])
    monkeypatch.setattr(fp, "PART", 1000)
    assert fp.fingerprint(texts[6]) == whole


def test_likeness_falls_with_edits_and_moved_passages():
    text = prose(4, 3000)
    half = len(text) // 2
    moved, changed, other = text[half:] + text[:half], text.replace("cat1", "dog1", 20), prose(5, 3000)
    own = fp.fingerprint(text)
    assert near(own, fp.fingerprint(changed)) > 0.8 > near(own, fp.fingerprint(moved)) > near(own, fp.fingerprint(other))
    assert near(own, fp.fingerprint(text.swapcase())) < 0.1


def test_every_document_meets_the_next_one(spark):
    made = [(i, prose(i, i % 7 * 10) + "é", 1, "x", "x", "x", "x", "x") for i in range(60)]
    odd = [(100, None), (101, ""), (-5, "x" * 200_000), (2**60, prose(9, 9)), (2**60 + 1, prose(8, 9)), (7, "second seven"), (None, "no id")]
    rows = [*made, *[(*row, 1, "x", "x", "x", "x", "x") for row in odd]]
    found = fp.edited_fingerprints(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()

    ordered = sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    expected = []
    for (row_id, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        prints = [fp.fingerprint(t) for t in (text, edited, after)]
        expected.append((row_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), prints[0], prints[1],
                         near(prints[0], prints[1]), near(prints[0], prints[2])))
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_single_and_missing_rows(spark):
    one = fp.edited_fingerprints(spark.createDataFrame([(1, "abcdef", 6, "", "", "", "", "")], SCHEMA)).first()
    assert one["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest() and one["near_next"] == 1
    assert fp.edited_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
