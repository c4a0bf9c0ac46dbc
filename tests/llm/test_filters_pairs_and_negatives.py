"""The filter audit, near-duplicates by shingles, hard negatives, nearest vectors and pseudonyms
against brute force. All texts and vectors are made up."""

from __future__ import annotations

import re
import time
from datetime import date, timedelta
from itertools import permutations

import numpy as np
import pandas as pd

from orthoplane.llm import batches, filter_audit, hard_negatives, neighbours, pseudonyms, superminhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, langs=("en", "de", None)):
    """Texts under ids 0, 7, 14, ..., one row without an id, and columns named like internal ones."""
    rows = [(7 * i, t, langs[i % len(langs)], 1, "x", 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "en", 1, "x", 2, 3)], "doc_id long, text string, lang string, label int, part string, set_id long, n int")


def made_up_texts(seed, n=90):
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(400)] + ["É", "ß▁", "A$"]
    texts = []
    for _ in range(n):
        text = list(rng.choice(words, rng.integers(1, 260)))
        texts.append(" ".join(text))
        for _ in range(rng.integers(0, 4)):  # near copies with some words changed
            for at in rng.integers(0, len(text), rng.integers(0, 1 + len(text) // 30)):
                text[at] = str(rng.choice(words))
            texts.append("\n".join(text).upper() if rng.random() < 0.1 else "  ".join(text))
    return [*texts, "", None, " \t", "a b", "A  B", "same " * 300, "same " * 300, texts[0]]


def test_audit_equals_applying_the_filters(spark):
    texts = made_up_texts(1)
    labels = spark.createDataFrame([(7 * i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, len(texts), 2)] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {tuple(r) for r in filter_audit.audit(filter_audit.posting_lists(filter_audit.marked_documents(table(spark, texts), labels))).collect()}
    fails = []
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        fails.append((len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                      re.search("[#$%&*|]", text) is not None, text in [t or "" for t in texts[:i]]))
    expected = set()
    for part, start in (("en", 0), ("de", 1), ("", 2)):
        ids, rows, share = range(start, len(texts), 3), [], [0] * 5
        for order in permutations(range(5)):
            left = set(ids)
            for step, f in enumerate(order, 1):
                failing = {i for i in ids if fails[i][f]}
                gone = failing & left
                left -= gone
                share[f] += len(gone)
                rows.append(("".join("ABCDE"[o] for o in order), step, len(left), len(gone), len(failing) - len(gone), sum(sum(fails[i]) == 1 for i in failing),
                             sum(i % 6 == 0 for i in gone), sum(i % 10 == 0 for i in gone), f))
        expected |= {(part, *row[:-1], share[row[-1]]) for row in rows}
    assert found == expected
    empty = filter_audit.marked_documents(table(spark, []).limit(0), labels)
    assert filter_audit.audit(filter_audit.posting_lists(empty)).count() == 0


def test_similar_texts_are_grouped(spark):
    texts = made_up_texts(2)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in superminhash.near_duplicates(table(spark, texts)).collect()}
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and root[i] != root[j] and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert len(set(root)) < len(texts) - 30
    assert found.pop(None) == (1, None, True)
    assert found == {7 * i: (len(s), 7 * root[i], root[i] == i) for i, s in enumerate(sets)}
    assert superminhash.near_duplicates(table(spark, []).limit(0)).count() == 0


def test_signatures_are_smallest_ranks_and_estimate_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 3000).astype("uint64")
    sets = [np.unique(pool[:n]) for n in (1, 2, 50, 2000)] + [np.zeros(0, "uint64"), np.unique(pool[500:2500])]
    found = superminhash.signatures(sets)
    # One shingle takes each rank once; an empty set takes none.
    assert sorted(int(v) >> 32 for v in found[0]) == list(range(superminhash.SLOTS))
    assert (found[1] <= found[0]).all() and (found[4] == ~np.uint64(0)).all()
    assert abs((found[3] == found[5]).mean() - 1500 / 2500) < 0.15


def test_blocks_of_a_large_group_meet(spark, monkeypatch):
    monkeypatch.setattr(superminhash, "_BAND_ROWS", 3)
    monkeypatch.setattr(superminhash, "_CLUSTER_SHINGLES", 300)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join([*words[:i], "x", *words[i + 1 :]]) for i in range(0, 60, 3)]
    found = superminhash.near_duplicates(table(spark, texts)).filter("doc_id IS NOT NULL").collect()
    assert {r.component_id for r in found} == {0}


def test_batches_keep_rows_in_order():
    pdf = pd.DataFrame({"text": ["ab", None, "c" * 25, "", "d" * 9, "e"]})
    cut = list(batches.by_length([pdf, pdf[:0]], chars=10))
    assert len(cut) > 2 and pd.concat(cut)["text"].tolist() == pdf["text"].tolist()


def test_hard_negatives_lie_in_the_window(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(0, 1, (400, 6)) + rng.normal(0, 1, 6), 1)
    x[50:60] = x[0]  # ties
    odd = [(900, 1, None), (901, None, [1.0] * 6), (902, 1, [float("nan")] * 6), (903, 1, [None] * 6), (904, 1, [0.5]), (904, 1, [0.5]), (None, 1, [1.0] * 6)]
    rows = [(i, i % 3, v.tolist()) for i, v in enumerate(x)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = [tuple(r) for r in hard_negatives.hard_negatives(vectors, vectors.filter("vec_id % 20 = 0")).collect()]
    sound = {r[0]: (r[1], np.floor(256 * np.pad(r[2], (0, 6 - len(r[2]))))) for r in [*rows[:400], odd[4]]}
    expected = []
    for anchor in range(0, 400, 20):
        label, a = sound[anchor]
        ranked = sorted((-int(a @ v), i) for i, (_, v) in sound.items() if i != anchor)
        for less, positive in [(s, i) for s, i in ranked if sound[i][0] == label][:5]:
            fits = [(s, i) for s, i in ranked if sound[i][0] != label and 30 * -less <= 100 * -s <= 90 * -less]
            expected += [(anchor, positive, rank, i, -less, -s) for rank, (s, i) in enumerate(fits[:10], 1)]
    assert len(expected) > 200 and sorted(found) == sorted(expected)
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_ties_of_nearest_vectors_go_to_smaller_ids(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([np.full((3000, 1), 0.3), rng.normal(0, 1, (3000, 15))], axis=1)
    vectors = spark.createDataFrame([(0, [1.0] + [0.0] * 15), *((i + 1, v.tolist()) for i, v in enumerate(x))], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id = 0"), longest=4000).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 21))


def test_pseudonyms_of_odd_and_long_texts():
    key, start = b"made up for the test", time.monotonic()
    assert pseudonyms.pseudonymise("m²@x.yz", key)[0].endswith("²@x.yz")
    for text in ("a" * 1_000_000, "a.b-" * 250_000 + "@", "1 " * 300_000):
        assert pseudonyms.pseudonymise(text, key) == (text, [])
    assert time.monotonic() - start < 30


def test_a_date_has_one_pseudonym_in_every_order():
    key = b"made up for the test"
    for days in range(0, 30_000, 61):
        day = date(1950, 1, 1) + timedelta(days)
        year, month, at = pseudonyms.pseudonymise(f"{day:%Y-%m-%d}", key)[0].split("-")
        assert pseudonyms.pseudonymise(f"{day:%d-%m-%Y}", key)[0] == f"{at}-{month}-{year}"
        if day.day > 12:
            assert pseudonyms.pseudonymise(f"{day:%m-%d-%Y}", key)[0] == f"{month}-{at}-{year}"
    for area in range(1, 600):
        made = pseudonyms.pseudonymise(f"{area:03d}-45-6789", key)[0]
        assert area == 666 or pseudonyms.pseudonymise(made, key)[1]
