"""Corpus operators on texts, against brute force or exact round trips. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orthoplane.llm import byte_model, exact_dedup, line_templates, pieces, pseudonyms, quality, simhash, toxicity

ODD = ["", " ", None, "a", "A b\tc", "x  y", "\n\n", "é 日本 \x0b z", "▁ ▁▁a ", "word " * 3000]


def documents(spark, texts):
    """Texts under ids 0, 1, ..., one row with a null id, and columns named like internal ones."""
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, label int, size int")


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_match_brute_force():
    assert [simhash.fingerprint(t) for t in ODD] == [brute_fingerprint(t) for t in ODD]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_linked_fingerprints_connect_all_near_pairs(spark, distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(-(2**62), 2**62, 12)
    values = {int(b) ^ sum(1 << int(i) for i in rng.choice(60, rng.integers(0, 5), replace=False)) for b in base for _ in range(6)}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")

    def groups(edges):
        root = {v: v for v in values}
        for _ in values:
            for a, b in edges:
                root[a] = root[b] = min(root[a], root[b])
        return root

    near = [(a, b) for a in values for b in values if bin((a ^ b) & (2**64 - 1)).count("1") <= distance]
    found = [tuple(r) for r in simhash.linked_fingerprints(frame, distance).collect()]
    assert set(found) <= set(near)
    assert groups(found) == groups(near)


def test_near_duplicates_keep_rows(spark):
    found = simhash.near_duplicates(documents(spark, [*ODD, "a"])).collect()
    by_id = {r.doc_id: r.component_id for r in found}
    assert len(found) == len(ODD) + 2
    assert by_id[0] == by_id[1] == by_id[2] == by_id[6] == 0 and by_id[3] == by_id[len(ODD)] == 3
    assert simhash.near_duplicates(documents(spark, []).limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_equal_the_library(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    made = pieces.encode_and_decode(documents(spark, ODD), model).filter("doc_id IS NOT NULL").collect()
    for row in made:
        ids = [1, *library.encode(ODD[row.doc_id] or ""), 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_duplicates(spark, tmp_path, digest):
    """A digest that clashes often gives the same groups."""
    texts = ["b  c", "b c", "c b", "b\tc", None, "", "abc", "c b"]
    documents(spark, texts).repartition(3).write.parquet(str(tmp_path / "docs"))
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(spark, str(tmp_path / "docs"), digest).collect()}
    assert {i: (found[i].keep_id, found[i].group_size, found[i].kept) for i in range(8)} == {
        0: (0, 3, True), 1: (0, 3, False), 2: (2, 2, True), 3: (0, 3, False), 4: (4, 2, True), 5: (4, 2, False), 6: (6, 1, True), 7: (2, 2, False)}
    if digest is exact_dedup.sha256:
        assert found[6].digest == hashlib.sha256(b"abc").hexdigest()


def test_seen_documents_are_remembered(spark, tmp_path):
    docs, state = str(tmp_path / "docs"), str(tmp_path / "state")
    documents(spark, ["same"]).coalesce(1).write.parquet(docs)
    exact_dedup.update_seen(spark, docs, state)
    documents(spark, ["new", "same"]).coalesce(1).write.mode("append").parquet(docs)
    seen = {r.digest: (r.keep_id, r.group_size) for r in exact_dedup.update_seen(spark, docs, state).collect()}
    assert seen[hashlib.sha256(b"same").hexdigest()] == (0, 2) and seen[hashlib.sha256(b"new").hexdigest()] == (0, 1)


def test_recurring_lines_stay_in_the_first_document(spark):
    notice = "this report was printed for {} by the members of the town club in the old hall"
    texts = [f"own {n}\n" + notice.format(n) for n in ("anna", "bert", "carl")] + ["Short.", "Short.", None, ""]
    cut = line_templates.drop_recurring_lines(documents(spark, texts))
    assert cut.columns == [*documents(spark, []).columns, "lines_dropped"]
    found = {r.doc_id: r.text for r in cut.collect()}
    assert found == {**dict(enumerate(texts)), 1: "own bert", 2: "own carl", None: "no id"}


def lines_dropped(spark, texts):
    found = line_templates.drop_recurring_lines(documents(spark, texts)).filter("doc_id IS NOT NULL")
    return [r.lines_dropped for r in found.orderBy("doc_id").collect()]


def test_lines_with_words_changed_at_different_places_recur(spark):
    rng = np.random.default_rng(3)
    texts = []
    for i in range(60):
        words = [f"word{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(60)]
        for at in rng.choice(np.arange(4, 60), 3, replace=False):
            words[at] = "other" + "".join(chr(97 + int(c)) for c in f"{i:02d}{at:02d}")
        texts.append(" ".join(words))
    assert lines_dropped(spark, texts) == [0] + [1] * 59


def test_other_lines_do_not_hide_alike_ones(spark):
    words = [f"word{chr(97 + n)}" for n in range(20)]
    other = lambda i, n: f"other{chr(97 + i // 26)}{chr(97 + i % 26)}{chr(97 + n)}"
    texts = [" ".join([*words[:9], changed, *words[10:]]) for changed in ("first", "second")]
    for i in range(200):  # each shares the leading words and one run of five others
        start = 4 + i % 4 * 4
        texts.append(" ".join(w if n < 4 or start <= n < start + 5 else other(i, n) for n, w in enumerate(words)))
    assert lines_dropped(spark, texts) == [0, 1] + [0] * 200


def test_lines_are_cut_beside_columns_of_any_name(spark):
    notice = "all rights to this text are with us"
    rows = [(i, f"own {i}\n{notice}", i, "a", "b", "c") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines_dropped long, _doc string, _Version string, `_cut` string")
    cut = line_templates.drop_recurring_lines(docs, count_as="cut").orderBy("doc_id")
    assert [tuple(r) for r in cut.collect()] == [(*rows[0], 0), (1, "own 1", *rows[1][2:], 1)]
    assert [r.lines_dropped for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()] == [0, 1]


def test_lines_of_eight_words_recur_at_once(spark):
    texts = ["all rights to this text are with us", "seven words are too few for this"]
    assert lines_dropped(spark, ["\n".join(texts)] * 2) == [0, 1]


def test_short_lines_recur_with_other_numbers(spark):
    assert lines_dropped(spark, [f"Page {i} of 80" for i in range(8)]) == [0] + [1] * 7


def test_pseudonyms_keep_format_and_links():
    key = b"made up key"
    assert sorted(pseudonyms.permute(i, 1000, key, "x") for i in range(1000)) == list(range(1000))
    # Invented numbers: the first card passes its check digit, the second does not.
    text = "4556737586899855 4556737586899856 2024-02-29 2024-02-30 +1 (521) 555-6210 10.0.0.7 300.1.1.1 jo.9@mail.example"
    new, spans = pseudonyms.pseudonymise(text, key)
    assert [s[0] for s in spans] == ["card", "date", "phone", "address", "mail"]
    old, changed = text.split(" "), new.split(" ")
    assert [a == b for a, b in zip(old, changed)] == [False, True, False, True, True, False, False, False, True, False]
    assert pseudonyms.luhn_digit(changed[0][:-1]) == changed[0][-1]
    assert pseudonyms.pseudonymise("x " + old[0], key)[0] == "x " + changed[0]
    assert [pseudonyms.pseudonymise(t, key) for t in (None, "", "plain")] == [(None, []), ("", []), ("plain", [])]


@pytest.mark.parametrize("text, kind", [
    ("03/25/1990", "date"), ("3/5/1990", "date"), ("1990-3-5", "date"), ("521-555-6210", "phone"), ("521.555.6210", "phone"), ("3782-822463-10005", "card")])
def test_pseudonyms_of_other_common_forms(text, kind):
    """The numbers are made up or published for tests."""
    new, spans = pseudonyms.pseudonymise(f"see {text}.", b"made up key")
    assert [s[0] for s in spans] == [kind] and text not in new
    assert re.sub(r"\d+", "", new) == re.sub(r"\d+", "", f"see {text}.")
    if text == "03/25/1990":
        month, day, _ = map(int, new[4:-1].split("/"))
        assert month <= 12 < day


def brute_log10(trained, text):
    """Partial matching over plain dictionaries: one context after the other, longest first."""
    followed = {}
    run = lambda t: "\n" * 5 + " ".join([*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split(), ""]) + "\n"
    for read in map(str.encode, map(run, trained)):
        for i in range(5, len(read)):
            for order in range(6):
                counts = followed.setdefault(read[i - order : i], {})
                counts[read[i]] = counts.get(read[i], 0) + 1
    read, total = run(text).encode(), 0.0
    for i in range(5, len(read)):
        excluded = set()
        for order in range(5, -1, -1):
            counts = {b: n for b, n in followed.get(read[i - order : i], {}).items() if b not in excluded}
            weight = sum(counts.values())
            if read[i] in counts:
                total += np.log10((counts[read[i]] - 0.5) / weight)
                break
            if counts:
                total += np.log10(len(counts) / 2 / weight)
            excluded |= set(counts)
        else:
            total -= np.log10(256 - len(excluded))
    return total


def test_text_scores(spark):
    texts = ["the cat sat", "The dog sat", "a zebra", None, "sat the dog", "dog sat the", "é 日本 the", "the " * 2000]
    docs = documents(spark, texts).withColumn("trains", F.col("doc_id") < 2)
    found = {r.doc_id: r for r in byte_model.score_texts(docs).collect()}
    assert len(found) == 9
    # Eight training tokens: the 2, sat 2, end 2, cat, dog; five distinct.
    assert found[0].train_tokens == 8 and (found[2].n_tokens, found[2].n_known) == (3, 1)
    assert found[0].base_score == pytest.approx(sum(np.log10((c + 0.5) / 11) for c in (2, 1, 2, 2)))
    for i, text in enumerate(texts):
        assert found[i].score == pytest.approx(brute_log10(texts[:2], text)), text
    assert found[4].score != pytest.approx(found[5].score) and found[3].n_tokens == 1


def test_text_scores_without_training_or_rows(spark):
    docs = documents(spark, ["ab", None]).withColumn("trains", F.lit(None).cast("boolean"))
    found = {r.doc_id: r.score for r in byte_model.score_texts(docs).collect()}
    assert found[0] == pytest.approx(-4 * np.log10(256)) and found[1] == pytest.approx(-np.log10(256))
    assert byte_model.score_texts(docs.limit(0)).collect() == []


def test_byte_prices_sum_to_one():
    grams, counts = np.unique(byte_model.grams_of([[b"abcab", b"abd", b""], [b""]])[0], return_counts=True)
    short, at = np.unique(grams % (1 << 24), return_inverse=True)
    contexts = np.append(np.unique(grams >> 8), 7)
    wanted = (contexts[:, None] << 8 | np.arange(256)).ravel()
    logs = byte_model.prices(wanted, grams, counts.astype(float), short, np.bincount(at, counts))
    assert np.allclose((10 ** logs).reshape(-1, 256).sum(axis=1), 1)


def test_classifiers_learn_and_rate_odd_texts(spark):
    rng = np.random.default_rng(1)
    good, bad = ["river", "stone", "garden", "letter"], ["buy###", "now!!!", "click", "awful"]
    texts = [" ".join(rng.choice(bad if i % 3 == 0 else good, 30)) for i in range(240)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(160)] + [(500, None)], "doc_id long, label int")
    scores = {r.doc_id: r.quality_score for r in quality.with_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 3 != 0) for i in range(160, 240)) and scores[240] == scores[241]
    harm = labels.select("doc_id", (1 - F.col("label")).alias("label"))
    rated = {r.doc_id: r for r in toxicity.with_severity(docs, toxicity.fit_severity(docs, harm)).collect()}
    assert all((rated[i].toxic_probability > 0.5) == (i % 3 == 0) for i in range(160, 240)) and rated[240].severity == 0
