"""Columns of the corpus jobs against plain versions, on rows made up here with NULLs, empty texts, ties and repeats."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import accumulate

import numpy as np
import pytest

from tierhouse.llm import decontaminate, mixture, near_duplicates, quality, shards, token_counts, token_files

WORDS = "the river bends north past old mills and quiet farms where nobody counts days été ÇA".split()


def made_up_text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    found = [made_up_text(i, i % 60) for i in range(150)]
    found += [t.replace("north", "south", 1) for t in found[:40]] + found[:9] + [None, "", " \n", "...", "Old Mills, and: QUIET farms"]
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("plain"))
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 5}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{root}/documents.parquet")
    items = [(10, texts[59]), (9, texts[59]), (8, made_up_text(119, 59)), (7, "old mills and"), (6, None), (5, "?"), (4, "nowhere to be found")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_groups_are_named_after_the_smallest_id_reached(spark, folder, texts):
    found = sorted(near_duplicates.near_duplicate_groups(spark, folder).collect())
    prints = [near_duplicates.simhash((t or "").encode()) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed |= low != group[i]
            group[i] = low
    assert [(r.fingerprint, r.component_id) for r in found] == [(f"{p:016x}", g) for p, g in zip(prints, group)]


def test_leaks_equal_a_plain_search(spark, folder, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = {r.item_id: split(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    windows = {i: {tuple(w[s : s + 10]) for s in range(max(1, len(w) - 9))} for i, w in items.items() if w}
    found = sorted(decontaminate.benchmark_leaks(spark, folder).collect())
    for row, text in zip(found, texts, strict=True):
        words, hit, held = split(text), set(), set()
        for item, own in windows.items():
            for window in own:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        held.add(item)
        digest = hashlib.sha256(",".join(sorted(map(str, held))).encode()).hexdigest()
        assert tuple(row)[1:6] == (len(words), len(hit), len(held), digest, bool(hit))
    assert any(r.contaminated for r in found) and not all(r.contaminated for r in found)


def test_shards_are_cut_where_a_plain_sum_says(spark, folder, texts):
    sizes = [len((t or "").encode()) + 8 for t in texts]
    before = [0, *accumulate(sizes)]
    expected = [min(23, (2 * b + s) * 24 // (2 * before[-1])) for b, s in zip(before, sizes)]
    assert [r.shard for r in sorted(shards.shard_documents(spark, folder).collect())] == expected


def plain_targets(sizes: dict, schedules) -> dict:
    """Shares by weight; a source at its limit leaves its excess to the others, round after round."""
    weights = {s: sum(schedules[i % len(schedules)]) / 2 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    total, full = sum(sizes.values()), {}
    while True:
        rest = total - sum(full.values())
        open_ = {s: w for s, w in weights.items() if s not in full}
        shares = {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        over = {s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]}
        if not over:
            return full | shares
        full |= over


def test_mixture_targets_and_training_order(spark):
    docs = [(i, f"s{min(i % 17, 6)}" if i % 11 else None, 10 + i % 9) for i in range(3000)] + [(9000, "tiny", 5)]
    table = spark.createDataFrame(docs, "doc_id long, source string, size long").repartition(5)
    found = mixture.plan_mixture(table, ["doc_id"]).collect()
    sizes = {r.source: r.source_size for r in found}
    assert {r.source: pytest.approx(r.target) for r in found} == plain_targets(sizes, mixture.SCHEDULES)
    uses = sorted((p, r["size"]) for r in found for p in r.positions)
    assert max(abs(p - before) for (p, _), before in zip(uses, accumulate((s for _, s in uses), initial=0))) <= 18 * len(sizes)


@pytest.fixture(scope="module")
def classifier(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return quality.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) label"))


def test_votes_equal_a_plain_cosine_vote(classifier, texts):
    data = [(t or "").encode() for t in texts]
    counts = np.array([quality.term_counts(t)[classifier.terms] for t in data], np.float32)
    places = classifier.features(counts, np.array([quality.repetition(t) for t in data])) @ classifier.axes
    for place, score in list(zip(places, classifier.score(data)))[::7]:
        cosines = np.array([place @ v / np.linalg.norm(place) / np.linalg.norm(v) for v in classifier.vectors])
        ranked = np.sort(cosines)[::-1]
        near = cosines >= ranked[quality.NEIGHBOURS - 1] - 1e-6
        if near.sum() == quality.NEIGHBOURS:  # with more, ties may be broken either way
            weights = np.maximum(cosines[near], 1e-6) ** 4
            assert score == pytest.approx((weights * classifier.labels[near]).sum() / weights.sum(), abs=1e-4)


def test_texts_of_one_shape_differ_by_their_words(classifier):
    texts = [b"the river bends north past old mills", b"its miles turns south near new lakes"]
    forms = [quality.term_counts(t)[: quality._FORMS] for t in texts]
    assert (forms[0] == forms[1]).all()
    counts = np.array([quality.term_counts(t)[classifier.terms] for t in texts], np.float32)
    places = classifier.features(counts, np.zeros((2, 2))) @ classifier.axes
    assert np.abs(places[0] - places[1]).max() > 0.05


def test_long_words_are_not_remembered(monkeypatch):
    counter = token_counts.PieceCounter({"▁": -1.0, "a": -1.0})
    assert counter.count("a " + "a" * 500) == 503 and set(counter.words) == {"a"}
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)) as f:
        encoder = token_files.Encoder(f.read())
    text = "中文" * 300 + ", the mills. " + "abc" * 99 + "."
    plain = np.array(encoder._ids(text), encoder.width).tobytes()
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 500)
    for _ in range(3):
        assert encoder.encode(text.encode()) == plain
        assert max(map(len, encoder.words)) <= token_files.LONGEST_REMEMBERED
        assert encoder.held <= 500 + 10 * (token_files.WORD_OVERHEAD + 70)
