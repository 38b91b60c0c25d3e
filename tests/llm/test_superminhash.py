"""Near-duplicates against all pairs of full shingle sets, with texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from perivox.llm import superminhash

SCHEMA = "doc_id long, text string, key string, component_id string, sketch string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(ids, links):
    lead = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            lead[a] = lead[b] = min(lead[a], lead[b])
    return lead


@pytest.mark.parametrize("size", [2, 5])
def test_components_equal_those_of_all_pairs(spark, size):
    draw = random.Random(size)
    words = [f"{a}{n}" for n in range(60) for a in ("Tree", "é", "x-")]
    texts = [None, "", " \n", "one", "ONE", "one two", "É one", "é one"]
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(8, 200))
        for _ in range(12):
            edited = list(base)
            for _ in range(draw.randint(0, len(base) // 12)):
                edited[draw.randrange(len(base))] = draw.choice(words)
            texts.append(draw.choice([" ", "\n"]).join(edited))
    texts += texts[-20:]
    rows = [(i, text, "x", "x", "x") for i, text in enumerate(texts)]
    found = superminhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), words_per_shingle=size)
    sets = [shingles(text, size) for text in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(range(len(texts)), links)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in expected}


def test_no_documents_and_null_ids(spark):
    assert superminhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", "", "", ""), (3, "a b c", "", "", ""), (None, "d e", "", "", ""), (4, None, "", "", "")]
    found = superminhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 3, False), (3, 3, True), (4, 4, True)]


def test_signatures_estimate_the_similarity():
    random_sets, agreement = np.random.default_rng(1), []
    for _ in range(200):
        pool = random_sets.integers(0, 2 ** 63, 90).astype(np.uint64)
        agreement.append((superminhash.signature(pool[:80]) == superminhash.signature(pool[10:])).mean())
    assert abs(np.mean(agreement) - 70 / 90) < 0.01
    assert np.std(agreement) < 0.9 * (7 / 9 * 2 / 9 / superminhash.SLOTS) ** 0.5


def test_variants_of_one_text_are_all_connected(spark):
    draw = random.Random(3)
    words = [f"w{n}" for n in range(2000)]
    base, texts = words[:100], []
    for _ in range(120):
        own = draw.sample(words[100:], 14)
        texts += [" ".join([*base, *own, end]) for end in "ab"]
    sets = [shingles(text, 2) for text in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b)
             if 100 * len(sets[a] & sets[b]) >= 82 * len(sets[a] | sets[b])]
    expected = components(range(len(texts)), links)
    found = superminhash.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words_per_shingle=2, similarity=82)
    assert len(set(expected.values())) > 100
    assert {r.doc_id: r.component_id for r in found.collect()} == expected
