"""Operators on documents against brute force, on small tables with odd rows.

All texts are made up for the tests; the addresses and numbers in them belong
to nobody.
"""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from perivox.llm import bpe, candidates, exact_dedup, grammar, lines, packing, pii, quality, simhash, tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Ids, repeated texts, a null, empty and blank texts, runs, other scripts and a long word.
TEXTS = [
    "The cat sat on the mat and it was warm in the sun.", None, "", " \n\t ", "a" * 3000, "ab" * 700,
    "The cat sat on the mat and it was warm in the sun.", "日本語のテキスト" * 30, "it's we'll 😀 <|endoftext|>",
    "one two three four five six " * 40, "\n".join(f"line {i} of a long text about trees" for i in range(400)),
    "mail a.b@c.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.1 not 300.1.1.1",
]
SCHEMA = "doc_id long, text string, ids string, fingerprint string, kept string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x", "x", "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def test_bpe_encodes_like_the_library_and_decodes(documents, nothing, ids):
    found = {r.doc_id: r for r in bpe.round_trip(documents, RANKS).collect()}
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i].ids, np.uint32).tolist() == ids[i]
        assert found[i].decoded.decode() == (text or "")
    again = bpe.decode(bpe.encode(documents, RANKS), RANKS).collect()
    assert {r.doc_id: r.decoded.decode() for r in again} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe.encode(nothing, RANKS).count() == 0


def test_lowest_pairs_together_equal_leftmost_one_by_one():
    with open(RANKS, "rb") as file:
        vocabulary = bpe.Vocabulary(file.read(), bpe.PATTERN)
    encoding: tiktoken.Encoding = tokens.encoder(tokens.read_vocabulary(VOCABULARY))
    rng = random.Random(3)
    words = ["".join(rng.choices("aaabehinorst", k=rng.randint(1, 200))) for _ in range(300)]
    found, ends = vocabulary.encode(words)
    assert [part.tolist() for part in np.split(found, ends[:-1])] == [
        encoding.encode_ordinary(word) for word in words]


def test_packing_places_every_id_once_and_fills_windows(documents, nothing, ids):
    rows = packing.pack(documents, VOCABULARY).collect()
    pieces, sequences = {}, {}
    for r in rows:
        part = np.frombuffer(r.ids, np.uint32).tolist()
        pieces.setdefault(r.doc_id, []).append((r.start, part))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(part)))
    for i, expected in enumerate(ids):
        assert [x for _, part in sorted(pieces[i]) for x in part] == [*expected, 1]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(nothing, VOCABULARY).count() == 0


def test_sum_of_squares_takes_the_cheapest_level():
    packer, rng = packing.SumOfSquares(window=16), random.Random(1)
    for i in range(300):
        size, before = rng.randint(1, 15), packer.counts.copy()
        cost = {}
        for level in range(17 - size):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 16
                cost[level] = int((after[1:16] ** 2).sum())
        assert cost[packer._best_level(size)] == min(cost.values())
        packer.place(packing.Piece(i, 0, np.zeros(size, np.uint32), size))


def test_token_files_round_trip(spark, documents, nothing, ids, tmp_path):
    grammar.write_token_files(documents, f"{tmp_path}/a", VOCABULARY, shard_tokens=500)
    start = 0
    for r in grammar.read_token_files(spark, f"{tmp_path}/a").orderBy("id").collect():
        assert (r.start, np.frombuffer(r.ids, np.uint32).tolist()) == (start, [*ids[r.id], 0])
        start += len(ids[r.id]) + 1
    grammar.write_token_files(nothing, f"{tmp_path}/b", VOCABULARY)
    assert grammar.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_grammar_shrinks_runs_and_reads_any_range():
    flat = np.array([7] * 4001 + [1, 2, 3] * 900 + list(range(50)), np.uint32)
    found, _ = grammar.compress(flat, np.array([4001, len(flat)]))
    assert len(found.sequence) < 200
    for start, stop in ((0, len(flat)), (3990, 4010), (5, 6), (9, 9)):
        assert grammar.token_range(found, start, stop).tolist() == flat[start:stop].tolist()


def test_quality_counts(documents, nothing):
    for r in quality.judge(documents).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            covered |= set(range(i, i + 5)) if times[window] > 1 else set()
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.word_chars == sum(map(len, words))
    assert {r.doc_id for r in quality.keep_good(documents).collect()} >= {0, 6}
    assert quality.judge(nothing).count() == 0


def test_exact_copies(documents, nothing):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(documents).collect()}
    assert len(found) == len(TEXTS)
    assert found[0] == (6, 2, False) and found[6] == (6, 2, True)
    assert found[1] == (2, 2, False) and found[3] == (3, 1, True)
    assert exact_dedup.deduplicate(nothing).count() == 0


def test_close_fingerprints_are_linked_alike_with_and_without_pairs(spark):
    rng = random.Random(5)
    numbers = [rng.getrandbits(63) for _ in range(40)]
    numbers += [n ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for n in numbers[:25] for _ in range(4)]
    table = spark.createDataFrame([(n,) for n in set(numbers)], "fingerprint long")
    groups = []
    for crowded in (500, 1):
        linked = simhash.connected_components(simhash.close_pairs(table, 2, crowded))
        groups.append({r.node: r.component for r in linked.collect()})
    close = {(a, b) for a in numbers for b in numbers if a < b and (a ^ b).bit_count() <= 2}
    assert groups[0] == groups[1]
    assert close and all(groups[0][a] == groups[0][b] for a, b in close)


def test_near_duplicates_of_odd_texts(documents, nothing):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert found[6] == 0 and found[1] == found[2] == found[3] == 1 and found[10] == 10
    assert simhash.near_duplicates(nothing).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = simhash.connected_components(links).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_lines_keep_their_first_occurrence(spark, nothing):
    long = "a fairly long line about the weather in the north of the country during spring"
    rows = [(1, f"{long}\nshort\n\nown line one"), (2, f"{long}s\nshort\nanother line that stays here"), (3, None),
            (4, long), (5, "")]
    found = lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {
        1: rows[0][1], 2: "another line that stays here", 3: None, 4: "", 5: ""}
    assert lines.deduplicate_lines(nothing).count() == 0


def test_similar_lines_of_a_small_group_are_all_linked(spark):
    draw = random.Random(3)
    words = [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{n}" for n in range(400)]
    texts = []
    for _ in range(12):
        base = draw.sample(words, 40)
        texts += [" ".join([*base[:k], draw.choice(words), *base[k + 1:]]) for k in draw.sample(range(40), 10)]
    keyed = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "key long, line string")
    found = {(r.a, r.b) for r in lines.similar_lines(keyed).collect()}
    sets = [{text[at:at + 8] for at in range(len(text) - 7)} for text in texts]
    expected = {(a, b) for b in range(len(texts)) for a in range(b)
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert found <= expected
    assert len(found) >= 0.97 * len(expected) > 0


def _similar_pairs(texts):
    sets = [{text[at:at + 8] for at in range(len(text) - 7)} for text in texts]
    return {(a, b) for b in range(len(texts)) for a in range(b)
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}


def test_short_lines_that_differ_in_a_character_are_linked(spark):
    draw = random.Random(11)
    texts = []
    for _ in range(400):
        base = "".join(draw.choices("abcdefghij klmno", k=draw.randint(18, 80)))
        texts += [base + "x", base + "y"]
    keyed = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "key long, line string")
    found = {(r.a, r.b) for r in lines.similar_lines(keyed).collect()}
    expected = _similar_pairs(texts)
    assert found <= expected
    assert len(found) >= 0.97 * len(expected) > 0


def test_many_variants_of_one_phrase_are_all_connected(spark):
    draw = random.Random(5)
    words = [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{n}" for n in range(3000)]
    phrase, texts = draw.sample(words, 30), []
    for _ in range(250):
        own = draw.sample(words, 4)
        texts += [" ".join([*phrase, *own[:k], draw.choice(words), *own[k:]]) for k in (0, 4)]
    keyed = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "key long, line string")
    links = lines.similar_lines(keyed)
    component = {r.node: r.component for r in simhash.connected_components(links).collect()}
    expected = _similar_pairs(texts)
    assert {(r.a, r.b) for r in links.collect()} <= expected
    assert expected and all(component.get(a, a) == component.get(b, b) for a, b in expected)


def test_bands_with_the_same_members_are_compared_once(spark):
    crowded = spark.range(40).selectExpr("id AS key", "explode(array(1L, 2L, 3L)) AS band")
    pairs = candidates._drawn(crowded).collect()
    assert len(pairs) == len(set(pairs)) > 0


def test_crowded_bands_draw_the_members_that_share_most_bands(spark):
    members = {band: [*range(4), *range(band * 100, band * 100 + 40)] for band in range(1, 17)}
    crowded = spark.createDataFrame([(band, key) for band, keys in members.items() for key in keys],
                                    "band long, key long")
    assert {r.other for r in candidates._drawn(crowded).collect()} <= set(range(4))


def test_links_between_components_rename_all_their_nodes(spark):
    linked = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], "node long, component long")
    links = spark.createDataFrame([(2, 6), (3, 6), (10, 11)], "a long, b long")
    found = candidates.merge_components(linked, links).collect()
    assert sorted((r.node, r.component) for r in found) == [
        (1, 1), (2, 1), (3, 1), (5, 1), (6, 1), (8, 8), (9, 8), (10, 10), (11, 10)]


def test_personal_data(spark, documents, nothing):
    trees = pii.train(spark)
    found = {r.doc_id: r for r in pii.find(documents, trees).collect()}
    base = [(s.kind, TEXTS[11][s.start:s.end]) for s in found[11].base]
    assert base == [("email", "a.b@c.example.org"), ("phone", "+1 (555) 010-9999"),
                    ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1")]
    assert all(set(r.base) <= set(r.spans) for r in found.values())
    assert not found[0].spans and not found[1].spans
    masked = {r.doc_id: r.text for r in pii.redact(documents, trees).collect()}
    assert masked[11] == "mail <EMAIL> or <PHONE>, card <CARD>, host <IP> not 300.1.1.1"
    assert masked[1] is None and masked[0] == TEXTS[0]
    rows, kinds, truth = pii.labelled_candidates(2000, seed=99)
    limits = np.array([trees.thresholds[kind] for kind in kinds])
    assert ((trees.score(np.array(rows)) >= limits) == truth).mean() > 0.9
    assert pii.find(nothing, trees).count() == 0


def test_personal_data_in_other_common_forms(spark):
    # All values are made up for the test.
    key = "".join(random.Random(2).choices("ABCDEFGHabcdefgh0123456789", k=900))
    forms = [("phone", "appelez le ", "01 42 68 53 00"),
             ("phone", "phone ", "0142685300"), ("phone", "llame al ", "612 34 56 78"),
             ("ip", "from host ", "2001:db8::1"), ("email", "write to ", "jo [at] example.com"),
             ("secret", "api key: ", key)]
    _, found = pii.judge([f"please {lead}{value} today" for _, lead, value in forms], pii.train(spark))
    assert [[(s.kind, s.start, s.end) for s in spans] for spans in found] == [
        [(kind, 7 + len(lead), 7 + len(lead) + len(value))] for kind, lead, value in forms]
    assert pii.Span(4, "phone", 18) in pii.candidates("tel 01.42.68.53.00")
    _, found = pii.judge(["built on 2024-01-10 for about 0.12345678 of them"], pii.train(spark))
    assert found == [[]]


def test_addresses_that_the_strict_patterns_know_in_part(spark):
    # All values are made up for the test.
    trees = pii.train(spark)
    for text, masked in (("write to josé@example.com today", "write to <EMAIL> today"),
                         ("write to lópez@example.com today", "write to <EMAIL> today"),
                         ("write to info@münchen.de today", "write to <EMAIL> today"),
                         ("请联系abc@example.com谢谢", "请联系<EMAIL>谢谢")):
        _, (spans,) = pii.judge([text], trees)
        assert pii.mask(text, spans) == masked
    text = "appelez le 01.42.68.53.00 demain"
    (base,), (spans,) = pii.judge([text], trees)
    assert set(base) < set(spans) and "00" not in pii.mask(text, spans)


def test_strict_patterns_on_random_texts():
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    draw = random.Random(8)
    for _ in range(3000):
        text = "".join(draw.choices("ab@@..-+é 1", k=draw.randint(0, 40)))
        numbers = "".join(draw.choices("0129....5 ", k=40))
        assert [(s.start, s.end) for s in pii.base_spans(text) if s.kind == "email"] == [
            m.span() for m in mail.finditer(text)]
        assert [(s.start, s.end) for s in pii.base_spans(numbers) if s.kind == "ip"] == [
            m.span() for m in address.finditer(numbers) if all(int(part) <= 255 for part in m[0].split("."))]


def test_very_long_words_equal_the_reference_encoder():
    draw = random.Random(6)
    vocabulary = bpe.Vocabulary(open(RANKS, "rb").read(), bpe.PATTERN)
    ranks = {base64.b64decode(token): int(rank) for token, rank in
             (line.split() for line in open(RANKS, "rb").read().splitlines())}
    other = tiktoken.Encoding("other", pat_str=bpe.PATTERN.replace("++", "+"), mergeable_ranks=ranks, special_tokens={})
    words = ["".join(draw.choices("ACGT", k=60_000)), "a" * 50_001, "-=" * 9_000 + "-", "".join(
        draw.choices("etaoinshrdlué", k=30_000)), "日本語" * 4_000]
    ids, ends = vocabulary.encode(words)
    for word, found in zip(words, np.split(ids, ends[:-1])):
        assert found.tolist() == other.encode_ordinary(word)


def test_documents_without_an_id_stay_unless_they_are_copies(spark):
    text, other = "a walk along the river in the early morning", "prices of wheat fell for the third month"
    for null_text, kept in ((other, {None, 1}), (text, {1})):
        rows = spark.createDataFrame([(1, text), (2, text), (None, null_text)], "doc_id long, text string")
        assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, rows, "").collect()} == kept


def test_pipeline(spark, documents, tmp_path):
    table = documents.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"),
                             F.length("text").alias("n_chars"))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} >= {0, 11}
