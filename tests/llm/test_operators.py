"""The corpus operators against brute force, exact round trips and held-out labels, on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (
    bpe, fingerprints, licenses, mixing, near_duplicates, quality, repeats, token_store, topk, toxicity,
)
from ledgerline.session import checkpoint_root

SEPARATED = re.compile("[^\x20\x09-\x0D]+")
VOCABULARY = os.environ["TOKENIZER_DIR"]


def prose(rng: random.Random, n: int, words: int = 400) -> str:
    """Made-up prose of n words."""
    return " ".join(f"w{rng.randrange(words)}x" for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, a shared passage, repeats, odd and missing texts."""
    rng = random.Random(3)
    base, passage = prose(rng, 120), prose(rng, 40)
    texts = [base, base, base.replace(" ", "\n"), base + " more", " ".join(base.split()[:-3]), None, "", "  \n\t", "one", "One",
             "two words", passage, f"{prose(rng, 30)} {passage}\n{prose(rng, 9)}", f"{prose(rng, 50)} {passage}", "again " * 90,
             "é   x  　 日本語のテキスト 😀!! don't 123", prose(rng, 6000)]
    texts += [prose(rng, rng.randrange(1, 90)) for _ in range(20)]
    return [(i * 3, t, "en", f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)] + [(None, base, None, None), (9, texts[3], "en", "s0")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    checkpoint_root(spark)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_bpe_equals_the_public_encoder_and_decodes_back(docs, none, rows):
    ranks = bpe.read_ranks(f"{VOCABULARY}/byte_bpe_50k.tiktoken")
    pattern = bpe.SPLIT_PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    other = tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode(bpe.encode(docs.withColumn("row", F.lit(1)).withColumn("n_tokens", F.lit("old")), ranks), ranks).collect()
    assert len(got) == len(rows)
    for r in got:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == other.encode_ordinary(r.text or "")
        assert r.decoded.decode() == (r.text or "") and r.row == 1
    assert bpe.encode(none, ranks).count() == 0


def test_token_store_gives_back_every_id(spark, docs, none, rows, tmp_path):
    with open(f"{VOCABULARY}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    token_store.write_store(docs, definition, f"{tmp_path}/store")
    got = token_store.read_store(spark, f"{tmp_path}/store").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(definition), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in got] == [r[0] for r in ordered]
    for r, (_, text, *_rest) in zip(got, ordered, strict=True):
        assert np.frombuffer(r.token_ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert r.start == start
        start += r.n_tokens
    token_store.write_store(none, definition, f"{tmp_path}/empty")
    assert token_store.read_store(spark, f"{tmp_path}/empty").count() == 0


def test_near_duplicates_equal_brute_force(docs, none, rows):
    sets: dict = {}
    for i, text, *_ in rows:
        words = SEPARATED.findall((text or "").lower())
        own = {tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
        if i is not None:
            sets.setdefault(i, []).append(own)
    top = {i: i for i in sets}
    for _ in sets:  # enough rounds to carry the smallest id everywhere
        for a in sets:
            for b in sets:
                if any(x and y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
    got = near_duplicates.near_duplicates(docs, 4).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(i, c, i == c) for i, c in top.items()} | {(None, None, True)}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_links_inside_very_full_bands_are_kept(spark, monkeypatch):
    """Made-up edits of one text: chains and strays that link to no hub, compared in several cells."""
    monkeypatch.setattr(near_duplicates, "FULL_BAND", 3)
    monkeypatch.setattr(near_duplicates, "CELL", 8)
    rng = random.Random(5)
    texts = [prose(rng, 150).split()]
    for _ in range(89):
        words = list(rng.choice(texts))
        for at in rng.sample(range(150), rng.randrange(2, 7)):
            words[at] = f"new{rng.random()}"
        texts.append(words)
    sets = [{tuple(x[k : k + 4]) for k in range(147)} for x in texts]
    top = list(range(90))
    for _ in range(90):
        for a in range(90):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
    assert 1 < len(set(top)) < 90
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 4).collect()} == dict(enumerate(top))


@pytest.mark.parametrize("hot", [1, 2000])
def test_repeats_equal_brute_force(docs, none, rows, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_STRINGS", hot)
    texts = [SEPARATED.findall(r[1] or "") for r in rows]
    seen = Counter(tuple(w[k : k + 35]) for w in texts for k in range(len(w) - 34))
    expected = []
    for (i, *_), words in zip(rows, texts, strict=True):
        gone = {k + j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(35)}
        expected.append((str(i), len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = repeats.remove_repeats(docs.withColumn("key", F.lit("mine")).withColumn("row", F.lit(0))).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == sorted(expected)
    assert {r.key for r in got} == {"mine"} and repeats.remove_repeats(none).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    made = [(i, rng.normal(size=8).round(2).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 420)]
    odd = [(500, None), (520, [1.0, None] * 4), (540, [float("nan")] * 8), (None, [1.0] * 8), (560, [])]
    vectors = topk.whole_vectors(spark.createDataFrame(made + odd + made[:5], "vec_id long, embedding array<double>"), "vec_id", "embedding")
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in made}
    expected = []
    for q in [i for i in whole if i % 20 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, rank, i, -less) for rank, (less, i) in enumerate(best, 1)]
    checkpoint_root(spark)
    got = topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 7)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert topk.top_k(vectors.where("false"), vectors, 7).count() == 0


def test_top_k_keeps_unscaled_vectors_exact(spark):
    rng = np.random.default_rng(6)
    made = {i: [int(x) for x in rng.integers(-(1 << 23), 1 << 23, 8)] for i in range(200)} | {200: [1 << 40] + [0] * 7, 220: [1] * 8}
    made |= {i: [0, *v[1:]] for i, v in made.items() if i < 200}  # the longest one meets none of them
    vectors = topk.whole_vectors(spark.createDataFrame([(i, [float(x) for x in v]) for i, v in made.items()],
                                                       "vec_id long, embedding array<double>"), "vec_id", "embedding")
    expected = []
    for q in [i for i in made if i % 20 == 0]:
        best = sorted((-4096 * sum(a * b for a, b in zip(made[q], v, strict=True)), i) for i, v in made.items() if i != q)[:7]
        expected += [(q, rank, i, -less) for rank, (less, i) in enumerate(best, 1)]
    checkpoint_root(spark)
    assert sorted(map(tuple, topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 7).collect())) == sorted(expected)


def test_licenses_by_phrase_and_by_similar_notice(spark, docs, none, rows):
    made = [(1, "Released under the MIT\nlicense! Under the mit license", 2, 1, 5, "mit", "mit"),
            (2, "x\nThis work is licenced under the GNU General Public License version 3", 0, None, None, "", "gpl-3"),
            (3, "under the license", 0, None, None, "", ""), (4, None, 0, None, None, "", "")]
    got = licenses.scan(spark.createDataFrame([r[:2] for r in made], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got] == [(r[0], *r[2:]) for r in made]
    assert licenses.scan(docs).count() == len(rows) and licenses.scan(none).count() == 0


def test_wrapped_notices_are_found_and_scattered_words_are_not(spark):
    """Made-up source files and sentences."""
    rng = random.Random(9)
    bsd = """/* Redistribution and use in source and binary forms, with or
 * without modification, are permitted provided that */"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published"""
    made = [(bsd, "bsd"), (f"{prose(rng, 500)}\n{gpl}\n{prose(rng, 70)}", "gpl"), (f"{gpl}\n{bsd}", "bsd,gpl"), ("All rights\nreserved.", "all-rights-reserved"),
            ("Released under the BSD License.", ""), ("released under the GPL license", ""), ("Released under MIT license", "mit"),
            (f"all {prose(rng, 9)} rights {prose(rng, 9)} reserved", ""), (f"released under the {prose(rng, 30)} mit license", ""),
            ("Licensed under the Apache License, version 1.0", ""), ("This work is licensed under the GNU General Public License version 2", "")]
    got = licenses.scan(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(made)], "doc_id long, text string"))
    assert [r.labels for r in got.orderBy("doc_id").collect()] == [labels for _, labels in made]


def test_fingerprints_find_shared_passages(docs, none, rows):
    rng = random.Random(8)
    shared, a, b = prose(rng, 300), prose(rng, 100), prose(rng, 107)
    marks = fingerprints.of_texts([f"{a} {shared}", f"{b} {shared}", a, b, "", ""])
    near = fingerprints.likeness(marks[[0, 2, 4]], marks[[1, 3, 5]])
    assert near[0] > 0.4 and near[1] < 0.1 and near[2] == 1
    got = fingerprints.fingerprint(docs).select("text", "fingerprint").distinct().collect()
    assert len({r.text or "" for r in got}) == len({(r.text or "", r.fingerprint) for r in got})
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    texts = [r[1] or "" for r in ordered]
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:] + texts[:1], strict=True)]
    compared = fingerprints.compared_with_edits(docs).collect()
    assert sorted(r.edited_sha256 for r in compared) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in edited)
    assert fingerprints.compared_with_edits(none).count() == 0


def shared_by_weight(sizes: dict, weights: dict) -> dict:
    """Words wanted of each source, the full ones found one after the other."""
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        unit = left / (sum(w for s, w in weights.items() if s not in full) or 1)
        more = [s for s in sizes if s not in full and unit * weights[s] > 3 * sizes[s]]
        if not more:
            return full | {s: unit * weights[s] for s in sizes if s not in full}
        full |= {s: 3 * sizes[s] for s in more[:1]}


def test_targets_of_many_sources(spark):
    rng = random.Random(12)
    for sizes in ({"a": 10, "b": 1000, None: 90}, {}, {"a": 0}, {f"s{i}": int(rng.paretovariate(0.5)) for i in range(500)}):
        checkpoint_root(spark)
        weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
        got = mixing.with_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        assert {r.source: r.target for r in got} == pytest.approx(shared_by_weight(sizes, weights))
    assert shared_by_weight({"a": 10, "b": 1000, None: 90}, {"a": 5, "b": 2, None: 1}) == {"a": 30.0, "b": 800.0, None: 270.0}


def test_mix_meets_targets_without_needless_repeats(docs, none):
    assert mixing.cheapest_flow([100, 50], [[0, 1], [1]], [90, 60]) == [100, 50]
    mixed = mixing.mix(docs, F.array("source"))
    got = mixed.collect()
    assert sorted(map(str, got)) == sorted(map(str, mixed.collect()))
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size and all(r.taken <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert mixing.mix(none, F.array("source")).count() == 0


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_mix_of_many_and_of_overlapping_sources(spark, monkeypatch, broadcast):
    """Made-up documents: 3,000 sources of their own, two that overlap, some documents without a source."""
    monkeypatch.setattr(mixing, "MOST_BROADCAST", broadcast)
    monkeypatch.setattr(mixing, "MOST_SETS", 3)
    rows = [(i, "w " * (1 + i % 7), [f"site{i % 3000}"]) for i in range(9000)]
    rows += [(i, "w " * 30, [["x"], ["y"], ["y", "x"]][i % 3]) for i in range(9000, 9300)] + [(9300, "no source", None), (9301, "none", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, of array<string>")
    got = {r.doc_id: r for r in mixing.mix(docs, F.col("of")).collect()}
    assert len(got) == len(rows) and got[9300].copies == got[9301].copies == 0
    taken, wanted = Counter(), {}
    for i, _, of in rows[:9000]:
        taken[of[0]] += got[i].taken
        wanted[of[0]] = got[i].target
    assert all(abs(taken[s] - wanted[s]) <= 7 for s in wanted)
    both = [got[i] for i in range(9000, 9300)]
    # x weighs 2 and y 1; together they give what both want, though neither could without the shared ones
    assert abs(sum(r.taken for r in both) - got[9000].target - got[9001].target) <= 90 and all(r.copies <= 3 for r in both)


def test_fingerprints_of_very_large_ids_follow_their_order(spark):
    texts = {(1 << 60) + i: f"text {i} " * (i + 1) for i in range(10)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.edited_sha256 for r in fingerprints.compared_with_edits(docs).collect()}
    for (i, own), after in zip(texts.items(), [*list(texts.values())[1:], texts[1 << 60]], strict=True):
        edited = own[: len(own) - len(own) // 2] + after[: len(own) // 2]
        assert got[i] == hashlib.sha256(edited.encode()).hexdigest()


def test_bpe_merges_a_repeated_word_once(monkeypatch):
    merged, merge = [], bpe.merged_pieces
    monkeypatch.setattr(bpe, "merged_pieces", lambda word, ranks: merged.append(word) or merge(word, ranks))
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256}
    texts = pa.record_batch({"row": [{"n": 1}, {"n": 2}], "text": ["xabab xabab", " xabab" * 50]})
    out = pa.schema([texts.schema.field("row"), ("token_ids", pa.binary()), ("n_tokens", pa.int64())])
    got, *_ = bpe._encoded([texts, texts], out, ranks, None)
    assert np.frombuffer(got.column("token_ids")[0].as_py(), "<u4").tolist() == [120, 256, 256, 32, 120, 256, 256]
    assert merged == [b"xabab", b" xabab"]


def test_bpe_of_a_very_long_word(spark):
    rng = random.Random(7)
    long = "".join(rng.choice("abcdefghijstéü") for _ in range(30_000))
    ranks = bpe.read_ranks(f"{VOCABULARY}/byte_bpe_50k.tiktoken")
    other = tiktoken.Encoding("same", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    got = bpe.encode(spark.createDataFrame([(long,), (long[:200],)], "text string"), ranks).collect()
    assert {r.text: np.frombuffer(r.token_ids, "<u4").tolist() for r in got} == {t: other.encode_ordinary(t) for t in (long, long[:200])}


@pytest.mark.parametrize("learn", [quality, toxicity])
def test_classifiers_tell_held_out_documents(spark, docs, none, learn):
    rng, made = random.Random(4), []
    for i in range(240):  # made-up texts: shouted lines are bad, one invented word is toxic
        lines = [prose(rng, 12) for _ in range(4)]
        if i % 4 == 0:
            lines[1:] = ["#### " + prose(rng, 8).upper() + "!!" for _ in range(3)] if learn is quality else [prose(rng, 9) + " grumblefoo"]
        made.append((i, "\n".join(lines), int((i % 4 == 0) == (learn is toxicity))))
    table = spark.createDataFrame(made, "doc_id long, text string, label int")
    train = table.where("doc_id < 160")
    model = learn.fit(train.select("doc_id", "text"), train.select("doc_id", "label"), "label")
    got = learn.score(table.where("doc_id >= 160"), model).collect()
    assert sum((r.score >= 0.5) == r.label for r in got) >= 0.95 * len(got)
    scores = learn.score(docs.withColumn("score", F.lit("old")), model).collect()
    assert all(0 <= r.score <= 1 for r in scores) and learn.score(none, model).count() == 0
    assert learn.fit(none, none.select("doc_id", F.lit(1).alias("label")), "label") is None
    assert learn.score(docs, None).count() == len(scores)
