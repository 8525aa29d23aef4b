"""The corpus pipeline's stages one after another."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from ledgerline.llm import bpe, matches
from ledgerline.session import checkpoint_root, held_setting
from tests.llm.test_operators import prose


def test_one_copy_of_each_text_passes_the_first_stages(spark, tmp_path):
    """Made-up documents: copies under one id, under none, and under no id at all; shouted lines are bad."""
    rng = random.Random(6)
    good = ["\n".join(prose(rng, 12) for _ in range(4)) for _ in range(90)]
    bad = ["\n".join("#### " + prose(rng, 8).upper() + "!!" for _ in range(4)) for _ in range(30)]
    rows = [*enumerate(good[:87]), *enumerate(bad, 100)]
    labels = [(i, int(i < 100)) for i, _ in rows]
    rows += [(3, good[3]), (None, good[4]), (None, good[87]), (None, good[87]), (5, good[88]), (7, good[89]), (200, good[89])]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    checkpoint_root(spark)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    expected = [*enumerate(good[:87]), (None, good[87]), (5, good[88]), (7, good[89])]
    assert sorted(map(str, map(tuple, docs.collect()))) == sorted(map(str, expected))


def test_all_stages_with_clashing_columns(spark, tmp_path):
    """Made-up documents whose extra columns are named like those that the operators add."""
    rng = random.Random(7)
    rows = [(i, prose(rng, 60), f"s{i % 2}", i, f"k{i}", i + 1, i + 2, "mine") for i in range(40)] + [(40, None, None, 0, "", 0, 0, "mine")]
    schema = "doc_id long, text string, source string, score long, kept string, size long, n_words long, token_ids string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    checkpoint_root(spark)
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    known = {r[0]: r for r in rows}
    assert got and {r.doc_id % 2 for r in got} == {0, 1}
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("same", pat_str=r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+", mergeable_ranks=ranks, special_tokens={})
    for r in got:
        assert (r.doc_id, r.text, r.source, r.score, r.kept, r.size, r.n_words) == known[r.doc_id][:7]
        assert np.frombuffer(r.token_ids, "<u4").tolist() == other.encode_ordinary(r.text) and r.n_tokens == len(r.token_ids) // 4


def shuffle_files(spark) -> dict[Path, int]:
    """The bytes of each shuffle file that the session has on disk."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {p: p.stat().st_size for folder in folders for p in Path(folder.getPath()).glob("*/shuffle_*.data")}


def test_texts_without_near_copies_are_not_shuffled(spark, tmp_path):
    """Made-up long texts, of which only two are alike; small tables aren't broadcast, as if they were large."""
    rng = random.Random(8)
    texts = [" ".join(rng.randbytes(5).hex() for _ in range(10_000)) for _ in range(60)]
    rows = [*enumerate(texts), (60, texts[7] + " more")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    checkpoint_root(spark)
    before = shuffle_files(spark)
    with held_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        kept = corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), "")
        assert sorted(map(tuple, kept.collect())) == rows[:60]
        written = sum(size for path, size in shuffle_files(spark).items() if path not in before)
    assert written < sum(map(len, texts)) / 4


@pytest.mark.parametrize("most_bits", [8, 1 << 28])
def test_rows_without_a_match_equal_an_anti_join(spark, monkeypatch, most_bits):
    monkeypatch.setattr(matches, "MOST_BITS", most_bits)
    rows = spark.createDataFrame([(i % 4000 if i % 9 else None, i) for i in range(9000)], "id long, row long")
    keys = spark.createDataFrame([(i * 7 - 3000 if i % 5 else None,) for i in range(1000)], "id long")
    gone = {r.id for r in keys.collect()} - {None}
    every = rows.collect()
    assert sorted(r.row for r in matches.without(rows, keys, "id").collect()) == [r.row for r in every if r.id not in gone]
    likely = {r.row for r in matches.likely_matches(rows, keys, "id").collect()}
    assert likely >= {r.row for r in every if r.id in gone}
    assert most_bits == 8 or len(likely) < 0.3 * len(every)
    assert matches.without(rows, keys.where("false"), "id").count() == len(every)
