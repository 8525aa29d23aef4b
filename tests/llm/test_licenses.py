"""License notices against brute force, and in very long texts."""

from __future__ import annotations

import math
import random

from ledgerline.llm import licenses


def plain_labels(words: list[str], threshold: float = 0.8) -> set[str]:
    """Labels of the notices that stand in some run of words, each run tried."""
    found = set()
    for text, label, names in licenses.NOTICES:
        own, span = set(text.split()), math.ceil(len(text.split()) / threshold - 1e-9)
        for i in range(len(words)):
            run = set(words[i : i + span])
            if len(run & own) >= threshold * len(own) - 1e-9 and set(names.split()) <= run:
                found.add(label)
    return found


def test_notices_equal_brute_force(spark, monkeypatch):
    """Made-up texts: notices with words lost, changed and added, at every place of a piece of text."""
    monkeypatch.setattr(licenses, "PIECE", 40)
    rng, made = random.Random(4), []
    for _ in range(300):
        words = [f"w{rng.randrange(50)}" for _ in range(rng.randrange(90))]
        for text, *_ in rng.sample(licenses.NOTICES, 2):
            notice = [w for w in text.split() if rng.random() > 0.12]
            for _ in range(rng.randrange(4)):
                notice.insert(rng.randrange(len(notice) + 1), rng.choice(["the", "mit", "license", "other"]))
            at = rng.randrange(len(words) + 1)
            words[at:at] = notice
        made.append(words)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)], "doc_id long, text string").select("doc_id", licenses.words_of("text").alias("words"))
    got = {(r.doc_id, r.label) for r in licenses.notice_matches(docs, licenses.NOTICES, 0.8).collect()}
    expected = {(i, label) for i, words in enumerate(made) for label in plain_labels(words)}
    assert got == expected and 100 < len(expected) < 600


def test_a_very_long_text_of_rare_words(spark):
    """Made up: half a million times the same rare word, and a notice in between."""
    text = "mit " * 300_000 + "All rights reserved. " + "mit " * 200_000
    got = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got.n_words, got.n_base, got.labels) == (500_003, 0, "all-rights-reserved")
