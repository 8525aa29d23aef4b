"""Alignment of two public tokenizers against merging each document's tokens one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import alignment
from ledgerline.session import materialize
from tests.llm.test_operators import prose

FOLDER = os.environ["TOKENIZER_DIR"]


def one_by_one(texts: list[str | None], definition: str, model: bytes) -> list[tuple]:
    tokenizer, processor = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    tokenizer.encode_special_tokens = True
    bytes_a, bytes_b = alignment.byte_level_vocabulary(definition).tokens(), alignment.sentence_piece_vocabulary(model).tokens()
    found, counts = [], Counter()
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = processor.encode(text) if text else []
        if any(b"".join(t[i] for i in ids) != f" {text}".encode() for t, ids in ((bytes_a, a), (bytes_b, b))):
            a = b = []
        groups, links, own_a, own_b, at_a, at_b, rest = [], [], [], [], 0, 0, list(b)
        for i in a:
            own_a.append(i)
            at_a += len(bytes_a[i])
            while rest and at_b + len(bytes_b[rest[0]]) <= at_a:
                own_b.append(rest.pop(0))
                at_b += len(bytes_b[own_b[-1]])
            if at_a == at_b:
                groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                links.append((i, own_b[-1]))
                own_a, own_b = [], []
        counts.update(links)
        found.append((len(a), len(b), links, ";".join(groups)))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, len(links), len(links), hashlib.sha256(g.encode()).hexdigest() if g else "", g,
             sum(counts[x] for x in links), sum(counts[x] == best[x[1]] for x in links)) for n_a, n_b, links, g in found]


def test_alignment_equals_merging_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(alignment, "LANE_BYTES", 64)
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(1, 60)) for _ in range(20)]
    texts += [None, "", " ", "  \n\n ", "a", "don't  stop\n\n\tnow ; 12345 ", "Überraschung, été! 日本語のテキスト 😀", "<s> </s> <|endoftext|> <0x41>",
              "a ▁ mark of its own", "　 wide  spaces   here", "a\x00b\x0cc\r\nd", "x" * 3000, prose(rng, 9000), texts[0], texts[0]]
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        definition, model = a.read(), b.read()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    stored = materialize(alignment.aligned(docs, definition, model, keep_groups=True))
    got = alignment.weighed(stored, definition, model).orderBy("doc_id").collect()
    expected = one_by_one(texts, definition, model)
    assert [tuple(r)[1:] for r in got] == expected
    assert expected[22][2] and not expected[28][0]  # white space has tokens; U+2581 can't be told from a space
    none = materialize(alignment.aligned(docs.where("false"), definition, model))
    assert alignment.weighed(none, definition, model).count() == 0
