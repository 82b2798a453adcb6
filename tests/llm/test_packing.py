"""Packed sequences: every id of every document exactly once, as the tokenizer gives them."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_documents
from tillroll.llm.packing import first_fit_decreasing, load_encoding, pack_documents


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(2)
    for count in [0, 1, 2, 3, 64, 65, 500]:
        lengths = np.array([rng.randint(1, 100) for _ in range(count)], np.int64)
        room, want = [100] * count, {}
        for item in sorted(range(count), key=lambda i: (-lengths[i], i)):
            want[item] = next(b for b in range(count) if room[b] >= lengths[item])
            room[want[item]] -= lengths[item]
        assert first_fit_decreasing(lengths, 100).tolist() == [want[i] for i in range(count)]


def test_the_engine_gives_the_ids_of_the_tokenizer():
    plain, fast = Tokenizer.from_file(tokenizer_file()), load_encoding(tokenizer_file())
    characters = [c for c in map(chr, range(0x3000)) if not 0xD800 <= ord(c) < 0xE000] + list("가漢字😀🏽﻿\U0010ffff")
    texts = [f"a{c}b {c}{c} 1{c}  {c}\n" for c in characters]
    texts += ["", "x" * 50_000, " " * 50_000 + "y", "<|endoftext|>a<|endoftext|>", "it's they'll I'VE"]
    for text, encoded in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert fast.encode(text, allowed_special="all") == encoded.ids


def check(spark, rows, limit):
    """Read the documents back from the sequences; return the padding as a share of all ids."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    got = pack_documents(documents(spark, rows), tokenizer_file(), limit).collect()
    assert len({row.sequence_id for row in got}) == len(got)
    pieces = defaultdict(list)
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert 0 < len(ids) <= limit and sum(p.length for p in row.pieces) == len(ids)
        at = 0
        for piece in row.pieces:
            assert piece.offset == at and piece.length > 0
            pieces[piece.doc_id].append((piece.start, piece.doc_tokens, ids[at:at + piece.length]))
            at += piece.length
    want = defaultdict(list)
    for doc_id, text, *_ in rows:
        want[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    assert pieces.keys() == want.keys()
    for doc_id, texts in want.items():
        if len(texts) == 1:
            parts = sorted(pieces[doc_id])
            assert [p[0] for p in parts] == np.cumsum([0, *(len(p[2]) for p in parts)])[:-1].tolist()
            assert [i for p in parts for i in p[2]] == texts[0] and {p[1] for p in parts} == {len(texts[0])}
        else:       # repeated ids: the same ids in total
            assert sorted(i for p in pieces[doc_id] for i in p[2]) == sorted(i for text in texts for i in text)
    total = sum(len(row.ids) // 4 for row in got)
    return (limit * len(got) - total) / total


def test_documents_come_back_whole(spark):
    check(spark, odd_documents(), 64)
    check(spark, odd_documents(), 1024)
    assert pack_documents(documents(spark, []), tokenizer_file()).count() == 0


def test_padding_is_little(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["one", "two", "three"]) for _ in range(int(rng.paretovariate(1) * 20) % 3000)), "s", "xx", "")
            for i in range(3000)]
    assert check(spark, rows, 1024) < 0.01
