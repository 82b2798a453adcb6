"""Phrases and their scores against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.rows import documents, odd_documents
from tillroll.llm import phrases

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrases_by_counting(rows, most):
    count, total = defaultdict(Counter), Counter()
    for _, text, _, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in count.items():
        kept = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def zipf_documents(seed, count):
    """Texts over a small vocabulary with a very frequent word, pair and triple, in three languages and none."""
    rng = random.Random(seed)
    vocabulary = ["The", "of", "Ünique", "new york city", "san  francisco", "la", "b", "c\td", "naïve", "x"] + [f"w{i}" for i in range(30)]
    weights = [40, 20, 3, 9, 6] + [4] * 35
    return [(i, "".join(word + rng.choice([" ", " ", " ", " ", ", ", ".\n", "  "]) for word in rng.choices(vocabulary, weights, k=rng.randint(0, 90))),
             "s", rng.choice(["en", "fr", "de", None]), "") for i in range(count)]


@pytest.mark.parametrize("most, partition_words", [(2000, 1 << 20), (2000, 400), (15, 50)])
def test_phrases_equal_plain_counting(spark, monkeypatch, most, partition_words):
    # Small partitions make frequent words and pairs burst.
    monkeypatch.setattr(phrases, "PARTITION_WORDS", partition_words)
    rows = zipf_documents(5, 400) + odd_documents()
    want = phrases_by_counting(rows, most)
    assert len(want) > 40
    assert sorted(map(tuple, phrases.mine_phrases(documents(spark, rows), most).collect())) == want


def test_no_documents_no_phrases(spark):
    assert phrases.mine_phrases(documents(spark, [])).count() == 0
    assert phrases.mine_phrases(documents(spark, [(1, None, "s", None, ""), (2, "too few words", "s", "xx", "")])).count() == 0
