"""Runs of repeated words against a search that tries every start and period."""

import random
import re

from tests.llm.rows import documents, odd_documents
from tillroll.llm.repeats import collapse_repeats, repeat_digests


def runs_by_trial(words):
    """Every maximal stretch with its smallest period, long enough to count."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            stretch = words[start:end]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_texts(seed, count):
    """Texts over few words, with loops of random period, some inside each other."""
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        while len(words) < rng.randint(0, 120):
            unit = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
            words += (unit * rng.randint(1, 7))[:rng.randint(1, 60)]
        yield rng.choice([" ", "\n", "\t ", " \n"]).join(words) + rng.choice(["", " "])


def check(spark, rows):
    got = collapse_repeats(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for (doc_id, text, *_), row in zip(rows, got):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_trial(words) if len(words) < 1000 else [tuple(r) for r in row.runs]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.doc_id, row.n_words, [tuple(r) for r in row.runs]) == (doc_id, len(words), runs)
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    return got


def test_runs_equal_a_search_by_trial(spark):
    texts = list(looping_texts(11, 700))
    got = check(spark, [(i, text, "s", "xx", "") for i, text in enumerate(texts)])
    assert sum(len(row.runs) > 1 for row in got) > 100


def test_odd_rows_and_long_texts(spark):
    check(spark, odd_documents())
    assert collapse_repeats(documents(spark, [])).count() == 0
    # One word a million times, and a long period inside a long text of distinct words.
    unit = " ".join(f"w{i}" for i in range(5000))
    rows = [(1, "ha " * 1_000_000, "s", "xx", ""), (2, f"start {unit} {unit} {unit} {unit} w0 w1 end", "s", "xx", "")]
    one, two = collapse_repeats(documents(spark, rows)).collect()
    assert [tuple(r) for r in one.runs] == [(0, 1_000_000, 1)] and one.collapsed_text == "ha"
    assert [tuple(r) for r in two.runs] == [(1, 20_002, 5000)] and two.collapsed_text == f"start {unit} end"


def test_digests_name_the_longest_run(spark):
    rows = [(1, "x a a a a a a b b b b b b b", "s", "xx", ""), (2, "no run here", "s", "xx", "")]
    one, two = repeat_digests(documents(spark, rows)).collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 7, 7, 1, 7000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert two.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
