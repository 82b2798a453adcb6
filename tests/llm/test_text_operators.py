"""Decontamination, line removal, quality measures and token counts against plain Python."""

import os
import re
from collections import Counter, defaultdict

import pyarrow as pa

from tests.llm.rows import documents, odd_documents
from tillroll.llm import decontamination, line_dedup, line_quality, token_counts
from tillroll.llm.words import text_chunks

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = " \t\n\x0b\x0c\r"


def test_lines_stay_in_the_largest_document_only(spark):
    rows = odd_documents()
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(BLANKS).translate(FOLD)].add(-2**63 if doc_id is None else doc_id)

    def kept(doc_id, text):
        return "\n".join(line for line in (text or "").split("\n")
                         if len(key := line.strip(BLANKS).translate(FOLD)) < 40 or len(holders[key]) < 5
                         or doc_id == max(holders[key]))
    got = line_dedup.drop_shared_lines(documents(spark)).collect()
    assert Counter((r.doc_id, r.kept_text) for r in got) == Counter((d, kept(d, t)) for d, t, *_ in rows)
    assert sum(r.n_dropped for r in got) > 20
    assert line_dedup.drop_shared_lines(documents(spark, [])).count() == 0


def test_passages_are_found_wherever_they_lie(spark):
    rows = odd_documents()
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = {text: word.findall((text or "").translate(FOLD)) for _, text, *_ in rows}
    long_words = words[rows[34 + 4][1]]
    items = [("7", " ".join(long_words[500:525])), ("10", "ONE"), ("8", None), ("9", "..."), (None, "one"),
             ("11", "; ".join(words[rows[1][1]][:14]))]
    phrases = [(i, tuple(w[a:a + 10])) for i, t in items if i and t and (w := word.findall(t.translate(FOLD)))
               for a in range(max(1, len(w) - 9))]
    got = decontamination.find_contamination(documents(spark), spark.createDataFrame(items, "item_id string, text string"))
    assert got.columns == ["doc_id", "text", "source", "lang", "extra", "n_words", "removal_spans", "found_items"]
    for row in got.collect():
        own, hit, found = words[row.text], set(), set()
        for item, phrase in phrases:
            for at in range(len(own) - len(phrase) + 1):
                if tuple(own[at:at + len(phrase)]) == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(item)
        assert row.n_words == len(own) and row.found_items == sorted(found)
        assert {w for s in row.removal_spans for w in range(s.begin, s.end)} == hit
    assert {i for r in got.collect() for i in r.found_items} == {"7", "10", "11"}


def test_blocks_of_items_add_up(spark, monkeypatch):
    items = spark.createDataFrame([(str(i), text) for i, (_, text, *_) in enumerate(odd_documents()[:9])], "item_id string, text string")
    whole = decontamination.find_contamination(documents(spark), items).collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 600)
    assert decontamination.find_contamination(documents(spark), items).collect() == whole


def test_quality_measures_and_rejection(spark):
    # made-up training rows: sentences are good, rows of symbols are bad
    good = [(i, "It was a calm day by the sea, and all went well.\n" * 1 + f"Number {i} of them went home early.", "s", "x", "") for i in range(30)]
    bad = [(i, "ab### | cd$$$ | ef%%%\n" + "gh*** | ij&&& | kl###", "s", "x", "") for i in range(30, 60)]
    quality = spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id long, quality int")
    model = line_quality.train_line_model(documents(spark, good + bad), quality)
    tests = [(1, "They walked along the river until the evening came. " * 1 + "Then they all sat down to eat and talk about the long and happy day.", "", "", ""),
             (2, "mn### | op$$$ | qr%%%\n" * 1 + "\n".join(f"s{i}*** | t{i}&&& | uv{i}###" for i in range(9)), "", "", "")]
    assert {r.doc_id: r.kept for r in line_quality.judge_documents(documents(spark, tests), model).collect()} == {1: True, 2: False}
    for row in line_quality.judge_documents(documents(spark), model).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert not (row.kept and len(words) < 20)


def test_without_labels_only_the_base_rules_reject(spark):
    model = line_quality.train_line_model(documents(spark), spark.createDataFrame([], "doc_id long, quality int"))
    assert all(r.kept != r.base_failed for r in line_quality.judge_documents(documents(spark), model).collect())


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = token_counts.PieceCounter(path).tokenizer
    got = token_counts.count_tokens(documents(spark), path).collect()
    want = [(d, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for d, t, *_ in odd_documents()]
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == Counter(want)
    assert token_counts.count_tokens(documents(spark, []), path).count() == 0


def test_token_counts_stay_right_when_a_worker_forgets(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter = token_counts.PieceCounter(path)
    monkeypatch.setattr(token_counts, "KEPT_COUNTS", 5)
    for texts in (["an internationalization of words a b"], ["a few other internationalization words", "b"], ["words of a b"]) * 2:
        chunk, = text_chunks(pa.array(texts))
        assert token_counts.count_chunk(counter, chunk).tolist() == counter.encode_lengths(texts)
