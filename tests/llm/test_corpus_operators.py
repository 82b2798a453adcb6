"""Near duplicates, mixing, sharding and language identification on small corpora."""

import re
from collections import Counter, defaultdict

import numpy as np

from tests.llm.rows import documents, odd_documents
from tillroll.llm import language, mixing, ngram_join, sharding
from tillroll.operators.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "node long, root long")).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SLICE_SETS", 3)        # several slices already for small groups
    rows = [row for row in odd_documents() if row[0] is not None and row[:2] != (0, "other text")]
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    label = {doc_id: doc_id for doc_id in sets}
    for _ in range(len(sets)):
        for a, first in sets.items():
            for b, second in sets.items():
                if first and second and 100 * len(first & second) >= 75 * len(first | second):
                    label[a] = label[b] = min(label[a], label[b])
    got = ngram_join.near_duplicate_classes(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter(
        (d, len(sets[d]), label[d]) for d, *_ in rows)
    assert len(set(label.values())) < len(label)
    assert ngram_join.near_duplicate_classes(documents(spark, [])).count() == 0


def classes_by_comparison(sets):
    """Smallest id that links lead to from each id, with every pair that shares an n-gram compared."""
    same = defaultdict(list)
    for doc_id, found in sets.items():
        same[found or doc_id].append(doc_id)
    holders = defaultdict(list)
    for found in same:
        for ngram in found if isinstance(found, frozenset) else ():
            holders[ngram].append(found)
    root = {found: found for found in same}

    def top(found):
        while root[found] is not found:
            found = root[found]
        return found
    for found in same:
        if isinstance(found, frozenset):
            shared = Counter(id(other) for ngram in found for other in holders[ngram])
            near = {id(other): other for ngram in found for other in holders[ngram]}
            for key, both in shared.items():
                if 100 * both >= 75 * (len(found) + len(near[key]) - both):
                    root[top(near[key])] = top(found)
    members = defaultdict(list)
    for found, ids in same.items():
        members[id(top(found))] += ids
    return {doc_id: min(ids) for ids in members.values() for doc_id in ids}


def test_all_links_of_a_corpus_are_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    want = classes_by_comparison({r.doc_id: shingles(r.text) for r in docs.collect()})
    assert len(set(want.values())) < 0.95 * len(want)
    assert {r.doc_id: r.component_id for r in ngram_join.near_duplicate_classes(docs).collect()} == want


def test_documents_without_id_keep_their_links(spark):
    # 5 and 6 are linked only through a text without id.
    words = [f"w{i}" for i in range(60)]
    texts = [(5, words), (None, words[6:] + list("abcdef")), (6, words[12:] + list("abcdefghijkl")), (None, ["alone"])]
    rows = [(doc_id, " ".join(text), "s", "xx", None) for doc_id, text in texts]
    got = ngram_join.near_duplicate_classes(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (6, 5)]


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}", None, None) for i in range(2000)] + odd_documents()[-6:-3]
    got = mixing.mix_sources(documents(spark, rows)).collect()
    assert len(got) == len(rows) and all(r.times in (0, 1, 2) for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.size * r.times
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size + 1e-6
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in got)) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 9 for s in ("s0", "s1", "s3"))
    assert sorted(map(str, mixing.mix_sources(documents(spark, rows)).collect())) == sorted(map(str, got))
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "w w w", f"s{i % 3}", None, None) for i in range(3000)]
    quality = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(3000)], "doc_id long, quality int")
    times = Counter()
    for r in mixing.mix_sources(documents(spark, rows), quality, share=0.5).collect():
        times[r.doc_id % 2] += r.times
    assert times[0] > 1.2 * times[1]


def test_shards_balance_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i % 400} " * (1 + i % 5), "s", None, None) for i in range(2000)] + odd_documents()
    got = sharding.assign_shards(documents(spark, rows).withColumnRenamed("extra", "Shard"), 4).collect()
    slots, shards, sizes = defaultdict(list), defaultdict(set), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        shards[r.text or ""].add(r.shard)
        sizes[r.shard] += len((r.text or "").encode()) + 1
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    largest = max(len((r.text or "").encode()) for r in got)
    assert max(sizes.values()) <= max(largest + 1, 1.05 * sum(sizes.values()) / 4)
    assert sharding.assign_shards(documents(spark, [])).count() == 0


def test_language_is_recognised_in_unseen_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train_language_model(docs.where("doc_id % 4 != 1"))
    unseen = docs.where("doc_id % 4 = 1 and lang is not null")
    pairs = language.predict_language(unseen, model).join(unseen.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in pairs) > 0.97 * len(pairs)
    odd = language.predict_language(documents(spark), model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and {r.lang_pred for r in odd if r.doc_id in (200, 201, 202)} == {"und"}
    empty = language.train_language_model(documents(spark, []))
    assert {r.lang_pred for r in language.predict_language(documents(spark), empty).collect()} == {"und"}


def test_language_model_equals_direct_counts_in_any_number_of_passes(spark, monkeypatch):
    rows = [(i, text, "s", lang, None) for i, (text, lang) in enumerate(
        [("aba", "a"), ("abb", "a"), ("bcb", "b"), ("cc", "c"), ("", "c"), ("dad", "d"), (None, "e"), (None, "e"), ("x", None)] * 2)]
    whole = language.train_language_model(documents(spark, rows))
    assert whole.languages == ["a", "b", "c", "d"]
    for name, row, prior in zip(whole.languages, whole.log_likelihood, whole.log_prior):
        texts = [text for _, text, _, lang, _ in rows if lang == name]
        counts = np.bincount(language.trigram_buckets(texts)[1], minlength=language.BUCKETS) + 0.5
        assert np.allclose(row, np.log(counts / counts.sum()), atol=1e-5)
        assert np.isclose(prior, np.log(len(texts) / 12))
    monkeypatch.setattr(language, "LANGUAGES_PER_PASS", 2)
    passes = language.train_language_model(documents(spark, rows))
    assert passes.languages == whole.languages and np.array_equal(passes.log_likelihood, whole.log_likelihood)
    few = language.train_language_model(documents(spark, [row for row in rows if row[3] != "e"]), max_languages=2)
    assert few.languages == ["a", "c"]


def test_targets_are_shared_out_by_weight_up_to_twice_the_source(spark):
    sizes = {"a": 3, "b": 400, "c": 90, "d": 10, "e": 60, None: 7}      # words; weights 5, 2, 1, 5, 2, 1
    rows = [(i, "w " * size, source, None, None) for i, (source, size) in enumerate(sizes.items())]
    weight = dict(zip(sizes, (5, 2, 1, 5, 2, 1)))
    full, rest = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = {s: rest * weight[s] / sum(w for t, w in weight.items() if t not in full) for s in sizes if s not in full}
        over = [s for s, target in open_.items() if target > 2 * sizes[s]]
        if not over:
            break
        for source in over:
            full[source] = 2 * sizes[source]
            rest -= full[source]
    got = {r.source: r.target for r in mixing.mix_sources(documents(spark, rows)).collect()}
    assert full and got.keys() == sizes.keys()
    assert all(np.isclose(got[s], {**open_, **full}[s]) for s in sizes)
