"""Phrases whose words occur together far more often than apart, per language.

Each task counts phrases in a trie over word ids: its first level are
words, and below each word lie, in sorted containers, the phrases of up to
three words that start with it.  A trie holds about 4 MB of text.  It is
then written out, whole subtrees at a time, as sorted runs, one for each
prefix partition.  The runs of a partition are merged and their counts
added up, and phrases below the least count are dropped.  Only what is left
is joined, scored and ranked.

A partition holds the subtrees of many words.  A word or pair of words so
frequent that it would fill a partition alone bursts: its phrases are dealt
out by one more word.  A light first pass finds these.  There cannot be
more than two for each partition, so their list stays small.

Words are known by 64-bit hashes that include the language.  A null text is
empty; a null language reads as ``und``.  Repeated rows count as often as
they occur.  Columns other than text and lang are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.words import Chunk, find_words, mix, range_hashes, text_chunks
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path

MIN_COUNT = 10
COVERED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000

TRIE_BYTES = 4 << 20
PARTITION_WORDS = 1 << 20       # words whose phrases one partition holds
SURVEY_COUNT = 16               # the first pass looks at words and pairs that occur this often in one trie
RANK_SLICES = 64

PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~PIECE_END
IN_WORD[[0x20, 0x09]] = False

# One sorted run.  ``words`` are the words that occur in it; a phrase is three positions among them, counted from 1, 0 for none.
RUN = T.StructType([T.StructField("partition", T.LongType()), T.StructField("words", T.ArrayType(T.LongType())),
                    T.StructField("texts", T.ArrayType(T.StringType())), T.StructField("langs", T.ArrayType(T.StringType())),
                    *(T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("first", "second", "third", "counts"))])
COUNTED = "w1 long, w2 long, w3 long, count long, lang string, word string"


class Passage(NamedTuple):
    """Consecutive texts and their words: each with its bytes' place, text, hash, and whether the next belongs to the same piece."""
    data: np.ndarray
    lang: pa.Array
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    goes_on: np.ndarray


def read_passage(chunk: Chunk, lang: pa.Array) -> Passage:
    words = find_words(chunk, IN_WORD, fold_case=True)
    names, = text_chunks(lang, 1 << 40)
    languages = mix(range_hashes(names.data, names.offsets[:-1], names.offsets[1:]) + np.uint64(1))
    piece = np.concatenate([[0], np.cumsum(PIECE_END[chunk.data])])[words.start] + words.row
    goes_on = np.append(piece[1:] == piece[:-1], False)[:len(piece)]
    return Passage(chunk.data, lang, words.start, words.end, words.row, mix(words.hash + languages[words.row]), goes_on)


def join_passages(parts: list[Passage]) -> Passage:
    data, rows = np.cumsum([0, *(len(p.data) for p in parts)]), np.cumsum([0, *(len(p.lang) for p in parts)])
    moved = [p._replace(start=p.start + at, end=p.end + at, row=p.row + row) for p, at, row in zip(parts, data, rows)]
    columns = {name: np.concatenate([getattr(p, name) for p in moved]) for name in Passage._fields if name != "lang"}
    return Passage(lang=pa.concat_arrays([p.lang for p in parts]), **columns)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[Passage]:
    """The texts of (text, lang) batches, as much at a time as one trie holds."""
    parts, held = [], 0
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            parts.append(read_passage(chunk, batch["lang"].slice(chunk.first_row, chunk.rows)))
            held += len(chunk.data)
            if held >= TRIE_BYTES:
                yield join_passages(parts)
                parts, held = [], 0
    if parts:
        yield join_passages(parts)


def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words per language (with key 0), and counts of frequent words and pairs by hash (without language)."""
    for words in tries(batches):
        names = words.lang.dictionary_encode()
        totals = np.bincount(names.indices.to_numpy()[words.row], minlength=len(names.dictionary))
        keys = [np.zeros(len(totals), np.uint64)]
        counts = [totals]
        pairs = words.goes_on[:-1]
        for hashes in (words.hash, pair_hash(words.hash[:-1][pairs], words.hash[1:][pairs])):
            found, often = np.unique(hashes, return_counts=True)
            keys.append(found[often >= SURVEY_COUNT])
            counts.append(often[often >= SURVEY_COUNT])
        langs = pa.concat_arrays([names.dictionary, pa.nulls(len(keys[1]) + len(keys[2]), pa.string())])
        yield pa.RecordBatch.from_arrays([langs, pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(counts))],
                                         ["lang", "key", "count"])


def write_runs(words: Passage, bursting: np.ndarray, partitions: int) -> pa.RecordBatch:
    """Count the phrases of a passage and return them as one sorted run for each partition."""
    hashes, at, word = np.unique(words.hash, return_index=True, return_inverse=True)
    follower = np.append(word[1:] + 1, 0) * words.goes_on
    third = np.append(follower[1:], 0) * words.goes_on
    pairs, pair = np.unique(word << 32 | follower, return_inverse=True)
    phrases, counts = np.unique(pair << 32 | third, return_counts=True)
    pair, third = phrases >> 32, phrases & 0xFFFFFFFF
    first, second = pairs[pair] >> 32, pairs[pair] & 0xFFFFFFFF

    padded = np.append(np.uint64(0), hashes)
    place, pair_place = hashes[first], pair_hash(hashes[first], padded[second])
    word_bursts, pair_bursts = np.isin(place, bursting), np.isin(pair_place, bursting)
    place = np.where(word_bursts, np.where(pair_bursts, pair_hash(pair_place, padded[third]), pair_place), place)
    partition = (mix(place) % np.uint64(partitions)).astype(np.int64)
    order = np.argsort(partition, kind="stable")
    partition, counts = partition[order], counts[order]

    # Each run has its own list of words.
    uses = np.concatenate([partition << 32 | ids[order] for ids in (first + 1, second, third)])
    used, use = np.unique(uses, return_inverse=True)
    used_word, used_in = used & 0xFFFFFFFF, used >> 32
    blank = used_word == 0
    own = np.cumsum(~blank)
    present, begins = np.unique(partition, return_index=True)
    before = np.append(0, own)[np.searchsorted(used_in, present)]
    local = own[use] - np.tile(np.repeat(before, np.diff(np.append(begins, len(partition)))), 3)
    local[blank[use]] = 0
    leads = np.zeros(len(used), bool)
    leads[use[:len(order)]] = True

    raw = words.data.tobytes().lower()
    texts = pa.array([raw[words.start[i]:words.end[i]] for i in at], pa.binary()).cast(pa.string())
    picked = pa.array(used_word[~blank] - 1, mask=~leads[~blank])
    word_offsets = np.append(before, own[-1] if len(own) else 0).astype(np.int32)
    phrase_offsets = np.append(begins, len(partition)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(present), pa.ListArray.from_arrays(word_offsets, pa.array(hashes[used_word[~blank] - 1].view(np.int64))),
         pa.ListArray.from_arrays(word_offsets, texts.take(picked)),
         pa.ListArray.from_arrays(word_offsets, words.lang.take(pa.array(words.row[at])).take(picked)),
         *(pa.ListArray.from_arrays(phrase_offsets, pa.array(ids.astype(np.int32))) for ids in (*np.split(local, 3), counts))],
        RUN.names)


def merge_runs(table: pa.Table, bursting: np.ndarray) -> pa.Table:
    """Add up the runs of one partition; phrases of bursting words may have further counts elsewhere."""
    def flat(name: str) -> pa.Array:
        return table[name].combine_chunks().flatten()

    hashes, at, word = np.unique(flat("words").to_numpy().view(np.uint64), return_index=True, return_inverse=True)
    sizes = table["words"].combine_chunks().value_lengths().to_numpy()
    phrases = table["first"].combine_chunks().value_lengths().to_numpy()
    shift = np.repeat(np.cumsum(sizes) - sizes, phrases)
    ids = np.append(word + 1, 0)
    first, second, third = (ids[np.where(local > 0, local - 1 + shift, -1)] for local in map(lambda n: flat(n).to_numpy(), ("first", "second", "third")))
    counts = flat("counts").to_numpy().astype(np.int64)
    padded = np.append(np.uint64(0), hashes)

    pairs, pair = np.unique(first << 32 | second, return_inverse=True)
    triples, triple = np.unique(pair << 32 | third, return_inverse=True)
    found = []
    for level, keys, which in ((1, np.arange(len(padded)), first), (2, pairs, pair), (3, triples, triple)):
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, which, counts)
        full = pairs[keys >> 32] if level == 3 else keys if level == 2 else keys << 32
        one, two = full >> 32, full & 0xFFFFFFFF
        three = keys & 0xFFFFFFFF if level == 3 else np.zeros_like(one)
        partial = (np.isin(padded[one], bursting) if level == 1 else np.isin(pair_hash(padded[one], padded[two]), bursting) if level == 2
                   else np.zeros(len(keys), bool))
        keep = ((total >= MIN_COUNT) | (partial & (total > 0))) & ((one, two, three)[level - 1] > 0)
        found.append((one[keep], two[keep], three[keep], total[keep]))
    one, two, three, total = (np.concatenate(parts) for parts in zip(*found))
    named = np.flatnonzero(flat("texts").is_valid().to_numpy(zero_copy_only=False))
    source = np.full(len(padded), -1)
    source[ids[named]] = named
    picked = pa.array(source[one], mask=two > 0)
    return pa.table([pa.array(padded[part].view(np.int64)) for part in (one, two, three)]
                    + [pa.array(total), flat("langs").take(picked), flat("texts").take(picked)], ["w1", "w2", "w3", "count", "lang", "word"])


def count_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to three words that occur often enough, and the number of words of each language.

    Phrases are rows of word hashes (w1, w2, w3; 0 for none) with their
    count; rows of single words also have their lang and text (``word``).
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    surveyed = texts.mapInArrow(survey, "lang string, key long, count long").groupBy("lang", "key").agg(F.sum("count").alias("count")).checkpoint()
    languages = surveyed.where("key = 0").select("lang", F.col("count").alias("n"))
    total = languages.agg(F.sum("n")).first()[0] or 0
    bursting = np.array([row.key for row in surveyed.where((F.col("key") != 0) & (F.col("count") >= PARTITION_WORDS)).collect()], np.int64).view(np.uint64)
    partitions = total // PARTITION_WORDS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in tries(batches):
            if len(words.hash):
                yield write_runs(words, bursting, partitions)

    merged = texts.mapInArrow(count, RUN).groupBy("partition").applyInArrow(lambda table: merge_runs(table, bursting), COUNTED)
    counted = merged.groupBy("w1", "w2", "w3").agg(F.sum("count").alias("count"), F.min("lang").alias("lang"), F.min("word").alias("word"))
    return counted.where(F.col("count") >= MIN_COUNT).checkpoint(), languages


def drop_covered(phrases: DataFrame) -> DataFrame:
    """Phrases of two or three words, without those that mostly occur inside a longer one."""
    longer = phrases.where("w3 != 0")
    inside = (longer.select(F.inline(F.array(F.struct("w1", "w2", "count"),
                                              F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "count"))))
              .groupBy("w1", "w2").agg(F.max("count").alias("covered")))
    pairs = phrases.where("w2 != 0 and w3 = 0").join(inside, ["w1", "w2"], "left")
    free = pairs.where(F.coalesce(100 * F.col("covered") < COVERED_PERCENT * F.col("count"), F.lit(True)))
    columns = ["w1", "w2", "w3", F.col("count").alias("a")]
    return free.select(*columns).union(longer.select(*columns))


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Score of every phrase (w1, w2, w3, a) at its weakest cut, with the counts l and r of the parts there."""
    parts = phrases.where("w3 = 0").select("w1", "w2", "count", "lang")
    cuts = drop_covered(phrases).select("w1", "w2", "w3", "a", F.inline(F.expr(
        "filter(array(named_struct('k', 1, 'l1', w1, 'l2', 0L, 'r1', w2, 'r2', w3),"
        " named_struct('k', 2, 'l1', w1, 'l2', w2, 'r1', w3, 'r2', 0L)), cut -> cut.r1 != 0)")))
    weighed = (cuts.join(parts.toDF("l1", "l2", "l", "lang"), ["l1", "l2"])
               .join(parts.drop("lang").toDF("r1", "r2", "r"), ["r1", "r2"])
               .withColumn("score", F.expr("1000000 * cast(a as decimal(19, 0)) * a div (cast(l as decimal(19, 0)) * r)")))
    return (weighed.groupBy("w1", "w2", "w3", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.max("lang").alias("lang"))
            .select("w1", "w2", "w3", "a", "lang", "cut.score", "cut.l", "cut.r"))


def mine_phrases(docs: DataFrame, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``most`` best phrases of two or three words of each language, best first.

    Columns: lang, rank, phrase, a (occurrences of the phrase), l and r (of
    its two parts), n (words of the language), score.  The score is a*a /
    (l*r) in millionths, at the cut of the phrase where it is lowest.
    """
    phrases, languages = count_phrases(docs)
    best = [F.desc("score"), F.desc("a")]
    sliced = score_phrases(phrases).withColumn("slice", F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(RANK_SLICES)))
    # Ranks within slices come first, so that no task sorts a whole language.
    hopeful = sliced.withColumn("place", F.rank().over(Window.partitionBy("lang", "slice").orderBy(*best))).where(F.col("place") <= most)
    names = phrases.where("w2 = 0")
    for number in ("1", "2", "3"):
        hopeful = hopeful.join(names.select(F.col("w1").alias("w" + number), F.col("word").alias("word" + number)), "w" + number, "left")
    named = hopeful.withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    for keys in (["lang", "slice"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(*best, "phrase")
        named = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return named.join(languages, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the documents table."""
    return mine_phrases(spark.read.parquet(table_path(folder, "documents")))
