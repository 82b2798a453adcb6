"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts trigrams per language over all labelled texts, in one
distributed pass for every 64 languages.  The model is a matrix of log-probabilities, one row
per language and one column per hash bucket.  It is broadcast, so the
number of languages that are learned is bounded.  Scoring is a gather from that
matrix and a sum per document, over a batch of texts at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.tables import table_path

BUCKETS = 1 << 15
MAX_LANGUAGES = 512
LANGUAGES_PER_PASS = 64
BATCH_CHARS = 1 << 19
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


class LanguageModel(NamedTuple):
    """Languages in order, and log P(trigram bucket | language) plus log priors."""
    languages: list[str]
    log_likelihood: np.ndarray
    log_prior: np.ndarray


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every character trigram, in lower case, of a batch of texts.

    Each text is set in blanks, so that its first and last letters count
    as word edges and every text has at least one trigram.
    """
    padded = [f" {text.lower()}  " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in padded])
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    inside = owner[:-2] == owner[2:]
    return owner[:-2][inside], ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17))[inside]


def text_groups(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about BATCH_CHARS characters, each with the position of its first."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= BATCH_CHARS:
            yield start, [t or "" for t in texts[start:at + 1]]
            start, size = at + 1, 0
    if start < len(texts):
        yield start, [t or "" for t in texts[start:]]


def train_language_model(labelled: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Fit the model to all rows of ``labelled`` (text, lang); rows with a null are ignored.

    Of a column with more than ``max_languages`` labels, the most frequent
    ones are learned (ties by name); the others are mostly typing errors.
    Every task adds up its own counts, so in each pass at most
    LANGUAGES_PER_PASS x buckets rows per task are shuffled, and as many
    reach the driver in all.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for start, texts in text_groups(batch["text"].to_pylist()):
                owner, bucket = trigram_buckets(texts)
                for lang in set(langs[start:start + len(texts)]):
                    chosen = (langs[start:start + len(texts)] == lang)[owner]
                    counts = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    counts[:-1] += np.bincount(bucket[chosen], minlength=BUCKETS)
                    counts[-1] += (langs[start:start + len(texts)] == lang).sum()
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                              pa.array(counts[used])], ["lang", "bucket", "n"])

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    frequent = (labelled.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n"))
                .orderBy(F.desc("n"), "lang").limit(max_languages))
    languages = sorted(row.lang for row in frequent.collect())
    totals = np.zeros((len(languages), BUCKETS + 1))
    for first in range(0, len(languages), LANGUAGES_PER_PASS):
        chosen = languages[first:first + LANGUAGES_PER_PASS]
        counts = rows.where(F.col("lang").isin(chosen)).mapInArrow(count, "lang string, bucket int, n long")
        table = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
        row_of = {lang: first + i for i, lang in enumerate(chosen)}
        totals[table["lang"].map(row_of).astype(int), table["bucket"]] = table["n"]
    seen = totals[:, -1] > 0                                # labels whose texts are all null teach nothing
    languages, totals = [lang for lang, any_text in zip(languages, seen) if any_text], totals[seen]
    smooth = totals[:, :-1] + 0.5
    return LanguageModel(languages, np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32),
                         np.log(totals[:, -1] / max(totals[:, -1].sum(), 1)))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document doc_id, lang_pred and score, the posterior probability of the prediction.

    Texts that are null or have no letter, and all texts when the model
    knows no language, get ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_likelihood, log_prior = shared.value
        for batch in batches:
            names, scores = [], []
            for _, texts in text_groups(batch["text"].to_pylist()):
                if not languages:
                    names += [UNKNOWN] * len(texts)
                    scores += [0.0] * len(texts)
                    continue
                owner, bucket = trigram_buckets(texts)
                logs = np.stack([np.bincount(owner, row[bucket], len(texts)) for row in log_likelihood]) + log_prior[:, None]
                best = logs.argmax(0)
                sure = 1 / np.exp(logs - logs.max(0)).sum(0)
                for text, which, score in zip(texts, best, sure):
                    known = LETTER.search(text) is not None
                    names.append(languages[which] if known else UNKNOWN)
                    scores.append(float(score) if known else 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, schema)


def run_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the documents table, learned from the three quarters of it that are not held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
