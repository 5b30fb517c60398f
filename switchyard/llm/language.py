"""Language identification: naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchyard.llm.texts import in_parts

# Columns of the hashed feature space.
BUCKETS = 1 << 15
# Characters counted at once; longer texts are counted in parts.
PART = 1 << 20
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(sys.maxunicode + 1)], dtype=np.uint32)


def _codes(text: str) -> np.ndarray:
    """Code points of a lower-cased text; characters other than letters become spaces, and
    two spaces end it."""
    return _letters()[np.frombuffer((text.lower() + "  ").encode("utf-32-le", "replace"), dtype=np.uint32)]


def _parts(texts: list[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Texts, whole, as (owner of each run, start of each run, character codes), about PART
    characters at a time. Runs of one text overlap by the two characters an n-gram needs."""
    owners, runs, held = [], [], 0
    for owner, text in enumerate(texts):
        if not text:
            continue
        codes = _codes(text)
        for at in range(0, len(codes) - 2, PART):
            run = codes[at : at + PART + 2]
            owners.append(owner)
            runs.append(run)
            held += len(run)
            if held >= PART:
                yield owners, np.cumsum([0, *map(len, runs[:-1])]), np.concatenate(runs)
                owners, runs, held = [], [], 0
    if runs:
        yield owners, np.cumsum([0, *map(len, runs[:-1])]), np.concatenate(runs)


def _ngrams(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the 2-gram and of the 3-gram at each position, and which positions count
    (not the two last of a run, nor those between words)."""
    mixed = codes * np.uint32(0x9E3779B1)
    second = np.zeros_like(mixed)
    second[:-1] = codes[1:] * np.uint32(0x85EBCA77)
    third = np.zeros_like(mixed)
    third[:-2] = codes[2:] * np.uint32(0xC2B2AE3D)
    two = mixed ^ (second >> np.uint32(3))
    three = two + third * np.uint32(5)
    counts = codes != 32
    counts[starts[1:] - 1] = counts[starts[1:] - 2] = counts[-2:] = False
    shift = np.uint32(17)
    return np.stack([two * np.uint32(0x27D4EB2F) >> shift, three * np.uint32(0x165667B1) >> shift]), counts


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of each bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_probs: np.ndarray

    def score(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Most probable language of each text and its posterior probability."""
        totals = np.zeros((len(texts), len(self.languages)))
        letters = np.zeros(len(texts), dtype=np.int64)
        for owners, starts, codes in _parts(texts):
            grams, counts = _ngrams(codes, starts)
            kept = np.flatnonzero(counts)
            bounds = np.searchsorted(kept, starts)
            bounds = np.append(bounds, len(kept))
            sums = np.zeros((len(kept) + 1, len(self.languages)))
            np.cumsum(self.log_probs[grams[0, kept]] + self.log_probs[grams[1, kept]], axis=0, dtype=np.float64, out=sums[1:])
            np.add.at(totals, owners, sums[bounds[1:]] - sums[bounds[:-1]])
            np.add.at(letters, owners, np.diff(bounds))
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        best = totals.argmax(axis=1)
        shares = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        known = letters > 0
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, np.where(known, shares, 0.0).tolist()


def fit(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang), rows without a language left out.

    The sample is ``per_language`` documents of each language, or all there are, chosen by a
    hash of doc_id; their whole texts are counted. Up to 1000, Spark limits each language
    before the shuffle, so a language with most of the rows stays spread over tasks.
    """
    place = F.xxhash64("doc_id")
    ranked = W.partitionBy("lang").orderBy(place, "doc_id")
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = (
        labelled.select("doc_id", "lang")
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= per_language)
        .select("doc_id", "lang")
        .distinct()
    )
    # At most per_language ids for each language.
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(sample), ["doc_id", "lang"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for owners, starts, codes in _parts(batch.column("text").to_pylist()):
                grams, counted = _ngrams(codes, starts)
                lengths = np.diff(np.append(starts, len(codes)))
                of = np.repeat(np.array([names[o] for o in owners], dtype=object), lengths)
                for name in {names[o] for o in owners}:
                    own = grams[:, counted & (of == name)].ravel()
                    counts.setdefault(name, np.zeros(BUCKETS, dtype=np.int64))
                    counts[name] += np.bincount(own, minlength=BUCKETS)
        for name, row in counts.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(row[used])],
                names=["lang", "bucket", "n"],
            )

    rows = (
        texts.select("lang", "text")
        .repartition(8)
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()  # at most BUCKETS rows for each language
        .to_pandas()
    )
    languages = tuple(sorted(rows["lang"].unique()))
    table = np.ones((BUCKETS, len(languages)))
    table[rows["bucket"], [languages.index(x) for x in rows["lang"]]] += rows["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function from whole texts to (lang_pred, score), score being the posterior
    probability, 0 to 1.

    A text that is null or has no letter gets language ``und`` and score 0, as does every text
    when the model knows no language. Equally probable languages resolve to the first by name.
    """
    shared = spark.sparkContext.broadcast(model)  # BUCKETS rows, a column for each language

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame(dict(zip(("lang_pred", "score"), p))) for p in in_parts(texts, shared.value.score)]
        return pd.concat(parts, ignore_index=True)

    return predict


def predict_languages(docs: DataFrame, held_out: Column, per_language: int = 1000) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text, lang) from its text alone.

    Rows where ``held_out`` is true never serve to learn. Returns doc_id, held_out, lang_pred
    and score, one row per input row, repeated rows and rows without doc_id included. Other
    columns are ignored. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = fit(rows.filter(~F.col("held_out")), per_language)
    predicted = language_of(docs.sparkSession, model)(F.col("text"))
    return rows.select("doc_id", "held_out", predicted.alias("p")).select("doc_id", "held_out", "p.*")
