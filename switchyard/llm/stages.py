"""Corpus stages: the operators' decisions carried out on the documents themselves.

Every stage takes documents (doc_id, text, lang, source and any other columns) and, but for
``packed``, returns documents with the same columns. Rows are told apart by id and text, so
rows with a repeated id or without one are judged each by its own text. Other columns may have
any names. An empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.exact_dedup import exact_duplicates
from switchyard.llm.language import UNKNOWN, fit, language_of
from switchyard.llm.mixing import mix_sources
from switchyard.llm.packing import pack_documents
from switchyard.llm.simhash import simhash_duplicates
from switchyard.llm.texts import SPACE_RUN, WORD


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells rows apart, ordered by doc_id, null last."""
    name = "row_key"
    while name in docs.columns:
        name += "_"
    digest = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    key = F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("id"), digest.alias("text"))
    return docs.withColumn(name, key), name


def _keys(keyed: DataFrame, key: str, *columns: str) -> DataFrame:
    return keyed.select(F.col(key).alias("doc_id"), "text", *columns)


def in_known_language(docs: DataFrame) -> DataFrame:
    """Documents whose language is recognised; those without any letter go.

    The model learns from the documents that have a language. Without one there is nothing to
    recognise, and every document with a letter stays.
    """
    model = fit(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.filter(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return docs.filter(language_of(docs.sparkSession, model)(F.col("text"))["lang_pred"] != UNKNOWN)


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group with equal texts."""
    keyed, key = _with_key(docs)
    kept = exact_duplicates(_keys(keyed, key)).filter("kept").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def without_near_copies(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One document, the one with the smallest doc_id, of each near-duplicate group."""
    keyed, key = _with_key(docs)
    groups = simhash_duplicates(_keys(keyed, key), shingle_words, distance)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").drop(key)


def mixed(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 42
) -> DataFrame:
    """Documents as often as the mix takes them.

    A document taken in part, one for each source at most, ends after the words taken; its
    n_chars, if there is such a column, is set anew.
    """
    keyed, key = _with_key(docs)
    mix = mix_sources(_keys(keyed, key, "source"), weights, max_epochs, seed).filter("taken > 0")
    whole = F.floor(F.col("taken") / F.col("size"))
    plan = mix.select(
        F.col("doc_id").alias(key),
        F.explode(
            F.concat(
                F.array_repeat(F.lit(0).cast("long"), whole.cast("int")),
                F.filter(F.array(F.col("taken") - whole * F.col("size")), lambda words: words > 0),
            )
        ).alias("words"),
    ).withColumnRenamed("words", f"{key}_words")
    words = F.col(f"{key}_words")
    spaces = SPACE_RUN.replace("+", "*+")
    start = F.concat(F.lit(rf"^(?:{spaces}{WORD}+){{"), words.cast("string"), F.lit("}+"))
    taken = keyed.join(plan, key).withColumn(
        "text", F.when(words == 0, F.col("text")).otherwise(F.regexp_substr("text", start))
    )
    if "n_chars" in docs.columns:
        size = F.when(words == 0, F.col("n_chars")).otherwise(F.length("text"))
        taken = taken.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return taken.select(*(F.col(f"`{c}`") for c in docs.columns))


def packed(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences (see ``pack_documents``)."""
    return pack_documents(docs, tokenizer or default_tokenizer(), capacity)
