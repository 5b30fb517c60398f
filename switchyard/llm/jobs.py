"""The operators applied to whole stored tables: each job takes the session and the folder that
holds ``documents.parquet``, ``benchmark.parquet``, ``embeddings.parquet`` and
``pages.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.decontamination import find_benchmark_passages, span_words
from switchyard.llm.embeddings import embedding_duplicates
from switchyard.llm.exact_dedup import exact_duplicates
from switchyard.llm.language import predict_languages
from switchyard.llm.language_model import score_texts
from switchyard.llm.mixing import mix_sources
from switchyard.llm.packing import pack_documents
from switchyard.llm.personal_data import KINDS, all_spans, find_personal_data, span_list
from switchyard.llm.repeated_lines import remove_repeated_runs
from switchyard.llm.simhash import simhash_duplicates
from switchyard.llm.stages import default_tokenizer
from switchyard.llm.url_filter import ALLOW, BLOCK, judge_pages

# Address rules of the crawl; the longest that fits a page decides.
ADDRESS_RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def held_out(modulus: int, remainder: int):
    """True for the documents set aside for tests: those whose id's CRC-32 leaves ``remainder``."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == remainder


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate vectors: cosine 0.98 within a label."""
    return embedding_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"), threshold=0.98)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them never serves to learn."""
    return predict_languages(_documents(spark, root), held_out(4, 2))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_duplicates(_documents(spark, root), shingle_words=4, distance=4)


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays in the place of every document."""
    return exact_duplicates(_documents(spark, root))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return pack_documents(_documents(spark, root), default_tokenizer(), capacity=2048)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words to take from every document so that sources weigh 5, 2, 1 in turn."""
    return mix_sources(_documents(spark, root), weights=(5, 2, 1), max_epochs=3, seed=42)


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier place has."""
    return remove_repeated_runs(_documents(spark, root), min_words=50)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every page by the crawl's address rules, or by its host's trust."""
    return judge_pages(spark.read.parquet(f"{root}/pages.parquet"), ADDRESS_RULES)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: number of well-formed identifiers of each kind, a digest
    of their places, and the places of all that was found."""
    found = find_personal_data(_documents(spark, root))
    return found.select(
        "doc_id",
        *(F.size(f"base.{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_list(all_spans(with_added=False)), 256).alias("base_sha256"),
        span_list(all_spans()).alias("spans"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a tenth of them never serves to learn."""
    return score_texts(_documents(spark, root), held_out(10, 0))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, ten words in a row at least, and in
    which of its items."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = find_benchmark_passages(_documents(spark, root), benchmark, window=10)
    return found.select(
        "doc_id",
        "n_words",
        span_words("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
