"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

The tables are ``documents (doc_id, text)``, ``labels (doc_id, toxic)``, ``benchmark (item_id, text)`` and
``pages (page_id, url, html)``; a job requires only the tables it reads. Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.llm.decontamination import find_contamination
from phenoloom.llm.exact_dedup import find_duplicates
from phenoloom.llm.jaccard import similarity_components
from phenoloom.llm.jaccard_candidates import SimilarityConfig
from phenoloom.llm.license_templates import COMMON_TEMPLATES, TEMPLATE_SCHEMA
from phenoloom.llm.licenses import scan_licenses
from phenoloom.llm.packing import pack_documents
from phenoloom.llm.token_counts import UnigramVocabulary, count_tokens
from phenoloom.llm.toxicity import (
    DEFAULT_CUTOFF,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from phenoloom.llm.url_filter import RULE_SCHEMA, extract_declared_links, classify_urls
from phenoloom.llm.warc import read_records, write_archives
from phenoloom.sources.scratch import new_scratch_folder
from phenoloom.sources.tables import create_local_dataframe

# Crawl policy rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(words=3, threshold=Fraction(9, 10))


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify pages as allowed or blocked, following declared links and optional ``(source, target)`` redirects."""
    pages = read_corpus_table(spark, data_dir, "pages")
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    return classify_urls(
        pages, create_local_dataframe(spark, URL_RULES, RULE_SCHEMA), links
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the document to keep."""
    return find_duplicates(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its token ids and their checksum."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    return pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, by_word=True
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram tokenizer."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        _resolve_tokenizer_path(tokenizer_dir, COUNTING_VOCABULARY)
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and flag contaminated documents."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out a third of them for testing."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag the documents held out from training."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= DEFAULT_CUTOFF).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common licences in each document."""
    templates = create_local_dataframe(spark, COMMON_TEMPLATES, TEMPLATE_SCHEMA)
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"), templates)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return similarity_components(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    archive_dir = output_dir or new_scratch_folder(spark)
    records = read_records(
        write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir),
        archive_dir,
    )
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _resolve_tokenizer_path(tokenizer_dir: str | None, file_name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
