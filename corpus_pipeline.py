"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. All stages except
the last preserve their input columns. Null text is treated as empty, duplicate rows are removed by the exact
deduplication stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from phenoloom.llm.decontamination import decontaminate
from phenoloom.llm.exact_dedup import drop_exact_duplicates
from phenoloom.llm.jaccard import drop_near_duplicates
from phenoloom.llm.jobs import packed_pieces, read_corpus_table, toxicity_model
from phenoloom.llm.toxicity import drop_toxic
from phenoloom.sources.scratch import IterationState


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 over five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words from the benchmark, and strip matching passages from the rest."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 2048-token sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written as Parquet, replacing the previous one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs, _ = state.advance(stage(spark, docs, sf_dir))
    return docs
