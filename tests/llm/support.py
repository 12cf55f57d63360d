"""Synthetic data generators and shared helpers for the corpus tests."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

# Column names the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    *"digest others rank keep_id group_size score flagged windows size node lane cleaned earlier n_hit".split(),
    *"address host path rule verdict block position payload doc license length offset row a.b c`d".split(),
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a map column and, for each of ``CLASHING_NAMES``, a literal column containing its own name."""
    tags = F.create_map(F.lit("key"), F.lit(1)).alias("tags")
    return df.select("*", tags, *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that a filter preserved the input schema and the values added by :func:`with_clashing_columns`."""
    assert result_df.dtypes == input_df.dtypes
    assert all(
        tuple(row[-len(CLASHING_NAMES) - 1 :]) == ({"key": 1}, *CLASHING_NAMES)
        for row in result_df.collect()
    )


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random words from a vocabulary of the given size."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "pages", "conversations"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()
