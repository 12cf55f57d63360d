"""Reader for the user-editable anchor dictionary file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.sources import files
from phenoloom.sources.csv_files import read_csv


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct ``(phenotype, anchor)`` pairs of a dictionary, verbatim.

    A ``.csv`` file has those two columns. A ``.json`` file holds one object that maps each phenotype to
    a list of anchors. Any other path is read as a Parquet table with the two columns.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"anchor dictionary not found: {path}")
    if path.endswith(".csv"):
        pairs = read_csv(spark, path, ["phenotype", "anchor"])
    elif path.endswith(".json"):
        anchor_map = F.from_json(
            "value", "map<string, array<string>>", {"mode": "FAILFAST"}
        )
        entries = spark.read.text(path, wholetext=True).select(
            F.explode(anchor_map).alias("phenotype", "anchors")
        )
        pairs = entries.select("phenotype", F.explode("anchors").alias("anchor"))
    else:
        pairs = spark.read.parquet(path).select("phenotype", "anchor")
    return pairs.dropna().distinct()
