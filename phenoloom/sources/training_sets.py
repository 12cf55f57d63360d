"""Storage for labelled sparse vectors, used to train models outside this library."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phenoloom.sources.exports import phenotype_folder
from phenoloom.sources.files import to_folder_name
from phenoloom.sources.versions import publish, get_published_path


class TrainingSetStore:
    """Stores each phenotype's training examples and the index that maps vector positions to features.

    Everything is written in one commit, so a reader never pairs new vectors with a stale index.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def write(
        self, examples: DataFrame, indexes: DataFrame, phenotypes: Sequence[str]
    ) -> DataFrame:
        """Replace the training sets and return a scan of all examples, with ``features`` as a plain struct."""
        index_df = indexes.select("phenotype", "feature", "idx").withColumn(
            "part", F.lit("index")
        )
        combined_df = examples.withColumn("part", F.lit("examples")).unionByName(
            index_df, allowMissingColumns=True
        )
        stored_df = publish(
            combined_df.withColumn("name", phenotype_folder(phenotypes)),
            self._path,
            ["name", "part"],
        )
        return stored_df.filter("part = 'examples'").select(*examples.columns)

    def examples(self, phenotype: str) -> DataFrame:
        """Read a phenotype's ``(patient_id, label, features)`` rows, ready for any MLlib estimator."""
        schema = StructType.fromDDL("patient_id string, label int").add(
            "features", VectorUDT()
        )
        return self._read(phenotype, "examples", schema)

    def index(self, phenotype: str) -> DataFrame:
        """Read a phenotype's feature index as ``(feature, idx)`` rows."""
        return self._read(
            phenotype, "index", StructType.fromDDL("feature string, idx int")
        )

    def _read(self, phenotype: str, part: str, schema: StructType) -> DataFrame:
        reader = self._spark.read.schema(
            schema.add("name", "string").add("part", "string")
        )
        partition_filter = (F.col("name") == to_folder_name(phenotype)) & (
            F.col("part") == part
        )
        return (
            reader.parquet(get_published_path(self._spark, self._path))
            .filter(partition_filter)
            .drop("name", "part")
        )
