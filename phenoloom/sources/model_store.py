"""Storage for fitted models, with one folder per phenotype."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from phenoloom.sources import files
from phenoloom.sources.tables import create_local_dataframe
from phenoloom.sources.versions import VersionedFolder, publish, read_parquet_folders

_SCHEMA = "phenotype string, feature string, idx bigint, weight double"


class ModelStore:
    """Stores model weights and feature names, using the same columns and scoring as imported models.

    The intercept is stored as a weight row with a null ``idx``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def has(self, phenotype: str) -> bool:
        """Return whether the phenotype has a committed model."""
        return bool(self._folder(phenotype).current())

    def save(self, phenotype: str, weights: DataFrame, intercept: float = 0.0) -> None:
        """Save a phenotype's model, replacing any previous version."""
        bias_df = create_local_dataframe(
            self._spark,
            [(phenotype, None, None, intercept)] if intercept else [],
            _SCHEMA,
        )
        publish(
            weights.select(*bias_df.columns).union(bias_df),
            self._folder(phenotype).path,
        )

    def load(self, phenotypes: Sequence[str]) -> DataFrame:
        """Load the weights for the given phenotypes, skipping any without a committed model."""
        paths = [
            version.path
            for name in phenotypes
            for version in self._folder(name).current()
        ]
        return read_parquet_folders(self._spark, paths, _SCHEMA)

    def load_all(self) -> DataFrame:
        """Load the weights of all committed models. Raise ``FileNotFoundError`` if there are none."""
        folders = [
            f"{self._path}/{name}"
            for name in files.list_children(self._spark, self._path)
        ]
        paths = [
            version.path
            for folder in folders
            for version in VersionedFolder(self._spark, folder).current()
        ]
        if not paths:
            raise FileNotFoundError(f"no saved models under {self._path}")
        return read_parquet_folders(self._spark, paths, _SCHEMA)

    def _folder(self, phenotype: str) -> VersionedFolder:
        return VersionedFolder(
            self._spark, f"{self._path}/{files.to_folder_name(phenotype)}"
        )
