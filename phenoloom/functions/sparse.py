"""Build MLlib sparse vectors from regular columns without a Python UDF."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a struct matching MLlib's sparse vector storage layout. Indices must be in ascending order."""
    type_tag = F.lit(0).cast("tinyint").alias("type")
    return F.struct(
        type_tag,
        size.cast("int").alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )


def with_vector_type(schema: StructType) -> StructType:
    """Return a Parquet read schema that loads the :func:`sparse_vector` column ``features`` as ``VectorUDT``."""
    vector_field = StructField("features", VectorUDT())
    return StructType(
        [vector_field if field.name == vector_field.name else field for field in schema]
    )
