"""SparkSession builder with the settings the jobs are tuned for. The jobs also run on any other session."""

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when neither the cluster nor the caller has set a value.
_QUERY_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("phenoloom").config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _QUERY_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
