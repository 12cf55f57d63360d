"""Streaming job that matches diagnoses to admissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.functions.dates import readable_date
from phenoloom.operators.cohorts import join_anchors
from phenoloom.operators.dictionary import collect_phenotype_names
from phenoloom.operators.records import to_code_events
from phenoloom.sources.files import to_folder_name
from phenoloom.sources.versions import KeyedTable
from phenoloom.streaming.inbox import Inbox
from phenoloom.streaming.job import StreamingJob


class AnchorsOnAdmission(StreamingJob):
    """Tracks, per admission, the phenotypes with anchor codes charted on the admission date or the next day.

    Either side can arrive arbitrarily late, so a stream-stream join would have to keep every row in state, with
    all rows for a hot admission key in one partition. The streams are unioned and aggregated instead. The state has
    one row per admission and day, holding the admission details once known and each phenotype's earliest chart time.
    """

    reads = ("admissions", "diagnoses")
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, dictionary: DataFrame):
        self._dictionary = dictionary
        self._phenotypes = collect_phenotype_names(dictionary)
        # The state schema has a column per phenotype, so a different phenotype list needs a new checkpoint.
        super().__init__(spark, f"{path}/{to_folder_name(repr(self._phenotypes))}")
        self._matches = KeyedTable(
            spark,
            f"{self.path}/matches",
            "hadm_id bigint, phenotype string, patient_id string, admit_date date, first_charted timestamp_ntz",
            keys=["hadm_id", "phenotype", "patient_id", "admit_date"],
            merge={"first_charted": F.min},
        )

    def changes(self, inbox: Inbox) -> DataFrame:
        admission_days = (
            inbox.stream("admissions")
            .withColumn("admit_date", readable_date("admittime"))
            .selectExpr(
                "hadm_id",
                "explode(array(admit_date, admit_date + 1)) AS day",
                "subject_id",
                "admit_date",
            )
        )
        anchor_events = join_anchors(
            to_code_events(inbox.stream("diagnoses")), self._dictionary
        )
        min_chart_times = [
            F.min(F.when(F.col("phenotype") == name, F.col("charttime")))
            for name in self._phenotypes
        ]
        return (
            anchor_events.selectExpr(
                "hadm_id", "date(charttime) AS day", "phenotype", "charttime"
            )
            .unionByName(admission_days, allowMissingColumns=True)
            .filter("hadm_id IS NOT NULL AND day IS NOT NULL")
            .groupBy("hadm_id", "day")
            .agg(
                F.max("subject_id").alias("patient_id"),
                F.max("admit_date").alias("admit_date"),
                F.map_from_arrays(
                    F.lit(self._phenotypes), F.array(*min_chart_times)
                ).alias("earliest"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        times = F.explode(F.col("earliest").cast("map<string, timestamp_ntz>")).alias(
            "phenotype", "first_charted"
        )
        matches = (
            batch_df.filter("admit_date IS NOT NULL")
            .select("*", times)
            .filter("first_charted IS NOT NULL")
        )
        self._matches.upsert(matches, batch_id)

    def result(self) -> DataFrame:
        return self._matches.read()
