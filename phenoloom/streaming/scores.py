"""Streaming job that maintains the table of patients flagged by saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.operators.features import AGE, SEX
from phenoloom.operators.joins import broadcast_if_small
from phenoloom.operators.scoring import ModelSet, collect_known_terms, score
from phenoloom.sources.scratch import materialize, scratch_scope
from phenoloom.sources.versions import KeyedTable, latest
from phenoloom.streaming.inbox import Inbox
from phenoloom.streaming.job import StreamingJob, read_term_stream


class FlaggedPatients(StreamingJob):
    """Flags patients with a code or drug and a positive ``margin``, removing them when it drops to 0 or below.

    The state holds each patient's set of terms in the models' vocabulary, so it is bounded by model size regardless
    of the patient's record count. Each batch rescores only the affected patients, and writes rows only for
    those who are currently or were previously flagged.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model_set: ModelSet,
        demographics: DataFrame,
    ):
        super().__init__(spark, path)
        self._model_set = model_set
        self._known = materialize(model_set.known_features())
        self._people = materialize(demographics.select("patient_id", "age", "sex"))
        self._flagged = KeyedTable(
            spark,
            f"{path}/flagged",
            "phenotype string, patient_id string, margin double",
            keys=["phenotype", "patient_id"],
            merge={"margin": latest},
        )

    def changes(self, inbox: Inbox) -> DataFrame:
        return collect_known_terms(read_term_stream(inbox), self._known)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_df = materialize(batch_df)
            affected_ids = broadcast_if_small(batch_df.select("patient_id"))
            scores = score(self._features(batch_df, affected_ids), self._model_set)

            def filter_prior_rows(df: DataFrame) -> DataFrame:
                return df.filter(F.col("version") < batch_id).join(
                    affected_ids, "patient_id", "left_semi"
                )

            prior_flags = self._flagged.read(filter_prior_rows).selectExpr(
                "phenotype", "patient_id", "true AS listed"
            )
            changes = scores.join(
                prior_flags, ["phenotype", "patient_id"], "left"
            ).filter("margin > 0 OR listed")
            self._flagged.upsert(
                changes.withColumn("deleted", F.col("margin") <= 0), batch_id
            )

    def _features(self, batch_df: DataFrame, affected_ids: DataFrame) -> DataFrame:
        feature = F.col("feature")
        value = (
            F.when(feature == AGE, F.col("age"))
            .when(feature == SEX, F.col("sex"))
            .otherwise(1.0)
        )
        return (
            batch_df.join(
                self._people.join(affected_ids, "patient_id", "left_semi"),
                "patient_id",
                "left",
            )
            .withColumn("feature", F.explode(F.concat("terms", F.lit([AGE, SEX]))))
            .select("patient_id", "feature", value.alias("value"))
        )

    def result(self) -> DataFrame:
        return self._flagged.read()
