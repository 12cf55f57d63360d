"""Case-control matching: pair each cohort member with a similar patient outside the cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoloom.operators.cohorts import with_phenotypes
from phenoloom.operators.joins import lookup_join
from phenoloom.operators.ordering import add_running_totals
from phenoloom.sources.scratch import materialize

_STRATUM_COLUMNS = ["phenotype", "sex", "age"]
_BUCKET_BITS = 10


def match_controls(
    cohort_members: DataFrame, demographics: DataFrame, seed: int = 42
) -> DataFrame:
    """Return ``(phenotype, patient_id, sex, age, candidates, control_id)`` for each cohort member in ``demographics``.

    Candidates are non-members of the same sex and age. Cases and candidates are each ordered randomly and joined
    on row number, so matching is without replacement within a phenotype and a case is unmatched only when no
    candidates remain. The sort key is a hash of seed, phenotype and patient, bucketed by range to avoid a
    single-task sort.
    """
    demographics = materialize(
        with_phenotypes(demographics.select("patient_id", "sex", "age"), cohort_members)
    )
    strata = materialize(
        demographics.select(
            F.explode("phenotypes").alias("phenotype"), "sex", "age"
        ).distinct()
    )
    is_case = F.coalesce(
        F.array_contains("phenotypes", F.col("phenotype")), F.lit(False)
    )
    sort_key = F.xxhash64(F.lit(seed), "phenotype", "patient_id").alias("draw")
    randomized = lookup_join(demographics, strata, ["sex", "age"]).select(
        *_STRATUM_COLUMNS, "patient_id", is_case.alias("is_case"), sort_key
    )
    bucket = F.shiftright("draw", 64 - _BUCKET_BITS)
    ranked = add_running_totals(
        randomized,
        [*_STRATUM_COLUMNS, "is_case"],
        bucket,
        ["draw", "patient_id"],
        {"place": F.lit(1)},
    )

    cases = ranked.filter("is_case").select(
        *_STRATUM_COLUMNS, "place", "patient_id", F.col("place_total").alias("cases")
    )
    controls = ranked.filter("NOT is_case").select(
        *_STRATUM_COLUMNS, "place", F.col("patient_id").alias("control_id")
    )
    cases_with_counts = lookup_join(
        cases, materialize(demographics.groupBy("sex", "age").count()), ["sex", "age"]
    )
    return cases_with_counts.join(
        controls, [*_STRATUM_COLUMNS, "place"], "left"
    ).selectExpr(
        "phenotype",
        "patient_id",
        "sex",
        "age",
        "count - cases AS candidates",
        "control_id",
    )
