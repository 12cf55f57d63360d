"""DuckDB SQL reference queries for :mod:`phenoloom.plans.cohorts`."""

from phenoloom.plans.inputs import DEFAULT_PHENOTYPE
from phenoloom.plans.inputs_sql import build_query

_LABELS_CTE = """
labels AS (
    SELECT phenotype, patient_id, (members.patient_id IS NOT NULL)::INT AS label
    FROM (SELECT patient_id, unnest((SELECT list(phenotype) FROM phenotypes)) AS phenotype FROM population)
    LEFT JOIN members USING (phenotype, patient_id))"""

_ONSETS_CTE = """
onsets AS (
    SELECT phenotype, patient_id, min(charttime) AS onset FROM hits WHERE charttime IS NOT NULL GROUP BY ALL)"""

ANCHOR_ROWS = build_query(
    "SELECT phenotype, features.* FROM features JOIN anchors ON feature = anchor"
)

MATCHED_ANCHORS = build_query(
    "SELECT phenotype, patient_id, list(anchor ORDER BY anchor) AS matched FROM matches GROUP BY ALL"
)

ONE_COHORT = build_query(
    f"SELECT * FROM members WHERE phenotype = '{DEFAULT_PHENOTYPE}'"
)

CODE_AWARE_COHORTS = build_query("""
SELECT phenotype, patient_id, bool_or(exact) AS exact_match
FROM (SELECT phenotype, patient_id, false AS exact FROM covered JOIN patient_codes USING (feature)
      UNION ALL SELECT phenotype, patient_id, true FROM members)
GROUP BY ALL""")

COHORT_SIZES = build_query("""
SELECT *, positives / nullif(population, 0) AS prevalence, positives = 0 AS is_empty
FROM (SELECT phenotype, coalesce(cohort_size, 0) AS positives, (SELECT count(*) FROM population) AS population
      FROM phenotypes LEFT JOIN cohort_sizes USING (phenotype))""")

UNTRAINABLE_PHENOTYPES = build_query(
    """
SELECT phenotype, 1 AS rank, 'empty' AS kind, 'Nan' AS feature, 0::DOUBLE AS value
FROM phenotypes WHERE phenotype NOT IN (SELECT phenotype FROM features JOIN anchors ON feature = anchor)"""
)

PATIENT_LABELS = build_query("SELECT * FROM labels", _LABELS_CTE)

LABEL_LINES = build_query(
    "SELECT *, '(' || patient_id || ',' || label || ')' AS line_text FROM labels",
    _LABELS_CTE,
)

STAY_LABELS = build_query("""
SELECT hadm_id, subject_id AS patient_id, count(DISTINCT feature) AS terms,
       list_sort(list_distinct(list(phenotype))) AS phenotypes
FROM admissions LEFT JOIN term_events USING (hadm_id) LEFT JOIN anchors ON feature = anchor
GROUP BY hadm_id, subject_id""")

COHORT_OVERLAP = build_query(
    """
SELECT *, shared / (size_a + size_b - shared) AS jaccard,
       shared * (SELECT count(DISTINCT patient_id) FROM terms) / (size_a * size_b) AS lift
FROM pairs""",
    """
pairs AS (
    SELECT a.phenotype AS phenotype_a, b.phenotype AS phenotype_b,
           a.cohort_size AS size_a, b.cohort_size AS size_b,
           (SELECT count(*) FROM members x JOIN members y USING (patient_id)
            WHERE x.phenotype = a.phenotype AND y.phenotype = b.phenotype) AS shared
    FROM cohort_sizes a JOIN cohort_sizes b ON a.phenotype < b.phenotype)""",
)

PREVALENCE_BY_GROUP = build_query(
    """
SELECT phenotype, sex, age, count(*) AS patients, sum(label)::BIGINT AS positives, avg(label) AS prevalence
FROM labels JOIN people USING (patient_id) GROUP BY ALL""",
    _LABELS_CTE,
)

MONTHLY_INCIDENCE = build_query(
    """
SELECT phenotype, month::DATE AS month_start,
       count(*) FILTER (date_trunc('month', onset) = month) AS new_patients,
       count(*) FILTER (date_trunc('month', onset) <= month) AS total_patients
FROM months JOIN onsets USING (phenotype) GROUP BY phenotype, month""",
    _ONSETS_CTE,
    """
months AS (
    SELECT phenotype,
           unnest(generate_series(date_trunc('month', min(onset)), max(onset), INTERVAL 1 MONTH)) AS month
    FROM onsets GROUP BY phenotype)""",
)

TERMS_BEFORE_ONSET = build_query(
    """
SELECT phenotype, patient_id, feature, onset, max(charttime) AS last_seen
FROM onsets JOIN term_events USING (patient_id) WHERE charttime < onset GROUP BY ALL""",
    _ONSETS_CTE,
)

# The exact counts that the sketches estimate.
YEARLY_COHORT_COUNTS = build_query("""
SELECT phenotype, coalesce(year(charttime)::VARCHAR, 'undated') AS period,
       count(DISTINCT patient_id) AS patients
FROM hits GROUP BY ALL
UNION ALL SELECT phenotype, 'all', cohort_size FROM cohort_sizes""")

RECORD_SIZE_PERCENTILES = build_query(
    """
SELECT phenotype, label, percentile, len(sorted) AS patients,
       sorted[(len(sorted) * percentile + 99) // 100] AS record_size
FROM (SELECT phenotype, label, list(size ORDER BY size) AS sorted, unnest([25, 50, 75, 90, 99]) AS percentile
      FROM sizes GROUP BY phenotype, label)""",
    _LABELS_CTE,
    """
sizes AS (
    SELECT labels.phenotype, patient_id, label, count(*) - count(anchor) AS size
    FROM labels JOIN cohort_sizes USING (phenotype) JOIN terms USING (patient_id)
    LEFT JOIN anchors ON anchors.phenotype = labels.phenotype AND anchor = feature
    GROUP BY ALL)""",
)
