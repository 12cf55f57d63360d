"""DuckDB SQL batch queries that reproduce the final tables of :mod:`phenoloom.plans.streams`."""

from phenoloom.plans.inputs_sql import build_query
from phenoloom.plans.scoring_sql import SCORE_CTES

TERM_FEATURES = build_query("""
SELECT patient_id, feature, 1::DOUBLE AS value, min(received_at) AS first_received
FROM term_events GROUP BY patient_id, feature""")

DEMOGRAPHIC_FEATURES = build_query("SELECT * FROM people")

COHORT_REGISTRY = build_query("""
SELECT phenotype, patient_id, min(charttime) AS onset,
       first(anchor ORDER BY charttime NULLS LAST, anchor) AS first_anchor,
       count(DISTINCT anchor) AS anchors_seen
FROM hits GROUP BY ALL""")

WEEKLY_ANCHOR_COUNTS = build_query("""
SELECT phenotype, date_trunc('week', charttime)::DATE AS week_start, count(DISTINCT patient_id) AS patients
FROM hits WHERE received_at <= charttime + INTERVAL 168 HOUR GROUP BY ALL""")

ANCHORS_ON_ADMISSION = build_query("""
SELECT hadm_id, phenotype, subject_id AS patient_id, admit_date, min(charttime) AS first_charted
FROM dated_admissions JOIN code_events USING (hadm_id) JOIN anchors ON feature = anchor
WHERE charttime::DATE - admit_date IN (0, 1) GROUP BY ALL""")

FLAGGED_PATIENTS = build_query(
    "SELECT phenotype, patient_id, margin FROM scores SEMI JOIN terms USING (patient_id) WHERE margin > 0",
    SCORE_CTES,
)
