"""DuckDB SQL reference queries for :mod:`phenoloom.plans.feature_analysis`."""

from phenoloom.plans.inputs_sql import build_query

FEATURE_STATISTICS = build_query(
    """
SELECT feature, patients, total / n AS mean,
       sqrt((squares - total * total / n) / nullif(n - 1, 0)) AS stddev,
       CASE WHEN patients < n THEN least(low, 0) ELSE low END AS min_value,
       CASE WHEN patients < n THEN greatest(high, 0) ELSE high END AS max_value
FROM sums""",
    """
sums AS (
    SELECT feature, count(*) AS patients, sum(value) AS total, sum(value * value) AS squares,
           min(value) AS low, max(value) AS high, (SELECT count(*) FROM population) AS n
    FROM features GROUP BY feature)""",
)

SPELLING_VARIANTS = build_query(
    """
SELECT feature, patients,
       first(feature) OVER (PARTITION BY letters ORDER BY patients DESC, feature) AS usual, group_patients
FROM term_support JOIN spellings ON letters = translate(feature, '. ', '')""",
    """
spellings AS (
    SELECT translate(feature, '. ', '') AS letters, count(DISTINCT patient_id) AS group_patients
    FROM terms GROUP BY 1 HAVING count(DISTINCT feature) > 1)""",
)

IDENTICAL_FEATURES = build_query("""
SELECT feature, min(feature) OVER alike AS representative, count(*) OVER alike AS group_size,
       len(holders) AS patients
FROM (SELECT feature, list(patient_id ORDER BY patient_id) AS holders FROM terms GROUP BY feature)
WINDOW alike AS (PARTITION BY holders)
QUALIFY group_size > 1""")

FEATURE_DRIFT = build_query(
    """
SELECT *, share_there / nullif(share_here, 0) AS ratio
FROM (SELECT *,
             patients_here / nullif((SELECT count(DISTINCT patient_id) FROM terms), 0) AS share_here,
             patients_there / nullif((SELECT count(DISTINCT patient_id) FROM there), 0) AS share_there
      FROM both_sides)""",
    """
there AS (
    SELECT DISTINCT patient_id, feature FROM parsed_lines WHERE value > 0 AND feature NOT IN ('Age', 'Sex')),
both_sides AS (
    SELECT feature, coalesce(patients, 0) AS patients_here, coalesce(holders, 0) AS patients_there
    FROM term_support
    FULL JOIN (SELECT feature, count(*) AS holders FROM there GROUP BY feature) USING (feature))""",
)

CODE_DRUG_ASSOCIATIONS = build_query(
    """
SELECT code, drug, shared, code_patients, drug_patients, shared / drug_patients AS confidence,
       shared * (SELECT count(DISTINCT patient_id) FROM terms) / (code_patients * drug_patients) AS lift
FROM pairs
JOIN (SELECT feature AS code, count(*) AS code_patients FROM patient_codes GROUP BY 1) USING (code)
JOIN (SELECT feature AS drug, count(*) AS drug_patients FROM patient_drugs GROUP BY 1) USING (drug)""",
    """
pairs AS (
    SELECT c.feature AS code, d.feature AS drug, count(*) AS shared
    FROM patient_codes c JOIN patient_drugs d USING (patient_id) GROUP BY 1, 2 HAVING shared >= 5)""",
)

CORRELATED_GROUPS = build_query(
    """
SELECT feature, min(other) AS representative, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.feature = reachable.feature) AS links
FROM reachable GROUP BY feature""",
    """
common AS (SELECT * FROM terms JOIN term_support USING (feature) WHERE patients >= 5),
linked AS MATERIALIZED (
    SELECT a.feature, b.feature AS other
    FROM common a JOIN common b ON a.patient_id = b.patient_id AND a.feature <> b.feature
    GROUP BY a.feature, b.feature, a.patients, b.patients
    HAVING 5 * count(*) >= 3 * (a.patients + b.patients - count(*))),
reachable AS (
    SELECT feature, other FROM linked
    UNION SELECT r.feature, l.other FROM reachable r JOIN linked l ON r.other = l.feature)""",
)

FREQUENT_CODE_SETS = build_query(
    """
SELECT codes, len(codes)::INT AS set_size, count(*) AS patients, count(*) / (SELECT n FROM coded) AS support
FROM holders WHERE len(codes) > 1 GROUP BY codes""",
    """
coded AS (SELECT count(DISTINCT patient_id) AS n FROM patient_codes),
holders AS (
    SELECT DISTINCT patient_id, []::VARCHAR[] AS codes FROM patient_codes
    UNION ALL
    SELECT patient_id, list_append(codes, feature)
    FROM holders JOIN patient_codes USING (patient_id)
    WHERE len(codes) = 0 OR feature > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, feature) >= (SELECT greatest(5, n / 200) FROM coded))""",
)
