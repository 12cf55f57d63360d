"""DuckDB SQL reference queries for :mod:`phenoloom.plans.features`."""

from phenoloom.plans.inputs_sql import build_query

_CODES = "SELECT patient_id, feature, 1::DOUBLE AS value FROM patient_codes"
_DRUGS = "SELECT patient_id, feature, 1::DOUBLE AS value FROM patient_drugs"
_AGES = "SELECT patient_id, 'Age' AS feature, age::DOUBLE AS value FROM people"
_SEXES = "SELECT DISTINCT patient_id, 'Sex' AS feature, sex::DOUBLE AS value FROM stays"
_REJECTED_PREDICATE = r"regexp_matches(patient_id || feature, '[$\r\n]')"

DIAGNOSIS_FEATURES = build_query(_CODES)

MEDICATION_FEATURES = build_query(_DRUGS)

AGE_FEATURES = build_query(_AGES)

SEX_FEATURES = build_query(_SEXES)

FEATURES_BY_SOURCE = build_query(" UNION ALL ".join([_CODES, _DRUGS, _AGES, _SEXES]))

MERGED_FEATURES = build_query("SELECT * FROM features")

UPSERTED_FEATURES = build_query(
    """
SELECT patient_id, feature, value, old_value,
       CASE WHEN old_value IS NULL THEN 'inserted' WHEN old_value <> value THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM features LEFT JOIN older USING (patient_id, feature)""",
    """
older AS (
    SELECT patient_id, feature, 1::DOUBLE AS old_value FROM term_events WHERE received_at < '2024-07-01'
    UNION SELECT patient_id, 'Age', max(age) FROM stays WHERE received_at < '2024-07-01' GROUP BY 1
    UNION SELECT patient_id, 'Sex', max(sex) FROM stays WHERE received_at < '2024-07-01' GROUP BY 1)""",
)

EXPORTED_LINES = build_query(f"""
SELECT patient_id, feature, {_REJECTED_PREDICATE} AS rejected,
       CASE WHEN NOT rejected THEN concat_ws('$', patient_id, feature, printf('%.1f', value)) END AS line_text
FROM features""")

EXPORTED_FEATURES = build_query(
    f"SELECT * FROM features WHERE NOT {_REJECTED_PREDICATE}"
)

PARSED_LINES = build_query(
    "SELECT line_id, status, patient_id, feature, value FROM parsed_lines"
)

SHORT_LINES = build_query(
    "SELECT * EXCLUDE (status) FROM parsed_lines WHERE status = 'short'"
)
