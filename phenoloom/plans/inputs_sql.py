"""CTEs shared by the DuckDB reference queries, written for readability over performance."""

_SHARED_CTES = r"""
code_events AS (
    SELECT subject_id AS patient_id, lower(icd9_code) AS feature, hadm_id, charttime, received_at
    FROM diagnoses WHERE icd9_code IS NOT NULL),
drug_events AS (
    SELECT subject_id AS patient_id, lower(drug) AS feature, hadm_id, charttime, received_at
    FROM prescriptions WHERE drug IS NOT NULL),
term_events AS (SELECT * FROM code_events UNION ALL SELECT * FROM drug_events),
patient_codes AS (SELECT DISTINCT patient_id, feature FROM code_events),
patient_drugs AS (SELECT DISTINCT patient_id, feature FROM drug_events),
terms AS (SELECT DISTINCT patient_id, feature FROM term_events),
term_support AS (SELECT feature, count(*) AS patients FROM terms GROUP BY feature),
registrations AS (
    SELECT *, TRY_CAST(regexp_extract(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS birth_date
    FROM patients),
dated_admissions AS (
    SELECT *, TRY_CAST(regexp_extract(admittime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS admit_date
    FROM admissions),
stays AS (
    SELECT subject_id AS patient_id, gender, dob, admittime, received_at,
           date_diff('day', birth_date, admit_date)::INT AS age_days,
           (coalesce(age_days, 0) // 3650)::INT AS age,
           CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS sex
    FROM registrations JOIN dated_admissions USING (subject_id)),
people AS (SELECT patient_id, max(age) AS age, max(sex) AS sex FROM stays GROUP BY patient_id),
features AS (
    SELECT patient_id, feature, 1::DOUBLE AS value FROM terms
    UNION ALL SELECT patient_id, 'Age', age FROM people
    UNION ALL SELECT patient_id, 'Sex', sex FROM people),
population AS (SELECT DISTINCT patient_id FROM features),
phenotypes AS (SELECT DISTINCT phenotype FROM anchors),
hits AS (SELECT * FROM term_events JOIN anchors ON feature = anchor),
matches AS (SELECT DISTINCT phenotype, patient_id, anchor FROM hits),
members AS (SELECT DISTINCT phenotype, patient_id FROM hits),
cohort_sizes AS (SELECT phenotype, count(*) AS cohort_size FROM members GROUP BY phenotype),
code_anchors AS (
    SELECT phenotype, anchor, string_split(translate(lower(anchor), '. ', ''), '-') AS ends
    FROM anchors
    WHERE regexp_full_match(translate(lower(anchor), '. ', ''), '[ve]?[0-9]+(-[ve]?[0-9]+)?')),
covered AS (
    SELECT phenotype, anchor, feature
    FROM code_anchors
    JOIN (SELECT DISTINCT feature, translate(feature, '. ', '') AS code FROM code_events)
      ON left(code, length(ends[1])) BETWEEN ends[1] AND ends[-1]
    WHERE length(ends[1]) = length(ends[-1]) AND length(code) >= length(ends[1])),
split_lines AS (
    SELECT *, string_split(rtrim(line_text, '$'), '$') AS parts,
           CASE WHEN len(parts) < 3 THEN 'short'
                WHEN regexp_full_match(parts[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN 'ok' ELSE 'bad_value' END AS status
    FROM feature_lines),
parsed_lines AS (
    SELECT line_id, line_text, status,
           CASE WHEN status = 'short' THEN 'Nan' ELSE parts[1] END AS patient_id,
           CASE WHEN status = 'short' THEN 'Nan' ELSE parts[2] END AS feature,
           CASE status WHEN 'short' THEN 0 WHEN 'ok' THEN trim(parts[3])::DOUBLE END AS value
    FROM split_lines)"""


def build_query(select_sql: str, *extra_ctes: str) -> str:
    """Prefix a query with the shared CTEs and any extra CTEs of the form ``name AS (...)``."""
    return f"WITH RECURSIVE {','.join((_SHARED_CTES, *extra_ctes))}\n{select_sql}"
