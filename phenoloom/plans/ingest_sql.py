"""DuckDB SQL reference queries for :mod:`phenoloom.plans.ingest`."""

from phenoloom.plans.inputs_sql import build_query

CLINICAL_RECORDS = build_query("""
SELECT 'medication' AS record_type, patient_id, feature AS name, NULL::INT AS age FROM drug_events
UNION ALL SELECT 'diagnosis', patient_id, feature, NULL FROM code_events
UNION ALL SELECT 'demographics', patient_id, coalesce(gender, ''), age FROM stays""")

ORDERS_PER_DRUG = """
SELECT drug, count(*) AS orders, count(DISTINCT subject_id) AS patients
FROM prescriptions WHERE drug IS NOT NULL GROUP BY 1"""

RECORDS_PER_CODE = """
SELECT 'diagnostics' AS table_name, icd9_code, count(*) AS records
FROM diagnoses WHERE icd9_code IS NOT NULL GROUP BY 2"""

MEDICATION_RECORDS = build_query(
    "SELECT patient_id, feature AS medicine FROM drug_events"
)

DIAGNOSIS_RECORDS = build_query("SELECT patient_id, feature AS code FROM code_events")

PATIENT_STAYS = build_query(
    "SELECT patient_id, gender, dob, admittime, age_days FROM stays"
)

DEMOGRAPHIC_RECORDS = build_query("SELECT patient_id, gender, age FROM stays")

_FILES_CTE = r"""
files AS (
    SELECT file_path, regexp_split_to_array(file_text, '\r?\n') AS lines,
           coalesce(nullif(regexp_extract(file_path, '(\w+)\.csv$', 1), ''),
                    nullif(regexp_extract(file_path, '\w+$'), ''), file_path) AS table_name
    FROM extract_files)"""

EXTRACT_CATALOG = f"""
WITH {_FILES_CTE}
SELECT file_path, table_name, lines[1] AS header,
       len([line FOR line IN lines[2:] IF line <> '']) AS data_lines
FROM files"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

EXTRACT_LINE_OUTCOMES = f"""
WITH {_FILES_CTE},
known (table_name, needs) AS (VALUES
    ('patients', ['subject_id', 'gender', 'dob']), ('admissions', ['subject_id', 'admittime']),
    ('diagnostics', ['subject_id', 'icd9_code']), ('prescriptions', ['subject_id', 'drug'])),
numbered AS (
    SELECT file_path, known.table_name, needs, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM files LEFT JOIN known ON files.table_name = known.table_name),
cut AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
        [CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS cells
    FROM numbered),
headers AS (SELECT file_path, [lower(cell) FOR cell IN cells] AS names FROM cut WHERE line_no = 1)
SELECT file_path, line_no, table_name,
       CASE WHEN table_name IS NULL THEN 'unknown_table'
            WHEN names IS NULL OR NOT list_has_all(names, needs) THEN 'bad_header'
            WHEN cells IS NULL OR len(cells) <> len(names) THEN 'malformed'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN [cells[list_position(names, need)] FOR need IN needs] END AS fields
FROM cut JOIN headers USING (file_path)
WHERE line_no > 1 AND line <> ''"""


def _build_table_profile_sql(
    table: str, column: str, reference_table: str, holds_dates: bool
) -> str:
    date_expr = f"TRY_CAST(regexp_extract({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)"
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeats,
       count(DISTINCT subject_id) AS subjects,
       coalesce((SELECT count(*) FROM {table} GROUP BY subject_id ORDER BY 1 DESC LIMIT 1), 0)
           AS top_subject_rows,
       count(*) FILTER (subject_id NOT IN (SELECT subject_id FROM {reference_table})) AS unmatched_rows,
       count(*) FILTER ({column} IS NULL) AS null_values,
       count(*) FILTER ({column} = '') AS empty_values,
       count(*) FILTER ({holds_dates} AND {column} <> '' AND {date_expr} IS NULL) AS unreadable_dates
FROM {table}"""


INPUT_PROFILE = " UNION ALL ".join(
    [
        _build_table_profile_sql("patients", "dob", "admissions", holds_dates=True),
        _build_table_profile_sql(
            "admissions", "admittime", "patients", holds_dates=True
        ),
        _build_table_profile_sql(
            "diagnoses", "icd9_code", "patients", holds_dates=False
        ),
        _build_table_profile_sql(
            "prescriptions", "drug", "patients", holds_dates=False
        ),
    ]
)
