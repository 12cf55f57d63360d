"""DuckDB SQL reference queries for :mod:`phenoloom.plans.examples`."""

from phenoloom.plans.inputs import DEFAULT_PHENOTYPE
from phenoloom.plans.inputs_sql import build_query

_CENSORED_CTE = f"""
censored AS (
    SELECT * FROM features
    WHERE feature NOT IN (SELECT anchor FROM anchors WHERE phenotype = '{DEFAULT_PHENOTYPE}'))"""

_INDEXED_CTE = """
indexed AS (SELECT patient_id, dense_rank() OVER (ORDER BY feature) - 1 AS idx, value FROM features)"""

_TRAINING_SET_CTES = """
positives AS (SELECT DISTINCT phenotype, patient_id FROM features JOIN anchors ON feature = anchor),
visible AS (
    SELECT repeated.*
    FROM (SELECT unnest((SELECT list(DISTINCT phenotype) FROM positives)) AS phenotype, *
          FROM features) repeated
    ANTI JOIN anchors ON anchors.phenotype = repeated.phenotype AND anchor = feature),
names AS (
    SELECT phenotype, feature, (row_number() OVER (PARTITION BY phenotype ORDER BY feature) - 1)::INT AS idx,
           count(*) AS patients, (count(*) OVER (PARTITION BY phenotype))::INT AS vector_size
    FROM visible GROUP BY phenotype, feature),
vectors AS (
    SELECT phenotype, patient_id, (count(positives.patient_id) > 0)::INT AS label, vector_size,
           list(idx ORDER BY idx) AS indices, list(value ORDER BY idx) AS feature_values
    FROM visible JOIN names USING (phenotype, feature) LEFT JOIN positives USING (phenotype, patient_id)
    GROUP BY ALL)"""


def _build_split_sql(source_table: str) -> str:
    return f"""
SELECT patient_id, CASE WHEN draw % 100 < 90 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN split = 'train' THEN (draw // 100 % 3)::INT END AS fold,
       row_number() OVER (PARTITION BY split ORDER BY draw >> 20, patient_id) - 1 AS row_id
FROM (SELECT DISTINCT patient_id, ('0x' || left(md5('42:' || patient_id), 8))::BIGINT AS draw
      FROM {source_table})"""


CENSORED_FEATURES = build_query("SELECT * FROM censored", _CENSORED_CTE)

CENSORED_VOCABULARY = build_query(
    "SELECT feature, count(*) AS patients FROM censored GROUP BY ALL", _CENSORED_CTE
)

FEATURE_INDEX = build_query(
    "SELECT phenotype, feature, idx, patients FROM names", _TRAINING_SET_CTES
)

INDEXED_FEATURES = build_query("SELECT * FROM indexed", _INDEXED_CTE)

PATIENT_FEATURE_LISTS = build_query(
    """
SELECT patient_id, (idx // 1024)::INT AS block,
       list(idx::INT ORDER BY idx) AS indices, list(value ORDER BY idx) AS feature_values
FROM indexed GROUP BY ALL""",
    _INDEXED_CTE,
)

TRAINING_SET = build_query(
    f"SELECT * EXCLUDE (phenotype) FROM vectors WHERE phenotype = '{DEFAULT_PHENOTYPE}'",
    _TRAINING_SET_CTES,
)

TRAINING_SET_SIZES = build_query(
    """
SELECT phenotype, count(patient_id) AS examples, count(*) FILTER (label = 1) AS positive_examples,
       (SELECT count(*) FROM population) - count(patient_id) AS dropped,
       coalesce(max(vector_size), 0)::BIGINT AS vector_size,
       coalesce(sum(len(indices)), 0)::BIGINT AS entries,
       coalesce(sum(list_sum(feature_values)), 0) AS value_sum, coalesce(max(len(indices)), 0) AS longest
FROM (SELECT DISTINCT phenotype FROM positives) LEFT JOIN vectors USING (phenotype) GROUP BY phenotype""",
    _TRAINING_SET_CTES,
)

PATIENT_SPLIT = build_query(_build_split_sql("population"))

EXAMPLE_SPLIT = build_query(_build_split_sql("censored"), _CENSORED_CTE)
