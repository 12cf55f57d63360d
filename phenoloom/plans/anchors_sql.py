"""DuckDB SQL reference queries for :mod:`phenoloom.plans.anchors`."""

from phenoloom.plans.inputs_sql import build_query

DICTIONARY_FLAGS = r"""
SELECT phenotype, anchor,
       CASE WHEN anchor = '' THEN 'empty'
            WHEN regexp_full_match(anchor, '[ve]?[0-9]+') THEN 'code'
            WHEN regexp_full_match(anchor, '[ve]?[0-9]+\.[0-9]+') THEN 'dotted'
            WHEN regexp_full_match(anchor, '[ve]?[0-9]+-[ve]?[0-9]+') THEN 'range'
            ELSE 'text' END AS form,
       (SELECT count(*) FROM anchors other WHERE other.anchor = entry.anchor) AS shared_by,
       lower(anchor) <> anchor AS has_capitals,
       EXISTS (SELECT * FROM anchors other
               WHERE other.phenotype <> entry.phenotype
                 AND trim(lower(other.phenotype), ' ') = trim(lower(entry.phenotype), ' ')) AS name_clash
FROM anchors entry"""

DICTIONARY_USAGE = build_query("""
SELECT phenotype, list(anchor ORDER BY anchor) AS anchors,
       (SELECT count(*) FROM hits WHERE hits.phenotype = entry.phenotype) AS records
FROM anchors entry GROUP BY phenotype""")

COHORT_MOVEMENTS = build_query(
    """
SELECT *, 'entered' AS movement FROM (SELECT * FROM new_members EXCEPT SELECT * FROM members)
UNION ALL SELECT *, 'left' FROM (SELECT * FROM members EXCEPT SELECT * FROM new_members)""",
    """
decisions AS (
    SELECT * FROM anchor_edits WHERE edit_kind IN ('add', 'remove')
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY phenotype, anchor)),
edited AS (
    (SELECT phenotype, anchor FROM anchors EXCEPT SELECT phenotype, anchor FROM decisions)
    UNION SELECT phenotype, anchor FROM decisions WHERE edit_kind = 'add'),
new_members AS (SELECT DISTINCT phenotype, patient_id FROM terms JOIN edited ON feature = anchor)""",
)

ANCHOR_COVERAGE = build_query("""
SELECT phenotype, anchor, count(patient_id) AS patients, count(*) FILTER (held = 1) AS sole_patients,
       count(patient_id) / max(cohort_size) AS cohort_share
FROM anchors
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY phenotype, patient_id) AS held FROM matches)
    USING (phenotype, anchor)
LEFT JOIN cohort_sizes USING (phenotype)
GROUP BY phenotype, anchor""")

LEAKING_CODES = build_query("""
SELECT phenotype, feature, anchor, count(*) AS patients, count(members.patient_id) AS positives
FROM (SELECT phenotype, feature, min(anchor) AS anchor FROM covered GROUP BY ALL) leak
JOIN terms USING (feature)
LEFT JOIN members USING (phenotype, patient_id)
WHERE NOT EXISTS (SELECT * FROM anchors a WHERE a.phenotype = leak.phenotype AND a.anchor = leak.feature)
GROUP BY ALL""")

ANCHOR_CANDIDATES = build_query(
    """
SELECT phenotype, row_number() OVER (PARTITION BY phenotype ORDER BY odds_ratio DESC, feature)::INT AS rank,
       feature, a AS in_cohort, b AS outside, odds_ratio
FROM (SELECT *, ((a + 5e-1) * (d + 5e-1)) / ((b + 5e-1) * (c + 5e-1)) AS odds_ratio FROM cells)
QUALIFY rank <= 20""",
    """
inside AS (
    SELECT phenotype, feature, count(*) AS a FROM members JOIN terms USING (patient_id)
    GROUP BY ALL HAVING a >= 5),
cells AS (
    SELECT inside.*, patients - a AS b, cohort_size - a AS c,
           (SELECT count(DISTINCT patient_id) FROM terms) - cohort_size - patients + a AS d
    FROM inside JOIN term_support USING (feature) JOIN cohort_sizes USING (phenotype)
    ANTI JOIN anchors ON anchors.phenotype = inside.phenotype AND anchor = feature)""",
)


def _build_expansion_step_sql(step: int) -> str:
    return f"""
pick{step} AS MATERIALIZED (
    SELECT phenotype, {step} AS round_no, feature, inside / patients AS purity, patients - inside AS added,
           size + patients - inside AS cohort_size
    FROM (SELECT phenotype, feature, count(*) AS inside
          FROM cohort{step} JOIN terms USING (patient_id) GROUP BY ALL)
    JOIN term_support USING (feature)
    JOIN (SELECT phenotype, count(*) AS size FROM cohort{step} GROUP BY ALL) USING (phenotype)
    WHERE inside * 20 >= size AND patients > inside
    QUALIFY row_number() OVER (PARTITION BY phenotype ORDER BY purity DESC, feature) = 1),
cohort{step + 1} AS MATERIALIZED (
    SELECT * FROM cohort{step}
    UNION SELECT phenotype, patient_id FROM pick{step} JOIN terms USING (feature))"""


ANCHOR_EXPANSION = build_query(
    " UNION ALL ".join(f"SELECT * FROM pick{step}" for step in range(1, 6)),
    "cohort1 AS (SELECT * FROM members)",
    *(_build_expansion_step_sql(step) for step in range(1, 6)),
)

GREEDY_ANCHOR_COVER = build_query(
    """
SELECT phenotype, len(taken)::INT AS step, taken[-1] AS anchor, added,
       (sum(added) OVER (PARTITION BY phenotype ORDER BY len(taken)))::BIGINT AS covered
FROM picks WHERE added > 0""",
    """
held AS (SELECT phenotype, patient_id, list(anchor) AS matched FROM matches GROUP BY ALL),
picks AS (
    SELECT phenotype, []::VARCHAR[] AS taken, 0::BIGINT AS added FROM phenotypes
    UNION ALL
    SELECT phenotype, list_append(taken, anchor), count(*)
    FROM picks JOIN held USING (phenotype) JOIN matches USING (phenotype, patient_id)
    WHERE NOT list_has_any(matched, taken)
    GROUP BY phenotype, taken, anchor
    QUALIFY row_number() OVER (PARTITION BY phenotype ORDER BY count(*) DESC, anchor) = 1)""",
)
