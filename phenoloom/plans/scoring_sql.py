"""DuckDB SQL equivalents of the jobs in :mod:`phenoloom.plans.scoring`."""

from phenoloom.plans.inputs_sql import build_query

SCORE_CTES = """
models AS (SELECT DISTINCT phenotype FROM imported_weights),
visible_weights AS (
    SELECT w.* FROM imported_weights w ANTI JOIN anchors a ON a.phenotype = w.phenotype AND anchor = feature),
products AS (
    SELECT phenotype, patient_id, feature, weight * value AS product
    FROM features JOIN visible_weights USING (feature)),
scores AS (
    SELECT phenotype, patient_id, coalesce(positive, 0) AS label, coalesce(total, 0) + 0 AS margin,
           1 / (1 + exp(-margin)) AS probability
    FROM (SELECT patient_id, unnest((SELECT list(phenotype) FROM models)) AS phenotype FROM population)
    LEFT JOIN (SELECT phenotype, patient_id, round(sum(product), 6) AS total FROM products GROUP BY ALL)
        USING (phenotype, patient_id)
    LEFT JOIN (SELECT DISTINCT phenotype, patient_id, 1 AS positive
               FROM features JOIN anchors ON feature = anchor)
        USING (phenotype, patient_id)),
outcomes AS (
    SELECT phenotype,
           count(*) FILTER (label = 1 AND margin > 0) AS tp, count(*) FILTER (label = 0 AND margin > 0) AS fp,
           count(*) FILTER (label = 0 AND margin <= 0) AS tn,
           count(*) FILTER (label = 1 AND margin <= 0) AS fn,
           (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc
    FROM models LEFT JOIN scores USING (phenotype) GROUP BY phenotype)"""


def _build_score_query(select: str) -> str:
    return build_query(select, SCORE_CTES)


TOP_WEIGHTS = """
SELECT phenotype, row_number() OVER (PARTITION BY phenotype ORDER BY weight DESC, idx DESC)::INT AS rank,
       idx, coalesce(feature, 'Nan') AS feature, weight
FROM imported_weights QUALIFY rank <= 20"""

PREDICTIONS = _build_score_query(
    "SELECT *, (margin > 0)::INT AS prediction FROM scores"
)

HARD_AUC = _build_score_query("SELECT * FROM outcomes")

SCORE_AUC = _build_score_query("""
SELECT phenotype, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(midrank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM models LEFT JOIN (
    SELECT *, rank() OVER (PARTITION BY phenotype ORDER BY margin)
              + (count(*) OVER (PARTITION BY phenotype, margin) - 1) / 2 AS midrank
    FROM scores) USING (phenotype)
GROUP BY phenotype""")

AUC_STANDARD_ERRORS = _build_score_query("""
SELECT phenotype, avg(beaten) FILTER (label = 1) AS auc,
       sqrt(var_samp(beaten) FILTER (label = 1) / sum(label)
            + var_samp(beaten_by) FILTER (label = 0) / sum(1 - label)) AS standard_error
FROM (SELECT phenotype, label,
             (sum(1 - label) OVER (model ORDER BY margin) - sum(1 - label) OVER tied / 2)
                 / nullif(sum(1 - label) OVER model, 0) AS beaten,
             (sum(label) OVER (model ORDER BY margin DESC) - sum(label) OVER tied / 2)
                 / nullif(sum(label) OVER model, 0) AS beaten_by
      FROM scores WINDOW model AS (PARTITION BY phenotype), tied AS (PARTITION BY phenotype, margin))
GROUP BY phenotype""")

MODEL_REPORT = _build_score_query(
    """
SELECT phenotype, row_number() OVER (PARTITION BY phenotype ORDER BY place)::INT AS rank, kind, feature, value
FROM (
    SELECT phenotype, row_number() OVER (PARTITION BY phenotype ORDER BY weight DESC, idx DESC) AS place,
           'weight' AS kind, coalesce(feature, 'Nan') AS feature, weight AS value
    FROM visible_weights JOIN outcomes USING (phenotype) WHERE tp + fn > 0 QUALIFY place <= 20
    UNION ALL SELECT phenotype, 21, 'auc', 'AUC', auc FROM outcomes WHERE tp + fn > 0
    UNION ALL SELECT phenotype, 1, 'empty', 'Nan', 0 FROM outcomes WHERE tp + fn = 0)"""
)

_CURVE = """
SELECT phenotype, margin::DECIMAL(20, 6) AS threshold, tp, fp, tp / nullif(positives, 0) AS sensitivity,
       fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS ppv
FROM (SELECT DISTINCT phenotype, margin,
             (sum(label) OVER at_least)::BIGINT AS tp, (sum(1 - label) OVER at_least)::BIGINT AS fp,
             sum(label) OVER model AS positives, sum(1 - label) OVER model AS negatives
      FROM scores
      WINDOW model AS (PARTITION BY phenotype), at_least AS (PARTITION BY phenotype ORDER BY margin DESC))"""

THRESHOLD_CURVE = _build_score_query(_CURVE)

SCREENING_CUTOFFS = _build_score_query(
    f"""
SELECT * REPLACE (coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp)
FROM models LEFT JOIN (
    SELECT * FROM ({_CURVE}) WHERE tp >= fp
    QUALIFY row_number() OVER (PARTITION BY phenotype ORDER BY tp DESC, threshold DESC) = 1) USING (phenotype)"""
)

CALIBRATION_BINS = _build_score_query("""
SELECT phenotype, least(floor(probability * 10), 9)::INT AS bin, count(*) AS patients,
       sum(label)::BIGINT AS positives, avg(probability) AS mean_probability, avg(label) AS positive_rate
FROM scores GROUP BY ALL""")

SUBGROUP_PERFORMANCE = _build_score_query("""
SELECT phenotype, sex, age, count(*) AS patients, sum(label)::BIGINT AS positives,
       avg((margin > 0)::INT) FILTER (label = 1) AS sensitivity,
       avg((margin <= 0)::INT) FILTER (label = 0) AS specificity
FROM scores LEFT JOIN people USING (patient_id) GROUP BY ALL""")

LIKELY_MISSED_CASES = _build_score_query("""
SELECT phenotype, row_number() OVER (PARTITION BY phenotype ORDER BY margin DESC, patient_id)::INT AS rank,
       patient_id, margin
FROM scores WHERE label = 0 QUALIFY rank <= 100""")

PREDICTION_EXPLANATIONS = _build_score_query("""
SELECT phenotype, patient_id,
       row_number() OVER (PARTITION BY phenotype, patient_id ORDER BY contribution DESC, feature)::INT AS rank,
       feature, contribution, margin
FROM (SELECT phenotype, patient_id, feature, round(sum(product), 6) AS contribution FROM products GROUP BY ALL)
JOIN scores USING (phenotype, patient_id)
WHERE margin > 0 AND contribution > 0 QUALIFY rank <= 3""")

CORRECTED_PREVALENCE = _build_score_query("""
SELECT phenotype, sum(label)::BIGINT AS positives, anchor_rate,
       CASE WHEN anchor_rate > 0 THEN sum(label + (1 - label) * least(1, probability / anchor_rate)) END
           AS estimated_cases,
       estimated_cases / count(*) AS prevalence
FROM scores
JOIN (SELECT phenotype, avg(probability) AS anchor_rate FROM scores WHERE label = 1 GROUP BY ALL)
    USING (phenotype)
GROUP BY phenotype, anchor_rate""")

DETECTION_TIMES = build_query(
    """
SELECT phenotype, patient_id, flagged_at, onset, (epoch_us(onset) - epoch_us(flagged_at)) / 3.6e9 AS lead_hours
FROM (SELECT phenotype, patient_id, min(moment) AS flagged_at FROM running WHERE margin > 0 GROUP BY ALL)
FULL JOIN (SELECT phenotype, patient_id, min(charttime) AS onset
           FROM hits SEMI JOIN models USING (phenotype) WHERE charttime IS NOT NULL GROUP BY ALL)
    USING (phenotype, patient_id)""",
    SCORE_CTES,
    """
moments AS (SELECT DISTINCT patient_id, charttime AS moment FROM term_events WHERE charttime IS NOT NULL),
held AS (
    SELECT patient_id, feature, min(charttime) AS since FROM term_events GROUP BY ALL
    UNION ALL SELECT patient_id, unnest(['Age', 'Sex']), '-infinity'::TIMESTAMP FROM people),
running AS (
    SELECT phenotype, patient_id, moment, round(sum(product), 6) AS margin
    FROM products JOIN held USING (patient_id, feature) JOIN moments USING (patient_id)
    WHERE since <= moment GROUP BY ALL)""",
)
