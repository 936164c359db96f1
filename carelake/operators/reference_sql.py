"""Reference SQL (DuckDB dialect) for the derived tables, used to check the Spark jobs.

Each query's own reference SQL lives beside its code and starts from these common table
expressions over the landed tables, registered as views under their names.
"""

from __future__ import annotations

from carelake.constants import CSV_NULL_TOKENS, DRUG_COLUMNS, PLACEHOLDERS
from carelake.schemas import ENCOUNTER_COLUMNS
from pyspark.sql.types import StringType


def _in_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _bronze_select() -> str:
    cols = []
    for name, dtype in ENCOUNTER_COLUMNS:
        if isinstance(dtype, StringType):
            cols.append(f"CASE WHEN {name} IN ({_in_list(CSV_NULL_TOKENS)}) THEN NULL ELSE {name} END AS {name}")
        else:
            cols.append(name)
    return "SELECT " + ", ".join(cols) + " FROM encounters"


def _current_order() -> str:
    """The total order that picks the current row: extract, outcome, stay, then every other column."""
    rest = [n for n, _ in ENCOUNTER_COLUMNS if n not in ("encounter_id", "source_file", "readmitted", "time_in_hospital")]
    return ", ".join(f"{c} DESC NULLS LAST" for c in ["source_file", "readmitted", "time_in_hospital", *rest])


def _silver_select() -> str:
    cols = []
    for name, dtype in ENCOUNTER_COLUMNS:
        if isinstance(dtype, StringType):
            expr = f"CASE WHEN {name} IN ({_in_list(PLACEHOLDERS)}) THEN NULL ELSE {name} END"
            if name in ("gender", "race"):
                expr = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
            cols.append(f"{expr} AS {name}")
        else:
            cols.append(name)
    return "SELECT " + ", ".join(cols) + " FROM bronze"


_ACTIVE = "(" + " + ".join(
    f"CASE WHEN {d} IN ('Steady','Up','Down') THEN 1 ELSE 0 END" for d in DRUG_COLUMNS) + ")"

ACTIVE_PER_ROW_SQL = _ACTIVE

BASE_CTES = f"""
bronze AS ({_bronze_select()}),
silver AS ({_silver_select()}),
dim_patient AS (
  SELECT patient_nbr, race, gender, age FROM (
    SELECT patient_nbr, race, gender, age, row_number() OVER (
      PARTITION BY patient_nbr ORDER BY encounter_id ASC NULLS LAST,
      race ASC NULLS FIRST, gender ASC NULLS FIRST, age ASC NULLS FIRST) AS rn
    FROM silver WHERE patient_nbr IS NOT NULL) WHERE rn = 1),
fact_admission AS (SELECT * FROM silver),
fact_medication AS (SELECT * FROM silver),
fact_lab AS (SELECT * FROM silver),
enriched AS (
  SELECT *, CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END AS readmit_30d,
         CASE WHEN readmitted IN ('<30', '>30') THEN 1 ELSE 0 END AS readmit_any,
         number_outpatient + number_emergency + number_inpatient AS total_visits
  FROM fact_admission),
med_counts AS (
  SELECT encounter_id, CAST(SUM({_ACTIVE}) AS BIGINT) AS active_med_count
  FROM fact_medication WHERE encounter_id IS NOT NULL
  GROUP BY encounter_id HAVING SUM({_ACTIVE}) > 0),
mart AS (
  SELECT p.age, p.gender, p.race, e.admission_type_id, e.time_in_hospital, e.diag_1, e.number_inpatient,
         e.number_emergency, e.number_outpatient, e.total_visits, e.readmit_30d, e.readmit_any, e.readmitted,
         e.encounter_id, e.patient_nbr, COALESCE(m.active_med_count, 0) AS active_med_count
  FROM enriched e JOIN dim_patient p ON e.patient_nbr = p.patient_nbr
  LEFT JOIN med_counts m ON e.encounter_id = m.encounter_id),
current_enc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY {_current_order()}) AS rn
    FROM silver WHERE encounter_id IS NOT NULL) WHERE rn = 1),
current_scores AS (
  SELECT s.encounter_id, s.model, s.horizon, s.split, s.y_prob,
         CASE WHEN c.encounter_id IS NULL THEN NULL
              WHEN s.horizon = '30d' THEN CASE WHEN c.readmitted = '<30' THEN 1 ELSE 0 END
              ELSE CASE WHEN c.readmitted IN ('<30', '>30') THEN 1 ELSE 0 END END AS y_true,
         s.run_id, s.scored_at
  FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT score_id, run_id, encounter_id, model, lower(trim(horizon)) AS horizon, split, y_prob, scored_at,
                 row_number() OVER (PARTITION BY encounter_id, model, lower(trim(horizon))
                                    ORDER BY scored_at DESC, score_id DESC) AS rn
          FROM risk_scores) WHERE rn = 1) s
  LEFT JOIN current_enc c ON s.encounter_id = c.encounter_id),
labelled AS (SELECT * FROM current_scores WHERE y_prob IS NOT NULL AND y_true IS NOT NULL),
gold AS (
  SELECT encounter_id, patient_nbr, admission_type_id, discharge_disposition_id, admission_source_id,
         time_in_hospital, num_lab_procedures, num_procedures, num_medications, number_outpatient,
         number_emergency, number_inpatient, number_diagnoses, {_ACTIVE}::BIGINT AS active_med_count,
         (COALESCE(number_outpatient, 0) + COALESCE(number_emergency, 0) + COALESCE(number_inpatient, 0))::BIGINT
           AS total_visits,
         (a1cresult IS NOT NULL)::INT AS has_A1C, (max_glu_serum IS NOT NULL)::INT AS has_max_glu,
         race, gender, age, diag_1, change, diabetesmed, insulin, metformin, a1cresult, max_glu_serum,
         diag_2, diag_3, COALESCE(readmitted = '<30', false)::INT AS readmit_30d,
         COALESCE(readmitted IN ('<30', '>30'), false)::INT AS readmit_60d_proxy,
         COALESCE(readmitted IN ('<30', '>30'), false)::INT AS readmit_90d_proxy
  FROM silver)
"""


def with_base(body: str) -> str:
    """A full reference query: the common derived tables followed by ``body``."""
    return "WITH " + BASE_CTES.strip() + "\n" + body.strip()


# Thresholds chosen on validation and the champion's certified test-set mart.
SCORE_CTES = """
, cands AS (SELECT k, k::DOUBLE / 20 AS t FROM range(1, 20) r(k)),
v AS (SELECT * FROM labelled WHERE split = 'validation'),
g AS (SELECT model, horizon, COUNT(*) FILTER (WHERE y_true = 1) AS p FROM v GROUP BY ALL),
grid AS (
  SELECT g.model, g.horizon, c.t,
         (SELECT COUNT(*) FILTER (WHERE y_true = 1) FROM v WHERE v.model = g.model AND v.horizon = g.horizon
            AND v.y_prob >= c.t) AS tp,
         (SELECT COUNT(*) FROM v WHERE v.model = g.model AND v.horizon = g.horizon AND v.y_prob >= c.t) AS pred,
         g.p
  FROM g CROSS JOIN cands c),
m AS (SELECT model, horizon, t, CASE WHEN p = 0 THEN 0 ELSE tp / p END AS recall,
             CASE WHEN pred = 0 THEN 0 ELSE tp / pred END AS precision FROM grid),
best AS (SELECT model, horizon, t FROM (
           SELECT *, row_number() OVER (PARTITION BY model, horizon ORDER BY recall DESC, t ASC) AS rn
           FROM m WHERE precision >= 0.15) WHERE rn = 1),
ch AS (SELECT g.model, g.horizon, COALESCE(b.t, 0.3) AS threshold, b.t IS NOT NULL AS qualified
       FROM g LEFT JOIN best b ON g.model = b.model AND g.horizon = b.horizon),
thresholds AS (
  SELECT ch.model, ch.horizon, ch.threshold, COALESCE(m.recall, 0) AS recall,
         COALESCE(m.precision, 0) AS precision, ch.qualified
  FROM ch LEFT JOIN m ON ch.model = m.model AND ch.horizon = m.horizon AND abs(ch.threshold - m.t) < 1e-12),
crm AS (
  SELECT l.encounter_id, c.patient_nbr, c.gender, c.age, l.y_true, l.y_prob,
         CASE WHEN l.y_prob >= t.threshold THEN 1 ELSE 0 END AS y_pred,
         CASE WHEN l.y_prob < 0.33 THEN 'Low' WHEN l.y_prob < 0.66 THEN 'Medium' ELSE 'High' END AS risk_band
  FROM labelled l JOIN current_enc c ON l.encounter_id = c.encounter_id
  CROSS JOIN (SELECT threshold FROM thresholds WHERE model = 'catboost' AND horizon = '30d') t
  WHERE l.model = 'catboost' AND l.horizon = '30d' AND l.split = 'test'),
soft_vote AS (
  SELECT s.encounter_id, s.horizon, 'gb_ensemble' AS model, s.split, s.y_prob, s.y_true, s.members, th.threshold
  FROM (SELECT encounter_id, horizon, AVG(y_prob) AS y_prob, COUNT(*)::INT AS members, MIN(split) AS split,
               MAX(y_true) AS y_true
        FROM current_scores WHERE model IN ('xgboost', 'lightgbm', 'catboost') AND y_prob IS NOT NULL
        GROUP BY encounter_id, horizon HAVING COUNT(*) >= 2) s
  LEFT JOIN (SELECT horizon, AVG(threshold) AS threshold FROM thresholds
             WHERE model IN ('xgboost', 'lightgbm', 'catboost') GROUP BY horizon) th ON s.horizon = th.horizon),
top3_members AS (
  SELECT horizon, model, threshold FROM (
    SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY recall DESC, model DESC) AS rn
    FROM thresholds WHERE model IN ('logistic', 'random_forest', 'xgboost', 'lightgbm', 'catboost', 'gru'))
  WHERE rn <= 3),
top3 AS (
  SELECT s.encounter_id, s.horizon, 'top3_ensemble' AS model, s.split, s.y_prob, s.y_true, m.threshold, m.members
  FROM (SELECT c.encounter_id, c.horizon, AVG(c.y_prob) AS y_prob, COUNT(*) AS n, MIN(c.split) AS split,
               MAX(c.y_true) AS y_true
        FROM current_scores c JOIN top3_members t ON c.horizon = t.horizon AND c.model = t.model
        WHERE c.y_prob IS NOT NULL GROUP BY c.encounter_id, c.horizon HAVING COUNT(*) = 3) s
  JOIN (SELECT horizon, AVG(threshold) AS threshold, list_sort(list(model)) AS members FROM top3_members
        GROUP BY horizon) m ON s.horizon = m.horizon),
card_rows AS (
  SELECT model, horizon, split, y_true, y_prob FROM labelled
  UNION ALL SELECT model, horizon, split, y_true, y_prob FROM soft_vote WHERE y_true IS NOT NULL
  UNION ALL SELECT model, horizon, split, y_true, y_prob FROM top3 WHERE y_true IS NOT NULL),
card_th AS (
  SELECT model, horizon, threshold FROM thresholds
  UNION ALL SELECT DISTINCT model, horizon, threshold FROM soft_vote
  UNION ALL SELECT DISTINCT model, horizon, threshold FROM top3),
card_test AS (
  SELECT r.*, CASE WHEN r.y_prob >= t.threshold THEN 1 ELSE 0 END AS y_pred
  FROM card_rows r JOIN card_th t ON r.model = t.model AND r.horizon = t.horizon WHERE r.split = 'test'),
card_conf AS (
  SELECT model, horizon, COUNT(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp,
         COUNT(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
         COUNT(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn,
         COUNT(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn,
         AVG(POW(y_prob - y_true, 2)) AS brier
  FROM card_test GROUP BY ALL),
card_auc_s AS (
  SELECT model, horizon, y_prob, COUNT(*) FILTER (WHERE y_true = 1) AS pos, COUNT(*) FILTER (WHERE y_true <> 1) AS neg
  FROM card_test GROUP BY ALL),
card_auc AS (
  SELECT model, horizon,
         CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(won) / (SUM(pos) * SUM(neg)) END AS roc_auc
  FROM (SELECT *, pos * (COALESCE(SUM(neg) OVER (PARTITION BY model, horizon ORDER BY y_prob
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 0.5 * neg) AS won FROM card_auc_s)
  GROUP BY ALL),
card_sizes AS (
  SELECT model, horizon, COUNT(*) FILTER (WHERE split = 'validation') AS val_size,
         COUNT(*) FILTER (WHERE split = 'test') AS test_size FROM card_rows GROUP BY ALL),
card_m AS (
  SELECT s.model, s.horizon, s.val_size, s.test_size, t.threshold,
         CASE WHEN c.tp + c.fp + c.fn + c.tn > 0 THEN (c.tp + c.tn) / (c.tp + c.fp + c.fn + c.tn) ELSE 0 END
           AS accuracy,
         CASE WHEN c.tp + c.fp > 0 THEN c.tp / (c.tp + c.fp) ELSE 0 END AS precision,
         CASE WHEN c.tp + c.fn > 0 THEN c.tp / (c.tp + c.fn) ELSE 0 END AS recall,
         a.roc_auc, c.brier
  FROM card_sizes s LEFT JOIN card_th t ON s.model = t.model AND s.horizon = t.horizon
  LEFT JOIN card_conf c ON s.model = c.model AND s.horizon = c.horizon
  LEFT JOIN card_auc a ON s.model = a.model AND s.horizon = a.horizon),
scorecard AS (
  SELECT model, horizon, model IN ('gb_ensemble', 'top3_ensemble') AS ensemble, val_size, test_size, threshold,
         accuracy, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
         roc_auc, brier,
         row_number() OVER (PARTITION BY horizon ORDER BY recall DESC NULLS LAST, roc_auc DESC NULLS LAST,
                            model ASC)::INT AS rank
  FROM card_m)
"""


def with_scores(body: str) -> str:
    """A reference query over the score tables: base and score tables followed by ``body``."""
    return with_base(SCORE_CTES + "\n" + body.strip())
