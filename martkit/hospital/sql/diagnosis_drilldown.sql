-- Reference SQL (DuckDB): diagnosis_drilldown. Appended to warehouse_prelude.sql.
, pairs AS (
  SELECT p.encounter_id, p.diagnosis_id, substr(p.diagnosis_id, 1, 3) AS category, c.age
  FROM current_pairs p JOIN current_enc c USING (encounter_id)
  WHERE p.diagnosis_id IN (SELECT diagnosis_id FROM dim_diagnosis))
SELECT 0 AS level, category, diagnosis_id, age, count(DISTINCT encounter_id) AS encounters FROM pairs GROUP BY ALL
UNION ALL SELECT 1, category, diagnosis_id, NULL, count(DISTINCT encounter_id) FROM pairs GROUP BY category, diagnosis_id
UNION ALL SELECT 2, category, NULL, NULL, count(DISTINCT encounter_id) FROM pairs GROUP BY category
UNION ALL SELECT 3, NULL, NULL, NULL, count(DISTINCT encounter_id) FROM pairs
