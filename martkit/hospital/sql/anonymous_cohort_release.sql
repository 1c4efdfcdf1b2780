-- Reference SQL (DuckDB): anonymous_cohort_release. Appended to warehouse_prelude.sql.
, records AS (
  SELECT c.patient_id, d.diagnosis_key, d.diagnosis_name, c.age, c.time_in_hospital, s.description AS discharge_disposition
  FROM current_enc c JOIN current_pairs p USING (encounter_id) JOIN dim_diagnosis d USING (diagnosis_id)
  LEFT JOIN first_desc s ON s.mapping_name = 'discharge_disposition_id' AND s.id = c.discharge_disposition_id
  WHERE starts_with(d.diagnosis_key, '250') AND c.patient_id IS NOT NULL
), left0 AS (SELECT *, (SELECT count(DISTINCT patient_id) FROM records o WHERE o.diagnosis_key = r.diagnosis_key AND o.age IS NOT DISTINCT FROM r.age
    AND o.time_in_hospital IS NOT DISTINCT FROM r.time_in_hospital AND o.discharge_disposition IS NOT DISTINCT FROM r.discharge_disposition) AS patients FROM records r)
, rest0 AS (SELECT * EXCLUDE (patients) REPLACE (NULL AS discharge_disposition) FROM left0 WHERE patients < 11)
, left1 AS (SELECT *, (SELECT count(DISTINCT patient_id) FROM rest0 o WHERE o.diagnosis_key = r.diagnosis_key AND o.age IS NOT DISTINCT FROM r.age
    AND o.time_in_hospital IS NOT DISTINCT FROM r.time_in_hospital) AS patients FROM rest0 r)
, rest1 AS (SELECT * EXCLUDE (patients) REPLACE (NULL AS time_in_hospital) FROM left1 WHERE patients < 11)
, left2 AS (SELECT *, (SELECT count(DISTINCT patient_id) FROM rest1 o WHERE o.diagnosis_key = r.diagnosis_key AND o.age IS NOT DISTINCT FROM r.age) AS patients FROM rest1 r)
, rest2 AS (SELECT * EXCLUDE (patients) REPLACE (NULL AS age) FROM left2 WHERE patients < 11)
, left3 AS (SELECT *, (SELECT count(DISTINCT patient_id) FROM rest2 o WHERE o.diagnosis_key = r.diagnosis_key) AS patients FROM rest2 r)
SELECT * EXCLUDE (patient_id, patients) FROM (
  SELECT *, 0 AS columns_hidden FROM left0 UNION ALL SELECT *, 1 FROM left1 UNION ALL SELECT *, 2 FROM left2 UNION ALL SELECT *, 3 FROM left3)
WHERE patients >= 11
