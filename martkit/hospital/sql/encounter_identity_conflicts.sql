-- Reference SQL (DuckDB): encounter_identity_conflicts. Appended to warehouse_prelude.sql.
SELECT encounter_id, list_sort(list_distinct(list(patient_id) FILTER (WHERE patient_id IS NOT NULL))) AS patient_ids,
  bool_or(patient_id IS NULL) AS has_null, count(*) AS versions
FROM staged GROUP BY encounter_id
HAVING count(DISTINCT patient_id) + CASE WHEN bool_or(patient_id IS NULL) THEN 1 ELSE 0 END >= 2
