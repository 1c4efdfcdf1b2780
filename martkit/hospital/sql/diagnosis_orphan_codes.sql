-- Reference SQL (DuckDB): diagnosis_orphan_codes. Appended to warehouse_prelude.sql.
SELECT diagnosis_id, count(*) AS bridge_rows, count(DISTINCT encounter_id) AS encounters
FROM staged_slots WHERE diagnosis_id NOT IN (SELECT diagnosis_id FROM dim_diagnosis) GROUP BY diagnosis_id
