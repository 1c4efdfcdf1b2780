-- Reference SQL (DuckDB): comorbidity_pairs. Appended to warehouse_prelude.sql.
SELECT a.diagnosis_id AS id_a, b.diagnosis_id AS id_b, count(*) AS encounters
FROM current_pairs a JOIN current_pairs b ON a.encounter_id = b.encounter_id AND a.diagnosis_id < b.diagnosis_id
GROUP BY ALL
