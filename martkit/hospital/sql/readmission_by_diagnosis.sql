-- Reference SQL (DuckDB): readmission_by_diagnosis. Appended to warehouse_prelude.sql.
SELECT p.diagnosis_id, d.diagnosis_name, count(*) AS encounters,
  count(*) FILTER (WHERE c.readmitted = '<30') AS readmit_30,
  count(*) FILTER (WHERE c.readmitted = '<30') / count(*) AS readmit_30_share
FROM current_pairs p JOIN current_enc c USING (encounter_id) LEFT JOIN dim_diagnosis d USING (diagnosis_id)
GROUP BY ALL
