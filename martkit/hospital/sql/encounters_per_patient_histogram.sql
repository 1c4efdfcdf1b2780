-- Reference SQL (DuckDB): encounters_per_patient_histogram. Appended to warehouse_prelude.sql.
SELECT n, count(*) AS patients FROM (
  SELECT patient_id, count(*) AS n FROM current_enc WHERE patient_id IS NOT NULL GROUP BY patient_id) GROUP BY n
