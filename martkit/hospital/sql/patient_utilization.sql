-- Reference SQL (DuckDB): patient_utilization. Appended to warehouse_prelude.sql.
SELECT patient_id, count(*) AS encounters, coalesce(sum(time_in_hospital), 0) AS total_days,
  max(number_inpatient) AS max_prior_inpatient, count(*) FILTER (WHERE readmitted = '<30') AS readmit_30_encounters
FROM current_enc WHERE patient_id IS NOT NULL GROUP BY patient_id
