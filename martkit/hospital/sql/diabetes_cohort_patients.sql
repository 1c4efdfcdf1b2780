-- Reference SQL (DuckDB): diabetes_cohort_patients. Appended to warehouse_prelude.sql.
SELECT patient_id, count(*) AS cohort_encounters, coalesce(sum(time_in_hospital), 0) AS total_days,
  coalesce(bool_or(readmitted = '<30'), false) AS readmitted_30, min(encounter_id) AS first_encounter_id
FROM cohort WHERE patient_id IS NOT NULL GROUP BY patient_id
