-- Reference SQL (DuckDB): cohort_summary_by_age. Appended to warehouse_prelude.sql.
SELECT age, count(*) AS encounters, count(DISTINCT patient_id) AS patients,
  min(time_in_hospital) AS min_stay, avg(time_in_hospital) AS mean_stay, max(time_in_hospital) AS max_stay
FROM cohort GROUP BY age
