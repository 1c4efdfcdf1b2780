-- Reference SQL (DuckDB): length_of_stay_by_diagnosis. Appended to warehouse_prelude.sql.
SELECT p.diagnosis_id, count(*) AS encounters, count(time_in_hospital) AS stays,
  min(time_in_hospital) AS min_stay, max(time_in_hospital) AS max_stay, avg(time_in_hospital) AS mean_stay,
  quantile_disc(time_in_hospital, 0.5) AS median_stay
FROM current_pairs p JOIN current_enc c USING (encounter_id) GROUP BY p.diagnosis_id
