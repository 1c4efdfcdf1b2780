-- Reference SQL (DuckDB): specialty_payer_mix. Appended to warehouse_prelude.sql.
SELECT medical_specialty, payer_code, count(*) AS encounters, count(DISTINCT patient_id) AS patients,
  avg(time_in_hospital) AS mean_stay FROM current_enc GROUP BY ALL
