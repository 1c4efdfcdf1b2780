-- Reference SQL (DuckDB): export_diabetes_cohort. Appended to warehouse_prelude.sql.
SELECT f.encounter_id, f.patient_id, f.age, d.diagnosis_name, d.diagnosis_key, f.time_in_hospital,
  x.description AS discharge_disposition
FROM dim_diagnosis d
JOIN staged_slots b ON b.diagnosis_id = d.diagnosis_id
JOIN staged f ON f.encounter_id = b.encounter_id
LEFT JOIN dim_disp x ON x.discharge_disposition_id = f.discharge_disposition_id
WHERE starts_with(d.diagnosis_key, '250')
