-- Reference SQL (DuckDB): visit_detail_wide. Appended to warehouse_prelude.sql.
SELECT c.encounter_id, c.patient_id, c.age, c.gender,
  t.description AS admission_type, s.description AS admission_source, x.description AS discharge_disposition,
  CASE WHEN starts_with(c.diag_1, '250') THEN rpad(replace(c.diag_1, '.', ''), 5, '0') ELSE rpad(substr(c.diag_1, 1, 3), 5, '0') END AS diag_1_id, CASE WHEN starts_with(c.diag_2, '250') THEN rpad(replace(c.diag_2, '.', ''), 5, '0') ELSE rpad(substr(c.diag_2, 1, 3), 5, '0') END AS diag_2_id, CASE WHEN starts_with(c.diag_3, '250') THEN rpad(replace(c.diag_3, '.', ''), 5, '0') ELSE rpad(substr(c.diag_3, 1, 3), 5, '0') END AS diag_3_id,
  d1.diagnosis_name AS diag_1_name, d2.diagnosis_name AS diag_2_name, d3.diagnosis_name AS diag_3_name,
  c.time_in_hospital, c.readmitted
FROM current_enc c
LEFT JOIN first_desc t ON t.mapping_name = 'admission_type_id' AND t.id = c.admission_type_id
LEFT JOIN first_desc s ON s.mapping_name = 'admission_source_id' AND s.id = c.admission_source_id
LEFT JOIN first_desc x ON x.mapping_name = 'discharge_disposition_id' AND x.id = c.discharge_disposition_id
LEFT JOIN dim_diagnosis d1 ON d1.diagnosis_id = CASE WHEN starts_with(c.diag_1, '250') THEN rpad(replace(c.diag_1, '.', ''), 5, '0') ELSE rpad(substr(c.diag_1, 1, 3), 5, '0') END
LEFT JOIN dim_diagnosis d2 ON d2.diagnosis_id = CASE WHEN starts_with(c.diag_2, '250') THEN rpad(replace(c.diag_2, '.', ''), 5, '0') ELSE rpad(substr(c.diag_2, 1, 3), 5, '0') END
LEFT JOIN dim_diagnosis d3 ON d3.diagnosis_id = CASE WHEN starts_with(c.diag_3, '250') THEN rpad(replace(c.diag_3, '.', ''), 5, '0') ELSE rpad(substr(c.diag_3, 1, 3), 5, '0') END
