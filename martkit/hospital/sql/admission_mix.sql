-- Reference SQL (DuckDB): admission_mix. Appended to warehouse_prelude.sql.
SELECT c.admission_source_id, s.description AS admission_source, c.admission_type_id, t.description AS admission_type,
  count(*) AS encounters, count(DISTINCT c.patient_id) AS patients
FROM cohort c
LEFT JOIN first_desc s ON s.mapping_name = 'admission_source_id' AND s.id = c.admission_source_id
LEFT JOIN first_desc t ON t.mapping_name = 'admission_type_id' AND t.id = c.admission_type_id
GROUP BY ALL
