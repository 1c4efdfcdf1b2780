-- Reference SQL (DuckDB): run_quality_checks. Appended to warehouse_prelude.sql.
, export AS (SELECT f.encounter_id, f.patient_id, f.age, d.diagnosis_name, d.diagnosis_key, f.time_in_hospital,
  x.description AS discharge_disposition
FROM dim_diagnosis d
JOIN staged_slots b ON b.diagnosis_id = d.diagnosis_id
JOIN staged f ON f.encounter_id = b.encounter_id
LEFT JOIN dim_disp x ON x.discharge_disposition_id = f.discharge_disposition_id
WHERE starts_with(d.diagnosis_key, '250'))
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
SELECT 'dim_admission_types' AS table_name, 'admission_type_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE admission_type_id IS NULL) AS failures FROM dim_types
UNION ALL SELECT 'dim_admission_types', 'admission_type_id', 'unique', (SELECT count(*) FROM (SELECT admission_type_id FROM dim_types WHERE admission_type_id IS NOT NULL GROUP BY admission_type_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_admission_sources' AS table_name, 'admission_source_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE admission_source_id IS NULL) AS failures FROM dim_sources
UNION ALL SELECT 'dim_admission_sources', 'admission_source_id', 'unique', (SELECT count(*) FROM (SELECT admission_source_id FROM dim_sources WHERE admission_source_id IS NOT NULL GROUP BY admission_source_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_discharge_dispositions' AS table_name, 'discharge_disposition_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE discharge_disposition_id IS NULL) AS failures FROM dim_disp
UNION ALL SELECT 'dim_discharge_dispositions', 'discharge_disposition_id', 'unique', (SELECT count(*) FROM (SELECT discharge_disposition_id FROM dim_disp WHERE discharge_disposition_id IS NOT NULL GROUP BY discharge_disposition_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_diagnosis' AS table_name, 'diagnosis_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE diagnosis_id IS NULL) AS failures FROM dim_diagnosis
UNION ALL SELECT 'dim_diagnosis', 'diagnosis_id', 'unique', (SELECT count(*) FROM (SELECT diagnosis_id FROM dim_diagnosis WHERE diagnosis_id IS NOT NULL GROUP BY diagnosis_id HAVING count(*) > 1))
UNION ALL SELECT 'fact_patient_visits' AS table_name, 'encounter_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE encounter_id IS NULL) AS failures FROM staged
UNION ALL SELECT 'fact_patient_visits', 'encounter_id', 'unique', (SELECT count(*) FROM (SELECT encounter_id FROM staged WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING count(*) > 1))
UNION ALL SELECT 'fact_patient_visits' AS table_name, 'patient_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE patient_id IS NULL) AS failures FROM staged
UNION ALL SELECT 'fact_patient_visits' AS table_name, 'admission_type_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE admission_type_id IS NULL) AS failures FROM staged
UNION ALL SELECT 'fact_patient_visits', 'admission_type_id', 'relationships', count(*) FROM staged WHERE admission_type_id IS NOT NULL AND admission_type_id NOT IN (SELECT admission_type_id FROM dim_types WHERE admission_type_id IS NOT NULL)
UNION ALL SELECT 'fact_patient_visits' AS table_name, 'discharge_disposition_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE discharge_disposition_id IS NULL) AS failures FROM staged
UNION ALL SELECT 'fact_patient_visits', 'discharge_disposition_id', 'relationships', count(*) FROM staged WHERE discharge_disposition_id IS NOT NULL AND discharge_disposition_id NOT IN (SELECT discharge_disposition_id FROM dim_disp WHERE discharge_disposition_id IS NOT NULL)
UNION ALL SELECT 'fact_patient_visits' AS table_name, 'admission_source_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE admission_source_id IS NULL) AS failures FROM staged
UNION ALL SELECT 'fact_patient_visits', 'admission_source_id', 'relationships', count(*) FROM staged WHERE admission_source_id IS NOT NULL AND admission_source_id NOT IN (SELECT admission_source_id FROM dim_sources WHERE admission_source_id IS NOT NULL)
UNION ALL SELECT 'bridge_patient_visits_diagnosis' AS table_name, 'encounter_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE encounter_id IS NULL) AS failures FROM staged_slots
UNION ALL SELECT 'bridge_patient_visits_diagnosis', 'encounter_id', 'relationships', count(*) FROM staged_slots WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM staged WHERE encounter_id IS NOT NULL)
UNION ALL SELECT 'bridge_patient_visits_diagnosis' AS table_name, 'diagnosis_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE diagnosis_id IS NULL) AS failures FROM staged_slots
UNION ALL SELECT 'bridge_patient_visits_diagnosis', 'diagnosis_id', 'relationships', count(*) FROM staged_slots WHERE diagnosis_id IS NOT NULL AND diagnosis_id NOT IN (SELECT diagnosis_id FROM dim_diagnosis WHERE diagnosis_id IS NOT NULL)
UNION ALL SELECT 'export_diabetes_stats' AS table_name, 'encounter_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE encounter_id IS NULL) AS failures FROM export)
