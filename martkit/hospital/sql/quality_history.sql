-- Reference SQL (DuckDB): quality_history. Appended to warehouse_prelude.sql.
, days AS (SELECT DISTINCT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day FROM enc_split)
, fact AS (SELECT d.landing_day, s.* FROM days d JOIN staged s ON CAST(s.landed_at AT TIME ZONE 'UTC' AS DATE) <= d.landing_day)
, slots AS (
  SELECT landing_day, encounter_id, CASE WHEN starts_with(code, '250') THEN rpad(replace(code, '.', ''), 5, '0') ELSE rpad(substr(code, 1, 3), 5, '0') END AS diagnosis_id
  FROM (SELECT landing_day, encounter_id, unnest([diag_1, diag_2, diag_3]) AS code FROM fact) WHERE code IS NOT NULL
), counted AS (
  SELECT landing_day, 'dim_admission_types' AS table_name, 'admission_type_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_types WHERE admission_type_id IS NULL) AS failures FROM days
  UNION ALL SELECT landing_day, 'dim_admission_types', 'admission_type_id', 'unique', (SELECT count(*) FROM (SELECT 1 FROM dim_types WHERE admission_type_id IS NOT NULL GROUP BY admission_type_id HAVING count(*) > 1)) FROM days
  UNION ALL SELECT landing_day, 'dim_admission_sources' AS table_name, 'admission_source_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_sources WHERE admission_source_id IS NULL) AS failures FROM days
  UNION ALL SELECT landing_day, 'dim_admission_sources', 'admission_source_id', 'unique', (SELECT count(*) FROM (SELECT 1 FROM dim_sources WHERE admission_source_id IS NOT NULL GROUP BY admission_source_id HAVING count(*) > 1)) FROM days
  UNION ALL SELECT landing_day, 'dim_discharge_dispositions' AS table_name, 'discharge_disposition_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_disp WHERE discharge_disposition_id IS NULL) AS failures FROM days
  UNION ALL SELECT landing_day, 'dim_discharge_dispositions', 'discharge_disposition_id', 'unique', (SELECT count(*) FROM (SELECT 1 FROM dim_disp WHERE discharge_disposition_id IS NOT NULL GROUP BY discharge_disposition_id HAVING count(*) > 1)) FROM days
  UNION ALL SELECT landing_day, 'dim_diagnosis' AS table_name, 'diagnosis_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_diagnosis WHERE diagnosis_id IS NULL) AS failures FROM days
  UNION ALL SELECT landing_day, 'dim_diagnosis', 'diagnosis_id', 'unique', (SELECT count(*) FROM (SELECT 1 FROM dim_diagnosis WHERE diagnosis_id IS NOT NULL GROUP BY diagnosis_id HAVING count(*) > 1)) FROM days
  UNION ALL SELECT landing_day, 'fact_patient_visits', 'encounter_id', 'not_null', count(*) FILTER (WHERE encounter_id IS NULL) FROM fact GROUP BY landing_day
  UNION ALL SELECT landing_day, 'fact_patient_visits', 'patient_id', 'not_null', count(*) FILTER (WHERE patient_id IS NULL) FROM fact GROUP BY landing_day
  UNION ALL SELECT landing_day, 'fact_patient_visits', 'admission_type_id', 'not_null', count(*) FILTER (WHERE admission_type_id IS NULL) FROM fact GROUP BY landing_day
  UNION ALL SELECT landing_day, 'fact_patient_visits', 'discharge_disposition_id', 'not_null', count(*) FILTER (WHERE discharge_disposition_id IS NULL) FROM fact GROUP BY landing_day
  UNION ALL SELECT landing_day, 'fact_patient_visits', 'admission_source_id', 'not_null', count(*) FILTER (WHERE admission_source_id IS NULL) FROM fact GROUP BY landing_day
  UNION ALL SELECT landing_day, 'fact_patient_visits', 'encounter_id', 'unique', count(*) FILTER (WHERE n > 1)
    FROM (SELECT landing_day, count(*) AS n FROM fact GROUP BY landing_day, encounter_id) GROUP BY landing_day
  UNION ALL SELECT landing_day, 'fact_patient_visits', 'admission_type_id', 'relationships', count(*) FILTER (WHERE admission_type_id NOT IN (SELECT admission_type_id FROM dim_types WHERE admission_type_id IS NOT NULL)) FROM fact GROUP BY landing_day
  UNION ALL SELECT landing_day, 'fact_patient_visits', 'discharge_disposition_id', 'relationships', count(*) FILTER (WHERE discharge_disposition_id NOT IN (SELECT discharge_disposition_id FROM dim_disp WHERE discharge_disposition_id IS NOT NULL)) FROM fact GROUP BY landing_day
  UNION ALL SELECT landing_day, 'fact_patient_visits', 'admission_source_id', 'relationships', count(*) FILTER (WHERE admission_source_id NOT IN (SELECT admission_source_id FROM dim_sources WHERE admission_source_id IS NOT NULL)) FROM fact GROUP BY landing_day
  UNION ALL SELECT landing_day, 'bridge_patient_visits_diagnosis', 'encounter_id', 'not_null', count(*) FILTER (WHERE encounter_id IS NULL) FROM slots GROUP BY landing_day
  UNION ALL SELECT landing_day, 'bridge_patient_visits_diagnosis', 'diagnosis_id', 'not_null', count(*) FILTER (WHERE diagnosis_id IS NULL) FROM slots GROUP BY landing_day
  UNION ALL SELECT landing_day, 'bridge_patient_visits_diagnosis', 'encounter_id', 'relationships', count(*) FILTER (WHERE f.encounter_id IS NULL)
    FROM slots s LEFT JOIN (SELECT DISTINCT landing_day, encounter_id FROM fact) f USING (landing_day, encounter_id) GROUP BY landing_day
  UNION ALL SELECT landing_day, 'bridge_patient_visits_diagnosis', 'diagnosis_id', 'relationships', count(*) FILTER (WHERE diagnosis_id NOT IN (SELECT diagnosis_id FROM dim_diagnosis WHERE diagnosis_id IS NOT NULL)) FROM slots GROUP BY landing_day
  UNION ALL SELECT landing_day, 'export_diabetes_stats', 'encounter_id', 'not_null', count(*) FILTER (WHERE f.encounter_id IS NULL)
    FROM fact f JOIN slots s USING (landing_day, encounter_id) JOIN dim_diagnosis d USING (diagnosis_id) WHERE starts_with(d.diagnosis_key, '250') GROUP BY landing_day
), filled AS (
  SELECT d.landing_day, c.table_name, c.column_name, c.check_name, coalesce(x.failures, 0) AS failures
  FROM days d CROSS JOIN (SELECT DISTINCT table_name, column_name, check_name FROM counted) c
  LEFT JOIN counted x ON x.landing_day = d.landing_day AND x.table_name = c.table_name AND x.column_name = c.column_name AND x.check_name = c.check_name
)
SELECT *, failures - lag(failures, 1, 0) OVER (PARTITION BY table_name, column_name, check_name ORDER BY landing_day) AS new_failures, failures = 0 AS passed
FROM filled
