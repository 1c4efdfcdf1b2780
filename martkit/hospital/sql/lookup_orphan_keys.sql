-- Reference SQL (DuckDB): lookup_orphan_keys. Appended to warehouse_prelude.sql.
SELECT 'admission_type_id' AS key_column, admission_type_id AS key_value, count(*) AS fact_rows FROM staged
  WHERE admission_type_id IS NOT NULL AND admission_type_id NOT IN (SELECT admission_type_id FROM dim_types WHERE admission_type_id IS NOT NULL) GROUP BY 1, 2
UNION ALL SELECT 'discharge_disposition_id', discharge_disposition_id, count(*) FROM staged
  WHERE discharge_disposition_id IS NOT NULL AND discharge_disposition_id NOT IN (SELECT discharge_disposition_id FROM dim_disp WHERE discharge_disposition_id IS NOT NULL) GROUP BY 1, 2
UNION ALL SELECT 'admission_source_id', admission_source_id, count(*) FROM staged
  WHERE admission_source_id IS NOT NULL AND admission_source_id NOT IN (SELECT admission_source_id FROM dim_sources WHERE admission_source_id IS NOT NULL) GROUP BY 1, 2
