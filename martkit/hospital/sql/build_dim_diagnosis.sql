-- Reference SQL (DuckDB): build_dim_diagnosis. Appended to warehouse_prelude.sql.
SELECT diagnosis_id, diagnosis_key, diagnosis_name FROM dim_diagnosis
