-- Reference SQL (DuckDB): ingest_code_dictionary. Appended to warehouse_prelude.sql.
SELECT source_file, line_no, diagnosis_key, diagnosis_name FROM stg_diagnosis
