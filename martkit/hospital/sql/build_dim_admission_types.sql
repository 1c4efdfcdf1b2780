-- Reference SQL (DuckDB): build_dim_admission_types. Appended to warehouse_prelude.sql.
SELECT admission_type_id, description FROM dim_types
