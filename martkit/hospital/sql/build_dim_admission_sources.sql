-- Reference SQL (DuckDB): build_dim_admission_sources. Appended to warehouse_prelude.sql.
SELECT admission_source_id, description FROM dim_sources
