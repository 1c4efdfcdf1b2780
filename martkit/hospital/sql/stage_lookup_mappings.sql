-- Reference SQL (DuckDB): stage_lookup_mappings. Appended to warehouse_prelude.sql.
SELECT source_file, line_no, mapping_name, id, description FROM stg_mappings
