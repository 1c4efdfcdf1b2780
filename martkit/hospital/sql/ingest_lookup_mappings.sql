-- Reference SQL (DuckDB): ingest_lookup_mappings. Appended to warehouse_prelude.sql.
SELECT source_file, line_no, mapping_name, id, description FROM raw_mappings
