-- Reference SQL (DuckDB): quarantine_encounter_lines. Appended to warehouse_prelude.sql.
SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line, reason,
  CASE WHEN reason = 'bad_integer' THEN first_bad END AS bad_column
FROM enc_class WHERE kind = 'bad'
