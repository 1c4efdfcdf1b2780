-- Reference SQL (DuckDB): withdraw_extract_files. Appended to warehouse_prelude.sql.
, named AS (SELECT DISTINCT source_file, landed_at, regexp_extract(source_file, '[^/]*$') AS name FROM encounter_rows)
, withdrawn AS (
  (SELECT source_file FROM named WHERE starts_with(name, 'extract_') ORDER BY landed_at DESC, source_file DESC LIMIT 1)
  UNION ALL (SELECT source_file FROM named WHERE starts_with(name, 'correction_') ORDER BY landed_at DESC, source_file DESC LIMIT 1)
), left_over AS (
  SELECT encounter_id, source_file, line_no FROM staged WHERE source_file NOT IN (SELECT source_file FROM withdrawn)
  QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT i.encounter_id,
  CASE WHEN l.encounter_id IS NULL THEN 'removed' WHEN c.source_file IN (SELECT source_file FROM withdrawn) THEN 'restored' ELSE 'kept' END AS action,
  l.source_file, l.line_no
FROM (SELECT DISTINCT encounter_id FROM staged WHERE source_file IN (SELECT source_file FROM withdrawn)) i
JOIN current_enc c USING (encounter_id) LEFT JOIN left_over l USING (encounter_id)
