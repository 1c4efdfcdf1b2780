-- Reference SQL (DuckDB): extract_drift. Appended to warehouse_prelude.sql.
, landings AS (SELECT source_file, min(landed_at) AS landed FROM enc_split GROUP BY source_file)
, cells AS (
  UNPIVOT (SELECT source_file, coalesce(CAST(COLUMNS(* EXCLUDE (encounter_id, patient_id, source_file, line_no, landed_at)) AS VARCHAR), '(null)') FROM staged)
  ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE value
), counts AS (SELECT source_file, landed, column_name, value, count(*) AS n FROM cells JOIN landings USING (source_file) GROUP BY ALL)
, files AS (SELECT DISTINCT source_file, landed, column_name FROM counts)
, earlier AS (
  SELECT f.source_file, f.column_name, c.value, sum(c.n) AS n FROM files f JOIN counts c ON c.column_name = f.column_name AND c.landed < f.landed
  GROUP BY ALL
), compared AS (
  SELECT coalesce(a.source_file, b.source_file) AS source_file, coalesce(a.column_name, b.column_name) AS column_name, a.n AS n_file, b.n AS n_earlier
  FROM counts a FULL JOIN earlier b ON a.source_file = b.source_file AND a.column_name = b.column_name AND a.value = b.value
)
SELECT source_file, column_name,
  CASE WHEN any_value(earlier_rows) IS NOT NULL THEN sum(abs(coalesce(n_file, 0) / file_rows - coalesce(n_earlier, 0) / earlier_rows)) / 2 END AS drift,
  count(*) FILTER (WHERE n_earlier IS NULL) AS new_values
FROM (SELECT *, sum(n_file) OVER w AS file_rows, sum(n_earlier) OVER w AS earlier_rows FROM compared WINDOW w AS (PARTITION BY source_file, column_name))
GROUP BY source_file, column_name
