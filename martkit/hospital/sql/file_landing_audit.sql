-- Reference SQL (DuckDB): file_landing_audit. Appended to warehouse_prelude.sql.
SELECT source_file, max(landed_at) AS landed_at, count(*) AS lines, sum(copies - 1) AS repeated_lines,
  count(*) FILTER (WHERE kind = 'header') AS header_lines, count(*) FILTER (WHERE kind = 'good') AS good_lines,
  count(*) FILTER (WHERE kind = 'bad') AS bad_lines, count(DISTINCT CASE WHEN kind = 'good' THEN TRY_CAST(t1 AS BIGINT) END) AS encounters
FROM (SELECT source_file, line_no, count(*) AS copies, max(landed_at) AS landed_at, any_value(kind) AS kind, any_value(t1) AS t1
      FROM enc_class GROUP BY source_file, line_no)
GROUP BY source_file
