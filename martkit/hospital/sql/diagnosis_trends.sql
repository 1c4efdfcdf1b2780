-- Reference SQL (DuckDB): diagnosis_trends. Appended to warehouse_prelude.sql.
, file_days AS (
  SELECT DISTINCT source_file,
    TRY_CAST(strptime(nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'), '(extract|correction)_([0-9]{8})', 2), ''), '%Y%m%d') AS DATE) AS extract_day
  FROM encounter_rows
), enc_months AS (
  SELECT encounter_id, CAST(date_trunc('month', min(extract_day)) AS DATE) AS month
  FROM staged JOIN file_days USING (source_file) GROUP BY encounter_id
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM enc_months
), totals AS (SELECT month, count(*) AS total FROM enc_months GROUP BY month)
, pair_counts AS (SELECT diagnosis_id, month, count(*) AS n FROM current_pairs JOIN enc_months USING (encounter_id) GROUP BY ALL)
SELECT i.diagnosis_id, m.month, d.diagnosis_name, coalesce(n, 0) AS encounters, coalesce(n, 0) / total AS month_share,
  coalesce(n, 0) - lag(coalesce(n, 0)) OVER (PARTITION BY i.diagnosis_id ORDER BY m.month) AS change
FROM (SELECT DISTINCT diagnosis_id FROM current_pairs) i CROSS JOIN months m
LEFT JOIN pair_counts p ON p.diagnosis_id = i.diagnosis_id AND p.month = m.month
LEFT JOIN totals t ON t.month = m.month LEFT JOIN dim_diagnosis d ON d.diagnosis_id = i.diagnosis_id
