-- Reference SQL (DuckDB): late_extract_files. Appended to warehouse_prelude.sql.
SELECT source_file, extract_day, landed_at,
  (epoch_us(landed_at) - epoch_us(CAST(extract_day AS TIMESTAMPTZ))) / 3600000000.0 AS lateness_hours,
  (epoch_us(landed_at) - epoch_us(CAST(extract_day AS TIMESTAMPTZ))) / 3600000000.0 > 168 AS is_late
FROM (SELECT source_file, max(landed_at) AS landed_at,
        TRY_CAST(strptime(nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'), '(extract|correction)_([0-9]{8})', 2), ''), '%Y%m%d') AS DATE) AS extract_day
      FROM encounter_rows GROUP BY source_file)
