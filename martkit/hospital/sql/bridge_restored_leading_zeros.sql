-- Reference SQL (DuckDB): bridge_restored_leading_zeros. Appended to warehouse_prelude.sql.
SELECT encounter_id,
  CASE WHEN starts_with(CASE WHEN NOT starts_with(code, '250') AND regexp_full_match(split_part(code, '.', 1), '[0-9]{1,2}') THEN lpad(split_part(code, '.', 1), 3, '0') || substr(code, length(split_part(code, '.', 1)) + 1) ELSE code END, '250') THEN rpad(replace(CASE WHEN NOT starts_with(code, '250') AND regexp_full_match(split_part(code, '.', 1), '[0-9]{1,2}') THEN lpad(split_part(code, '.', 1), 3, '0') || substr(code, length(split_part(code, '.', 1)) + 1) ELSE code END, '.', ''), 5, '0') ELSE rpad(substr(CASE WHEN NOT starts_with(code, '250') AND regexp_full_match(split_part(code, '.', 1), '[0-9]{1,2}') THEN lpad(split_part(code, '.', 1), 3, '0') || substr(code, length(split_part(code, '.', 1)) + 1) ELSE code END, 1, 3), 5, '0') END AS diagnosis_id
FROM staged_slots
