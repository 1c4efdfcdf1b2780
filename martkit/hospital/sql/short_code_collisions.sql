-- Reference SQL (DuckDB): short_code_collisions. Appended to warehouse_prelude.sql.
SELECT code AS recorded_code, any_value(diagnosis_id) AS diagnosis_id, count(*) AS slot_rows,
  any_value(diagnosis_id) IN (SELECT diagnosis_id FROM dim_diagnosis) AS id_in_dictionary,
  CASE WHEN regexp_full_match(split_part(code, '.', 1), '[0-9]+') THEN rpad(lpad(split_part(code, '.', 1), 3, '0'), 5, '0') END AS padded_id,
  coalesce(CASE WHEN regexp_full_match(split_part(code, '.', 1), '[0-9]+') THEN rpad(lpad(split_part(code, '.', 1), 3, '0'), 5, '0') END
     IN (SELECT diagnosis_id FROM dim_diagnosis), false) AS padded_in_dictionary
FROM staged_slots WHERE NOT starts_with(code, '250') AND length(split_part(code, '.', 1)) BETWEEN 1 AND 2
GROUP BY code
