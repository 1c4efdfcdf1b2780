-- Reference SQL (DuckDB): dictionary_duplicate_codes. Appended to warehouse_prelude.sql.
SELECT diagnosis_key, count(*) AS copies, list_sort(list_distinct(list(diagnosis_name))) AS names
FROM stg_diagnosis GROUP BY diagnosis_key HAVING count(*) >= 2
