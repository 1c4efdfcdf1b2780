-- Reference SQL (DuckDB): lookup_description_conflicts. Appended to warehouse_prelude.sql.
SELECT mapping_name, id, count(*) AS rows, list_sort(list_distinct(list(description))) AS descriptions
FROM stg_mappings WHERE mapping_name IS NOT NULL GROUP BY mapping_name, id HAVING count(*) >= 2
