-- Reference SQL (DuckDB): category_rank_ties. Appended to warehouse_prelude.sql.
SELECT m.diagnosis_id, list_sort(list_distinct(list(m.diagnosis_key))) AS tied_keys, any_value(d.diagnosis_key) AS chosen_key
FROM dx_members m JOIN (SELECT diagnosis_id, min(rank) AS r FROM dx_members GROUP BY 1) lo ON lo.diagnosis_id = m.diagnosis_id AND lo.r = m.rank
JOIN dim_diagnosis d ON d.diagnosis_id = m.diagnosis_id
GROUP BY m.diagnosis_id HAVING count(DISTINCT m.diagnosis_key) >= 2
