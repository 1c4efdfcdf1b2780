-- Reference SQL (DuckDB): primary_diagnosis_mix. Appended to warehouse_prelude.sql.
SELECT g.diagnosis_id, d.diagnosis_name, g.encounters, g.encounters / sum(g.encounters) OVER () AS encounter_share, g.readmit_30_share
FROM (SELECT CASE WHEN starts_with(diag_1, '250') THEN rpad(replace(diag_1, '.', ''), 5, '0') ELSE rpad(substr(diag_1, 1, 3), 5, '0') END AS diagnosis_id, count(*) AS encounters,
        avg(CASE WHEN readmitted = '<30' THEN 1.0 ELSE 0.0 END) AS readmit_30_share FROM current_enc GROUP BY 1) g
LEFT JOIN dim_diagnosis d USING (diagnosis_id)
