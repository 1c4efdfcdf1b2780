-- Reference SQL (DuckDB): discharge_outcomes. Appended to warehouse_prelude.sql.
SELECT c.discharge_disposition_id, s.description AS discharge_disposition, count(*) AS encounters,
  avg(time_in_hospital) AS mean_stay, avg(CASE WHEN readmitted = '<30' THEN 1.0 ELSE 0.0 END) AS readmit_30_share
FROM cohort c LEFT JOIN first_desc s ON s.mapping_name = 'discharge_disposition_id' AND s.id = c.discharge_disposition_id
GROUP BY ALL
