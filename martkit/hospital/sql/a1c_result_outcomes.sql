-- Reference SQL (DuckDB): a1c_result_outcomes. Appended to warehouse_prelude.sql.
SELECT a1c_result, change, count(*) AS encounters,
  avg(CASE WHEN readmitted = '<30' THEN 1.0 ELSE 0.0 END) AS readmit_30_share FROM cohort GROUP BY ALL
