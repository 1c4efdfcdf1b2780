-- Reference SQL (DuckDB): readmission_by_prior_inpatient. Appended to warehouse_prelude.sql.
SELECT number_inpatient, count(*) AS encounters,
  avg(CASE WHEN readmitted = '<30' THEN 1.0 ELSE 0.0 END) AS readmit_30_share,
  avg(CASE WHEN readmitted IN ('<30', '>30') THEN 1.0 ELSE 0.0 END) AS readmit_any_share
FROM current_enc GROUP BY ALL
