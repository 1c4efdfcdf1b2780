-- Reference SQL (DuckDB): build_dim_discharge_dispositions. Appended to warehouse_prelude.sql.
SELECT discharge_disposition_id, description FROM dim_disp
