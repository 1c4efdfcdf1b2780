-- Reference SQL (DuckDB): build_bridge_visit_diagnosis. Appended to warehouse_prelude.sql.
SELECT encounter_id, diagnosis_id FROM staged_slots
