-- Reference SQL (DuckDB): top_diagnoses_per_age_band. Appended to warehouse_prelude.sql.
SELECT age, rank, diagnosis_id, encounters FROM (
  SELECT age, diagnosis_id, encounters, CAST(row_number() OVER (PARTITION BY age ORDER BY encounters DESC, diagnosis_id) AS INTEGER) AS rank
  FROM (SELECT c.age, p.diagnosis_id, count(*) AS encounters FROM current_pairs p JOIN current_enc c USING (encounter_id) GROUP BY ALL))
WHERE rank <= 5
