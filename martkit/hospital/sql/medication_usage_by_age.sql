-- Reference SQL (DuckDB): medication_usage_by_age. Appended to warehouse_prelude.sql.
SELECT age, medication, encounters_using, band_encounters, encounters_using / band_encounters AS usage_share
FROM (SELECT age, 'metformin' AS medication, count(*) FILTER (WHERE metformin IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'repaglinide' AS medication, count(*) FILTER (WHERE repaglinide IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'nateglinide' AS medication, count(*) FILTER (WHERE nateglinide IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'chlorpropamide' AS medication, count(*) FILTER (WHERE chlorpropamide IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'glimepiride' AS medication, count(*) FILTER (WHERE glimepiride IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'acetohexamide' AS medication, count(*) FILTER (WHERE acetohexamide IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'glipizide' AS medication, count(*) FILTER (WHERE glipizide IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'glyburide' AS medication, count(*) FILTER (WHERE glyburide IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'tolbutamide' AS medication, count(*) FILTER (WHERE tolbutamide IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'pioglitazone' AS medication, count(*) FILTER (WHERE pioglitazone IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'rosiglitazone' AS medication, count(*) FILTER (WHERE rosiglitazone IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'acarbose' AS medication, count(*) FILTER (WHERE acarbose IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'miglitol' AS medication, count(*) FILTER (WHERE miglitol IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'troglitazone' AS medication, count(*) FILTER (WHERE troglitazone IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'tolazamide' AS medication, count(*) FILTER (WHERE tolazamide IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'examide' AS medication, count(*) FILTER (WHERE examide IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'citoglipton' AS medication, count(*) FILTER (WHERE citoglipton IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'insulin' AS medication, count(*) FILTER (WHERE insulin IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'glyburide_metformin' AS medication, count(*) FILTER (WHERE glyburide_metformin IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'glipizide_metformin' AS medication, count(*) FILTER (WHERE glipizide_metformin IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'glimepiride_pioglitazone' AS medication, count(*) FILTER (WHERE glimepiride_pioglitazone IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'metformin_rosiglitazone' AS medication, count(*) FILTER (WHERE metformin_rosiglitazone IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age UNION ALL SELECT age, 'metformin_pioglitazone' AS medication, count(*) FILTER (WHERE metformin_pioglitazone IN ('Steady', 'Up', 'Down')) AS encounters_using, count(*) AS band_encounters FROM current_enc GROUP BY age)
