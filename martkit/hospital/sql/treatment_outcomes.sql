-- Reference SQL (DuckDB): treatment_outcomes. Appended to warehouse_prelude.sql.
SELECT medication, status, age, gender, readmitted, count(*) AS encounters
FROM (SELECT 'metformin' AS medication, metformin AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'repaglinide' AS medication, repaglinide AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'nateglinide' AS medication, nateglinide AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'chlorpropamide' AS medication, chlorpropamide AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'glimepiride' AS medication, glimepiride AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'acetohexamide' AS medication, acetohexamide AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'glipizide' AS medication, glipizide AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'glyburide' AS medication, glyburide AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'tolbutamide' AS medication, tolbutamide AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'pioglitazone' AS medication, pioglitazone AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'rosiglitazone' AS medication, rosiglitazone AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'acarbose' AS medication, acarbose AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'miglitol' AS medication, miglitol AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'troglitazone' AS medication, troglitazone AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'tolazamide' AS medication, tolazamide AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'examide' AS medication, examide AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'citoglipton' AS medication, citoglipton AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'insulin' AS medication, insulin AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'glyburide_metformin' AS medication, glyburide_metformin AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'glipizide_metformin' AS medication, glipizide_metformin AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'glimepiride_pioglitazone' AS medication, glimepiride_pioglitazone AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'metformin_rosiglitazone' AS medication, metformin_rosiglitazone AS status, age, gender, readmitted FROM current_enc UNION ALL SELECT 'metformin_pioglitazone' AS medication, metformin_pioglitazone AS status, age, gender, readmitted FROM current_enc) GROUP BY ALL
