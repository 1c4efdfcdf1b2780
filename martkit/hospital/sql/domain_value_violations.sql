-- Reference SQL (DuckDB): domain_value_violations. Appended to warehouse_prelude.sql.
SELECT column_name, value, count(*) AS rows FROM (SELECT 'race' AS column_name, race AS value FROM staged WHERE race IS NOT NULL AND race NOT IN ('Caucasian', 'African American', 'Asian', 'Hispanic', 'Other') UNION ALL SELECT 'gender' AS column_name, gender AS value FROM staged WHERE gender IS NOT NULL AND gender NOT IN ('Female', 'Male', 'Unknown/Invalid') UNION ALL SELECT 'age' AS column_name, age AS value FROM staged WHERE age IS NOT NULL AND age NOT IN ('[0-10)', '[10-20)', '[20-30)', '[30-40)', '[40-50)', '[50-60)', '[60-70)', '[70-80)', '[80-90)', '[90-100)') UNION ALL SELECT 'max_glu_serum' AS column_name, max_glu_serum AS value FROM staged WHERE max_glu_serum IS NOT NULL AND max_glu_serum NOT IN ('None', 'Norm', '>200', '>300') UNION ALL SELECT 'a1c_result' AS column_name, a1c_result AS value FROM staged WHERE a1c_result IS NOT NULL AND a1c_result NOT IN ('None', 'Norm', '>7', '>8') UNION ALL SELECT 'metformin' AS column_name, metformin AS value FROM staged WHERE metformin IS NOT NULL AND metformin NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'repaglinide' AS column_name, repaglinide AS value FROM staged WHERE repaglinide IS NOT NULL AND repaglinide NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'nateglinide' AS column_name, nateglinide AS value FROM staged WHERE nateglinide IS NOT NULL AND nateglinide NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'chlorpropamide' AS column_name, chlorpropamide AS value FROM staged WHERE chlorpropamide IS NOT NULL AND chlorpropamide NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'glimepiride' AS column_name, glimepiride AS value FROM staged WHERE glimepiride IS NOT NULL AND glimepiride NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'acetohexamide' AS column_name, acetohexamide AS value FROM staged WHERE acetohexamide IS NOT NULL AND acetohexamide NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'glipizide' AS column_name, glipizide AS value FROM staged WHERE glipizide IS NOT NULL AND glipizide NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'glyburide' AS column_name, glyburide AS value FROM staged WHERE glyburide IS NOT NULL AND glyburide NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'tolbutamide' AS column_name, tolbutamide AS value FROM staged WHERE tolbutamide IS NOT NULL AND tolbutamide NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'pioglitazone' AS column_name, pioglitazone AS value FROM staged WHERE pioglitazone IS NOT NULL AND pioglitazone NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'rosiglitazone' AS column_name, rosiglitazone AS value FROM staged WHERE rosiglitazone IS NOT NULL AND rosiglitazone NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'acarbose' AS column_name, acarbose AS value FROM staged WHERE acarbose IS NOT NULL AND acarbose NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'miglitol' AS column_name, miglitol AS value FROM staged WHERE miglitol IS NOT NULL AND miglitol NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'troglitazone' AS column_name, troglitazone AS value FROM staged WHERE troglitazone IS NOT NULL AND troglitazone NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'tolazamide' AS column_name, tolazamide AS value FROM staged WHERE tolazamide IS NOT NULL AND tolazamide NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'examide' AS column_name, examide AS value FROM staged WHERE examide IS NOT NULL AND examide NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'citoglipton' AS column_name, citoglipton AS value FROM staged WHERE citoglipton IS NOT NULL AND citoglipton NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'insulin' AS column_name, insulin AS value FROM staged WHERE insulin IS NOT NULL AND insulin NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'glyburide_metformin' AS column_name, glyburide_metformin AS value FROM staged WHERE glyburide_metformin IS NOT NULL AND glyburide_metformin NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'glipizide_metformin' AS column_name, glipizide_metformin AS value FROM staged WHERE glipizide_metformin IS NOT NULL AND glipizide_metformin NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'glimepiride_pioglitazone' AS column_name, glimepiride_pioglitazone AS value FROM staged WHERE glimepiride_pioglitazone IS NOT NULL AND glimepiride_pioglitazone NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'metformin_rosiglitazone' AS column_name, metformin_rosiglitazone AS value FROM staged WHERE metformin_rosiglitazone IS NOT NULL AND metformin_rosiglitazone NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'metformin_pioglitazone' AS column_name, metformin_pioglitazone AS value FROM staged WHERE metformin_pioglitazone IS NOT NULL AND metformin_pioglitazone NOT IN ('No', 'Steady', 'Up', 'Down') UNION ALL SELECT 'change' AS column_name, change AS value FROM staged WHERE change IS NOT NULL AND change NOT IN ('Ch', 'No') UNION ALL SELECT 'diabetes_medication' AS column_name, diabetes_medication AS value FROM staged WHERE diabetes_medication IS NOT NULL AND diabetes_medication NOT IN ('Yes', 'No') UNION ALL SELECT 'readmitted' AS column_name, readmitted AS value FROM staged WHERE readmitted IS NOT NULL AND readmitted NOT IN ('NO', '>30', '<30')) GROUP BY ALL
