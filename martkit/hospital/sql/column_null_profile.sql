-- Reference SQL (DuckDB): column_null_profile. Appended to warehouse_prelude.sql.
SELECT 'encounter_id' AS column_name, count(*) AS rows, count(*) - count(encounter_id) AS nulls, count(DISTINCT CAST(encounter_id AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'patient_id' AS column_name, count(*) AS rows, count(*) - count(patient_id) AS nulls, count(DISTINCT CAST(patient_id AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'race' AS column_name, count(*) AS rows, count(*) - count(race) AS nulls, count(DISTINCT CAST(race AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'gender' AS column_name, count(*) AS rows, count(*) - count(gender) AS nulls, count(DISTINCT CAST(gender AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'age' AS column_name, count(*) AS rows, count(*) - count(age) AS nulls, count(DISTINCT CAST(age AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'weight' AS column_name, count(*) AS rows, count(*) - count(weight) AS nulls, count(DISTINCT CAST(weight AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'admission_type_id' AS column_name, count(*) AS rows, count(*) - count(admission_type_id) AS nulls, count(DISTINCT CAST(admission_type_id AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'discharge_disposition_id' AS column_name, count(*) AS rows, count(*) - count(discharge_disposition_id) AS nulls, count(DISTINCT CAST(discharge_disposition_id AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'admission_source_id' AS column_name, count(*) AS rows, count(*) - count(admission_source_id) AS nulls, count(DISTINCT CAST(admission_source_id AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'time_in_hospital' AS column_name, count(*) AS rows, count(*) - count(time_in_hospital) AS nulls, count(DISTINCT CAST(time_in_hospital AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'payer_code' AS column_name, count(*) AS rows, count(*) - count(payer_code) AS nulls, count(DISTINCT CAST(payer_code AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'medical_specialty' AS column_name, count(*) AS rows, count(*) - count(medical_specialty) AS nulls, count(DISTINCT CAST(medical_specialty AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'num_lab_procedures' AS column_name, count(*) AS rows, count(*) - count(num_lab_procedures) AS nulls, count(DISTINCT CAST(num_lab_procedures AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'num_procedures' AS column_name, count(*) AS rows, count(*) - count(num_procedures) AS nulls, count(DISTINCT CAST(num_procedures AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'num_medications' AS column_name, count(*) AS rows, count(*) - count(num_medications) AS nulls, count(DISTINCT CAST(num_medications AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'number_outpatient' AS column_name, count(*) AS rows, count(*) - count(number_outpatient) AS nulls, count(DISTINCT CAST(number_outpatient AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'number_emergency' AS column_name, count(*) AS rows, count(*) - count(number_emergency) AS nulls, count(DISTINCT CAST(number_emergency AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'number_inpatient' AS column_name, count(*) AS rows, count(*) - count(number_inpatient) AS nulls, count(DISTINCT CAST(number_inpatient AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'diag_1' AS column_name, count(*) AS rows, count(*) - count(diag_1) AS nulls, count(DISTINCT CAST(diag_1 AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'diag_2' AS column_name, count(*) AS rows, count(*) - count(diag_2) AS nulls, count(DISTINCT CAST(diag_2 AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'diag_3' AS column_name, count(*) AS rows, count(*) - count(diag_3) AS nulls, count(DISTINCT CAST(diag_3 AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'number_diagnoses' AS column_name, count(*) AS rows, count(*) - count(number_diagnoses) AS nulls, count(DISTINCT CAST(number_diagnoses AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'max_glu_serum' AS column_name, count(*) AS rows, count(*) - count(max_glu_serum) AS nulls, count(DISTINCT CAST(max_glu_serum AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'a1c_result' AS column_name, count(*) AS rows, count(*) - count(a1c_result) AS nulls, count(DISTINCT CAST(a1c_result AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'metformin' AS column_name, count(*) AS rows, count(*) - count(metformin) AS nulls, count(DISTINCT CAST(metformin AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'repaglinide' AS column_name, count(*) AS rows, count(*) - count(repaglinide) AS nulls, count(DISTINCT CAST(repaglinide AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'nateglinide' AS column_name, count(*) AS rows, count(*) - count(nateglinide) AS nulls, count(DISTINCT CAST(nateglinide AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'chlorpropamide' AS column_name, count(*) AS rows, count(*) - count(chlorpropamide) AS nulls, count(DISTINCT CAST(chlorpropamide AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'glimepiride' AS column_name, count(*) AS rows, count(*) - count(glimepiride) AS nulls, count(DISTINCT CAST(glimepiride AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'acetohexamide' AS column_name, count(*) AS rows, count(*) - count(acetohexamide) AS nulls, count(DISTINCT CAST(acetohexamide AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'glipizide' AS column_name, count(*) AS rows, count(*) - count(glipizide) AS nulls, count(DISTINCT CAST(glipizide AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'glyburide' AS column_name, count(*) AS rows, count(*) - count(glyburide) AS nulls, count(DISTINCT CAST(glyburide AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'tolbutamide' AS column_name, count(*) AS rows, count(*) - count(tolbutamide) AS nulls, count(DISTINCT CAST(tolbutamide AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'pioglitazone' AS column_name, count(*) AS rows, count(*) - count(pioglitazone) AS nulls, count(DISTINCT CAST(pioglitazone AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'rosiglitazone' AS column_name, count(*) AS rows, count(*) - count(rosiglitazone) AS nulls, count(DISTINCT CAST(rosiglitazone AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'acarbose' AS column_name, count(*) AS rows, count(*) - count(acarbose) AS nulls, count(DISTINCT CAST(acarbose AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'miglitol' AS column_name, count(*) AS rows, count(*) - count(miglitol) AS nulls, count(DISTINCT CAST(miglitol AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'troglitazone' AS column_name, count(*) AS rows, count(*) - count(troglitazone) AS nulls, count(DISTINCT CAST(troglitazone AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'tolazamide' AS column_name, count(*) AS rows, count(*) - count(tolazamide) AS nulls, count(DISTINCT CAST(tolazamide AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'examide' AS column_name, count(*) AS rows, count(*) - count(examide) AS nulls, count(DISTINCT CAST(examide AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'citoglipton' AS column_name, count(*) AS rows, count(*) - count(citoglipton) AS nulls, count(DISTINCT CAST(citoglipton AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'insulin' AS column_name, count(*) AS rows, count(*) - count(insulin) AS nulls, count(DISTINCT CAST(insulin AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'glyburide_metformin' AS column_name, count(*) AS rows, count(*) - count(glyburide_metformin) AS nulls, count(DISTINCT CAST(glyburide_metformin AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'glipizide_metformin' AS column_name, count(*) AS rows, count(*) - count(glipizide_metformin) AS nulls, count(DISTINCT CAST(glipizide_metformin AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'glimepiride_pioglitazone' AS column_name, count(*) AS rows, count(*) - count(glimepiride_pioglitazone) AS nulls, count(DISTINCT CAST(glimepiride_pioglitazone AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'metformin_rosiglitazone' AS column_name, count(*) AS rows, count(*) - count(metformin_rosiglitazone) AS nulls, count(DISTINCT CAST(metformin_rosiglitazone AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'metformin_pioglitazone' AS column_name, count(*) AS rows, count(*) - count(metformin_pioglitazone) AS nulls, count(DISTINCT CAST(metformin_pioglitazone AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'change' AS column_name, count(*) AS rows, count(*) - count(change) AS nulls, count(DISTINCT CAST(change AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'diabetes_medication' AS column_name, count(*) AS rows, count(*) - count(diabetes_medication) AS nulls, count(DISTINCT CAST(diabetes_medication AS VARCHAR)) AS distinct_values FROM staged UNION ALL SELECT 'readmitted' AS column_name, count(*) AS rows, count(*) - count(readmitted) AS nulls, count(DISTINCT CAST(readmitted AS VARCHAR)) AS distinct_values FROM staged
