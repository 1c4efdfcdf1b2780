-- Reference SQL (DuckDB): encounter_version_changes. Appended to warehouse_prelude.sql.
, v AS (SELECT *, lag(patient_id) OVER w AS p_patient_id, lag(race) OVER w AS p_race, lag(gender) OVER w AS p_gender, lag(age) OVER w AS p_age, lag(weight) OVER w AS p_weight, lag(admission_type_id) OVER w AS p_admission_type_id, lag(discharge_disposition_id) OVER w AS p_discharge_disposition_id, lag(admission_source_id) OVER w AS p_admission_source_id, lag(time_in_hospital) OVER w AS p_time_in_hospital, lag(payer_code) OVER w AS p_payer_code, lag(medical_specialty) OVER w AS p_medical_specialty, lag(num_lab_procedures) OVER w AS p_num_lab_procedures, lag(num_procedures) OVER w AS p_num_procedures, lag(num_medications) OVER w AS p_num_medications, lag(number_outpatient) OVER w AS p_number_outpatient, lag(number_emergency) OVER w AS p_number_emergency, lag(number_inpatient) OVER w AS p_number_inpatient, lag(diag_1) OVER w AS p_diag_1, lag(diag_2) OVER w AS p_diag_2, lag(diag_3) OVER w AS p_diag_3, lag(number_diagnoses) OVER w AS p_number_diagnoses, lag(max_glu_serum) OVER w AS p_max_glu_serum, lag(a1c_result) OVER w AS p_a1c_result, lag(metformin) OVER w AS p_metformin, lag(repaglinide) OVER w AS p_repaglinide, lag(nateglinide) OVER w AS p_nateglinide, lag(chlorpropamide) OVER w AS p_chlorpropamide, lag(glimepiride) OVER w AS p_glimepiride, lag(acetohexamide) OVER w AS p_acetohexamide, lag(glipizide) OVER w AS p_glipizide, lag(glyburide) OVER w AS p_glyburide, lag(tolbutamide) OVER w AS p_tolbutamide, lag(pioglitazone) OVER w AS p_pioglitazone, lag(rosiglitazone) OVER w AS p_rosiglitazone, lag(acarbose) OVER w AS p_acarbose, lag(miglitol) OVER w AS p_miglitol, lag(troglitazone) OVER w AS p_troglitazone, lag(tolazamide) OVER w AS p_tolazamide, lag(examide) OVER w AS p_examide, lag(citoglipton) OVER w AS p_citoglipton, lag(insulin) OVER w AS p_insulin, lag(glyburide_metformin) OVER w AS p_glyburide_metformin, lag(glipizide_metformin) OVER w AS p_glipizide_metformin, lag(glimepiride_pioglitazone) OVER w AS p_glimepiride_pioglitazone, lag(metformin_rosiglitazone) OVER w AS p_metformin_rosiglitazone, lag(metformin_pioglitazone) OVER w AS p_metformin_pioglitazone, lag(change) OVER w AS p_change, lag(diabetes_medication) OVER w AS p_diabetes_medication, lag(readmitted) OVER w AS p_readmitted, lag(source_file) OVER w AS p_source_file, lag(line_no) OVER w AS p_line_no FROM staged WINDOW w AS (PARTITION BY encounter_id ORDER BY landed_at, source_file, line_no))
SELECT encounter_id, 'patient_id' AS column_name, CAST(p_patient_id AS VARCHAR) AS old_value, CAST(patient_id AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_patient_id AS VARCHAR) IS DISTINCT FROM CAST(patient_id AS VARCHAR) UNION ALL SELECT encounter_id, 'race' AS column_name, CAST(p_race AS VARCHAR) AS old_value, CAST(race AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_race AS VARCHAR) IS DISTINCT FROM CAST(race AS VARCHAR) UNION ALL SELECT encounter_id, 'gender' AS column_name, CAST(p_gender AS VARCHAR) AS old_value, CAST(gender AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_gender AS VARCHAR) IS DISTINCT FROM CAST(gender AS VARCHAR) UNION ALL SELECT encounter_id, 'age' AS column_name, CAST(p_age AS VARCHAR) AS old_value, CAST(age AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_age AS VARCHAR) IS DISTINCT FROM CAST(age AS VARCHAR) UNION ALL SELECT encounter_id, 'weight' AS column_name, CAST(p_weight AS VARCHAR) AS old_value, CAST(weight AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_weight AS VARCHAR) IS DISTINCT FROM CAST(weight AS VARCHAR) UNION ALL SELECT encounter_id, 'admission_type_id' AS column_name, CAST(p_admission_type_id AS VARCHAR) AS old_value, CAST(admission_type_id AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_admission_type_id AS VARCHAR) IS DISTINCT FROM CAST(admission_type_id AS VARCHAR) UNION ALL SELECT encounter_id, 'discharge_disposition_id' AS column_name, CAST(p_discharge_disposition_id AS VARCHAR) AS old_value, CAST(discharge_disposition_id AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_discharge_disposition_id AS VARCHAR) IS DISTINCT FROM CAST(discharge_disposition_id AS VARCHAR) UNION ALL SELECT encounter_id, 'admission_source_id' AS column_name, CAST(p_admission_source_id AS VARCHAR) AS old_value, CAST(admission_source_id AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_admission_source_id AS VARCHAR) IS DISTINCT FROM CAST(admission_source_id AS VARCHAR) UNION ALL SELECT encounter_id, 'time_in_hospital' AS column_name, CAST(p_time_in_hospital AS VARCHAR) AS old_value, CAST(time_in_hospital AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_time_in_hospital AS VARCHAR) IS DISTINCT FROM CAST(time_in_hospital AS VARCHAR) UNION ALL SELECT encounter_id, 'payer_code' AS column_name, CAST(p_payer_code AS VARCHAR) AS old_value, CAST(payer_code AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_payer_code AS VARCHAR) IS DISTINCT FROM CAST(payer_code AS VARCHAR) UNION ALL SELECT encounter_id, 'medical_specialty' AS column_name, CAST(p_medical_specialty AS VARCHAR) AS old_value, CAST(medical_specialty AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_medical_specialty AS VARCHAR) IS DISTINCT FROM CAST(medical_specialty AS VARCHAR) UNION ALL SELECT encounter_id, 'num_lab_procedures' AS column_name, CAST(p_num_lab_procedures AS VARCHAR) AS old_value, CAST(num_lab_procedures AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_num_lab_procedures AS VARCHAR) IS DISTINCT FROM CAST(num_lab_procedures AS VARCHAR) UNION ALL SELECT encounter_id, 'num_procedures' AS column_name, CAST(p_num_procedures AS VARCHAR) AS old_value, CAST(num_procedures AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_num_procedures AS VARCHAR) IS DISTINCT FROM CAST(num_procedures AS VARCHAR) UNION ALL SELECT encounter_id, 'num_medications' AS column_name, CAST(p_num_medications AS VARCHAR) AS old_value, CAST(num_medications AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_num_medications AS VARCHAR) IS DISTINCT FROM CAST(num_medications AS VARCHAR) UNION ALL SELECT encounter_id, 'number_outpatient' AS column_name, CAST(p_number_outpatient AS VARCHAR) AS old_value, CAST(number_outpatient AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_number_outpatient AS VARCHAR) IS DISTINCT FROM CAST(number_outpatient AS VARCHAR) UNION ALL SELECT encounter_id, 'number_emergency' AS column_name, CAST(p_number_emergency AS VARCHAR) AS old_value, CAST(number_emergency AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_number_emergency AS VARCHAR) IS DISTINCT FROM CAST(number_emergency AS VARCHAR) UNION ALL SELECT encounter_id, 'number_inpatient' AS column_name, CAST(p_number_inpatient AS VARCHAR) AS old_value, CAST(number_inpatient AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_number_inpatient AS VARCHAR) IS DISTINCT FROM CAST(number_inpatient AS VARCHAR) UNION ALL SELECT encounter_id, 'diag_1' AS column_name, CAST(p_diag_1 AS VARCHAR) AS old_value, CAST(diag_1 AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_diag_1 AS VARCHAR) IS DISTINCT FROM CAST(diag_1 AS VARCHAR) UNION ALL SELECT encounter_id, 'diag_2' AS column_name, CAST(p_diag_2 AS VARCHAR) AS old_value, CAST(diag_2 AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_diag_2 AS VARCHAR) IS DISTINCT FROM CAST(diag_2 AS VARCHAR) UNION ALL SELECT encounter_id, 'diag_3' AS column_name, CAST(p_diag_3 AS VARCHAR) AS old_value, CAST(diag_3 AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_diag_3 AS VARCHAR) IS DISTINCT FROM CAST(diag_3 AS VARCHAR) UNION ALL SELECT encounter_id, 'number_diagnoses' AS column_name, CAST(p_number_diagnoses AS VARCHAR) AS old_value, CAST(number_diagnoses AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_number_diagnoses AS VARCHAR) IS DISTINCT FROM CAST(number_diagnoses AS VARCHAR) UNION ALL SELECT encounter_id, 'max_glu_serum' AS column_name, CAST(p_max_glu_serum AS VARCHAR) AS old_value, CAST(max_glu_serum AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_max_glu_serum AS VARCHAR) IS DISTINCT FROM CAST(max_glu_serum AS VARCHAR) UNION ALL SELECT encounter_id, 'a1c_result' AS column_name, CAST(p_a1c_result AS VARCHAR) AS old_value, CAST(a1c_result AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_a1c_result AS VARCHAR) IS DISTINCT FROM CAST(a1c_result AS VARCHAR) UNION ALL SELECT encounter_id, 'metformin' AS column_name, CAST(p_metformin AS VARCHAR) AS old_value, CAST(metformin AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_metformin AS VARCHAR) IS DISTINCT FROM CAST(metformin AS VARCHAR) UNION ALL SELECT encounter_id, 'repaglinide' AS column_name, CAST(p_repaglinide AS VARCHAR) AS old_value, CAST(repaglinide AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_repaglinide AS VARCHAR) IS DISTINCT FROM CAST(repaglinide AS VARCHAR) UNION ALL SELECT encounter_id, 'nateglinide' AS column_name, CAST(p_nateglinide AS VARCHAR) AS old_value, CAST(nateglinide AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_nateglinide AS VARCHAR) IS DISTINCT FROM CAST(nateglinide AS VARCHAR) UNION ALL SELECT encounter_id, 'chlorpropamide' AS column_name, CAST(p_chlorpropamide AS VARCHAR) AS old_value, CAST(chlorpropamide AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_chlorpropamide AS VARCHAR) IS DISTINCT FROM CAST(chlorpropamide AS VARCHAR) UNION ALL SELECT encounter_id, 'glimepiride' AS column_name, CAST(p_glimepiride AS VARCHAR) AS old_value, CAST(glimepiride AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_glimepiride AS VARCHAR) IS DISTINCT FROM CAST(glimepiride AS VARCHAR) UNION ALL SELECT encounter_id, 'acetohexamide' AS column_name, CAST(p_acetohexamide AS VARCHAR) AS old_value, CAST(acetohexamide AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_acetohexamide AS VARCHAR) IS DISTINCT FROM CAST(acetohexamide AS VARCHAR) UNION ALL SELECT encounter_id, 'glipizide' AS column_name, CAST(p_glipizide AS VARCHAR) AS old_value, CAST(glipizide AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_glipizide AS VARCHAR) IS DISTINCT FROM CAST(glipizide AS VARCHAR) UNION ALL SELECT encounter_id, 'glyburide' AS column_name, CAST(p_glyburide AS VARCHAR) AS old_value, CAST(glyburide AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_glyburide AS VARCHAR) IS DISTINCT FROM CAST(glyburide AS VARCHAR) UNION ALL SELECT encounter_id, 'tolbutamide' AS column_name, CAST(p_tolbutamide AS VARCHAR) AS old_value, CAST(tolbutamide AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_tolbutamide AS VARCHAR) IS DISTINCT FROM CAST(tolbutamide AS VARCHAR) UNION ALL SELECT encounter_id, 'pioglitazone' AS column_name, CAST(p_pioglitazone AS VARCHAR) AS old_value, CAST(pioglitazone AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_pioglitazone AS VARCHAR) IS DISTINCT FROM CAST(pioglitazone AS VARCHAR) UNION ALL SELECT encounter_id, 'rosiglitazone' AS column_name, CAST(p_rosiglitazone AS VARCHAR) AS old_value, CAST(rosiglitazone AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_rosiglitazone AS VARCHAR) IS DISTINCT FROM CAST(rosiglitazone AS VARCHAR) UNION ALL SELECT encounter_id, 'acarbose' AS column_name, CAST(p_acarbose AS VARCHAR) AS old_value, CAST(acarbose AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_acarbose AS VARCHAR) IS DISTINCT FROM CAST(acarbose AS VARCHAR) UNION ALL SELECT encounter_id, 'miglitol' AS column_name, CAST(p_miglitol AS VARCHAR) AS old_value, CAST(miglitol AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_miglitol AS VARCHAR) IS DISTINCT FROM CAST(miglitol AS VARCHAR) UNION ALL SELECT encounter_id, 'troglitazone' AS column_name, CAST(p_troglitazone AS VARCHAR) AS old_value, CAST(troglitazone AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_troglitazone AS VARCHAR) IS DISTINCT FROM CAST(troglitazone AS VARCHAR) UNION ALL SELECT encounter_id, 'tolazamide' AS column_name, CAST(p_tolazamide AS VARCHAR) AS old_value, CAST(tolazamide AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_tolazamide AS VARCHAR) IS DISTINCT FROM CAST(tolazamide AS VARCHAR) UNION ALL SELECT encounter_id, 'examide' AS column_name, CAST(p_examide AS VARCHAR) AS old_value, CAST(examide AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_examide AS VARCHAR) IS DISTINCT FROM CAST(examide AS VARCHAR) UNION ALL SELECT encounter_id, 'citoglipton' AS column_name, CAST(p_citoglipton AS VARCHAR) AS old_value, CAST(citoglipton AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_citoglipton AS VARCHAR) IS DISTINCT FROM CAST(citoglipton AS VARCHAR) UNION ALL SELECT encounter_id, 'insulin' AS column_name, CAST(p_insulin AS VARCHAR) AS old_value, CAST(insulin AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_insulin AS VARCHAR) IS DISTINCT FROM CAST(insulin AS VARCHAR) UNION ALL SELECT encounter_id, 'glyburide_metformin' AS column_name, CAST(p_glyburide_metformin AS VARCHAR) AS old_value, CAST(glyburide_metformin AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_glyburide_metformin AS VARCHAR) IS DISTINCT FROM CAST(glyburide_metformin AS VARCHAR) UNION ALL SELECT encounter_id, 'glipizide_metformin' AS column_name, CAST(p_glipizide_metformin AS VARCHAR) AS old_value, CAST(glipizide_metformin AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_glipizide_metformin AS VARCHAR) IS DISTINCT FROM CAST(glipizide_metformin AS VARCHAR) UNION ALL SELECT encounter_id, 'glimepiride_pioglitazone' AS column_name, CAST(p_glimepiride_pioglitazone AS VARCHAR) AS old_value, CAST(glimepiride_pioglitazone AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_glimepiride_pioglitazone AS VARCHAR) IS DISTINCT FROM CAST(glimepiride_pioglitazone AS VARCHAR) UNION ALL SELECT encounter_id, 'metformin_rosiglitazone' AS column_name, CAST(p_metformin_rosiglitazone AS VARCHAR) AS old_value, CAST(metformin_rosiglitazone AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_metformin_rosiglitazone AS VARCHAR) IS DISTINCT FROM CAST(metformin_rosiglitazone AS VARCHAR) UNION ALL SELECT encounter_id, 'metformin_pioglitazone' AS column_name, CAST(p_metformin_pioglitazone AS VARCHAR) AS old_value, CAST(metformin_pioglitazone AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_metformin_pioglitazone AS VARCHAR) IS DISTINCT FROM CAST(metformin_pioglitazone AS VARCHAR) UNION ALL SELECT encounter_id, 'change' AS column_name, CAST(p_change AS VARCHAR) AS old_value, CAST(change AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_change AS VARCHAR) IS DISTINCT FROM CAST(change AS VARCHAR) UNION ALL SELECT encounter_id, 'diabetes_medication' AS column_name, CAST(p_diabetes_medication AS VARCHAR) AS old_value, CAST(diabetes_medication AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_diabetes_medication AS VARCHAR) IS DISTINCT FROM CAST(diabetes_medication AS VARCHAR) UNION ALL SELECT encounter_id, 'readmitted' AS column_name, CAST(p_readmitted AS VARCHAR) AS old_value, CAST(readmitted AS VARCHAR) AS new_value, p_source_file AS old_source_file, p_line_no AS old_line_no, source_file AS new_source_file, line_no AS new_line_no FROM v WHERE p_line_no IS NOT NULL AND CAST(p_readmitted AS VARCHAR) IS DISTINCT FROM CAST(readmitted AS VARCHAR)
