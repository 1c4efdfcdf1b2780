-- Reference SQL (DuckDB) shared by the warehouse queries: parses the landed line tables
-- the same way the Spark jobs do, written independently in DuckDB's dialect.
-- Views: encounter_rows, mapping_lines, code_lines.
WITH
enc_split AS (
  SELECT source_file, line_no, line, landed_at,
    CASE WHEN strpos(body, '"') = 0 THEN true ELSE regexp_full_match(body, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*') END AS well_formed,
    CASE WHEN strpos(body, '"') = 0 THEN string_split(body, ',')
         ELSE list_transform(regexp_extract_all(body, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
              lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) END AS f
  FROM (SELECT *, regexp_replace(line, '^﻿', '') AS body FROM encounter_rows)
),
enc_texts AS (
  SELECT source_file, line_no, line, landed_at,
    well_formed AND len(f) = 50 AS shape_ok,
    coalesce(f[1] = 'encounter_id' AND array_to_string(f, ',') = 'encounter_id,patient_nbr,race,gender,age,weight,admission_type_id,discharge_disposition_id,admission_source_id,time_in_hospital,payer_code,medical_specialty,num_lab_procedures,num_procedures,num_medications,number_outpatient,number_emergency,number_inpatient,diag_1,diag_2,diag_3,number_diagnoses,max_glu_serum,A1Cresult,metformin,repaglinide,nateglinide,chlorpropamide,glimepiride,acetohexamide,glipizide,glyburide,tolbutamide,pioglitazone,rosiglitazone,acarbose,miglitol,troglitazone,tolazamide,examide,citoglipton,insulin,glyburide-metformin,glipizide-metformin,glimepiride-pioglitazone,metformin-rosiglitazone,metformin-pioglitazone,change,diabetesMed,readmitted', false) AS is_header,
    CASE WHEN f[1] IN ('', '?') THEN NULL ELSE f[1] END AS t1,
    CASE WHEN f[2] IN ('', '?') THEN NULL ELSE f[2] END AS t2,
    CASE WHEN f[3] IN ('', '?') THEN NULL ELSE f[3] END AS t3,
    CASE WHEN f[4] IN ('', '?') THEN NULL ELSE f[4] END AS t4,
    CASE WHEN f[5] IN ('', '?') THEN NULL ELSE f[5] END AS t5,
    CASE WHEN f[6] IN ('', '?') THEN NULL ELSE f[6] END AS t6,
    CASE WHEN f[7] IN ('', '?') THEN NULL ELSE f[7] END AS t7,
    CASE WHEN f[8] IN ('', '?') THEN NULL ELSE f[8] END AS t8,
    CASE WHEN f[9] IN ('', '?') THEN NULL ELSE f[9] END AS t9,
    CASE WHEN f[10] IN ('', '?') THEN NULL ELSE f[10] END AS t10,
    CASE WHEN f[11] IN ('', '?') THEN NULL ELSE f[11] END AS t11,
    CASE WHEN f[12] IN ('', '?') THEN NULL ELSE f[12] END AS t12,
    CASE WHEN f[13] IN ('', '?') THEN NULL ELSE f[13] END AS t13,
    CASE WHEN f[14] IN ('', '?') THEN NULL ELSE f[14] END AS t14,
    CASE WHEN f[15] IN ('', '?') THEN NULL ELSE f[15] END AS t15,
    CASE WHEN f[16] IN ('', '?') THEN NULL ELSE f[16] END AS t16,
    CASE WHEN f[17] IN ('', '?') THEN NULL ELSE f[17] END AS t17,
    CASE WHEN f[18] IN ('', '?') THEN NULL ELSE f[18] END AS t18,
    CASE WHEN f[19] IN ('', '?') THEN NULL ELSE f[19] END AS t19,
    CASE WHEN f[20] IN ('', '?') THEN NULL ELSE f[20] END AS t20,
    CASE WHEN f[21] IN ('', '?') THEN NULL ELSE f[21] END AS t21,
    CASE WHEN f[22] IN ('', '?') THEN NULL ELSE f[22] END AS t22,
    CASE WHEN f[23] IN ('', '?') THEN NULL ELSE f[23] END AS t23,
    CASE WHEN f[24] IN ('', '?') THEN NULL ELSE f[24] END AS t24,
    CASE WHEN f[25] IN ('', '?') THEN NULL ELSE f[25] END AS t25,
    CASE WHEN f[26] IN ('', '?') THEN NULL ELSE f[26] END AS t26,
    CASE WHEN f[27] IN ('', '?') THEN NULL ELSE f[27] END AS t27,
    CASE WHEN f[28] IN ('', '?') THEN NULL ELSE f[28] END AS t28,
    CASE WHEN f[29] IN ('', '?') THEN NULL ELSE f[29] END AS t29,
    CASE WHEN f[30] IN ('', '?') THEN NULL ELSE f[30] END AS t30,
    CASE WHEN f[31] IN ('', '?') THEN NULL ELSE f[31] END AS t31,
    CASE WHEN f[32] IN ('', '?') THEN NULL ELSE f[32] END AS t32,
    CASE WHEN f[33] IN ('', '?') THEN NULL ELSE f[33] END AS t33,
    CASE WHEN f[34] IN ('', '?') THEN NULL ELSE f[34] END AS t34,
    CASE WHEN f[35] IN ('', '?') THEN NULL ELSE f[35] END AS t35,
    CASE WHEN f[36] IN ('', '?') THEN NULL ELSE f[36] END AS t36,
    CASE WHEN f[37] IN ('', '?') THEN NULL ELSE f[37] END AS t37,
    CASE WHEN f[38] IN ('', '?') THEN NULL ELSE f[38] END AS t38,
    CASE WHEN f[39] IN ('', '?') THEN NULL ELSE f[39] END AS t39,
    CASE WHEN f[40] IN ('', '?') THEN NULL ELSE f[40] END AS t40,
    CASE WHEN f[41] IN ('', '?') THEN NULL ELSE f[41] END AS t41,
    CASE WHEN f[42] IN ('', '?') THEN NULL ELSE f[42] END AS t42,
    CASE WHEN f[43] IN ('', '?') THEN NULL ELSE f[43] END AS t43,
    CASE WHEN f[44] IN ('', '?') THEN NULL ELSE f[44] END AS t44,
    CASE WHEN f[45] IN ('', '?') THEN NULL ELSE f[45] END AS t45,
    CASE WHEN f[46] IN ('', '?') THEN NULL ELSE f[46] END AS t46,
    CASE WHEN f[47] IN ('', '?') THEN NULL ELSE f[47] END AS t47,
    CASE WHEN f[48] IN ('', '?') THEN NULL ELSE f[48] END AS t48,
    CASE WHEN f[49] IN ('', '?') THEN NULL ELSE f[49] END AS t49,
    CASE WHEN f[50] IN ('', '?') THEN NULL ELSE f[50] END AS t50
  FROM enc_split
),
enc_bad AS (
  SELECT *, CASE
      WHEN t1 IS NOT NULL AND NOT (regexp_full_match(t1, '-?[0-9]+') AND TRY_CAST(t1 AS BIGINT) IS NOT NULL) THEN 'encounter_id'
      WHEN t2 IS NOT NULL AND NOT (regexp_full_match(t2, '-?[0-9]+') AND TRY_CAST(t2 AS BIGINT) IS NOT NULL) THEN 'patient_nbr'
      WHEN t7 IS NOT NULL AND NOT (regexp_full_match(t7, '-?[0-9]+') AND TRY_CAST(t7 AS INTEGER) IS NOT NULL) THEN 'admission_type_id'
      WHEN t8 IS NOT NULL AND NOT (regexp_full_match(t8, '-?[0-9]+') AND TRY_CAST(t8 AS INTEGER) IS NOT NULL) THEN 'discharge_disposition_id'
      WHEN t9 IS NOT NULL AND NOT (regexp_full_match(t9, '-?[0-9]+') AND TRY_CAST(t9 AS INTEGER) IS NOT NULL) THEN 'admission_source_id'
      WHEN t10 IS NOT NULL AND NOT (regexp_full_match(t10, '-?[0-9]+') AND TRY_CAST(t10 AS INTEGER) IS NOT NULL) THEN 'time_in_hospital'
      WHEN t13 IS NOT NULL AND NOT (regexp_full_match(t13, '-?[0-9]+') AND TRY_CAST(t13 AS INTEGER) IS NOT NULL) THEN 'num_lab_procedures'
      WHEN t14 IS NOT NULL AND NOT (regexp_full_match(t14, '-?[0-9]+') AND TRY_CAST(t14 AS INTEGER) IS NOT NULL) THEN 'num_procedures'
      WHEN t15 IS NOT NULL AND NOT (regexp_full_match(t15, '-?[0-9]+') AND TRY_CAST(t15 AS INTEGER) IS NOT NULL) THEN 'num_medications'
      WHEN t16 IS NOT NULL AND NOT (regexp_full_match(t16, '-?[0-9]+') AND TRY_CAST(t16 AS INTEGER) IS NOT NULL) THEN 'number_outpatient'
      WHEN t17 IS NOT NULL AND NOT (regexp_full_match(t17, '-?[0-9]+') AND TRY_CAST(t17 AS INTEGER) IS NOT NULL) THEN 'number_emergency'
      WHEN t18 IS NOT NULL AND NOT (regexp_full_match(t18, '-?[0-9]+') AND TRY_CAST(t18 AS INTEGER) IS NOT NULL) THEN 'number_inpatient'
      WHEN t22 IS NOT NULL AND NOT (regexp_full_match(t22, '-?[0-9]+') AND TRY_CAST(t22 AS INTEGER) IS NOT NULL) THEN 'number_diagnoses'
    END AS first_bad
  FROM enc_texts
),
enc_class AS (
  SELECT *,
    CASE WHEN is_header THEN NULL
         WHEN NOT shape_ok THEN 'field_count'
         WHEN first_bad IS NOT NULL THEN 'bad_integer'
         WHEN t1 IS NULL THEN 'missing_key' END AS reason,
    CASE WHEN is_header THEN 'header'
         WHEN NOT shape_ok OR first_bad IS NOT NULL OR t1 IS NULL THEN 'bad'
         ELSE 'good' END AS kind
  FROM enc_bad
),
raw_records AS (
  SELECT DISTINCT ON (source_file, line_no)
    CAST(t1 AS BIGINT) AS "encounter_id",
    CAST(t2 AS BIGINT) AS "patient_nbr",
    t3 AS "race",
    t4 AS "gender",
    t5 AS "age",
    t6 AS "weight",
    CAST(t7 AS INTEGER) AS "admission_type_id",
    CAST(t8 AS INTEGER) AS "discharge_disposition_id",
    CAST(t9 AS INTEGER) AS "admission_source_id",
    CAST(t10 AS INTEGER) AS "time_in_hospital",
    t11 AS "payer_code",
    t12 AS "medical_specialty",
    CAST(t13 AS INTEGER) AS "num_lab_procedures",
    CAST(t14 AS INTEGER) AS "num_procedures",
    CAST(t15 AS INTEGER) AS "num_medications",
    CAST(t16 AS INTEGER) AS "number_outpatient",
    CAST(t17 AS INTEGER) AS "number_emergency",
    CAST(t18 AS INTEGER) AS "number_inpatient",
    t19 AS "diag_1",
    t20 AS "diag_2",
    t21 AS "diag_3",
    CAST(t22 AS INTEGER) AS "number_diagnoses",
    t23 AS "max_glu_serum",
    t24 AS "A1Cresult",
    t25 AS "metformin",
    t26 AS "repaglinide",
    t27 AS "nateglinide",
    t28 AS "chlorpropamide",
    t29 AS "glimepiride",
    t30 AS "acetohexamide",
    t31 AS "glipizide",
    t32 AS "glyburide",
    t33 AS "tolbutamide",
    t34 AS "pioglitazone",
    t35 AS "rosiglitazone",
    t36 AS "acarbose",
    t37 AS "miglitol",
    t38 AS "troglitazone",
    t39 AS "tolazamide",
    t40 AS "examide",
    t41 AS "citoglipton",
    t42 AS "insulin",
    t43 AS "glyburide-metformin",
    t44 AS "glipizide-metformin",
    t45 AS "glimepiride-pioglitazone",
    t46 AS "metformin-rosiglitazone",
    t47 AS "metformin-pioglitazone",
    t48 AS "change",
    t49 AS "diabetesMed",
    t50 AS "readmitted",
    source_file, line_no, landed_at
  FROM enc_class WHERE kind = 'good'
),
staged AS (
  SELECT "encounter_id" AS encounter_id,
    "patient_nbr" AS patient_id,
    "race" AS race,
    "gender" AS gender,
    "age" AS age,
    "weight" AS weight,
    "admission_type_id" AS admission_type_id,
    "discharge_disposition_id" AS discharge_disposition_id,
    "admission_source_id" AS admission_source_id,
    "time_in_hospital" AS time_in_hospital,
    "payer_code" AS payer_code,
    "medical_specialty" AS medical_specialty,
    "num_lab_procedures" AS num_lab_procedures,
    "num_procedures" AS num_procedures,
    "num_medications" AS num_medications,
    "number_outpatient" AS number_outpatient,
    "number_emergency" AS number_emergency,
    "number_inpatient" AS number_inpatient,
    "diag_1" AS diag_1,
    "diag_2" AS diag_2,
    "diag_3" AS diag_3,
    "number_diagnoses" AS number_diagnoses,
    "max_glu_serum" AS max_glu_serum,
    "A1Cresult" AS a1c_result,
    "metformin" AS metformin,
    "repaglinide" AS repaglinide,
    "nateglinide" AS nateglinide,
    "chlorpropamide" AS chlorpropamide,
    "glimepiride" AS glimepiride,
    "acetohexamide" AS acetohexamide,
    "glipizide" AS glipizide,
    "glyburide" AS glyburide,
    "tolbutamide" AS tolbutamide,
    "pioglitazone" AS pioglitazone,
    "rosiglitazone" AS rosiglitazone,
    "acarbose" AS acarbose,
    "miglitol" AS miglitol,
    "troglitazone" AS troglitazone,
    "tolazamide" AS tolazamide,
    "examide" AS examide,
    "citoglipton" AS citoglipton,
    "insulin" AS insulin,
    "glyburide-metformin" AS glyburide_metformin,
    "glipizide-metformin" AS glipizide_metformin,
    "glimepiride-pioglitazone" AS glimepiride_pioglitazone,
    "metformin-rosiglitazone" AS metformin_rosiglitazone,
    "metformin-pioglitazone" AS metformin_pioglitazone,
    "change" AS change,
    "diabetesMed" AS diabetes_medication,
    "readmitted" AS readmitted,
    source_file, line_no, landed_at
  FROM raw_records
),
current_enc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM staged) WHERE rn = 1
),
map_fields AS (
  SELECT source_file, line_no, split_part(line, ',', 1) AS field1, split_part(line, ',', 2) AS field2
  FROM mapping_lines
),
map_filled AS (
  SELECT *, last_value(CASE WHEN field1 IN ('admission_type_id', 'discharge_disposition_id', 'admission_source_id') THEN field1 END IGNORE NULLS)
      OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mapping_name
  FROM map_fields
),
raw_mappings AS (
  SELECT source_file, line_no, mapping_name, TRY_CAST(field1 AS INTEGER) AS id, field2 AS description
  FROM map_filled WHERE regexp_full_match(field1, '[0-9]+')
),
stg_mappings AS (
  SELECT source_file, line_no, trim(mapping_name, '  ') AS mapping_name, id, trim(description, '  ') AS description
  FROM raw_mappings
),
dim_types AS (SELECT id AS admission_type_id, description FROM stg_mappings WHERE mapping_name = 'admission_type_id'),
dim_sources AS (SELECT id AS admission_source_id, description FROM stg_mappings WHERE mapping_name = 'admission_source_id'),
dim_disp AS (SELECT id AS discharge_disposition_id, description FROM stg_mappings WHERE mapping_name = 'discharge_disposition_id'),
first_desc AS (
  SELECT mapping_name, id, description FROM (
    SELECT *, row_number() OVER (PARTITION BY mapping_name, id ORDER BY source_file, line_no) AS rn
    FROM stg_mappings WHERE mapping_name IS NOT NULL AND id IS NOT NULL) WHERE rn = 1
),
dict_text AS (
  SELECT source_file, line_no, regexp_replace(latin1, '\r$', '') AS text FROM (
    SELECT source_file, line_no,
      array_to_string(list_transform(range(0, octet_length(line)),
        lambda i: chr(CAST('0x' || substr(hex(line), 2 * i + 1, 2) AS INTEGER))), '') AS latin1
    FROM code_lines)
),
stg_diagnosis AS (
  SELECT source_file, line_no,
    trim(substr(text, 1, 5), '  ') AS diagnosis_key,
    trim(substr(text, 6, 1000), '  ') AS diagnosis_name
  FROM dict_text WHERE NOT regexp_full_match(text, ' *')
),
dx_members AS (
  SELECT CASE WHEN starts_with(diagnosis_key, '250') THEN rpad(diagnosis_key, 5, '0')
              ELSE rpad(substr(diagnosis_key, 1, 3), 5, '0') END AS diagnosis_id,
         CASE WHEN regexp_full_match(substr(diagnosis_key, 4, 1), '[0-9]') THEN CAST(substr(diagnosis_key, 4, 1) AS INTEGER) ELSE 0 END AS rank,
         diagnosis_key, diagnosis_name
  FROM stg_diagnosis
),
dim_diagnosis AS (
  SELECT diagnosis_id, diagnosis_key, diagnosis_name FROM (
    SELECT *, row_number() OVER (PARTITION BY diagnosis_id ORDER BY rank, diagnosis_key, diagnosis_name) AS rn FROM dx_members)
  WHERE rn = 1
),
staged_slots AS (
  SELECT encounter_id, code, CASE WHEN starts_with(code, '250') THEN rpad(replace(code, '.', ''), 5, '0') ELSE rpad(substr(code, 1, 3), 5, '0') END AS diagnosis_id FROM (
    SELECT encounter_id, diag_1 AS code FROM staged UNION ALL
    SELECT encounter_id, diag_2 FROM staged UNION ALL
    SELECT encounter_id, diag_3 FROM staged) WHERE code IS NOT NULL
),
current_pairs AS (
  SELECT DISTINCT encounter_id, CASE WHEN starts_with(code, '250') THEN rpad(replace(code, '.', ''), 5, '0') ELSE rpad(substr(code, 1, 3), 5, '0') END AS diagnosis_id FROM (
    SELECT encounter_id, diag_1 AS code FROM current_enc UNION ALL
    SELECT encounter_id, diag_2 FROM current_enc UNION ALL
    SELECT encounter_id, diag_3 FROM current_enc) WHERE code IS NOT NULL
),
cohort AS (
  SELECT * FROM current_enc c WHERE encounter_id IN (
    SELECT p.encounter_id FROM current_pairs p JOIN dim_diagnosis d ON p.diagnosis_id = d.diagnosis_id
    WHERE starts_with(d.diagnosis_key, '250'))
)
