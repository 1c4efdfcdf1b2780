"""Declared layout of the encounter extract and the names used after staging."""

from __future__ import annotations

# The 50 encounter extract columns in file order, with declared types
# (bigint for the two identifiers, int for lookup keys and measures, string otherwise).
ENCOUNTER_COLUMNS: list[tuple[str, str]] = [
    ("encounter_id", "bigint"),
    ("patient_nbr", "bigint"),
    ("race", "string"),
    ("gender", "string"),
    ("age", "string"),
    ("weight", "string"),
    ("admission_type_id", "int"),
    ("discharge_disposition_id", "int"),
    ("admission_source_id", "int"),
    ("time_in_hospital", "int"),
    ("payer_code", "string"),
    ("medical_specialty", "string"),
    ("num_lab_procedures", "int"),
    ("num_procedures", "int"),
    ("num_medications", "int"),
    ("number_outpatient", "int"),
    ("number_emergency", "int"),
    ("number_inpatient", "int"),
    ("diag_1", "string"),
    ("diag_2", "string"),
    ("diag_3", "string"),
    ("number_diagnoses", "int"),
    ("max_glu_serum", "string"),
    ("A1Cresult", "string"),
    ("metformin", "string"),
    ("repaglinide", "string"),
    ("nateglinide", "string"),
    ("chlorpropamide", "string"),
    ("glimepiride", "string"),
    ("acetohexamide", "string"),
    ("glipizide", "string"),
    ("glyburide", "string"),
    ("tolbutamide", "string"),
    ("pioglitazone", "string"),
    ("rosiglitazone", "string"),
    ("acarbose", "string"),
    ("miglitol", "string"),
    ("troglitazone", "string"),
    ("tolazamide", "string"),
    ("examide", "string"),
    ("citoglipton", "string"),
    ("insulin", "string"),
    ("glyburide-metformin", "string"),
    ("glipizide-metformin", "string"),
    ("glimepiride-pioglitazone", "string"),
    ("metformin-rosiglitazone", "string"),
    ("metformin-pioglitazone", "string"),
    ("change", "string"),
    ("diabetesMed", "string"),
    ("readmitted", "string"),
]

RAW_NAMES: list[str] = [name for name, _ in ENCOUNTER_COLUMNS]
RAW_TYPES: dict[str, str] = dict(ENCOUNTER_COLUMNS)
INTEGER_COLUMNS: list[str] = [name for name, kind in ENCOUNTER_COLUMNS if kind in ("int", "bigint")]

# The text that marks a missing value in the extract.
MISSING_TOKEN = "?"

# Staging renames: the patient key, two camel-case names, and hyphens to underscores.
STAGED_RENAMES: dict[str, str] = {
    "patient_nbr": "patient_id",
    "A1Cresult": "a1c_result",
    "diabetesMed": "diabetes_medication",
    "glyburide-metformin": "glyburide_metformin",
    "glipizide-metformin": "glipizide_metformin",
    "glimepiride-pioglitazone": "glimepiride_pioglitazone",
    "metformin-rosiglitazone": "metformin_rosiglitazone",
    "metformin-pioglitazone": "metformin_pioglitazone",
}

STAGED_COLUMNS: list[tuple[str, str]] = [(STAGED_RENAMES.get(n, n), t) for n, t in ENCOUNTER_COLUMNS]
STAGED_NAMES: list[str] = [name for name, _ in STAGED_COLUMNS]
STAGED_TYPES: dict[str, str] = dict(STAGED_COLUMNS)

# The 23 medication columns, staged names, in file order.
MEDICATIONS: list[str] = STAGED_NAMES[24:47]

DIAGNOSIS_SLOTS: list[str] = ["diag_1", "diag_2", "diag_3"]

# The three sections of the lookup file, each opened by a header line with this first field.
LOOKUP_SECTIONS: list[str] = ["admission_type_id", "discharge_disposition_id", "admission_source_id"]

# Layout of the fixed-width diagnosis dictionary: characters 1-5 hold the code and
# characters 6-1005 the name.
CODE_START, CODE_LENGTH = 1, 5
NAME_START, NAME_LENGTH = 6, 1000

# Documented value domains of the categorical encounter columns (staged names), matched exactly.
AGE_BANDS: list[str] = [f"[{lo}-{lo + 10})" for lo in range(0, 100, 10)]
MEDICATION_STATUSES: list[str] = ["No", "Steady", "Up", "Down"]
DOMAINS: dict[str, list[str]] = {
    "race": ["Caucasian", "African American", "Asian", "Hispanic", "Other"],
    "gender": ["Female", "Male", "Unknown/Invalid"],
    "age": AGE_BANDS,
    "max_glu_serum": ["None", "Norm", ">200", ">300"],
    "a1c_result": ["None", "Norm", ">7", ">8"],
    **{med: MEDICATION_STATUSES for med in MEDICATIONS},
    "change": ["Ch", "No"],
    "diabetes_medication": ["Yes", "No"],
    "readmitted": ["NO", ">30", "<30"],
}

# Readmission outcomes.
READMITTED_30 = "<30"
READMITTED_LATER = ">30"
