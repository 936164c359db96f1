"""Domain constants of the readmission warehouse.

Values that define results (token lists, code domains, band edges, model names)
live here once so that every job and its reference SQL agree.
"""

from __future__ import annotations

# Text a CSV extract uses for "no value"; exact, case-sensitive matches become NULL at ingest.
CSV_NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Placeholder values that mean "not recorded" in the encounter extracts; nulled in silver.
PLACEHOLDERS = ["?", "Unknown", "unknown", "-", ""]

# The 23 diabetes drug columns of an encounter, in table order.
DRUG_COLUMNS = [
    "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride",
    "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone",
    "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide",
    "examide", "citoglipton", "insulin", "glyburide_metformin", "glipizide_metformin",
    "glimepiride_pioglitazone", "metformin_rosiglitazone", "metformin_pioglitazone",
]

# Drug statuses that count as an active prescription.
ACTIVE_DRUG_STATUSES = ["Steady", "Up", "Down"]

# Allowed values of the outcome and gender columns in the raw extract.
READMITTED_DOMAIN = ["NO", "<30", ">30"]
GENDER_DOMAIN = ["Female", "Male", "Unknown/Invalid"]

# Valid length of stay in days.
LOS_MIN, LOS_MAX = 1, 14
LOS_IN_RANGE_SHARE = 0.95

# Risk bands of a readmission probability: Low below 0.33, Medium below 0.66, otherwise High.
RISK_BAND_EDGES = (0.33, 0.66)
HIGH_RISK = RISK_BAND_EDGES[1]
RISK_BANDS = ["Low", "Medium", "High"]

# Ordered visit and medication bands used by dashboard facets and charts.
VISIT_BANDS = ["0 visits", "1-2 visits", "3-5 visits", "6+ visits"]
MED_BANDS = ["0 meds", "1 med", "2 meds", "3 meds", "4 meds", "5 meds", "6+ meds"]
DISPLAY_GENDERS = ["Male", "Female", "Other"]

# Stored scoring models and the two ensembles built from them.
BASE_MODELS = ["logistic", "random_forest", "xgboost", "lightgbm", "catboost", "gru"]
BOOSTERS = ["xgboost", "lightgbm", "catboost"]
SOFT_VOTE_MODEL = "gb_ensemble"
TOP3_MODEL = "top3_ensemble"
CHAMPION_MODEL = "catboost"
SECOND_OPINION_MODEL = "gru"
PRIMARY_HORIZON = "30d"
HORIZONS = ["30d", "60d", "90d"]

# Recall-first threshold search: candidates k/20 for k = 1..19, precision floor, fallback.
THRESHOLD_STEPS = 20
MIN_PRECISION = 0.15
FALLBACK_THRESHOLD = 0.3

# Uncertainty band in which the second-opinion score is blended in, and divergence limits.
BLEND_BAND = (0.35, 0.55)
SHADOW_GAP = 0.15
OVERLAY_GAP = 0.05

# Numeric and categorical gold features, and the labels.
NUMERIC_FEATURES = [
    "admission_type_id", "discharge_disposition_id", "admission_source_id", "time_in_hospital",
    "num_lab_procedures", "num_procedures", "num_medications", "number_outpatient",
    "number_emergency", "number_inpatient", "number_diagnoses", "active_med_count",
    "total_visits", "has_A1C", "has_max_glu",
]
CATEGORICAL_FEATURES = [
    "race", "gender", "age", "diag_1", "change", "diabetesmed", "insulin", "metformin",
    "a1cresult", "max_glu_serum",
]
LABELS = {"30d": "readmit_30d", "60d": "readmit_60d_proxy", "90d": "readmit_90d_proxy"}
ID_COLUMNS = ["encounter_id", "patient_nbr"]

# Routes whose well-rated answers may be promoted into the answer pack.
CERTIFIED_ROUTES = [
    "semantic_metric_mcp", "dimensional_metric_mcp", "script_qa", "vector_rag_mcp", "promoted_qa_qa",
]

# Roles and the identifier columns each may not see.
ROLE_HIDDEN_IDS = {
    "viewer": ["encounter_id", "patient_nbr"],
    "clinician": ["patient_nbr"],
    "analyst": [],
    "admin": [],
}

# Per-log retention (newest entries kept) of the application logs.
LOG_RETENTION = {
    "audit": 500, "pipeline_runs": 200, "notifications": 100, "chat_turns": 2000, "chat_feedback": 5000,
}

# Marts each role may open; None means every mart.
ROLE_MARTS = {
    "viewer": ["mart_readmission"],
    "clinician": ["mart_clinical_risk", "mart_readmission"],
    "analyst": None,
    "admin": None,
}
