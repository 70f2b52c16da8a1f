"""Clinical constants used by the hospital-stay pipelines.

The operators take these values as parameters, so they also work on other
tables; the pipelines pass the values below.
"""

from __future__ import annotations

# Medication administration outcomes that count as "given" (exact text,
# case and trailing spaces matter).
GIVEN_EVENTS = (
    "Administered",
    "Administered Bolus from IV Drip",
    "Administered in Other Location",
    "Applied",
    "Applied in Other Location",
    "Delayed Administered",
    "Delayed Applied",
    "Partial Administered",
    "Started",
    "Started in Other Location",
    "Restarted",
    "Restarted in Other Location",
    "Removed Existing / Applied New",
    "Removed Existing / Applied New in Other Location",
)

# A readmission is a stay that starts less than this many days after the
# patient's previous discharge.
READMISSION_DAYS = 30

# Measurements may be taken up to this many days before admission.
MEASUREMENT_LOOKBACK_DAYS = 2

# Body-measurement names pivoted into the vitals dataset.
BMI = "BMI (kg/m2)"
WEIGHT = "Weight (Lbs)"
HEIGHT = "Height (Inches)"
BLOOD_PRESSURE = "Blood Pressure"
BODY_MEASURES = (BMI, WEIGHT, HEIGHT)

# ICD-9 procedure chapters: (category, lowest code, highest code), compared
# as text; codes outside every range get OTHER_PROCEDURE_CATEGORY.
PROCEDURE_RANGES = (
    ("0", "00", "00"),
    ("1", "01", "05"),
    ("2", "06", "07"),
    ("3", "08", "16"),
    ("4", "17", "17"),
    ("5", "18", "20"),
    ("6", "21", "29"),
    ("7", "30", "34"),
    ("8", "35", "39"),
    ("9", "40", "41"),
    ("10", "42", "54"),
    ("11", "55", "59"),
    ("12", "60", "64"),
    ("13", "65", "71"),
    ("14", "72", "75"),
    ("15", "76", "84"),
    ("16", "85", "86"),
    ("17", "87", "99"),
)
OTHER_PROCEDURE_CATEGORY = "18"

# Race keywords, checked in this order with case-sensitive substring match.
RACE_KEYWORDS = (
    ("ASIAN", "Asian"),
    ("HISPANIC", "Hispanic/Latino"),
    ("WHITE", "White"),
    ("BLACK", "Black"),
)
RACE_DEFAULT = "Other"

# Languages kept as their own level; all others become LANGUAGE_DEFAULT.
COMMON_LANGUAGES = ("English", "Spanish", "Chinese", "Arabic", "Vietnamese")
LANGUAGE_DEFAULT = "Other"

# Level regroupings; values not listed pass through unchanged.
SERVICE_GROUPS = {
    "Medical": ("MED", "CMED", "NMED", "OMED"),
    "Surgical": ("SURG", "NSURG", "VSURG", "TSURG", "CSURG", "PSURG"),
    "Specialized": ("ORTHO", "ENT", "GU", "GYN", "EYE", "DENT", "OBS"),
}
ADMISSION_TYPE_GROUPS = {
    "Urgent": ("URGENT", "EW EMER.", "DIRECT EMER."),
    "Observation": (
        "EU OBSERVATION",
        "OBSERVATION ADMIT",
        "DIRECT OBSERVATION",
        "AMBULATORY OBSERVATION",
    ),
    "Planned": ("ELECTIVE", "SURGICAL SAME DAY ADMISSION"),
}
ADMISSION_LOCATION_GROUPS = {
    "Referrals": ("PHYSICIAN REFERRAL", "CLINIC REFERRAL", "WALK-IN/SELF REFERRAL"),
    "External Transfers": (
        "TRANSFER FROM HOSPITAL",
        "TRANSFER FROM SKILLED NURSING FACILITY",
    ),
    "Internal Procedural Transfers": (
        "PACU",
        "PROCEDURE SITE",
        "INTERNAL TRANSFER TO OR FROM PSYCH",
        "AMBULATORY SURGERY TRANSFER",
    ),
}
CATEGORY_GROUPS = {
    "first_service": SERVICE_GROUPS,
    "admission_type": ADMISSION_TYPE_GROUPS,
    "admission_location": ADMISSION_LOCATION_GROUPS,
}

# Categorical feature columns, in the order they are encoded.
CATEGORICAL_COLUMNS = (
    "admission_type",
    "admission_location",
    "insurance",
    "primary_language",
    "marital_status",
    "race",
    "first_service",
    "gender",
)
ENCODED_COLUMNS = CATEGORICAL_COLUMNS + ("procedure_category",)
# Columns whose levels sort as integers rather than text.
INTEGER_LEVEL_COLUMNS = ("procedure_category",)

# Indicators too rare to keep as features.
RARE_INDICATORS = (
    "admission_location_INFORMATION NOT AVAILABLE",
    "insurance_No charge",
)

# Numeric columns standardised for outlier detection, in report order.
NUMERIC_COLUMNS = (
    "procedure_count",
    "diagnoses_count",
    "medications_ordered",
    "medications_given",
    "age",
    "duration_hours",
    "medication_delays_hours",
    "medication_duration_hours",
    "max_bmi",
    "min_bmi",
    "height",
    "weight",
    "sbp",
    "dbp",
    "map",
)
# Columns tested by the z-score rule.
Z_RULE_COLUMNS = (
    "procedure_count",
    "diagnoses_count",
    "medications_ordered",
    "medications_given",
    "age",
    "duration_hours",
    "medication_delays_hours",
    "medication_duration_hours",
    "map",
)
Z_THRESHOLD = 3.0
# Plausible bounds (inclusive) for body measures and blood pressure.
RANGE_BOUNDS = {
    "max_bmi": (10.0, 100.0),
    "min_bmi": (10.0, 100.0),
    "height": (36.0, 84.0),
    "weight": (50.0, 800.0),
    "sbp": (70.0, 200.0),
    "dbp": (30.0, 130.0),
}

# Columns that are not model features.
LABEL = "duration_hours"
NON_FEATURE_COLUMNS = (
    "patient_id",
    "admission_id",
    "duration_hours",
    "admission_time",
    "discharge_time",
    "duration",
    "medication_delays",
    "medication_duration",
    "chartdate",
    "icd_code",
)

# Dataset names and the helper column that orders repeated admissions.
DATASETS = ("base", "vitals", "bp", "procedures")
DATASET_ORDER_COLUMN = {"base": None, "vitals": "chartdate", "bp": "chartdate", "procedures": "icd_code"}

# Modelling split shares (train, test); the rest is unused.
SPLIT_SHARES = {
    "base": (0.3, 0.2),
    "vitals": (0.8, 0.2),
    "bp": (0.8, 0.2),
    "procedures": (0.8, 0.2),
}
SEED = 42
FOLDS = 3

# Forest used for the final models.
FOREST_PARAMS = {
    "num_trees": 300,
    "max_depth": 20,
    "min_samples_split": 10,
    "min_samples_leaf": 1,
    "feature_subset": "all",
}
# Candidate grid for tuning; None depth means as deep as the library allows.
FOREST_GRID = {
    "num_trees": (100, 300),
    "max_depth": (None, 20),
    "min_samples_split": (2, 10),
    "min_samples_leaf": (1, 4),
}
DEFAULT_FOREST = {
    "num_trees": 100,
    "max_depth": None,
    "min_samples_split": 2,
    "min_samples_leaf": 1,
}
TUNING_FEATURE_SUBSET = "sqrt"
IMPORTANCE_THRESHOLD = 0.01
TARGET_RMSE_HOURS = 5.0
