"""Constants of the clinical progression workload.

Operators take these as arguments; nothing in `operators/` hard-codes them.
"""

from __future__ import annotations

# Feature order used wherever features are listed, packed or expanded into terms.
FEATURES = ("age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6")
LABEL = "target"
KEY = "row_id"

# Column meanings, attached as column metadata when the study table is loaded.
DESCRIPTIONS = {
    "row_id": "Row key of the study extract",
    "age": "Age in years, normalised",
    "sex": "Sex, encoded as one of two normalised values",
    "bmi": "Body-mass index (kg/m2), normalised",
    "bp": "Mean arterial blood pressure (mmHg), normalised",
    "s1": "Total serum cholesterol (mg/dL), normalised",
    "s2": "Low-density lipoproteins (mg/dL), normalised",
    "s3": "High-density lipoproteins (mg/dL), normalised",
    "s4": "Total cholesterol / HDL ratio, normalised",
    "s5": "Log of serum triglycerides, normalised",
    "s6": "Blood glucose (mg/dL), normalised",
    "target": "Disease progression one year after baseline",
}

# Scaling preset: (mean, std) of each raw numeric input, and the common factor.
SCALING = {
    "age": (48.5, 13.1),
    "bmi": (26.4, 4.4),
    "bp": (94.6, 13.8),
    "s1": (189.1, 34.6),
    "s2": (115.4, 30.4),
    "s3": (49.8, 12.9),
    "s4": (4.07, 1.29),
    "s5": (4.64, 0.52),
    "s6": (91.3, 11.5),
}
SCALE_FACTOR = 0.0476
NORMALISED_DIGITS = 5

# Encoding of the sex category: the positive category and its two numeric values.
SEX_POSITIVE = "Hombre"
SEX_ON = 0.051
SEX_OFF = -0.044
SEX_ALLOWED = ("Hombre", "Mujer")

# Inclusive raw-unit domains of the entry form.
RAW_DOMAINS = {
    "age": (18.0, 80.0),
    "bmi": (15.0, 50.0),
    "bp": (60.0, 140.0),
    "s1": (100.0, 300.0),
    "s2": (50.0, 250.0),
    "s3": (20.0, 100.0),
    "s4": (1.0, 10.0),
    "s5": (3.5, 6.5),
    "s6": (60.0, 200.0),
}

# Units shown next to raw values.
RAW_UNITS = {
    "age": "years",
    "sex": "",
    "bmi": "kg/m2",
    "bp": "mmHg",
    "s1": "mg/dL",
    "s2": "mg/dL",
    "s3": "mg/dL",
    "s4": "ratio",
    "s5": "log mg/dL",
    "s6": "mg/dL",
}

# Inclusive bounds of a normalised feature accepted by the scoring service.
NORMALISED_BOUNDS = (-0.2, 0.2)

# Known range of the label, used to clamp predictions of the form's local mode.
LABEL_RANGE = (25.0, 346.0)

# Progression levels: upper cut points (exclusive) and level names, lowest first.
RISK_CUTS = (100.0, 175.0, 250.0)
RISK_LEVELS = ("Bajo", "Moderado", "Alto", "Muy Alto")
RISK_ADVICE = {
    "Bajo": "Low expected progression: keep routine follow-up.",
    "Moderado": "Moderate expected progression: review lifestyle and schedule closer follow-up.",
    "Alto": "High expected progression: consider treatment changes and frequent monitoring.",
    "Muy Alto": "Very high expected progression: refer for specialist assessment soon.",
}

# Clinical bands of the form: (upper cut, closed on the right?, label) then the last label.
BMI_BANDS = (((18.5, False, "underweight"), (25.0, False, "normal"), (30.0, False, "overweight")), "obese")
BP_BANDS = (((70.0, False, "low"), (100.0, True, "normal"), (120.0, True, "elevated")), "high")
GLUCOSE_BANDS = (((100.0, False, "normal"), (126.0, False, "prediabetes")), "diabetic range")

# Model names in declaration order (ties in model selection go to the earlier one) and degrees.
MODELS = (("linear", 1), ("poly2", 2), ("poly3", 3))

# Split and validation settings.
SPLIT_SEED = 42
TEST_SHARE = 0.2
N_FOLDS = 5
CURVE_STEPS = 10
RANK_CUTOFF = 1e-10
