"""Declared schemas of the raw inputs.

Raw files are read under these schemas, never inferred: numbers that arrive as text
(``price``, ``floors``) stay strings until a guarded conversion, and every field is nullable.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# House sales, 21 columns in file order.
HOUSE_SALES_SCHEMA = _schema(
    [
        ("id", StringType()),
        ("date", StringType()),
        ("price", StringType()),
        ("bedrooms", IntegerType()),
        ("bathrooms", FloatType()),
        ("sqft_living", IntegerType()),
        ("sqft_lot", IntegerType()),
        ("floors", StringType()),
        ("waterfront", IntegerType()),
        ("view", IntegerType()),
        ("condition", IntegerType()),
        ("grade", IntegerType()),
        ("sqft_above", IntegerType()),
        ("sqft_basement", IntegerType()),
        ("yr_built", IntegerType()),
        ("yr_renovated", IntegerType()),
        ("zipcode", StringType()),
        ("lat", FloatType()),
        ("long", FloatType()),
        ("sqft_living15", IntegerType()),
        ("sqft_lot15", IntegerType()),
    ]
)

# Patient profiles, 32 columns in file order: a record number, then the 31 profile fields.
PATIENT_RECORDS_SCHEMA = _schema(
    [
        ("record_id", LongType()),
        ("age", IntegerType()),
        ("gender", StringType()),
        ("ethnicity", StringType()),
        ("education_level", StringType()),
        ("income_level", StringType()),
        ("employment_status", StringType()),
        ("smoking_status", StringType()),
        ("alcohol_consumption_per_week", IntegerType()),
        ("physical_activity_minutes_per_week", IntegerType()),
        ("diet_score", DoubleType()),
        ("sleep_hours_per_day", DoubleType()),
        ("screen_time_hours_per_day", DoubleType()),
        ("family_history_diabetes", IntegerType()),
        ("hypertension_history", IntegerType()),
        ("cardiovascular_history", IntegerType()),
        ("bmi", DoubleType()),
        ("waist_to_hip_ratio", DoubleType()),
        ("systolic_bp", IntegerType()),
        ("diastolic_bp", IntegerType()),
        ("heart_rate", IntegerType()),
        ("cholesterol_total", IntegerType()),
        ("hdl_cholesterol", IntegerType()),
        ("ldl_cholesterol", IntegerType()),
        ("triglycerides", IntegerType()),
        ("glucose_fasting", IntegerType()),
        ("glucose_postprandial", IntegerType()),
        ("insulin_level", DoubleType()),
        ("hba1c", DoubleType()),
        ("diabetes_risk_score", DoubleType()),
        ("diabetes_stage", StringType()),
        ("diagnosed_diabetes", IntegerType()),
    ]
)

# Scores written by fitted classifiers for held-out patient profiles.
PATIENT_SCORES_SCHEMA = _schema(
    [
        ("record_id", LongType()),
        ("model", StringType()),
        ("diagnosed_diabetes", IntegerType()),
        ("raw_prediction", ArrayType(DoubleType())),
        ("probability", ArrayType(DoubleType())),
        ("prediction", DoubleType()),
    ]
)
