"""Declared schemas and readers of the workload's tables.

Every table is read with a declared schema (never an inferred one), so a file whose
columns drift fails loudly at the scan instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinreg import presets

_D = T.DoubleType()
_TS = T.TimestampType()

STUDY_ROWS = T.StructType(
    [T.StructField("row_id", T.LongType(), False)]
    + [T.StructField(c, _D) for c in presets.FEATURES]
    + [T.StructField("target", _D)]
)

PATIENT_VISITS = T.StructType(
    [
        T.StructField("visit_id", T.LongType(), False),
        T.StructField("patient_id", T.LongType(), False),
        T.StructField("site_code", T.StringType(), False),
        T.StructField("visit_ts", _TS, False),
        T.StructField("age", _D),
        T.StructField("sex", T.StringType()),
    ]
    + [T.StructField(c, _D) for c in presets.FEATURES[2:]]
    + [T.StructField("note", T.StringType())]
)

FOLLOWUPS = T.StructType(
    [
        T.StructField("followup_id", T.LongType(), False),
        T.StructField("visit_id", T.LongType(), False),
        T.StructField("measured_at", _TS, False),
        T.StructField("recorded_at", _TS, False),
        T.StructField("progression", _D),
        T.StructField("source", T.StringType(), False),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("client_id", T.StringType()),
        T.StructField("sent_at", _TS, False),
        T.StructField("received_at", _TS, False),
        T.StructField("body", T.StringType()),
    ]
)

SAVED_MODELS = T.StructType(
    [
        T.StructField("model_name", T.StringType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("degree", T.IntegerType(), False),
        T.StructField("saved_at", _TS, False),
        T.StructField("n_train", T.LongType(), False),
        T.StructField("term_index", T.IntegerType(), False),
        T.StructField("term", T.StringType(), False),
        T.StructField("powers", T.ArrayType(T.IntegerType())),
        T.StructField("coef", _D, False),
    ]
)

SCHEMAS = {
    "study_rows": STUDY_ROWS,
    "patient_visits": PATIENT_VISITS,
    "followups": FOLLOWUPS,
    "score_requests": SCORE_REQUESTS,
    "saved_models": SAVED_MODELS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the workload's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def nan_to_null(col: str | Column) -> Column:
    """A double column with NaN turned into NULL (missing values are NULL everywhere)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def load_labelled_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "study_rows",
    key: str = presets.KEY,
    features: tuple[str, ...] = presets.FEATURES,
    label: str = presets.LABEL,
    descriptions: dict[str, str] | None = None,
) -> DataFrame:
    """Load a labelled numeric table: key, features and label as doubles, NaN as NULL.

    No row is dropped or added and no value is clipped. Each column carries its
    description in the column metadata under `comment`.
    """
    descriptions = presets.DESCRIPTIONS if descriptions is None else descriptions
    schema = SCHEMAS.get(table) or T.StructType(
        [T.StructField(key, T.LongType(), False)] + [T.StructField(c, _D) for c in (*features, label)]
    )
    df = spark.read.schema(schema).parquet(table_path(data_dir, table))
    cols = [F.col(key).alias(key, metadata={"comment": descriptions.get(key, key)})]
    for c in (*features, label):
        cols.append(nan_to_null(F.col(c).cast("double")).alias(c, metadata={"comment": descriptions.get(c, c)}))
    return df.select(*cols)
