"""Compare jobs with their reference SQL run by DuckDB over the same Parquet tables."""

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from clinreg.plans import deployed, modelling, study, visits

CASES = {
    "table_shape": (study.table_shape, study.STUDY_SHAPE_SQL),
    "null_counts": (study.null_counts, study.MISSING_CELLS_SQL),
    "describe_columns": (study.describe_columns, study.COLUMN_SUMMARY_SQL),
    "corr_matrix": (study.corr_matrix, study.PAIRWISE_CORRELATION_SQL),
    "validate_ranges": (study.validate_ranges, study.RANGE_CHECK_SQL),
    "train_test_split": (modelling.train_test_split, modelling.SPLIT_ASSIGNMENT_SQL),
    "clamp_prediction": (deployed.clamp_prediction, deployed.CLAMPED_PREDICTION_SQL),
    "risk_band": (deployed.risk_band, deployed.PROGRESSION_LEVEL_SQL),
    "saved_model_info": (deployed.saved_model_info, deployed.MODEL_VERSIONS_SQL),
    "encode_sex": (visits.encode_sex, visits.SEX_ENCODING_SQL),
    "normalize_fixed": (visits.normalize_fixed, visits.FIXED_NORMALISATION_SQL),
    "clinical_bands": (visits.clinical_bands, visits.CLINICAL_BANDS_SQL),
    "validate_raw_domain": (visits.validate_raw_domain, visits.RAW_DOMAIN_CHECK_SQL),
    "visit_quality_report": (visits.visit_quality_report, visits.VISIT_QUALITY_SQL),
    "fit_scaler": (visits.fit_scaler, visits.SCALER_FIT_SQL),
    "join_labels": (visits.join_labels, visits.VISIT_LABEL_JOIN_SQL),
    "merge_late_outcomes": (visits.merge_late_outcomes, visits.CURRENT_LABELS_SQL),
    "prepare_training_table": (visits.prepare_training_table, visits.TRAINING_TABLE_SQL),
}


def _norm_value(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp,)):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, (float, np.floating)):
        return float(f"{float(v):.9g}") + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    exp = _duck(folder).execute(sql).df()
    assert list(got.columns) == list(exp.columns)
    g, e = _rows(got), _rows(exp)
    assert len(g) == len(e)
    mismatches = [(a, b) for a, b in zip(g, e) if a != b]
    assert not mismatches, mismatches[:3]
