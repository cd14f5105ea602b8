import numpy as np

from clinreg import presets
from clinreg.plans import modelling, visits


def test_autocorrelation_job_covers_all_models(spark, small_dir):
    sequence = modelling.residual_sequence(spark, small_dir).toPandas().sort_values("seq")
    for r in modelling.residual_autocorrelation(spark, small_dir).collect():
        e = sequence[sequence.model == r.model].residual.to_numpy()
        c = e - e.mean()
        assert r.n == len(e) and np.allclose([r.lag1, r.durbin_watson], [(c[1:] @ c[:-1]) / (c @ c), ((e[1:] - e[:-1]) ** 2).sum() / (e @ e)])


def test_site_reports_add_up_to_the_whole(spark, small_dir):
    sites, whole = visits.site_quality_report(spark, small_dir).toPandas(), visits.visit_quality_report(spark, small_dir).toPandas()
    for r in whole.itertuples():
        own = sites[sites.column_name == r.column_name]
        assert (own.rows.sum(), own.missing.sum(), own.out_of_domain.sum()) == (r.rows, r.missing, r.out_of_domain)
    assert np.isclose(sites.groupby("site_code").error_share.first().sum(), 1)


def test_scaler_drift_compares_with_the_preset(spark, small_dir):
    for r in visits.scaler_drift(spark, small_dir).collect():
        mean, std = presets.SCALING[r.column_name]
        assert np.allclose([r.mean_shift, r.std_ratio], [(r.mean - mean) / std, r.std / std]) and r.preset_factor == 0.0476
