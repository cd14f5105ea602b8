from clinreg.session import OUTPUT_CONF, job_dir, output_root


def test_output_root_prefers_explicit_setting(spark):
    previous = spark.conf.get(OUTPUT_CONF, None)
    try:
        spark.conf.set(OUTPUT_CONF, "/shared/out/")
        assert output_root(spark) == "/shared/out"
        a, b = job_dir(spark, "/data/a", "job"), job_dir(spark, "/data/b", "job")
        assert a != b and a.startswith("/shared/out/") and a.endswith("/job")
        assert job_dir(spark, "/data/a", "job") == a
    finally:
        if previous is None:
            spark.conf.unset(OUTPUT_CONF)
        else:
            spark.conf.set(OUTPUT_CONF, previous)


def test_output_root_falls_back_to_checkpoint_folder(spark):
    previous = spark.conf.get(OUTPUT_CONF, None)
    try:
        spark.conf.unset(OUTPUT_CONF)
        root = output_root(spark)
        assert root.endswith("/clinreg") and "checkpoints" in root
    finally:
        if previous is not None:
            spark.conf.set(OUTPUT_CONF, previous)


def test_jobs_over_a_uri_keep_their_folder_when_the_working_folder_changes(spark, tmp_path, monkeypatch):
    here = job_dir(spark, "s3a://bucket/data", "job")
    monkeypatch.chdir(tmp_path)
    assert job_dir(spark, "s3a://bucket/data", "job") == here
