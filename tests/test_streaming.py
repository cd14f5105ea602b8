import os
import tempfile

from pyspark.sql import functions as F

from clinreg.operators import scoring as S
from clinreg.plans.requests import score_request_rows, score_requests_batch, score_requests_stream
from clinreg.sources.tables import read_table
from clinreg.streaming.score_stream import read_sink, start_scoring


def _key(r):
    return (r.request_id, str(r.received_at), r.client_id, r.accepted, tuple(r.errors), r.prediction, r.level)


def test_stream_equals_batch_across_a_restart(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    requests = read_table(spark, small_dir, "score_requests")
    _, terms = S.latest_model_terms(read_table(spark, small_dir, "saved_models"), "linear")
    parts = [requests.where(F.col("request_id") % 3 == k) for k in range(3)]
    # The first two files arrive, the job runs and stops; the third arrives and the job restarts.
    for k in range(2):
        parts[k].coalesce(1).write.parquet(os.path.join(src, f"part{k}"))
    start_scoring(spark, src + "/*", out, terms, score_request_rows, max_files_per_trigger=1).awaitTermination()
    first = read_sink(spark, out, score_request_rows(requests, terms).schema).count()
    parts[2].coalesce(1).write.parquet(os.path.join(src, "part2"))
    start_scoring(spark, src + "/*", out, terms, score_request_rows, max_files_per_trigger=1).awaitTermination()
    streamed = read_sink(spark, out, score_request_rows(requests, terms).schema).collect()
    batch = score_request_rows(requests, terms).collect()
    assert first < len(batch)
    assert sorted(map(_key, streamed)) == sorted(map(_key, batch))


def test_stream_job_reads_a_file_and_a_folder_of_files(spark, small_dir):
    for files in (1, 3):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        read_table(spark, small_dir, "saved_models").write.parquet(f"{folder}/saved_models.parquet")
        requests = read_table(spark, small_dir, "score_requests")
        if files == 1:
            requests.toPandas().to_parquet(f"{folder}/score_requests.parquet", coerce_timestamps="us")
        else:
            requests.repartition(files).write.parquet(f"{folder}/score_requests.parquet")
        expected = sorted(map(_key, score_requests_batch(spark, folder).collect()))
        for _ in range(2):  # the second run resumes and finds nothing new
            assert sorted(map(_key, score_requests_stream(spark, folder).collect())) == expected
