"""Streaming jobs end equal to their batch counterparts, across restarts."""

import shutil

from pyspark.sql import functions as F

from ledgerlake.operators import enrich as E
from ledgerlake.operators import search as Q
from ledgerlake.plans import common as C
from ledgerlake.streaming import ledger_stream, request_replay


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _split_by_time(spark, source, target, column, parts):
    # Rows of one landing time stay in one file, as when a file lands at once.
    df = spark.read.parquet(source)
    df.repartitionByRange(parts, column).write.parquet(target)
    return sorted(spark.read.parquet(target).inputFiles())


def test_ledger_stream_equals_batch_after_restart(spark, sf_small, scratch_dir):
    staged = f"{scratch_dir}/staged"
    files = _split_by_time(spark, f"{sf_small}/ledger_lines.parquet", staged, "landed_at", 4)
    tables = f"{scratch_dir}/tables"
    shutil.copytree(staged, f"{tables}/ledger_lines.parquet", ignore=shutil.ignore_patterns("*"))
    shutil.copy(f"{sf_small}/operator_registry.parquet", f"{tables}/operator_registry.parquet")
    for f in files[:2]:
        shutil.copy(f.replace("file:", ""), f"{tables}/ledger_lines.parquet/")
    root = f"{scratch_dir}/state"
    ledger_stream.run(spark, tables, root, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(f.replace("file:", ""), f"{tables}/ledger_lines.parquet/")
    streamed = ledger_stream.run(spark, tables, root, max_files_per_trigger=1)
    batch = C.serving(spark, sf_small).select(*E.SERVING_COLUMNS)
    assert _bag(streamed) == _bag(batch)
    # A rerun with nothing new changes nothing.
    assert _bag(ledger_stream.run(spark, tables, root, max_files_per_trigger=1)) == _bag(batch)


def test_request_replay_equals_batch(spark, sf_small, scratch_dir):
    staged = f"{scratch_dir}/req_staged"
    files = _split_by_time(spark, f"{sf_small}/api_requests.parquet", staged, "requested_at", 3)
    tables = f"{scratch_dir}/req_tables"
    shutil.copytree(staged, f"{tables}/api_requests.parquet", ignore=shutil.ignore_patterns("*"))
    for f in files[:1]:
        shutil.copy(f.replace("file:", ""), f"{tables}/api_requests.parquet/")
    serving = C.serving_checkpointed(spark, sf_small)
    root = f"{scratch_dir}/req_state"
    request_replay.run(spark, tables, serving, root, max_files_per_trigger=1)
    for f in files[1:]:
        shutil.copy(f.replace("file:", ""), f"{tables}/api_requests.parquet/")
    streamed = request_replay.run(spark, tables, serving, root, max_files_per_trigger=1)
    requests = spark.read.parquet(f"{sf_small}/api_requests.parquet")
    batch = Q.answer_list_requests(serving, requests)
    assert _bag(streamed) == _bag(batch)
    keys = streamed.groupBy("request_id", "position").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_ledger_stream_counts_copies_in_later_batches_once(spark, sf_small, scratch_dir):
    staged = f"{scratch_dir}/copies_staged"
    files = _split_by_time(spark, f"{sf_small}/ledger_lines.parquet", staged, "landed_at", 3)
    tables = f"{scratch_dir}/copies_tables"
    shutil.copytree(staged, f"{tables}/ledger_lines.parquet", ignore=shutil.ignore_patterns("*"))
    shutil.copy(f"{sf_small}/operator_registry.parquet", f"{tables}/operator_registry.parquet")
    for f in files:
        shutil.copy(f.replace("file:", ""), f"{tables}/ledger_lines.parquet/")
    root = f"{scratch_dir}/copies_state"
    ledger_stream.run(spark, tables, root, max_files_per_trigger=1)
    # A later file repeats lines of the newest file, with their landing times.
    newest = spark.read.parquet(files[-1].replace("file:", ""))
    newest.sample(fraction=0.3, seed=7).write.mode("append").parquet(f"{tables}/ledger_lines.parquet")
    streamed = ledger_stream.run(spark, tables, root, max_files_per_trigger=1)
    batch = C.serving(spark, sf_small).select(*E.SERVING_COLUMNS)
    assert _bag(streamed) == _bag(batch)
