"""Exports, ZIP archives, published tables and the whole expense job."""

import zipfile
from ledgerlake.sinks import publish as B


def test_versions_never_replace_earlier_runs(spark, scratch_dir):
    root = f"{scratch_dir}/versions"
    first = B.write_version(spark.range(3), root)
    v1 = B.latest_version(spark, root)
    second = B.write_version(spark.range(5), root)
    v2 = B.latest_version(spark, root)
    assert v2 > v1 and first.count() == 3 and second.count() == 5
    assert spark.read.parquet(B.version_path(root, v1)).count() == 3
    assert B.read_published(spark, root).count() == 5
