"""Tests for the overhead of loading many small files. All log lines, valid or not, are synthetic."""

import pytest
from logkiln.plans.admission import open_ledger
from logkiln.sources import scans
from logkiln.storage.listing import Lister
from logkiln.storage.scratch import store
from tests.builders import (
    make_record,
    values,
    write_log,
)


def write_raw_files(base_dir, count: int) -> list[str]:
    """Write `count` files, each with one valid and one malformed line, and return their keys."""
    keys = [f"raw/{i}.json.gz" for i in range(count)]
    for i, key in enumerate(keys):
        write_log(base_dir / "bucket" / key, make_record(i), f"bad {key}")
    return keys


def test_scan_coalesces_small_files_without_changing_session_conf(spark, tmp_path):
    write_raw_files(tmp_path, 60)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        conf_before = spark.conf.getAll
        scan = scans.LineScan(
            spark, list(Lister(spark).walk([f"file:{tmp_path}/bucket"]))
        )
        lines_df = scan.read()
        assert lines_df.sparkSession is spark and spark.conf.getAll == conf_before
        assert lines_df.rdd.getNumPartitions() < 60 and lines_df.count() == 120
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def lookup_jobs(spark, monkeypatch) -> list[int]:
    """Record how many Spark jobs each scan's setup runs. These jobs collect to the driver."""
    job_counts = []
    original_read = scans.LineScan.read
    get_total_jobs = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs

    def spy_read(scan):
        jobs_before = get_total_jobs()
        lines_df = original_read(scan)
        job_counts.append(get_total_jobs() - jobs_before)
        return lines_df

    monkeypatch.setattr(scans.LineScan, "read", spy_read)
    return job_counts
