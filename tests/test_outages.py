"""Loading from stores behind a mount table, some of which fail. Damaged files are made up."""

import pytest
from logkiln.plans.admission import open_ledger
from logkiln.sinks import exports
from logkiln.sources.log_files import read_log_tree
from tests.builders import (
    NOW,
    make_notification,
    raw_logs,
    make_record,
    values,
)

NOTIFICATIONS = [
    make_notification(0, "raw/a.json", "raw/_b.json.gz", "raw/cut.gz", bucket="up"),
    make_notification(0, "raw/.c.json", "raw/empty.json", bucket="down"),
]


def loaded_file_names(spark, table: str) -> list[str]:
    return sorted(
        uri.rpartition("/")[2] for uri in values(spark.table(table), "source_file")
    )


def test_exports_to_mounted_store(spark, tmp_path, mounts):
    bucket = mounts.link("bucket", tmp_path) + "/bucket"
    exports.write_raw_layout(
        raw_logs(spark, [make_record(0), make_record(1, service="till")]), bucket, NOW
    )
    assert values(read_log_tree(spark, bucket), "service") == ["shop", "till"]
