import math
import random

import pytest
from pyspark.sql import functions as F

from logkiln.operators import intake, skew
from logkiln.operators.intake import CLAIM_TTL_SECONDS
from logkiln.plans.admission import admit_files, open_ledger
from logkiln.streaming import claims
from logkiln.streaming.claims import ClaimRecords
from tests.builders import (
    DAY,
    at,
    make_df,
    make_notification,
    physical_plan,
    make_run_start,
    values,
)


def failed_run_start(seconds: float, name: str = "a", **overrides) -> dict:
    return make_run_start(
        seconds, 1, f"bucket/raw/{name}.json", **{"start_error": "Busy", **overrides}
    )


@pytest.fixture
def records(spark, tmp_path) -> ClaimRecords:
    return ClaimRecords(spark, str(tmp_path / "claims"))


def test_small_batch_lookup_does_not_shuffle_large_ledger(spark, monkeypatch):
    key_col = F.format_string("bucket/raw/%d.json", "id").alias("object_key")
    ledger_df = spark.range(2_000_000).select(key_col)
    store_calls = []
    original_store = skew.store

    def spy_store(df, label):
        result = original_store(df, label)
        store_calls.append((physical_plan(df), result.row_count))
        return result

    monkeypatch.setattr(skew, "store", spy_store)
    batch_df = make_df(
        spark,
        "notifications",
        [make_notification(0, *(f"raw/{n}.json" for n in range(-3, 500)))],
    )
    admitted_df = intake.skip_processed(
        intake.extract_file_notifications(batch_df), ledger_df
    )

    assert values(admitted_df, "object_key") == [
        f"bucket/raw/-{n}.json" for n in (1, 2, 3)
    ]
    ((plan, row_count),) = store_calls
    assert "Exchange" not in plan[: plan.index("Range (")] and 500 <= row_count < 510
    assert "Range (" not in physical_plan(admitted_df)


def test_admission_writes_new_claims_and_compacts_only_recent_parts(spark, tmp_path):
    ledger = open_ledger(spark, str(tmp_path / "ledger"))
    part_row_counts = []
    for i, seconds in enumerate(
        [0, 1, 2, 3, 4, CLAIM_TTL_SECONDS + 3, CLAIM_TTL_SECONDS + DAY]
    ):
        batch_df = make_df(
            spark, "notifications", [make_notification(0, f"raw/{i}.json")]
        )
        admit_files(batch_df, ledger, "out", str(tmp_path / "runs"), at(seconds))
        part_row_counts.append([ledger.read([part]).count() for part in ledger.parts])
    assert part_row_counts == [[1], [2], [2, 1], [4], [4, 1], [0, 1, 1], [1, 1]]
    assert values(ledger.read(), "is_new") == [False, True]
