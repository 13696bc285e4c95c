"""Change-log compaction of the policy status table."""

from __future__ import annotations

from datetime import date

from lifebook.streaming.policies import compact_status, current_status


def _write_batch(spark, changes, batch, rows):
    # Made-up status changes for a handful of policies.
    spark.createDataFrame(rows, "pol_no string, user_id string, pol_flag smallint, elapse_date date") \
        .write.mode("overwrite").parquet(f"{changes}/batch={batch}")


def test_compaction_keeps_the_latest_state(spark, tmp_path):
    changes = str(tmp_path / "changes")
    _write_batch(spark, changes, 0, [("P1", "C1", 1, None), ("P2", "C2", 1, None)])
    _write_batch(spark, changes, 1, [("P1", "C1", 0, date(2024, 1, 2))])
    before = sorted(map(tuple, current_status(spark, changes).collect()))
    compact_status(spark, changes)
    assert sorted(map(tuple, current_status(spark, changes).collect())) == before
    _write_batch(spark, changes, 2, [("P2", "C2", 0, date(2025, 3, 4)), ("P3", "C3", 1, None)])
    compact_status(spark, changes)
    _write_batch(spark, changes, 3, [("P3", "C3", 0, date(2025, 5, 6))])
    got = sorted(map(tuple, current_status(spark, changes).collect()))
    assert got == [("P1", "C1", 0, date(2024, 1, 2)), ("P2", "C2", 0, date(2025, 3, 4)),
                   ("P3", "C3", 0, date(2025, 5, 6))]
