"""What the target list is made of: campaign settings, moved log keys and CSV in rank order."""

import glob
from carelift.plans import modeling as M
from carelift.sources.tables import read_scoring


def test_campaign_settings_survive_storage(spark, tmp_path):
    spark.createDataFrame([(20, "A_logreg_tlearner", "BASE", 310)], "k int, model string, variant string, size long").write.parquet(str(tmp_path / "campaign"))
    assert M.read_campaign(spark, str(tmp_path)) == M.Campaign(20, "A_logreg_tlearner", "BASE", 310)


def test_moved_keys_match_members(spark, tmp_path):
    # Made-up cohort whose app log lacks the members' common offset of 1000.
    tables = {
        "test_members": ([("1001", "2025-01-01"), ("1002", "2025-01-01"), ("1005", "2025-01-01")], "member_id string, signup_date string"),
        "test_app_usage": ([("1", "2025-07-02 10:00:00"), ("2", None), ("5", None)], "member_id string, timestamp string"),
        "test_web_visits": ([("1", None, "Sleep", None)], "member_id string, timestamp string, title string, url string"),
        "test_claims": ([("5", "I10", None)], "member_id string, icd_code string, diagnosis_date string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    moved, shift = M.shift_keys(read_scoring(spark, str(tmp_path)))
    assert shift == 1000
    assert sorted(r.member_id for r in moved.app.collect()) == [1001, 1002, 1005]
    assert [r.member_id for r in moved.claims.collect()] == [1005]
    assert sorted(r.member_id for r in moved.members.collect()) == [1001, 1002, 1005]
    assert sorted(map(tuple, M.rows_per_member(moved).collect())) == [(1001, 1, 1, 0), (1002, 1, 0, 0), (1005, 1, 0, 1)]
