"""What the joins over all sessions move."""

import re

from rows import raw_rows
from sessionkit.operators import cleaning, model


def test_the_wide_table_moves_sessions_once_for_users_and_repeats(spark, tmp_path):
    rows = [{"user_id": f"u{i % 7}", "record_no": i} for i in range(60)]
    validated = cleaning.validate_sessions(raw_rows(spark, rows))
    staged = model.stage_activity(validated)
    tables = {"staged": staged, "users": model.dim_user(validated), "products": model.dim_product(staged), "platforms": model.dim_platform(staged)}
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = model.wide_activity(*[spark.read.parquet(str(tmp_path / name)) for name in tables])
        plan = wide._jdf.queryExecution().executedPlan().toString()
        assert wide.count() == 7
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moves = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    # Both sides of three joins; dropping repeated rows needs no move of its own.
    assert len(moves) == 6
    assert not any("session_id" in keys for keys in moves)
