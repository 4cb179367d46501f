"""Scratch tables and checkpoints live under the session's checkpoint folder."""

from ledgerline.session import checkpoint_root, materialize, scratch_path


def test_scratch_goes_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        assert root == named.rstrip("/")
    current = str(spark.sparkContext._jsc.sc().getCheckpointDir().get())
    assert root.replace("file:", "") in current.replace("file:", "")
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second and first.startswith(f"{root}/ledgerline-runs/x-")


def test_materialize_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").where("id % 3 = 0")
    saved = materialize(df, "lineage")
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, df.collect()))
    plan = saved._jdf.queryExecution().executedPlan().toString()
    assert "Range" not in plan and "FileScan parquet" in plan
