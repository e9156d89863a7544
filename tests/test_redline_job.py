import os
from quire.plans import redline_job


def test_resolve_job_keeps_version_ids(spark, sf01_dir, scratch_dir):
    runs = spark.read.parquet(os.path.join(sf01_dir, "doc_runs.parquet"))
    decisions = runs.where("kind in ('ins','del') and w_id rlike '^[0-9]+$'").selectExpr(
        "version_id", "w_id", "cast(w_id as long) % 2 = 1 as accept").distinct()
    out = os.path.join(scratch_dir, "resolve")
    new = redline_job.run_resolve_tracked_edits(spark, sf01_dir, decisions, out)
    assert new.select("version_id").distinct().count() == runs.select("version_id").distinct().count()
    left = new.join(decisions, ["version_id", "w_id"], "left_semi").where("kind in ('ins','del')").count()
    assert left == 0
