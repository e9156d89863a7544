import os

from pyspark.sql import functions as F

from quire.functions.cells import current_cells
from quire.plans import fill_job, review
from tests.compare import rows_of


def test_fill_job_writes_cells(spark, sf01_dir, scratch_dir):
    out = os.path.join(scratch_dir, "fill")
    result = fill_job.run_fill_review_grid(spark, sf01_dir, out)
    want = review.fill_review_grid(spark, sf01_dir)
    assert rows_of(result.toPandas(), result.columns) == rows_of(want.toPandas(), result.columns)
    new_cells = spark.read.parquet(os.path.join(out, "review_cells.parquet"))
    old_cells = spark.read.parquet(os.path.join(sf01_dir, "review_cells.parquet"))
    # No stored row is lost; missing cells are added.
    assert new_cells.join(old_cells.select("cell_id"), "cell_id", "left_semi").count() == old_cells.count()
    # A second fill over the new cells finds only the cells that ended in error.
    cur = current_cells(new_cells)
    key = ["review_id", "document_id", "column_index"]
    done = result.where("status = 'done'").select(*key)
    assert cur.join(done, key, "left_semi").where("status <> 'done'").count() == 0
    gen = spark.read.parquet(os.path.join(out, "cell_updates", "step=generating"))
    assert gen.count() == result.count() and gen.where(F.col("status") != "generating").count() == 0
