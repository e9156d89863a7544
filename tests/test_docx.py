import os

import pandas as pd
import pytest

from quire.operators.documents import distinct_runs
from quire.sources import docx
from tests.compare import rows_of

COLS = ["document_id", "version_id", "para_idx", "run_idx", "kind", "w_id", "props", "text"]


@pytest.mark.parametrize("which", ["sf01_dir", "odd_dir"])
def test_runs_round_trip_through_word_files(spark, request, which):
    d = request.getfixturevalue(which)
    runs = distinct_runs(spark.read.parquet(os.path.join(d, "doc_runs.parquet")))
    versions = spark.read.parquet(os.path.join(d, "doc_versions.parquet"))
    back = docx.docx_to_runs(docx.write_docx(runs, versions))
    assert back.where("error is not null").count() == 0
    assert rows_of(back.toPandas(), COLS) == rows_of(runs.toPandas(), COLS)


def test_bad_file_is_an_error_row(spark):
    # Made-up corrupt bytes for the test.
    files = spark.createDataFrame([(1, 2, bytearray(b"not a zip"))], "document_id long, version_id long, docx binary")
    rows = docx.docx_to_runs(files).collect()
    assert len(rows) == 1 and rows[0].error and rows[0].kind is None


def test_runs_of_many_files_come_in_small_frames():
    file = docx._pack("<w:p>" + "<w:r><w:t>a</w:t></w:r>" * 30 + "</w:p>")
    batch = pd.DataFrame({"document_id": range(50), "version_id": range(50), "docx": [file] * 50})
    sizes = [len(frame) for frame in docx.run_frames([batch, batch], most=400)]
    assert max(sizes) <= 400 and sum(sizes) == 3000
