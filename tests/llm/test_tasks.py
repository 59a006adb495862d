"""Tests that Python tasks receive size-bounded batches and never leave partially written files."""

import numpy as np
import pyarrow as pa
import pytest

from plangap.llm.tasks import create_file, map_batches, open_file, split_by_weight


def test_map_batches_limits_batch_size_in_bytes(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    texts_df = spark.range(0, 300, numPartitions=1).selectExpr(
        "repeat('x', 65536) AS text"
    )
    sizes_df = map_batches(texts_df, measure_batches, "n_rows long, n_bytes long")
    n_rows, max_batch_bytes = sizes_df.selectExpr("sum(n_rows)", "max(n_bytes)").first()
    assert n_rows == 300 and max_batch_bytes < 5 * 2**20


def test_split_by_weight_ends_chunk_after_oversized_element():
    assert list(split_by_weight(np.array([3, 4, 50, 1, 0, 1]), 10)) == [(0, 3), (3, 6)]
    assert list(split_by_weight(np.array([], int), 10)) == []


def test_failed_task_leaves_no_file_and_can_be_retried(tmp_path):
    path = str(tmp_path / "store" / "part.bin")
    with pytest.raises(OSError, match="lost"), create_file(path) as file:
        file.write(b"half")
        raise OSError("lost")
    with pytest.raises(FileNotFoundError):
        open_file(path)
    for _ in range(2):
        with create_file(path) as file:
            file.write(b"whole")
    assert open_file(path).read() == b"whole"
