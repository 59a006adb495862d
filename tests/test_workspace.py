"""Check that workspace cleanup removes only the data staged within its context."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

from plangap import Model
from plangap.reports.variance import opex_variance_annual
from plangap.sources.workspace import cleaning_up, run_concurrently, stage


def is_stored(rows) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in rows.inputFiles())


def test_cleanup_preserves_inputs_outputs_and_other_runs(spark, awkward):
    before_df = stage(spark.range(3))
    with cleaning_up(spark), ThreadPoolExecutor(1) as executor:
        scoped_dfs = [
            stage(spark.range(3)),
            *run_concurrently(spark, stage, [spark.range(3)]),
        ]
        other_run_df = executor.submit(stage, spark.range(3)).result()
        output_df = opex_variance_annual(spark, awkward)
        assert all(map(is_stored, scoped_dfs))
    assert not any(map(is_stored, scoped_dfs))
    input_df = Model(spark, awkward).table("actual_opex")
    after_df = stage(spark.range(3))
    assert all(
        df.count() > 0
        for df in (before_df, other_run_df, output_df, input_df, after_df)
    )
