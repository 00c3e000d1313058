"""Test that results are unchanged when tasks fail after producing their output and are retried."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext

from fieldmetrics.llm import queries
from tests.sessions import create_local_session


def stores_without_and_with_failures(scratch: Path, data_dir: str) -> list[list[tuple]]:
    spark = create_local_session(scratch, master="local[4,2]")
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("failed on purpose")

        return map_in_arrow(df, fail_first_attempt, schema)

    def collect_stored_tokens(name: str) -> list[tuple]:
        return sorted(
            map(
                tuple,
                queries.stored_tokens(spark, data_dir, f"{scratch}/{name}").collect(),
            )
        )

    with spark:
        baseline = collect_stored_tokens("smooth")
        with patch.object(dataframe_cls, "mapInArrow", flaky_map_in_arrow):
            return [baseline, collect_stored_tokens("troubled")]


def test_token_store_ignores_files_from_failed_attempts(sample_dir, tmp_path):
    # Run in a separate process because the shared Spark session does not retry tasks.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        baseline, retried = pool.submit(
            stores_without_and_with_failures, tmp_path, sample_dir
        ).result()
    assert baseline and retried == baseline
    assert len(list(tmp_path.glob("troubled/**/*.zst"))) > len(
        list(tmp_path.glob("smooth/**/*.zst"))
    )
