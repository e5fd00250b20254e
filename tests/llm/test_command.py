"""Tests for running corpus jobs from the command line."""

import pytest

from blotter.llm.__main__ import main
from blotter.llm.sharding import read_slot_map


def test_job_writes_output_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    command = [
        "virtual_slot_shards",
        "--data",
        sample_dir,
        "--output",
        f"{tmp_path}/result",
    ]
    main([*command, "--store", f"{tmp_path}/map"])
    assert (
        spark.read.parquet(f"{tmp_path}/result").select("shard").distinct().count()
        == 40
    )
    assert read_slot_map(spark, f"{tmp_path}/map").shards == 40
    with pytest.raises(SystemExit, match="already exists"):
        main(command)
