"""Tests for tuning the CLI session's initial shuffle partition count to the input size."""

import pytest

from ordermill import session
from ordermill.session import (
    INITIAL_PARTITIONS,
    SHUFFLE_PARTITIONS,
    tune_shuffle_partitions,
)


@pytest.fixture
def unsized(spark):
    """Yield a session with no explicit shuffle partition count."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.unset(SHUFFLE_PARTITIONS)
    yield spark
    spark.conf.unset(INITIAL_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


@pytest.fixture
def inputs(tmp_path, monkeypatch):
    """Return a factory for input paths (directory, file, missing) sized to a partition count."""
    monkeypatch.setattr(session, "PARTITION_INPUT_BYTES", 2)

    def write_inputs(num_partitions: int) -> list[str]:
        (tmp_path / "folder").mkdir()
        for name in ("folder/part", "file"):
            (tmp_path / name).write_bytes(bytes(num_partitions))
        return [str(tmp_path / name) for name in ("folder", "file", "absent")]

    return write_inputs


@pytest.mark.parametrize(
    ("worth", "expected"), [(3, None), (5_000, "5000"), (10**6, "100000")]
)
def test_initial_partitions_scale_with_input_size_within_bounds(
    unsized, inputs, worth, expected
):
    tune_shuffle_partitions(unsized, inputs(worth))
    assert unsized.conf.get(INITIAL_PARTITIONS, None) == expected


def test_explicit_shuffle_partition_count_is_not_overridden(spark, inputs):
    tune_shuffle_partitions(spark, inputs(5_000))
    assert spark.conf.get(INITIAL_PARTITIONS, None) is None
