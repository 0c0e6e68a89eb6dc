"""Cluster sizing settings."""

from __future__ import annotations

from punctual.session import sizing_conf


def test_sizing_scales_with_volume_and_cores():
    small = sizing_conf(total_cores=64)
    assert small["spark.sql.shuffle.partitions"] == "128"
    big = sizing_conf(total_cores=4000, input_bytes=100 << 40)
    assert big["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))
    mid = sizing_conf(total_cores=4000, input_bytes=4 << 40)
    assert mid["spark.sql.shuffle.partitions"] == str((4 << 40) // (256 << 20))
    assert big["spark.sql.adaptive.enabled"] == "true"
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
