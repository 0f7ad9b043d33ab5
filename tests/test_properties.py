"""Properties: invariances of the series kernels and independence from input partitioning."""

import numpy as np
from hypothesis import strategies as st

from calorix.operators import band
from calorix.sources import tables
from calorix.sources.messages import valid_readings
from tests.conftest import data_dir

series = st.lists(st.integers(min_value=-10_000, max_value=10_000), min_size=5, max_size=60, unique=True)


def test_band_results_ignore_input_partitioning(spark):
    records = tables.topic_records(spark, data_dir("odd"))
    base = {tuple(r) for r in band.band_anomalies(valid_readings(records)).collect()}
    shuffled = records.repartition(7).sortWithinPartitions("msg_offset", ascending=False)
    other = {tuple(r) for r in band.band_anomalies(valid_readings(shuffled)).collect()}
    assert base == other
