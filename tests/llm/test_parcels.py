"""Tests that records are shuffled to their groups intact, in a bounded number of batches."""

import numpy as np
import pyarrow as pa
import pytest

from orgdata.llm.parcels import deliver
from tests.support import assert_rows, physical_plan


@pytest.mark.parametrize(
    ("groups", "fan_out", "hops"), [(1, 2, 1), (50, 50, 1), (50, 4, 3)]
)
def test_each_record_is_routed_to_its_group_exactly_once(spark, groups, fan_out, hops):
    def map_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield ids % groups, pa.array(
                [b"x" * record_id for record_id in ids], pa.binary()
            )
            yield ids[:0], pa.array([], pa.binary())

    def reduce_group(group, records):
        sizes = sorted(map(len, records.to_pylist()))
        return pa.table({"group": np.array([group]), "sizes": [sizes]})

    schema = "group long, sizes array<long>"
    result_df = deliver(
        spark.range(0, 500, 1, 5),
        map_batches,
        reduce_group,
        schema,
        groups=groups,
        fan_out=fan_out,
    )
    assert physical_plan(result_df).count("Exchange") == hops
    assert_rows(
        result_df,
        [(group, tuple(range(group, 500, groups))) for group in range(groups)],
    )
