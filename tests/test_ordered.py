"""Compare blockwise operators with plain Python reference results across block sizes."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.builders import utc_datetime, make_df, view
from tests.comparison import assert_same_rows, collect_sorted_rows
from viewtally.operators.components import connected_components
from viewtally.operators.durations import peak_concurrency
from viewtally.operators.ordered import with_preceding_max
from viewtally.operators.topic_health import find_offset_gaps


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_preceding_max_matches_reference(spark, block_size):
    rng = random.Random(block_size)
    rows = [
        (rng.randrange(-40, 40), rng.choice([None, rng.randrange(1000)]))
        for _ in range(60)
    ]
    df = spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), ["step", "value"])
    )
    expected = [
        (
            step,
            value,
            max((v for s, v in rows if s < step and v is not None), default=None),
        )
        for step, value in rows
    ]
    assert_same_rows(
        collect_sorted_rows(
            with_preceding_max(df, "max", col("step"), col("value"), block_size)
        ),
        expected,
    )


@pytest.mark.parametrize("block_bits", [0, 3, 16])
def test_finds_offset_gaps(spark, block_bits):
    offsets = sorted(random.Random(block_bits).sample(range(120), 70))
    messages_df = make_df(
        spark,
        "view_log",
        [(0, offset, utc_datetime("00:00"), None, None) for offset in offsets],
    )
    gaps_df = find_offset_gaps(messages_df, block_bits).select(
        "first_missing", "last_missing"
    )
    assert collect_sorted_rows(gaps_df) == [
        (low + 1, high - 1) for low, high in pairwise(offsets) if high - low > 1
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-1000, 1000), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    cycle = nodes[800:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle[:1]),
        (5000, 5000),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges, strict=True)), ["a", "b"]))
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(collect_sorted_rows(components_df), expected)
