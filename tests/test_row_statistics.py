"""Tests for row-wise statistics across feature columns."""

import re

import numpy as np
import pytest

from reelcast.operators.frames import ROW_STATISTICS, small_frame, with_row_statistics
from reelcast.sources.workspace import materialize
from tests.helpers import assert_rows_equal, get_query_plan


@pytest.mark.parametrize("width", [52, 300])
def test_sums_leading_columns_without_a_lambda_and_includes_remaining_columns(
    spark, width
):
    x = np.random.default_rng(width).normal(3, size=(4, width))
    columns = [f"c{i}" for i in range(width)]
    df = materialize(
        small_frame(spark, x.tolist(), ", ".join(f"{name} double" for name in columns))
    )
    actual = with_row_statistics(df, columns).select(*ROW_STATISTICS)
    assert not re.search(r"array\([^)]*\bc0#", get_query_plan(actual))
    mean = x.mean(axis=1)
    log_variance = np.log1p(x.var(axis=1))
    assert_rows_equal(
        actual, zip(mean, log_variance, x.sum(axis=1) + mean + log_variance), rel=1e-12
    )
