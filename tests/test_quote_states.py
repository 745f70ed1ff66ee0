"""Tests for detecting whether a CSV line ends inside a quoted field."""

from itertools import product

import pyarrow as pa
from pyspark.sql.functions import col, concat, lit

from reelcast.operators.frames import small_frame
from reelcast.sources import csv_records


def test_arrow_batch_quote_states_match_column_expression(spark):
    lines = [
        "".join(line) for size in range(7) for line in product('",\xe9\r', repeat=size)
    ]
    line = col("line")
    df = small_frame(spark, zip(lines), "line string")
    states = {"opens": line, "stays_open": concat(lit('"'), line)}
    expected = df.select(
        *(
            csv_records.ends_inside_quotes(text).alias(name)
            for name, text in states.items()
        )
    ).toArrow()
    actual = csv_records._with_quote_states(
        pa.record_batch({"line": pa.array(lines).cast(pa.binary())})
    )
    assert actual.select(list(states)).to_pydict() == expected.to_pydict()
