"""Pass input columns through an operator without name collisions with its intermediate columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from reelcast.operators.frames import alias_columns

# Composite key that identifies and orders the documents of a keyed table. Neither column is ever null.
ROW_KEY = ["doc", "version"]

_MAX_ID = 2**63 - 1


def column(name: str) -> Column:
    """Reference a column by its literal name, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Project documents to ``doc``, ``version``, ``text`` and ``row``, a struct of all columns except the text."""
    text = col("text").cast("string")
    return docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("doc"),
        xxhash64(text).alias("version"),
        text.alias("text"),
        struct(
            *(column(name) for name in docs.columns if name.lower() != "text")
        ).alias("row"),
    )


def restore_columns(
    keyed_rows: DataFrame, docs: DataFrame, result_cols: Mapping[str, Column]
) -> DataFrame:
    """Select the columns of ``docs`` from a DataFrame derived from ``to_keyed_rows(docs)``, then ``result_cols``."""
    passthrough_cols = {
        name: col("text") if name.lower() == "text" else col("row")[name]
        for name in docs.columns
        if name.lower() not in result_cols
    }
    return keyed_rows.select(
        *alias_columns(passthrough_cols), *alias_columns(result_cols)
    )
