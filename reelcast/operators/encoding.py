"""Categorical encoding: label codes, binary indicators and sparse counts.

Indices are assigned in Unicode code point order, matching Spark's string comparison. Layouts are fitted as
DataFrames because fitting a ``StringIndexer`` or ``CountVectorizer`` collects every label in one process.
"""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructField, StructType

from reelcast.operators.frames import constant
from reelcast.operators.joins import join_lookup
from reelcast.operators.ordering import with_row_index
from reelcast.operators.vocabulary import NAME_KEY, catch_all_name, mentions
from reelcast.sources.schemas import FILM_KEY

UNSEEN_CODE = -1
MAX_LAYOUT_IN_MEMORY = 10_000


def fit_label_codes(df: DataFrame, input_col: str, code_col: str) -> DataFrame:
    """Assign zero-based codes to the distinct values of ``input_col`` in sorted order."""
    return with_row_index(df.select(input_col).distinct(), [input_col], code_col)


def with_label_code(
    df: DataFrame, codes: DataFrame, input_col: str, code_col: str
) -> DataFrame:
    """Join the codes from :func:`fit_label_codes`, using ``UNSEEN_CODE`` for unseen values."""
    return join_lookup(df, codes, [input_col]).fillna({code_col: UNSEEN_CODE})


def indicator_layout(
    counts: DataFrame, without_catch_all: Sequence[str] = ("genres",)
) -> DataFrame:
    """Return a ``(family, name, indicator, slot)`` row for every indicator set by at least one film.

    Each in-vocabulary name gets the indicator ``family=name``. All other names in a family share its
    catch-all indicator, whose ``name`` is null.
    """
    family = col("family")
    in_vocabulary = col("kept")
    indicators = counts.where(
        in_vocabulary | ~family.isin(list(without_catch_all))
    ).select(
        family,
        when(in_vocabulary, col("name")).alias("name"),
        when(in_vocabulary, concat_ws("=", family, "name"))
        .otherwise(catch_all_name(family))
        .alias("indicator"),
    )
    return with_row_index(indicators.distinct(), ["indicator"], "slot").withColumn(
        "slot", col("slot").cast("int")
    )


def with_indicators(
    films: DataFrame,
    families: Sequence[str],
    layout: DataFrame,
    max_in_memory: int = MAX_LAYOUT_IN_MEMORY,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Replace the name arrays with sorted ``indicator_slots`` and ``indicator_names`` (multi-hot encoding).

    A layout of up to ``max_in_memory`` rows is collected and used as an in-memory lookup. A larger one is
    joined to the mentions. If ``stored``, a materialized table of the same films and names, is given, the
    mentions are read from it so that ``films`` is computed only once.
    """
    entries = layout.orderBy("slot").limit(max_in_memory + 1).collect()
    if 0 < len(entries) <= max_in_memory:
        return _look_up_indicators(films, families, entries).drop(*families)
    return _join_indicators(
        films, mentions(films if stored is None else stored, families), layout
    ).drop(*families)


def indicator_vector(slots: Column, width: int) -> Column:
    """Convert sorted slots to a sparse binary MLlib vector. JSON is the only way to do so without a Python UDF."""
    sparse = struct(
        lit(0).alias("type"),
        lit(width).alias("size"),
        slots.alias("indices"),
        array_repeat(lit(1.0), size(slots)).alias("values"),
    )
    wrapper_schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(sparse.alias("vector"))), wrapper_schema)["vector"]


def with_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble non-null numeric and vector columns into the MLlib vector column ``features``."""
    # VectorAssembler does not support column names that need quoting.
    aliases = {
        name: f"_input_{index}"
        for index, name in enumerate(columns)
        if not name.isidentifier()
    }
    assembler = VectorAssembler(
        inputCols=[aliases.get(name, name) for name in columns], outputCol="features"
    )
    renamed = assembler.transform(df.withColumnsRenamed(aliases))
    assembled = renamed.withColumnsRenamed(
        {alias: name for name, alias in aliases.items()}
    )
    # Drop the assembler's per-feature metadata, which would otherwise be serialized with every downstream task.
    width = assembled.schema["features"].metadata["ml_attr"]["num_attrs"]
    return assembled.withMetadata("features", vector_size_metadata(width))


def vector_size_metadata(width: int) -> dict:
    """Return column metadata that declares the vector size, so MLlib does not have to infer it from a row."""
    return {"ml_attr": {"num_attrs": width}}


def sparse_counts(mentions_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count ``mentions`` per film, family and ``slot``.

    Each family's vocabulary is indexed from 0. Out-of-vocabulary names share the next slot, with a null name.
    """
    indexed = with_row_index(vocabulary.select(*NAME_KEY), NAME_KEY, "position")
    family_ranges = indexed.groupBy("family").agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    slot = coalesce(col("position") - col("first"), "size", lit(0))
    name = when(col("position").isNotNull(), col("name"))
    return (
        join_lookup(mentions_df, indexed, NAME_KEY)
        .join(broadcast(family_ranges), "family", "left")
        .groupBy(*FILM_KEY, "family", slot.alias("slot"), name.alias("name"))
        .agg(count("*").cast("int").alias("mentions"))
    )


def _look_up_indicators(
    films: DataFrame, families: Sequence[str], entries: Sequence[Row]
) -> DataFrame:
    def qualify_names(family: str) -> Column:
        return transform(
            array_compact(family), lambda name: concat(lit(f"{family}="), name)
        )

    indicators = [entry.indicator for entry in entries]
    names_by_slot = constant(indicators, "array<string>")
    catch_all_by_family = constant(
        {entry.family: entry.slot for entry in entries if entry.name is None},
        "map<string, int>",
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        indicators, inputCol="_wanted", outputCol="_found"
    )

    matched_slots = unwrap_udt("_found")["indices"]
    unmatched_names = array_except(
        "_wanted", transform(matched_slots, lambda slot: names_by_slot[slot])
    )
    catch_all_slots = array_compact(
        transform(
            unmatched_names,
            lambda name: catch_all_by_family[substring_index(name, "=", 1)],
        )
    )
    # The set operations are skipped for rows where every name matched. Catch-all slots never overlap matched slots.
    all_slots = sort_array(concat(matched_slots, array_distinct(catch_all_slots)))
    return (
        vectorizer.transform(
            films.withColumn("_wanted", concat(*map(qualify_names, families)))
        )
        .withColumn(
            "indicator_slots",
            when(size(matched_slots) == size("_wanted"), matched_slots).otherwise(
                all_slots
            ),
        )
        .withColumn(
            "indicator_names",
            transform("indicator_slots", lambda slot: names_by_slot[slot]),
        )
        .drop("_wanted", "_found")
    )


def _join_indicators(
    films: DataFrame, mentions_df: DataFrame, layout: DataFrame
) -> DataFrame:
    entry = struct("slot", "indicator")
    name_lookup = layout.where(col("name").isNotNull()).select(
        *NAME_KEY, entry.alias("own")
    )
    catch_all_lookup = layout.where(col("name").isNull()).select(
        "family", entry.alias("shared")
    )
    film_indicators = (
        join_lookup(mentions_df, name_lookup, NAME_KEY)
        .join(broadcast(catch_all_lookup), "family", "left")
        .groupBy(*FILM_KEY)
        .agg(sort_array(collect_set(coalesce("own", "shared"))).alias("entries"))
    )
    indicator_cols = {
        "indicator_slots": coalesce("entries.slot", array()),
        "indicator_names": coalesce("entries.indicator", array()),
    }
    return (
        films.join(film_indicators, FILM_KEY, "left")
        .withColumns(indicator_cols)
        .drop("entries")
    )
