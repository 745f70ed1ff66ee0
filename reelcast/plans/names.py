"""Jobs that parse list columns and count, prune and encode the names in them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    when,
)

from reelcast.features import definitions
from reelcast.functions import list_cells
from reelcast.operators import encoding, sketches, vocabulary
from reelcast.sources.inputs import Inputs
from reelcast.sources.schemas import (
    CATEGORY_FAMILIES,
    FILM_KEY,
    LIST_FAMILIES,
    NAME_FAMILIES,
    SPARSE_FAMILIES,
)
from reelcast.sources.store import Store
from reelcast.sources.workspace import materialize


def parse_list_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode list cells into one typed row per record. A cell with no records yields one row with the reason."""
    cell = col("cell")
    cells = (
        Inputs(spark, data_dir)
        .films_for_parsing()
        .unpivot(FILM_KEY, list(LIST_FAMILIES), "family", "cell")
    )
    status = (
        when(size("records") > 0, "ok")
        .when(cell.isNull(), "missing")
        .when(list_cells.is_malformed(cell), "malformed")
        .otherwise("empty")
    )
    return (
        cells.withColumn("records", list_cells.records(cell))
        .withColumn("cell_status", status)
        .select(
            *FILM_KEY,
            "family",
            "cell_status",
            posexplode_outer("records").alias("position", "record"),
        )
        .select(
            *FILM_KEY,
            "family",
            coalesce(col("position") + 1, lit(0)).alias("record_no"),
            "cell_status",
            "record.name",
            col("record.id").alias("record_id"),
            "record.gender",
        )
    )


def name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each genre, company, country, language, keyword and person per split."""
    return (
        _mentions(spark, data_dir)
        .groupBy("split", *vocabulary.NAME_KEY)
        .agg(count("*").alias("mentions"))
    )


def one_sided_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names that occur in only one split and therefore cannot be used as features."""
    return vocabulary.single_split_names(
        vocabulary.count_by_split(_mentions(spark, data_dir))
    )


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names that occur in both splits and are therefore vocabulary candidates."""
    return vocabulary.shared(vocabulary.count_by_split(_mentions(spark, data_dir)))


def prune_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the vocabulary of names that occur in both splits and meet the minimum training frequency."""
    vocabulary_df = vocabulary.prune(
        vocabulary.count_by_split(_mentions(spark, data_dir))
    )
    return Store(spark, output_dir).write("vocabulary", vocabulary_df)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pruned vocabulary's coverage of each list column, by mentions and by films."""
    lists_df, vocabulary_df = _lists_and_vocabulary(spark, data_dir, NAME_FAMILIES)
    return vocabulary.coverage(lists_df, NAME_FAMILIES, vocabulary_df)


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's sorted, deduplicated categories, mapping unknown names to an out-of-vocabulary token."""
    lists_df, vocabulary_df = _lists_and_vocabulary(spark, data_dir, CATEGORY_FAMILIES)
    return vocabulary.canonical_lists(
        lists_df, CATEGORY_FAMILIES, vocabulary_df
    ).select(
        *FILM_KEY,
        "family",
        array_join("names", ",").alias("canonical"),
        size("names").alias("n_names"),
    )


def multi_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each film's categories as a multi-hot vector, and return one row per film and active indicator."""
    store = Store(spark, output_dir)
    lists_df = _materialize_name_lists(spark, data_dir, CATEGORY_FAMILIES)
    counts = vocabulary.count_by_split(vocabulary.mentions(lists_df, CATEGORY_FAMILIES))
    layout = store.write("indicator_layout", encoding.indicator_layout(counts))
    encoded = encoding.with_indicators(lists_df, CATEGORY_FAMILIES, layout)
    vector = encoding.indicator_vector(col("indicator_slots"), layout.count())
    stored = store.write("indicator_vectors", encoded.withColumn("vector", vector))
    pairs = arrays_zip("indicator_names", "indicator_slots")
    return stored.select(*FILM_KEY, inline(pairs).alias("indicator", "slot"))


def encode_credits_and_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode keywords, cast and crew as sparse counts over pruned vocabularies of any size."""
    lists_df, vocabulary_df = _lists_and_vocabulary(spark, data_dir, SPARSE_FAMILIES)
    return encoding.sparse_counts(
        vocabulary.mentions(lists_df, SPARSE_FAMILIES), vocabulary_df
    )


def collection_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each film's first collection, assigning consecutive integers in sorted name order."""
    family = "belongs_to_collection"
    films = Inputs(spark, data_dir).films()
    films = films.withColumn(
        "collection_id", get(list_cells.integer_values(col(family), "id"), 0)
    )
    films = definitions.parse_list_columns(films, [family]).withColumn(
        "collection_name", definitions.collection_name()
    )
    codes = materialize(
        encoding.fit_label_codes(films, "collection_name", "collection_code")
    )
    encoded = encoding.with_label_code(
        films, codes, "collection_name", "collection_code"
    )
    return encoded.select(
        *FILM_KEY, "collection_id", "collection_name", "collection_code"
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct name count per list column to size the encoding before fitting a vocabulary."""
    return sketches.distinct_name_estimates(_mentions(spark, data_dir), NAME_FAMILIES)


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent companies, keywords and people without a full per-name aggregation."""
    return sketches.frequent_names(
        _mentions(spark, data_dir, ("production_companies", *SPARSE_FAMILIES))
    )


def _mentions(
    spark: SparkSession, data_dir: str, families: Sequence[str] = NAME_FAMILIES
) -> DataFrame:
    return vocabulary.mentions(_load_name_lists(spark, data_dir, families), families)


def _load_name_lists(
    spark: SparkSession, data_dir: str, families: Sequence[str]
) -> DataFrame:
    return vocabulary.name_lists(Inputs(spark, data_dir).films_for_parsing(), families)


def _materialize_name_lists(
    spark: SparkSession, data_dir: str, families: Sequence[str]
) -> DataFrame:
    """Materialize the name lists for jobs that scan them twice, since rereading is much cheaper than reparsing."""
    return materialize(_load_name_lists(spark, data_dir, families))


def _lists_and_vocabulary(
    spark: SparkSession, data_dir: str, families: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    lists_df = _materialize_name_lists(spark, data_dir, families)
    return lists_df, materialize(
        vocabulary.prune(
            vocabulary.count_by_split(vocabulary.mentions(lists_df, families))
        )
    )
