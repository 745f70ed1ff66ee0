"""Count the names in list columns and select the feature vocabulary.

A mention is a list record with a non-null name. Vocabularies grow with the data, so they always remain DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    lit,
    sort_array,
    try_divide,
    when,
)

from reelcast.functions.list_cells import text_values
from reelcast.operators.frames import alias_columns, small_frame
from reelcast.operators.joins import join_lookup
from reelcast.sources.schemas import FILM_KEY, SPLITS

NAME_KEY = ["family", "name"]
MIN_TRAIN_MENTIONS = 5


def name_columns(families: Sequence[str]) -> dict[str, Column]:
    """Return an expression per family that parses its raw list column into an array with one nullable name per record."""
    return {family: text_values(col(family), "name") for family in families}


def name_lists(
    films: DataFrame, families: Sequence[str], id_cols: Sequence[str] = FILM_KEY
) -> DataFrame:
    """Select ``id_cols`` and one parsed array of names per family from the raw films."""
    return films.select(*id_cols, *alias_columns(name_columns(families)))


def mentions(
    lists_df: DataFrame, families: Sequence[str], id_cols: Sequence[str] = FILM_KEY
) -> DataFrame:
    """Explode the output of :func:`name_lists` into one row per mention, with ``id_cols``, ``family`` and ``name``."""
    unpivoted = _unpivot_families(lists_df, families, id_cols)
    # Filter nulls after exploding: filtering the arrays needs a lambda, which disables whole-stage codegen.
    return unpivoted.select(*id_cols, "family", explode("names").alias("name")).where(
        isnotnull("name")
    )


def count_by_split(
    mentions_df: DataFrame, min_train_mentions: int = MIN_TRAIN_MENTIONS
) -> DataFrame:
    """Compute ``train_mentions``, ``test_mentions`` and the ``kept`` flag for each family and name."""
    counts = mentions_df.groupBy(*NAME_KEY).agg(
        *[
            count_if(col("split") == split).alias(f"{split}_mentions")
            for split in SPLITS
        ]
    )
    return counts.withColumn("kept", is_kept(col("test_mentions"), min_train_mentions))


def is_kept(
    test_mentions: Column, min_train_mentions: int = MIN_TRAIN_MENTIONS
) -> Column:
    """Return whether a name is non-empty, meets the minimum training frequency and occurs in the test split."""
    return (
        (col("name") != "")
        & (col("train_mentions") >= min_train_mentions)
        & (test_mentions > 0)
    )


def prune(counts: DataFrame) -> DataFrame:
    """Build the vocabulary by filtering the output of :func:`count_by_split` on ``kept``."""
    return counts.where("kept").drop("kept")


def single_split_names(counts: DataFrame) -> DataFrame:
    """Return the names that occur in only one split."""
    train = col("train_mentions")
    test = col("test_mentions")
    return counts.where((train == 0) | (test == 0)).select(
        *NAME_KEY,
        when(train > 0, "train").otherwise("test").alias("only_in"),
        (train + test).alias("mentions"),
    )


def shared(counts: DataFrame) -> DataFrame:
    """Return the names that occur in both splits."""
    return counts.where(
        (col("train_mentions") > 0) & (col("test_mentions") > 0)
    ).select(*NAME_KEY)


def catch_all_name(family: Column) -> Column:
    """Return the out-of-vocabulary (OOV) token for a family."""
    return concat(family, lit("_etc"))


def canonical_lists(
    lists_df: DataFrame, families: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Return sorted, deduplicated ``names`` per film and family, mapping unknown names to the OOV token."""
    name = col("name")
    canonical_name = when(col("kept"), name).when(
        name.isNotNull(), catch_all_name(col("family"))
    )
    flagged = _judged(lists_df, families, vocabulary)
    return flagged.groupBy(*FILM_KEY, "family").agg(
        sort_array(collect_set(canonical_name)).alias("names")
    )


def coverage(
    lists_df: DataFrame, families: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Compute vocabulary coverage of mentions and films for each split and family."""
    per_film = (
        _judged(lists_df, families, vocabulary)
        .groupBy(*FILM_KEY, "family")
        .agg(count("name").alias("n"), count("kept").alias("n_kept"))
    )
    n, n_kept = col("n"), col("n_kept")
    film_counts = {
        "films_empty": count_if(n == 0),
        "films_all_kept": count_if((n > 0) & (n_kept == n)),
        "films_some_kept": count_if((n_kept > 0) & (n_kept < n)),
        "films_none_kept": count_if((n > 0) & (n_kept == 0)),
    }
    totals = per_film.groupBy("split", "family").agg(
        F.sum(n).alias("mentions"),
        F.sum(n_kept).alias("kept_mentions"),
        *alias_columns(film_counts),
    )
    report_rows = [(split, family) for split in SPLITS for family in families]
    report = small_frame(
        lists_df.sparkSession, report_rows, "split string, family string"
    )
    kept_share = try_divide("kept_mentions", "mentions").alias("kept_share")
    return (
        report.join(totals, ["split", "family"], "left")
        .fillna(0)
        .select(
            "split", "family", "mentions", "kept_mentions", kept_share, *film_counts
        )
    )


def recount_replaced(
    counts: DataFrame,
    old_films: DataFrame,
    new_films: DataFrame,
    families: Sequence[str],
) -> DataFrame:
    """Return the :func:`count_by_split` rows that change when raw test films ``new_films`` replace ``old_films``."""
    signed_films = old_films.withColumn("sign", lit(-1)).unionByName(
        new_films.withColumn("sign", lit(1))
    )
    deltas = (
        mentions(name_lists(signed_films, families, ["sign"]), families, ["sign"])
        .groupBy(*NAME_KEY)
        .agg(F.sum("sign").alias("change"))
        .where(col("change") != 0)
    )
    updated_mentions = col("test_mentions") + col("change")
    return (
        deltas.join(counts, NAME_KEY, "left")
        .fillna(0)
        .withColumns(
            {"test_mentions": updated_mentions, "kept": is_kept(updated_mentions)}
        )
        .drop("change")
    )


def changed_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the names in ``after`` whose test counts differ from ``before``, with their old and new ``kept`` flags."""
    before = before.select(
        *NAME_KEY,
        col("test_mentions").alias("test_before"),
        col("kept").alias("kept_before"),
    )
    return (
        after.withColumnsRenamed({"test_mentions": "test_after", "kept": "kept_after"})
        .join(before, NAME_KEY, "left")
        .fillna({"test_before": 0, "kept_before": False})
        .where(col("test_before") != col("test_after"))
        .select(
            *NAME_KEY,
            "train_mentions",
            "test_before",
            "test_after",
            "kept_before",
            "kept_after",
        )
    )


def _unpivot_families(
    lists_df: DataFrame, families: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    return lists_df.unpivot(list(id_cols), list(families), "family", "names")


def _judged(
    lists_df: DataFrame, families: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Explode the lists, setting ``kept`` to true for vocabulary names, else null. An empty list yields one null-name row."""
    records = _unpivot_families(lists_df, families, FILM_KEY).select(
        *FILM_KEY, "family", explode_outer("names").alias("name")
    )
    return join_lookup(
        records, vocabulary.select(*NAME_KEY, lit(True).alias("kept")), NAME_KEY
    )
