import csv
import os
import random
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from reelcast.operators.frames import small_frame
from reelcast.plans import baseline, preparation
from reelcast.sources import workspace
from reelcast.sources.csv_files import publish_csv, read_csv
from reelcast.sources.deliveries import deduplicate_files, read_landing_folder
from reelcast.sources.files import FileSystem
from reelcast.sources.inputs import Inputs
from reelcast.sources.keyed_table import KeyedTable
from reelcast.sources.schemas import HEADER_ALIASES, TABLES, SchemaError
from reelcast.sources.store import Store
from reelcast.study import SUBMISSION_FILE
from tests import made_up
from tests.brute_force import features
from tests.brute_force.deliveries import NULL_MARKERS
from tests.brute_force.tables import table
from tests.helpers import assert_rows_equal, read_csv_parts, settings


def test_validation_counts_match_brute_force(spark, data_dir):
    assert_rows_equal(
        preparation.validate_inputs(spark, data_dir), features.validate_inputs(data_dir)
    )


def test_empty_tables_have_no_validation_errors(spark, empty_dir):
    assert_rows_equal(
        preparation.validate_inputs(spark, empty_dir),
        features.validate_inputs(empty_dir),
    )


def test_reports_all_schema_mismatches_and_missing_input(spark, tmp_path):
    spark.range(1).selectExpr("id AS imdb_id", "1D AS rating").write.parquet(
        str(tmp_path / "ratings_test.parquet")
    )
    with pytest.raises(
        SchemaError, match="imdb_id is bigint, not string; column total_votes is absent"
    ):
        Inputs(spark, str(tmp_path)).table("ratings_test")
    with pytest.raises(FileNotFoundError, match="corrections.csv"):
        Inputs(spark, str(tmp_path)).corrections()


def test_only_conflicting_ratings_are_quarantined(spark, tmp_path):
    ratings = [
        {"imdb_id": key, "rating": value}
        for key, value in zip("aabbb", [1.0, 1.0, 2.0, 2.0, None])
    ]
    preparation.prepare_films(
        spark, made_up.write_tables(tmp_path, ratings_test=ratings), str(tmp_path)
    )
    quarantined_df = Store(spark, str(tmp_path)).read("quarantined_ratings")
    assert_rows_equal(
        quarantined_df, [("test", "b", 2.0, None, 2), ("test", "b", None, None, 1)]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("name", ["films_train", "ratings_test", "corrections"])
def test_csv_inputs_are_typed_by_header_name(spark, odd_dir, tmp_path, name, line_end):
    def normalize_null(value):
        return None if value in NULL_MARKERS else value

    rows = table(odd_dir, name)
    column_to_alias = {column: alias for alias, column in HEADER_ALIASES.items()}
    renamed = [
        {column_to_alias.get(column, column): value for column, value in row.items()}
        for row in rows
    ]
    text = made_up.csv_text(renamed, ["extra", *sorted(renamed[0])], line_end)
    (tmp_path / f"{name}.csv").write_text(text, newline="")
    loaded_df = Inputs(spark, str(tmp_path)).table(name)
    assert loaded_df.schema == TABLES[name]
    assert_rows_equal(
        loaded_df, [list(map(normalize_null, row.values())) for row in rows]
    )


def test_csv_type_mismatch_fails_job(spark, tmp_path):
    (tmp_path / "ratings_test.csv").write_text("imdb_id,rating,total_votes\na,good,1\n")
    with pytest.raises(Exception, match="column rating is no double: good"):
        Inputs(spark, str(tmp_path)).table("ratings_test").collect()


def test_single_csv_file_round_trips_with_inferred_schema(spark, tmp_path):
    df = spark.range(9, numPartitions=3).selectExpr(
        "int(id)", "id / 2 AS half", "concat('a,\"\n', id) AS text"
    )
    publish_csv(df, str(tmp_path / "out.csv"), single_file=True)
    loaded_df = read_csv(spark, str(tmp_path / "out.csv"))
    assert (tmp_path / "out.csv").is_file() and loaded_df.dtypes == df.dtypes
    assert_rows_equal(loaded_df, df.collect())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_without_multiline_records_is_split_into_partitions(
    spark, tmp_path, line_end
):
    rows = [
        {"imdb_id": f'key, "{i}"', "rating": 7.5, "total_votes": float(i)}
        for i in range(2000)
    ]
    (tmp_path / "ratings_test.csv").write_text(
        made_up.csv_text(rows, list(rows[0]), line_end), newline=""
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        loaded_df = Inputs(spark, str(tmp_path)).table("ratings_test")
        assert loaded_df.rdd.getNumPartitions() > 4
        assert_rows_equal(loaded_df, rows)


@pytest.mark.parametrize(
    ("line_end", "characters"), [("\r\n", 'a ,"\r\n'), ("\r\n", "a\r"), ("\r", "a,\r")]
)
def test_quoted_line_breaks_are_preserved_for_any_line_ending(
    spark, tmp_path, line_end, characters
):
    texts = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(characters, repeat=size)
    ]
    rows = [{"first": text, "last": text} for text in texts]
    (tmp_path / "texts.csv").write_text(
        made_up.csv_text(rows, ["first", "last"], line_end), newline=""
    )
    assert_rows_equal(read_csv(spark, str(tmp_path / "texts.csv")), rows)


@pytest.mark.parametrize(("line_end", "split_bytes"), [("\n", 700), ("\r\n", 1501)])
def test_multiline_csv_file_is_read_in_parallel(spark, tmp_path, line_end, split_bytes):
    rng = random.Random(1)
    tokens = ["é", "word", ",", '"', '""', "\n", "\n\n", "\r\n", '\n7,"x","y"\n']
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([1, 4, 9, 9, 9]))) for _ in range(400)
    ]
    texts[50], texts[51] = "runs through several splits\n" * 200, "a" * 4000
    rows = [{"id": str(i), "first": texts[i], "last": texts[-i]} for i in range(200)]
    text = made_up.csv_text(rows, list(rows[0]), line_end).replace(
        f"{line_end}90,", f'{line_end * 3}9" disk,'
    )
    (tmp_path / "texts.csv").write_text(
        "\ufeff" + text.removesuffix(line_end), newline=""
    )
    rows[90]["id"] = '9" disk'
    conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf):
        loaded_df = read_csv(
            spark,
            str(tmp_path),
            StructType.fromDDL("id string, first string, last string"),
        )
    assert len(loaded_df.inputFiles()) > 10
    assert_rows_equal(loaded_df, rows)


def test_multiline_csv_files_require_matching_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(',x,x\n1,"a\nb",2\n3,"never closed\n')
    (tmp_path / "b.csv").write_text('\n"","x",x\n4,c,5\n')
    loaded_df = read_csv(spark, str(tmp_path))
    assert loaded_df.dtypes == [("_c0", "int"), ("x1", "string"), ("x2", "int")]
    assert_rows_equal(
        loaded_df, [(1, "a\nb", 2), (3, "never closed", None), (4, "c", 5)]
    )
    (tmp_path / "c.csv").write_text("x,,x\nd,6,7\n")
    with pytest.raises(SchemaError, match="differ in their headers"):
        read_csv(spark, str(tmp_path))


def test_rerun_overwrites_submission_without_concatenating_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(FileSystem, "concatenate")
    for revenue in (9, 99):
        films = {
            "films_train": [{"id": 1, "revenue": revenue}],
            "films_test": [{"id": revenue}],
        }
        input_dir = made_up.write_tables(tmp_path / str(revenue), **films)
        assert_rows_equal(
            baseline.baseline_submission(spark, input_dir, str(tmp_path / "out")),
            [(revenue, revenue)],
        )
    assert list(read_csv_parts(tmp_path / "out" / SUBMISSION_FILE)["id"]) == [99]
    output_df = spark.read.csv(
        str(tmp_path / "out"),
        header=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )
    assert_rows_equal(output_df.select("id"), [("99",)])


def test_publish_csv_overwrites_file_or_directory_only_on_success(spark, tmp_path):
    path = tmp_path / "out.csv"
    for n_rows, single_file in enumerate([True, True, False, False, True], start=3):
        publish_csv(
            spark.range(n_rows, numPartitions=8 - n_rows), str(path), single_file
        )
        with pytest.raises(Exception, match="broken"):
            publish_csv(
                spark.range(1).selectExpr("string(raise_error('broken')) AS id"),
                str(path),
                not single_file,
            )
        assert path.is_file() == single_file
        assert_rows_equal(
            spark.read.csv(str(path), "id int", header=True), zip(range(n_rows))
        )


def test_deduplicate_files_keeps_earliest_arrival(spark, tmp_path):
    for name, mtime, text in (
        ("a.csv", 100, "id\n1\n"),
        ("b.csv", 200, "id\n2\n"),
        ("a again.csv", 300, "id\n1\n"),
    ):
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (mtime, mtime))
    files_df = deduplicate_files(read_landing_folder(spark, str(tmp_path)))
    assert_rows_equal(
        files_df.selectExpr("unix_timestamp(sent_at)", "csv_text"),
        [(100, "id\n1\n"), (200, "id\n2\n")],
    )


def test_special_characters_round_trip_through_spark_and_python_csv_readers(
    spark, tmp_path
):
    texts = [
        "".join(parts)
        for size in (1, 2, 3, 4)
        for parts in product('a ,"\\\r\n#\0', repeat=size)
    ]
    rows = [(text, i, text) for i, text in enumerate([*texts, 'long "' * 200_000])]
    store = Store(spark, str(tmp_path))
    assert_rows_equal(
        store.write_csv(
            "texts", small_frame(spark, rows, "first string, id bigint, last string")
        ),
        rows,
    )

    actual = []
    for path in Path(store.current("texts").path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            actual += [
                (row["first"], int(row["id"]), row["last"])
                for row in csv.DictReader(file)
            ]
    assert sorted(actual) == sorted(rows)


def test_rerun_overwrites_output_only_on_success(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write("numbers", spark.range(1))
    store.write("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.new_version("numbers") as path:
        spark.range(3).write.parquet(path)
        raise KeyboardInterrupt
    assert store.read("numbers").count() == 2


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1, 0):
        store.append("numbers", spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(store.read_appended("numbers", "id bigint"), [(0,), (1,)])


def test_keyed_table_keeps_latest_rows_after_compaction(spark, tmp_path):
    def make_df(*pairs):
        return small_frame(spark, pairs, "k int, v string")

    keyed_table = KeyedTable(
        Store(spark, str(tmp_path)), "table", ["k"], max_change_sets=2
    )
    keyed_table.create_if_absent(make_df((1, "a"), (2, "a")))
    for batch_id, changes in enumerate(
        [make_df((2, "b"), (3, "b")), make_df((3, None)), make_df((4, "d")), make_df()]
    ):
        keyed_table.upsert(changes, batch_id)
        keyed_table.upsert(make_df((1, "retried")), batch_id)
    before_df, after_df = keyed_table.changes_since(keyed_table.first_version)
    assert_rows_equal(keyed_table.read(), [(1, "a"), (2, "b"), (3, None), (4, "d")])
    assert_rows_equal(before_df, [(2, "a")])
    assert_rows_equal(after_df, [(2, "b"), (3, None), (4, "d")])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(path.removeprefix("file://")).is_relative_to(
        spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    )


def test_cluster_requires_shared_checkpoint_dir():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_dir(session)
