"""Tests for reading uncompressed WARC files in splits. All records and record-like payloads are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from reelcast.llm import warc_splits
from reelcast.llm.warc_files import read_warc

END = b"\r\n\r\n"


def make_warc_header(length: int | str) -> bytes:
    return f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {length}".encode() + END


def record_of(payload: bytes) -> bytes:
    return make_warc_header(len(payload)) + payload + END


def make_adversarial_payloads(seed: int, count: int) -> list[bytes]:
    """Generate payloads mixing embedded records, headers with an oversized Content-Length, and stray delimiters."""
    rng = random.Random(seed)
    embedded = [
        record_of(b"quoted"),
        record_of(record_of(b"twice") * 2),
        make_warc_header(700),
        make_warc_header("9" * 5000),
    ]
    parts = [
        *embedded,
        b"",
        b"\n",
        b"\r\n",
        END,
        b"\nWARC/",
        b"\nWAR",
        b"WARC/",
        b"\xff\xfe\0",
        b"prose " * 20,
    ]
    return [
        b"".join(rng.choices(parts, [3, 3, 3, 0.2] + [4] * 9, k=rng.randrange(5)))
        for _ in range(count)
    ]


@pytest.fixture
def small_splits(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.maxPartitionNum", 8)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.maxPartitionNum")


@pytest.mark.parametrize(
    ("small_splits", "count"), [(13, 60), (4099, 2000)], indirect=["small_splits"]
)
def test_split_read_returns_only_top_level_records(
    spark, tmp_path, monkeypatch, small_splits, count
):
    stored_dfs = []
    original_stored = warc_splits.stored
    monkeypatch.setattr(
        warc_splits,
        "stored",
        lambda df: stored_dfs.append(original_stored(df)) or stored_dfs[-1],
    )
    first = make_adversarial_payloads(1, count)
    second = make_adversarial_payloads(2, count)
    second.insert(count // 2, b"".join(map(record_of, first)))
    (tmp_path / "first.warc").write_bytes(b"".join(map(record_of, first)))
    (tmp_path / "second.warc").write_bytes(
        b"".join(b"\r\n" + record_of(payload) for payload in second)
    )
    (tmp_path / "empty.warc").touch()

    actual = Counter(
        (bytes(row.header), bytes(row.payload))
        for row in read_warc(spark, str(tmp_path)).collect()
    )
    assert actual == Counter(
        (make_warc_header(len(payload)), payload) for payload in first + second
    )
    assert (
        stored_dfs[0]
        .where("file LIKE '%first.warc'")
        .select("split")
        .distinct()
        .count()
        > 50
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (record_of(b"whole") + b"WARC/", "ends within a record"),
        (record_of(b"whole")[:-1], "ends within a record"),
        (record_of(record_of(b"quoted") * 2)[: -len(END)], "ends within a record"),
        (
            make_warc_header(30) + b"short" + END + record_of(b"next"),
            "does not end where its length says",
        ),
    ],
    ids=["at a separator", "last byte", "after a quoted record", "wrong length"],
)
def test_corrupt_record_boundaries_fail_the_job(spark, tmp_path, content, complaint):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PySparkException, match=complaint):
        read_warc(spark, str(tmp_path)).collect()
