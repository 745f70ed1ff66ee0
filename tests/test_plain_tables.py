"""Tests for the Parquet encoding of the wide feature table."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from reelcast.features.fitted import build_features
from reelcast.sources.inputs import Inputs
from reelcast.sources.store import Store


def test_feature_matrix_is_written_without_dictionary_encoding(
    spark, odd_dir, tmp_path
):
    matrix = build_features(Inputs(spark, odd_dir), Store(spark, str(tmp_path)))
    footers = [
        pq.read_metadata(urlparse(path).path).to_dict()
        for path in matrix.rows.inputFiles()
    ]
    chunks = [
        chunk
        for footer in footers
        for row_group in footer["row_groups"]
        for chunk in row_group["columns"]
    ]
    assert chunks and not any(chunk["has_dictionary_page"] for chunk in chunks)
