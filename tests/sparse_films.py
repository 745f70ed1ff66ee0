"""Synthetic model input that resembles real film data: a few dense numeric features and many sparse indicators."""

import numpy as np
from pyspark.ml.functions import array_to_vector

from reelcast.models.dataset import Dataset, with_folds
from reelcast.operators.encoding import vector_size_metadata, with_vector
from reelcast.operators.frames import small_frame
from reelcast.sources.workspace import materialize
from tests.brute_force.regression import fold_of

N_FILMS = 6000
_RNG = np.random.default_rng(5)
_DENSE_FEATURES = np.column_stack(
    [_RNG.normal(size=(N_FILMS, 2)), _RNG.integers(-2, 3, N_FILMS), np.zeros(N_FILMS)]
)
X = np.column_stack(
    [_DENSE_FEATURES, _RNG.random((N_FILMS, 40)) < np.geomspace(0.3, 0.004, 40)]
)
# Set every indicator for the first three films so that MLlib stores them as dense vectors.
X[:3, 4:] = 1
Y = (
    10
    + X[:, 0]
    + X[:, 1] ** 2
    + X[:, 2] * X[:, 4]
    + X[:, 5::7] @ [2, -3, 4, 5, -9, 9]
    + _RNG.normal(size=N_FILMS)
)
FOLD = np.array([fold_of(film_id) for film_id in range(N_FILMS)])


def make_sparse_dataset(spark, n_films: int = N_FILMS) -> Dataset:
    rows = [
        ("train", film_id, Y[film_id], X[film_id].tolist())
        for film_id in range(n_films)
    ]
    df = small_frame(
        spark, rows, "split string, id bigint, label double, amounts array<double>"
    )
    df = df.select(
        "split",
        "id",
        "label",
        array_to_vector("amounts").alias(
            "all", metadata=vector_size_metadata(X.shape[1])
        ),
    )
    return Dataset(
        materialize(with_folds(with_vector(df, ["all"]).drop("all"))),
        list(map(str, range(X.shape[1]))),
    )
