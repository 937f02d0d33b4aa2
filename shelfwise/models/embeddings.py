"""Low-dimensional item embeddings from latent semantic analysis of each category's TF-IDF matrix.

The leading singular vectors come from randomised subspace iteration (Halko, Martinsson and
Tropp, 2011). Each iteration is one Spark job. Only the basis, whose size is fixed by the number of
features, is collected to the driver. A saved model holds each category's IDF weights and basis.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import vectors
from shelfwise.functions.sampling import SEED
from shelfwise.functions.sparse import SparseRows
from shelfwise.models import matrices
from shelfwise.operators import tfidf
from shelfwise.operators.vectors import l2_normalize, nonzero
from shelfwise.parallel import run_in_parallel
from shelfwise.scratch import checkpointed, create_scratch_dir
from shelfwise.sources.lake import Dataset, Lake
from shelfwise.sources.parquet import write_parquet

DIMENSIONS = 64
PASSES = 2

IDF_DATASET = Dataset("model", "idf")
BASIS_DATASET = Dataset("model", "basis")


def learn_embeddings(
    items: DataFrame,
    model_path: str,
    dimensions: int = DIMENSIONS,
    num_iterations: int = PASSES,
    num_features: int = tfidf.NUM_FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a model, and return an ``embedding`` for each cleaned item with non-zero TF-IDF.

    Embeddings have unit L2 norm. Within a category they can be summed into profiles and searched
    with ``find_dense_neighbors``. Each iteration scans all items, and a higher ``num_iterations``
    brings the basis closer to the optimum.
    """
    model = Lake(items.sparkSession, model_path)
    term_frequencies = _compute_term_frequencies(items, num_features)
    unit_vectors = _build_unit_vectors(
        term_frequencies, model.write(IDF_DATASET, tfidf.fit_idf(term_frequencies))
    )

    def fit_category(category: str) -> tuple[str, np.ndarray]:
        category_df = unit_vectors.filter(F.col("category") == category)
        basis = fit_basis(category_df, dimensions, num_iterations, num_features, seed)
        basis_df = matrices.matrix_to_dataframe(model.spark, basis).withColumn(
            "category", F.lit(category)
        )
        model.write(BASIS_DATASET, basis_df, [category])
        return category, basis

    return _project(
        unit_vectors,
        dict(run_in_parallel(model.spark, fit_category, model.categories(IDF_DATASET))),
    )


def embed_items(items: DataFrame, model_path: str) -> DataFrame:
    """Embed new cleaned items with a saved model, dropping categories that are not in the model."""
    model = Lake(items.sparkSession, model_path)
    bases = {
        c: matrices.dataframe_to_matrix(model.read(BASIS_DATASET, [c]))
        for c in model.categories(IDF_DATASET)
    }
    num_features = next(
        (basis.shape[1] for basis in bases.values()), tfidf.NUM_FEATURES
    )
    return _project(
        _build_unit_vectors(
            _compute_term_frequencies(items, num_features), model.read(IDF_DATASET)
        ),
        bases,
    )


def fit_basis(
    df: DataFrame, dimensions: int, num_iterations: int, num_features: int, seed: int
) -> np.ndarray:
    """Return orthonormal row vectors that approximately span the leading singular subspace."""

    def multiply_by_gram_matrix(block: SparseRows) -> np.ndarray:
        contributions = (
            block.values * np.repeat(scores, block.lengths)
            for scores in block.projected(basis).T
        )
        return np.array(
            [
                np.bincount(block.indices, weights, num_features)
                for weights in contributions
            ]
        )

    basis = np.random.default_rng(seed).standard_normal((dimensions, num_features))
    for _ in range(num_iterations):
        product = matrices.sum_over_vectors(df, multiply_by_gram_matrix, basis.shape)
        basis = np.ascontiguousarray(np.linalg.qr(product.T).Q.T)
    return basis


def _compute_term_frequencies(items: DataFrame, num_features: int) -> DataFrame:
    return checkpointed(
        tfidf.compute_term_frequencies(tfidf.tokenize_items(items), num_features)
    )


def _build_unit_vectors(
    term_frequencies: DataFrame, idf_weights: DataFrame
) -> DataFrame:
    unit_vectors = l2_normalize(nonzero(tfidf.vectorize(term_frequencies, idf_weights)))
    return write_parquet(
        unit_vectors,
        create_scratch_dir(unit_vectors.sparkSession, "units"),
        ["category"],
    )


def _project(unit_vectors: DataFrame, bases: dict[str, np.ndarray]) -> DataFrame:
    embedded_dfs = []
    for category, basis in bases.items():
        category_df = unit_vectors.filter(F.col("category") == category)
        embedded_dfs.append(
            category_df.withColumn("embedding", vectors.project("vector", basis))
        )
    empty_df = unit_vectors.limit(0).withColumn("embedding", F.col("vector.values"))
    normalized = vectors.unit(vectors.from_array("embedding"))["values"].cast(
        "array<float>"
    )
    return (
        reduce(DataFrame.union, embedded_dfs, empty_df)
        .withColumn("embedding", normalized)
        .drop("vector")
    )
