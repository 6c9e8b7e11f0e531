"""Principal component analysis (PCA) for a small number of numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PrincipalComponent:
    """A principal component with its feature loadings and explained variance ratio."""

    name: str
    loadings: dict[str, float]
    explained_variance: float


def fit_components(
    df: DataFrame, features: Sequence[str], k: int
) -> list[PrincipalComponent]:
    """Compute the top ``k`` components from a covariance matrix aggregated in one Spark pass.

    An eigenvector's sign is arbitrary, so it is chosen to make the largest loading positive.
    """
    cov_df = df.agg(
        *(F.zeroifnull(F.covar_samp(*pair)) for pair in product(features, repeat=2))
    )
    covariance = np.array(tuple(cov_df.first())).reshape(len(features), len(features))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    total_variance = covariance.trace() or 1.0

    components = []
    for rank, index in enumerate(np.argsort(-eigenvalues)[:k], start=1):
        eigenvector = eigenvectors[:, index]
        eigenvector = eigenvector * np.sign(eigenvector[np.argmax(np.abs(eigenvector))])
        loadings = dict(zip(features, eigenvector.tolist()))
        variance_ratio = float(eigenvalues[index] / total_variance)
        components.append(PrincipalComponent(f"pc{rank}", loadings, variance_ratio))
    return components


def project(df: DataFrame, components: Sequence[PrincipalComponent]) -> DataFrame:
    """Add a projection column for each component. The features should already be centred."""
    return df.withColumns(
        {
            component.name: sum(
                F.col(name) * weight for name, weight in component.loadings.items()
            )
            for component in components
        }
    )
