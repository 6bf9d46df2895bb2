"""Compile fitted Spark ML tree ensembles to SQL, so they can be evaluated in any expression and stored as text."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    xxhash64,
)

from plantlake.sources.checkpoints import materialize

_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<value>\S+)"
)
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class Ensemble:
    """A binary classifier stored as a SQL expression that maps the feature array ``x`` to a score from 0 to 1."""

    sql: str

    def score(self, features: Column) -> Column:
        """Score a feature array. Features must be in the same order as during training."""
        return call_function("transform", array(features), expr(f"x -> {self.sql}"))[0]


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    node = next(nodes)
    if node["value"]:
        return f"{node['value']}D"
    return f"if(x[{node['feature']}] <= {node['threshold']}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"


def build_feature_array(features: dict[str, Column]) -> Column:
    """Assemble named features into an array of doubles, replacing nulls with 0."""
    return array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features.values())
    )


def sample_training_rows(
    labelled_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows with a non-null label, selected deterministically by row hash."""
    distinct_df = labelled_df.filter(col(label_col).isNotNull()).distinct()
    return distinct_df.orderBy(xxhash64(*distinct_df.columns)).limit(max_rows)


def fit_ensemble(
    estimator: RandomForestClassifier | GBTClassifier,
    labelled_df: DataFrame,
    features: Column,
    label_col: str,
    max_rows: int,
) -> Ensemble:
    """Fit an ensemble on the rows selected by ``sample_training_rows``, using a boolean label.

    If either class is missing from the sample, the score is constant: 1 if there are only positives, otherwise 0.
    """
    columns = array_to_vector(features).alias("features"), col(label_col).cast(
        "double"
    ).alias("label")
    train_df = materialize(
        sample_training_rows(labelled_df, label_col, max_rows).select(*columns)
    )
    n_rows, n_positives = train_df.agg(count("*"), count_if(col("label") > 0)).first()
    if n_positives in (0, n_rows):
        return Ensemble("1D" if n_positives else "0D")

    model = estimator.fit(
        train_df.repartition(n_rows // _ROWS_PER_TASK)
        if n_rows > 2 * _ROWS_PER_TASK
        else train_df
    )
    tree_exprs = [
        _tree_to_sql(_NODE_PATTERN.finditer(tree.toDebugString)) for tree in model.trees
    ]
    weighted_sum = " + ".join(
        f"{weight}D * {tree_expr}"
        for weight, tree_expr in zip(model.treeWeights, tree_exprs)
    )
    is_boosted = isinstance(model, GBTClassificationModel)
    return Ensemble(
        f"1 / (1 + exp(-2 * ({weighted_sum})))"
        if is_boosted
        else f"({weighted_sum}) / {len(tree_exprs)}"
    )
