"""The model's inputs as one fitted, saved preparation: variance filter, interactions, powers, scaling.

Everything is learned once from training rows. What was learned becomes constants in SQL stages of a
Spark ML pipeline, so that the same steps run on any later rows, in this or another session.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.operators import preparation as prep
from latetrack.operators.orders import TARGET

PREPARED_TARGET = "target"
INTERACTED, RAISED = 10, 5


@dataclass
class Preparation:
    """A fitted preparation: its pipeline, the features it returns, those it drops, and the target's transform."""

    pipeline: PipelineModel
    features: list[str]
    dropped: list[str]
    target: dict

    def apply(self, df: DataFrame, y: str = TARGET) -> DataFrame:
        """Scaled features for any rows that hold the original ones; other columns are kept.

        Rows that still have the delay ``y`` get the transformed ``target`` too, NULL where it is undefined.
        """
        if y in df.columns:
            df = prep.apply_target_transform(df, self.target, y, PREPARED_TARGET)
        return self.pipeline.transform(df)

    def report(self, spark: SparkSession) -> DataFrame:
        """Dropped features and the target transform as (item, value) rows."""
        rows = [("dropped_feature", f) for f in self.dropped] + [(f"target_{k}", str(v)) for k, v in self.target.items()]
        return spark.createDataFrame(rows, "item string, value string")

    def save(self, path: str) -> None:
        """Write the pipeline and its description below ``path``."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        about = {"features": self.features, "dropped": self.dropped, "target": self.target}
        spark = SparkSession.active()
        spark.createDataFrame([(json.dumps(about),)], "about string").coalesce(1).write.mode("overwrite").parquet(f"{path}/about")


def load_preparation(spark: SparkSession, path: str) -> Preparation:
    """A preparation that ``Preparation.save`` wrote."""
    about = json.loads(spark.read.parquet(f"{path}/about").first()["about"])
    return Preparation(PipelineModel.load(f"{path}/pipeline"), **about)


def _select(added: dict[str, str], keep: str = "*") -> SQLTransformer:
    columns = ", ".join([keep, *[f"{sql} AS `{name}`" for name, sql in added.items()]])
    return SQLTransformer(statement=f"SELECT {columns} FROM __THIS__")


def fit_preparation(train: DataFrame, features: Sequence[str], y: str = TARGET) -> Preparation:
    """Learn the preparation from ``train`` alone.

    In this order: the target's skewness decides on its log transform; features with hardly any spread
    are dropped; the ten features most correlated with the target give products and ratios of their
    pairs; the five most correlated, interactions included, give squares and cubes; all features are
    centred on their median and divided by their interquartile range.
    """
    target = prep.target_skew_transform(train, y)
    spread = {r["feature"]: r["dropped"] for r in prep.low_variance(train, features).collect()} if features else {}
    dropped = [f for f in features if spread[f]]
    kept = [f for f in features if not spread[f]]
    wide = prep.apply_target_transform(train, target, y, PREPARED_TARGET)
    stages = []
    for pick, derive in ((INTERACTED, prep.interaction_sql), (RAISED, prep.polynomial_sql)):
        added = derive(prep.top_correlated(wide, kept, pick, PREPARED_TARGET)) if kept else {}
        if added:
            stages.append(_select(added))
            wide = stages[-1].transform(wide)
            kept += added
    scaled = prep.robust_scale_sql(wide.checkpoint(eager=True), kept) if kept else {}
    # Columns cannot be replaced in a SELECT *, so the scaled ones get their final names in a second step.
    stages.append(_select({f"_scaled_{f}": sql for f, sql in scaled.items()}))
    names = ", ".join(f"`{f}`" for f in [*kept, *dropped, *[f"_scaled_{f}" for f in kept]])
    stages.append(_select({f: f"`_scaled_{f}`" for f in kept}, keep=f"* EXCEPT ({names})" if names else "*"))
    return Preparation(PipelineModel(stages), kept, dropped, target)
