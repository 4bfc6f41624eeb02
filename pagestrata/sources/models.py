"""Save and load clustering models as tables with one row per centre, in unscaled units."""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.clustering.model import Model
from pagestrata.operators.statistics import Scaler
from pagestrata.schemas import FEATURES, NUMERIC_FEATURES, TABLES, to_ddl
from pagestrata.sources.exports import write_parquet
from pagestrata.sources.files import Manifests, current_folder, exists
from pagestrata.sources.prepared import read_stored_articles
from pagestrata.sources.tables import read_table
from pagestrata.workspace import create_local_dataframe

CURRENT_MODEL = "current"
# Centres are embedded in the query plan as literals, so reject unrealistically large tables.
MAX_CENTRES = 10_000

_FITTED_CENTRE_COLUMNS = {
    **TABLES["model_centres"],
    "mean": "array<double>",
    "weights": "array<double>",
}
_STATE_COLUMNS = {"cluster_no": "int", "n": "bigint", **NUMERIC_FEATURES}


def _build_model(rows: list[dict], weights: Sequence[float]) -> Model:
    centres = np.array([[row[name] for name in FEATURES] for row in rows])
    return Model(centres, [row["cluster_no"] for row in rows], np.array(weights))


def _build_models(
    centres: DataFrame, names: Sequence[str], weights=None
) -> dict[str, Model]:
    rows = (
        centres.filter(F.col("model_name").isin(*names)) if names else centres
    ).take(MAX_CENTRES)
    if len(rows) == MAX_CENTRES:
        raise ValueError(
            f"{MAX_CENTRES} or more saved centres; name the models to read"
        )
    rows = sorted(
        (row.asDict() for row in rows), key=itemgetter("model_name", "cluster_no")
    )
    by_name = (
        (name, list(group)) for name, group in groupby(rows, itemgetter("model_name"))
    )
    return {
        name: _build_model(group, group[0].get("weights", weights))
        for name, group in by_name
    }


def _read_fitted_centres(spark: SparkSession, out_dir: str | None) -> DataFrame:
    if out_dir and exists(spark, folder := current_folder(f"{out_dir}/models")):
        return spark.read.schema(to_ddl(_FITTED_CENTRE_COLUMNS)).parquet(folder)
    return create_local_dataframe(spark, [], _FITTED_CENTRE_COLUMNS)


def save_model(
    spark: SparkSession, out_dir: str, name: str, model: Model, scaler: Scaler
) -> None:
    """Save a model and its scaling to ``models``, replacing any model with the same name."""
    scaling = {"mean": scaler.mean.tolist(), "weights": model.weights.tolist()}
    records = [
        {
            "model_name": name,
            "cluster_no": cluster,
            **dict(zip(FEATURES, centre)),
            **scaling,
        }
        for cluster, centre in zip(model.clusters, model.centres.tolist())
    ]
    other_centres = _read_fitted_centres(spark, out_dir).filter(
        F.col("model_name") != name
    )
    centres = other_centres.union(
        create_local_dataframe(spark, records, _FITTED_CENTRE_COLUMNS)
    )
    write_parquet(centres.coalesce(1), f"{out_dir}/models")


def read_fitted_models(
    spark: SparkSession, out_dir: str | None, *names: str
) -> dict[str, Model]:
    """Read the named models (default: all) written by ``save_model``, with their saved scaling."""
    return _build_models(_read_fitted_centres(spark, out_dir), names) if out_dir else {}


def read_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    weights: np.ndarray,
    *names: str,
) -> dict[str, Model]:
    """Read the named saved models, or all models if no names are given.

    Models from the input table use ``weights`` to compute distances. Fitted models in ``out_dir``
    use their own scaling and override input models with the same name.
    """
    input_models = _build_models(
        read_table(spark, data_dir, "model_centres"), names, weights
    )
    models = input_models | read_fitted_models(spark, out_dir, *names)
    if missing := set(names) - set(models):
        raise ValueError(f"no saved model is named {', '.join(sorted(missing))}")
    return models


def read_model_with_scaling(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> Model:
    """Read a saved model, fitting a scaler on the stored articles if it has no saved scaling."""
    if fitted := read_fitted_models(spark, out_dir, name):
        return fitted[name]
    weights = Scaler.fit(read_stored_articles(spark, data_dir, out_dir)).weights()
    return read_models(spark, data_dir, None, weights, name)[name]


def centre_records(model: Model, sizes: np.ndarray) -> list[dict]:
    """Return one record per centre with ``cluster_no``, cluster size ``n`` and the six features."""
    return [
        {"cluster_no": cluster, "n": n, **dict(zip(FEATURES, centre))}
        for cluster, n, centre in zip(
            model.clusters, sizes.tolist(), model.centres.tolist()
        )
    ]


class ModelState:
    """A model, its scaling and cluster sizes, persisted between runs of a long-running job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.manifests = Manifests(spark, path)

    def label(self) -> str | None:
        """Return the label of the latest version, or None if nothing has been saved."""
        return self.manifests.latest().get("label")

    def save(self, model: Model, sizes: np.ndarray, label: str) -> None:
        """Commit a new version of the model state."""
        centres = centre_records(model, sizes)
        weights = model.weights.tolist()
        self.manifests.commit({"label": label, "centres": centres, "weights": weights})

    def table(self) -> DataFrame:
        """Return the latest version as a DataFrame with one row per centre."""
        return create_local_dataframe(
            self.spark, self.manifests.latest()["centres"], _STATE_COLUMNS
        )

    def load(self) -> tuple[Model, np.ndarray]:
        """Return the latest model and its cluster sizes."""
        state = self.manifests.latest()
        sizes = np.array([centre["n"] for centre in state["centres"]])
        return _build_model(state["centres"], state["weights"]), sizes
