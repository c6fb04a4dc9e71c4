"""Persist models in the warehouse so that new rows can be scored without retraining."""

from pyspark.ml import PipelineModel

from feedloom.storage import filesystem
from feedloom.storage.tables import PUBLISHED_MARKER
from feedloom.storage.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a new model version under `models/<name>`, retaining earlier versions."""
    model_dir = warehouse.path(f"models/{name}")
    versions = (
        int(path.rpartition("/")[2])
        for path in filesystem.glob_paths(warehouse.spark, f"{model_dir}/[0-9]*")
    )
    path = f"{model_dir}/{max(versions, default=0) + 1:08d}"
    model.save(path)
    filesystem.make_empty_file(warehouse.spark, f"{path}/{PUBLISHED_MARKER}")


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest published version of a model, ignoring incomplete writes."""
    markers = filesystem.glob_paths(
        warehouse.spark, warehouse.path(f"models/{name}/[0-9]*/{PUBLISHED_MARKER}")
    )
    if not markers:
        raise FileNotFoundError(
            f"No model {name!r} has been saved under {warehouse.root}."
        )
    return PipelineModel.load(markers[-1].removesuffix(f"/{PUBLISHED_MARKER}"))
