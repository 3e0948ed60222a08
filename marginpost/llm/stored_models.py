"""Save and load fitted classifiers, so that later batches are scored by the same model."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np

from marginpost.folders import Folder
from marginpost.llm.quality import QualityModel
from marginpost.llm.toxicity import ToxicityModel

Model = QualityModel | ToxicityModel

_KINDS = {
    model_class.__name__: model_class for model_class in (QualityModel, ToxicityModel)
}
_FILE_NAME = "model.json"


def save_model(model: Model, folder: Folder) -> None:
    """Serialize a model losslessly to JSON. The folder is published only once fully written.

    Raises:
        FileExistsError: If the folder already exists.
    """
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists")
    params = {name: np.asarray(value).tolist() for name, value in asdict(model).items()}
    temp_folder = folder.parent.temporary(f"_{folder.name}")
    temp_folder.write_note(
        _FILE_NAME, json.dumps({"kind": type(model).__name__, **params})
    )
    temp_folder.publish_as(folder)


def load_model(folder: Folder) -> Model:
    """Load a model written by ``save_model``.

    Raises:
        FileNotFoundError: If the folder does not contain a model.
    """
    if not (model_json := folder.read_note(_FILE_NAME)):
        raise FileNotFoundError(f"No model at {folder.path}")
    params = json.loads(model_json)
    model_class = _KINDS[params.pop("kind")]
    arrays = {
        name: np.array(value, np.int64 if name in ("grades", "features") else float)
        for name, value in params.items()
        if isinstance(value, list)
    }
    return model_class(**(params | arrays))
