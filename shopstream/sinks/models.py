"""Versioned model storage with atomic updates."""

import uuid

from pyspark.ml import PipelineModel

from shopstream.sinks.versioned import Version, VersionedStore


class ModelStore(VersionedStore):
    """Versioned models stored under a path. If training fails, the previous version remains current."""

    def save(self, model: PipelineModel) -> None:
        """Save `model` as the latest version without affecting jobs that are still loading an earlier one."""
        folder = uuid.uuid4().hex
        model.save(self._data_path(folder))
        self._publish(self.latest(), [folder], None)

    def load(self, version: Version | None = None) -> PipelineModel:
        """Load the model for `version`, defaulting to the latest."""
        folders = (version or self.latest()).folders
        if not folders:
            raise FileNotFoundError(f"no model has been saved under {self.path}")
        return PipelineModel.load(self._data_path(folders[0]))
