"""Model storage and lookup by name and version."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.models.base import Model
from gaugeworks.models.boosted import BoostedModel
from gaugeworks.models.custom import CustomModel
from gaugeworks.models.linear import LinearModel
from gaugeworks.sources.commits import CommitLog, new_folder_name
from gaugeworks.workspace import collect_small

PRODUCTION = "production"

_MODEL_CLASSES = {
    "linear": LinearModel,
    "boosted_trees": BoostedModel,
    "custom": CustomModel,
}


class ModelUnavailable(LookupError):
    """Raised when a model or version does not exist or does not match the requested signature."""


class ModelSource(ABC):
    """A source of models for scoring. Subclass it to support other model stores."""

    @abstractmethod
    def stages(self, name: str) -> dict[int, str | None]:
        """Return the stage of each model version that has been assigned one."""

    @abstractmethod
    def load_fitting(
        self, name: str, version: int, inputs: Sequence[str], outputs: Sequence[str]
    ) -> Model:
        """Load a model, validating its signature against the given inputs and outputs."""

    def version_in_stage(self, name: str, stage: str) -> int:
        """Return the highest version whose stage matches ``stage`` exactly."""
        versions = [
            version
            for version, assigned in self.stages(name).items()
            if assigned == stage
        ]
        if not versions:
            raise ModelUnavailable(f"Model {name} has no version in stage {stage}")
        return max(versions)


class ModelRegistry(ModelSource):
    """A file-based model registry. Versions start at 1, commit atomically and are immutable."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def save(self, name: str, model: Model, version: int | None = None) -> int:
        """Save a model with its ordered inputs and outputs as the next version of ``name``.

        An imported model can keep its original ``version``, which must not already exist.
        """
        kind = {model_type: kind for kind, model_type in _MODEL_CLASSES.items()}.get(
            type(model)
        )
        if kind is None:
            raise TypeError(
                f"Cannot save a {type(model).__name__}; wrap it in a CustomModel"
            )
        version_log = self._log(name, "_versions")
        version = version or max(version_log.numbers(), default=0) + 1
        folder = new_folder_name(version)
        metadata = model.save(self.spark, f"{self._folder(name)}/{folder}")
        version_log.write(version, {"kind": kind, "folder": folder, "model": metadata})
        return version

    def load(self, name: str, version: int) -> Model:
        """Load a saved model; raise :class:`ModelUnavailable` for an unknown name or version."""
        record = self._record(name, version)
        folder = f"{self._folder(name)}/{record['folder']}"
        return _MODEL_CLASSES[record["kind"]].load(self.spark, folder, record["model"])

    def set_stage(self, name: str, version: int, stage: str | None) -> None:
        """Assign a stage, such as ``production``, to a saved version."""
        self._record(name, version)
        stage_log = self._log(name, "_stages")
        commit_number, stages = stage_log.latest()
        stage_log.write(commit_number + 1, (stages or {}) | {str(version): stage})

    def stages(self, name: str) -> dict[int, str | None]:
        _, stages = self._log(name, "_stages").latest()
        return {int(version): stage for version, stage in (stages or {}).items()}

    def load_fitting(
        self, name: str, version: int, inputs: Sequence[str], outputs: Sequence[str]
    ) -> Model:
        metadata = self._record(name, version)["model"]
        for field, names in (("inputs", inputs), ("outputs", outputs)):
            if metadata[field] not in (list(names), [None] * len(names)):
                raise _signature_mismatch_error(name, version)
        return replace(
            self.load(name, version), inputs=list(inputs), outputs=list(outputs)
        )

    def _record(self, name: str, version: int) -> dict:
        record = self._log(name, "_versions").read(version)
        if record is None:
            raise _unknown_version_error(name, version)
        return record

    def _folder(self, name: str) -> str:
        return f"{self.root}/model={quote(name, safe='')}"

    def _log(self, name: str, log_name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self._folder(name)}/{log_name}")


class CoefficientTable(ModelSource):
    """Linear models stored as rows of (model_name, version, stage, intercepts, weights).

    Inputs and outputs are positional, and missing inputs are imputed with 0.
    """

    def __init__(self, versions_df: DataFrame):
        rows = collect_small(versions_df, "model versions")
        self._rows = {(row["model_name"], row["version"]): row for row in rows}

    def stages(self, name: str) -> dict[int, str | None]:
        return {
            v: row["stage"]
            for (model_name, v), row in self._rows.items()
            if model_name == name
        }

    def load_fitting(
        self, name: str, version: int, inputs: Sequence[str], outputs: Sequence[str]
    ) -> Model:
        row = self._rows.get((name, version))
        if row is None:
            raise _unknown_version_error(name, version)
        shape = [len(weights or ()) for weights in row["weights"]]
        if len(row["intercepts"]) != len(outputs) or shape != [len(inputs)] * len(
            outputs
        ):
            raise _signature_mismatch_error(name, version)
        return LinearModel(
            inputs, outputs, row["intercepts"], row["weights"], [0.0] * len(inputs)
        )


def _unknown_version_error(name: str, version: int) -> ModelUnavailable:
    return ModelUnavailable(f"Model {name} has no version {version}")


def _signature_mismatch_error(name: str, version: int) -> ModelUnavailable:
    return ModelUnavailable(
        f"Version {version} of {name} has other inputs or outputs than listed"
    )
