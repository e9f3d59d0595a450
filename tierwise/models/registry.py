"""A model registry that stores numbered versions and tracks the serving version."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tierwise.errors import InvalidInputError
from tierwise.models.ticket_model import TicketModel
from tierwise.runtime import filesystem

METRICS_FILE = "metrics.json"
PROMOTION_FILE = "promotion.json"


@dataclass(frozen=True)
class ModelRegistry:
    """Manages the versions of the model `name`, stored under `<models_folder>/<name>`.

    Versions and promotions are append-only, and each is committed by writing its last file.
    An interrupted run therefore leaves the serving version unchanged.
    """

    spark: SparkSession
    models_folder: str
    name: str

    def register(self, model: TicketModel, metrics: dict | None = None) -> int:
        """Save a model and its metrics as a new version and return the version number."""
        version = self._next_number("versions")
        model.save(self.spark, self.location(version))
        filesystem.publish_json(
            self.spark, f"{self.location(version)}/{METRICS_FILE}", metrics or {}
        )
        return version

    def promote(self, version: int) -> None:
        """Promote a registered version to be the serving version used for scoring."""
        if version not in self.versions():
            raise InvalidInputError(f"Model {self.name!r} has no version {version}")
        folder = self._entry("promotions", self._next_number("promotions"))
        filesystem.publish_json(
            self.spark, f"{folder}/{PROMOTION_FILE}", {"version": version}
        )

    def versions(self) -> list[int]:
        """List the numbers of all committed versions."""
        return self._numbers("versions", holding=METRICS_FILE)

    def is_serving(self) -> bool:
        """Return whether any version has been promoted."""
        return bool(self._numbers("promotions", holding=PROMOTION_FILE))

    def serving_version(self) -> int:
        """Return the most recently promoted version number."""
        promotions = self._numbers("promotions", holding=PROMOTION_FILE)
        if not promotions:
            raise FileNotFoundError(
                f"No model {self.name!r} is in service at {self.models_folder}; train one first"
            )
        latest_path = f"{self._entry('promotions', promotions[-1])}/{PROMOTION_FILE}"
        return filesystem.read_json(self.spark, latest_path)["version"]

    def load(self, version: int | None = None) -> TicketModel:
        """Load a model version, defaulting to the serving version."""
        return TicketModel.load(
            self.spark, self.location(version or self.serving_version())
        )

    def metrics(self, version: int) -> dict:
        """Return the metrics registered with a version."""
        return filesystem.read_json(
            self.spark, f"{self.location(version)}/{METRICS_FILE}"
        )

    def location(self, version: int) -> str:
        """Return the folder path of a version."""
        return self._entry("versions", version)

    def _entry(self, kind: str, number: int) -> str:
        return f"{self.models_folder}/{self.name}/{kind}/{number:06d}"

    def _numbers(self, kind: str, holding: str | None = None) -> list[int]:
        folder = f"{self.models_folder}/{self.name}/{kind}"
        names = filesystem.list_subfolders(self.spark, folder, holding)
        return [int(name) for name in names if name.isdigit()]

    def _next_number(self, kind: str) -> int:
        return max(self._numbers(kind), default=0) + 1
