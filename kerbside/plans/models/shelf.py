"""Registry for trained models and their evaluation reports."""

import logging
from collections.abc import Mapping
from typing import Any

from kerbside.files import HadoopPath

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"


class ModelRegistry:
    """Versioned model storage. The report points to the current version, so a failed training run never replaces it."""

    def __init__(self, store: HadoopPath, name: str):
        self._folder = store / name

    def new_version(self) -> HadoopPath:
        return self._folder.new_folder("version")

    def release(self, version: HadoopPath, metrics: Mapping[str, Any]) -> None:
        """Promote `version` to current and record its holdout metrics."""
        log.info("%s: %s", self._folder.name, metrics)
        self._folder.publish_json(REPORT_FILE, {"version": version.name, **metrics})

    def report(self) -> Mapping[str, Any]:
        return (self._folder / REPORT_FILE).read_json()

    def current_version(self) -> HadoopPath:
        return self._folder / self.report()["version"]
