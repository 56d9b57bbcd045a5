"""Input paths, output paths and options shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import MISSING, asdict, dataclass, fields

from pyspark.sql import SparkSession

from farepick.operators.reranking import RerankPass
from farepick.sources.files import read_json, write_json
from farepick.sources.fitted_state import LegacyOptions

BEST_TRIAL = "best"

_INPUT_FIELDS = ("labelled_offers", "unlabelled_offers")
_OPTION_FIELDS = ("reranking", "trial", "quirks")


@dataclass(frozen=True)
class Settings:
    """Job paths and options. Paths can be on any file system accessible to Spark; the first two are inputs.

    ``reranking`` lists the re-ranking passes to apply. ``trial`` selects a saved tuning trial for training, by number
    or as "best". ``quirks`` enables legacy preparation behaviour to match earlier runs.
    """

    labelled_offers: str
    unlabelled_offers: str
    statistics: str
    vocabulary: str
    training_table: str
    validation_table: str
    models: str
    reports: str
    ranking: str
    releases: str
    reranking: tuple[RerankPass, ...] = ()
    trial: int | str | None = None
    quirks: LegacyOptions = LegacyOptions()

    @classmethod
    def under(
        cls,
        output_folder: str | None = None,
        reranking: Sequence[Mapping] = (),
        trial: int | str | None = None,
        quirks: Mapping[str, bool] | None = None,
        **paths: str,
    ) -> Settings:
        """Create settings in which unspecified output paths default to locations under ``output_folder``."""
        required_fields = [
            field.name for field in fields(cls) if field.default is MISSING
        ]
        defaults = {
            name: f"{output_folder}/{name}"
            for name in required_fields
            if output_folder and name not in _INPUT_FIELDS
        }
        defaults.setdefault("releases", f"{paths.get('reports')}/releases")
        if unknown := sorted(set(paths) - set(required_fields)):
            raise ValueError(f"Unknown settings: {', '.join(unknown)}")
        if missing := [
            name for name in required_fields if name not in defaults | paths
        ]:
            raise ValueError(f"Missing settings: {', '.join(missing)}")
        passes = tuple(RerankPass(**pass_config) for pass_config in reranking)
        return cls(
            **defaults | paths,
            reranking=passes,
            trial=trial,
            quirks=LegacyOptions(**quirks or {}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Settings:
        """Load settings from a JSON object whose keys are the arguments of ``under``."""
        return cls.under(**read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> Settings:
        """Write a settings file and return the settings as the CLI would load them."""
        write_json(spark, path, asdict(self))
        return self.load(spark, path)

    def writing_to(self, folder: str) -> Settings:
        """Return a copy with the same inputs and options, and all output paths under ``folder``."""
        inputs_and_options = {
            name: value
            for name, value in asdict(self).items()
            if name in _INPUT_FIELDS + _OPTION_FIELDS
        }
        return self.under(folder, **inputs_and_options)
