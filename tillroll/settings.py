"""Layered settings for batch jobs. Job-specific settings override the common defaults."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql.types import DataType, StructField, StructType

Layer = Mapping[str, Any]


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


class UnknownDatasetError(SettingsError):
    """Raised when a dataset is not declared in any settings layer."""


def read_packaged_layer(name: str) -> Layer:
    """Read one of the settings files that ship in ``tillroll/conf``."""
    return tomllib.loads(
        (resources.files("tillroll") / "conf" / f"{name}.toml").read_text("utf-8")
    )


def read_file_layer(path: str) -> Layer:
    """Read a TOML settings file from the machine that submits the job."""
    try:
        return tomllib.loads(Path(path).read_text("utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read settings file '{path}': {error}") from error


@dataclass(frozen=True)
class Settings:
    """Merged settings. Jobs resolve all required settings before reading or writing data."""

    values: Mapping[str, Any]
    datasets: Mapping[str, Mapping[str, str]]

    @classmethod
    def layered(cls, *layers: Layer) -> "Settings":
        """Merge layers with later ones taking precedence. Redeclared datasets are fully replaced."""
        values, datasets = {}, {}
        for layer in layers:
            values |= layer
            datasets |= values.pop("datasets", {})
        return cls(values, datasets)

    def text(self, name: str) -> str:
        """Return a required, non-empty string setting."""
        if name not in self.values:
            raise SettingsError(f"missing setting '{name}'")
        value = self.values[name]
        if not isinstance(value, str) or not value:
            raise SettingsError(
                f"setting '{name}' must be non-empty text, not {value!r}"
            )
        return value

    def optional_count(self, name: str) -> int | None:
        """Return a positive integer setting, or None if it is not set."""
        value = self.values.get(name)
        if value is not None and (type(value) is not int or value < 1):
            raise SettingsError(
                f"setting '{name}' must be a positive whole number, not {value!r}"
            )
        return value

    def schema(self, dataset: str) -> StructType:
        """Return a dataset's schema in declared column order. Requires an active Spark session."""
        if not self.datasets.get(dataset):
            raise UnknownDatasetError(
                f"dataset '{dataset}' is not declared in the settings"
            )
        return StructType(
            [
                StructField(column, _parse_type(type_name, f"{dataset}.{column}"))
                for column, type_name in self.datasets[dataset].items()
            ]
        )


def _parse_type(type_name: str, column: str) -> DataType:
    # Without the array<> wrapper, a typo such as "unsigned int" would parse as a one-field struct.
    try:
        return DataType.fromDDL(f"array<{type_name}>").elementType
    except ParseException as error:
        raise SettingsError(
            f"unknown type '{type_name}' for column '{column}'"
        ) from error
