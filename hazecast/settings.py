"""Dataset preparation and training settings, and the defaults shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

Keys = Sequence[str]

CITY: Keys = ("city",)
PM25 = "pm25"
POLLUTANTS = ("pm25", "pm10", "no2", "o3")
FIRST_YEAR = 2016
LAST_YEAR = 2025

# Sensors report faults as -1, -999 or -9999. log1p is undefined at or below this value.
ERROR_CODE_CEILING = -1.0

# Errors and value ranges that differ by less than this are treated as equal.
TOLERANCE = 1e-9

# Number of samples per chunk. A shard consists of whole chunks.
CHUNK_SIZE = 1_024


@dataclass(frozen=True)
class DatasetSettings:
    """Settings for building training, validation and test samples from raw readings.

    ``parameter`` may list several pollutants if the ``parameter`` column is part of the series key.
    """

    parameter: str | tuple[str, ...] = PM25
    sequence_length: int = 24
    train_ratio: float = 0.7
    val_ratio: float = 0.15

    def __post_init__(self) -> None:
        if self.sequence_length < 1:
            raise ValueError("sequence_length must be at least 1")
        if (
            self.train_ratio <= 0
            or self.val_ratio < 0
            or self.train_ratio + self.val_ratio > 1
        ):
            raise ValueError(
                "train_ratio must be positive and the two ratios must not exceed 1"
            )

    @property
    def min_instants(self) -> int:
        """Minimum number of distinct timestamps needed to forecast a series: ten times the sequence length."""
        return 10 * self.sequence_length


@dataclass(frozen=True)
class TrainingSettings:
    """Model size and training hyperparameters.

    ``city_batch_sizes`` overrides ``batch_size`` per city. With ``restore_best`` the weights of
    the best epoch are kept, otherwise those of the last. A checkpoint is saved every
    ``epochs_per_save`` epochs. A task holds at most ``shard_size`` samples of a series, which
    bounds its memory without affecting results; the default fits ten years of hourly data.
    """

    hidden_size: int = 128
    num_layers: int = 2
    dropout: float = 0.4
    learning_rate: float = 0.0001
    max_epochs: int = 200
    patience: int = 15
    batch_size: int = 32
    city_batch_sizes: Mapping[str, int] = field(default_factory=dict)
    seed: int = 0
    restore_best: bool = True
    epochs_per_save: int = 10
    shard_size: int = 65_536

    def __post_init__(self) -> None:
        if self.shard_size < CHUNK_SIZE:
            raise ValueError(f"shard_size must be at least {CHUNK_SIZE}")
        for name in (
            "hidden_size",
            "num_layers",
            "max_epochs",
            "patience",
            "batch_size",
            "epochs_per_save",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if any(size < 1 for size in self.city_batch_sizes.values()):
            raise ValueError("every city's batch size must be at least 1")
        if not 0 <= self.dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")
        if self.learning_rate <= 0:
            raise ValueError("learning_rate must be positive")


DEFAULT_DATASET = DatasetSettings()
DEFAULT_TRAINING = TrainingSettings()
