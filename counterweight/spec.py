"""Specification of a classification table: its key, features, derived features and classes."""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    nullif,
    try_divide,
    typeof,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from counterweight.runtime import collect_bounded

MAX_CLASSES = 100


@dataclass(frozen=True)
class Classes:
    """A fixed set of class labels. Their order determines the label codes and breaks ties."""

    names: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.names) < 2 or len(set(self.names)) < len(self.names):
            raise ValueError(
                f"Classes must be two or more different labels, got {self.names}"
            )

    def __len__(self) -> int:
        return len(self.names)

    @property
    def codes(self) -> range:
        return range(len(self.names))

    def columns(self, prefix: str) -> list[str]:
        """Return one column name per class, such as ``p_at_risk``; use codes if names collide."""
        slugs = [re.sub(r"[^a-z0-9]+", "_", name.lower()) for name in self.names]
        suffixes = slugs if len(set(slugs)) == len(slugs) else self.codes
        return [f"{prefix}_{suffix}" for suffix in suffixes]

    def encode(self, label: Column | str) -> Column:
        """Encode a label column as integer codes. Unknown labels become null.

        An integer column is treated as already encoded, unless the class names are integers too.
        """
        label = col(label) if isinstance(label, str) else label
        known_labels = lit(list(self.names))
        if not all(name.lstrip("-").isdigit() for name in self.names):
            is_integer = typeof(label).isin("tinyint", "smallint", "int", "bigint")
            known_labels = when(is_integer, lit(list(map(str, self.codes)))).otherwise(
                known_labels
            )
        position = array_position(known_labels, label.cast("string")).cast("int")
        return nullif(position, lit(0)) - 1

    def decode(self, code: Column | str) -> Column:
        """Decode a column of integer codes to labels."""
        return get(lit(list(self.names)), code)


@dataclass(frozen=True)
class Interaction:
    """A derived feature: ``left * right``, or ``left / (right + offset)`` given an offset."""

    name: str
    left: str
    right: str
    offset: float | None = None

    def column(self) -> Column:
        """Return the feature expression; null if an input is null or the denominator is zero."""
        if self.offset is None:
            return col(self.left) * col(self.right)
        return try_divide(col(self.left), col(self.right) + self.offset)


@dataclass(frozen=True)
class TableSpec:
    """The roles of a table's columns. ``flagged`` features get a ``<name>_missing`` indicator."""

    key: str
    target: str
    classes: Classes
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    flagged: tuple[str, ...] = ()
    interactions: tuple[Interaction, ...] = ()

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def flags(self) -> list[str]:
        return [f"{feature}_missing" for feature in self.flagged]

    @property
    def derived(self) -> list[str]:
        return [interaction.name for interaction in self.interactions]

    @property
    def matrix_columns(self) -> list[str]:
        """The feature matrix columns passed to learners, in order."""
        return [*self.features, *self.flags, *self.derived]

    @property
    def unlabelled_schema(self) -> StructType:
        return StructType(
            [StructField(self.key, LongType())]
            + [StructField(name, DoubleType()) for name in self.numeric]
            + [StructField(name, StringType()) for name in self.categorical]
        )

    @property
    def labelled_schema(self) -> StructType:
        return self.unlabelled_schema.add(self.target, StringType())

    def label_code(self) -> Column:
        return self.classes.encode(self.target).alias("label_code")

    def without_flags(self) -> TableSpec:
        return replace(self, flagged=())

    def raw_features_only(self) -> TableSpec:
        return replace(self, flagged=(), interactions=())

    @classmethod
    def infer(cls, df: DataFrame, key: str, target: str) -> TableSpec:
        """Infer the features from the schema and the classes from the sorted distinct labels."""
        features = [field for field in df.schema if field.name not in (key, target)]
        labels = collect_bounded(
            df.select(target).dropna().distinct(), MAX_CLASSES, "classes"
        )
        return cls(
            key,
            target,
            Classes(tuple(str(row[0]) for row in sorted(labels))),
            numeric=tuple(
                f.name for f in features if isinstance(f.dataType, NumericType)
            ),
            categorical=tuple(
                f.name for f in features if isinstance(f.dataType, StringType)
            ),
        )

    def to_dict(self) -> dict[str, Any]:
        return {**asdict(self), "classes": self.classes.names}

    @classmethod
    def from_dict(cls, fields: dict[str, Any]) -> TableSpec:
        return cls(
            key=fields["key"],
            target=fields["target"],
            classes=Classes(tuple(fields["classes"])),
            numeric=tuple(fields.get("numeric", ())),
            categorical=tuple(fields.get("categorical", ())),
            flagged=tuple(fields.get("flagged", ())),
            interactions=tuple(
                Interaction(**entry) for entry in fields.get("interactions", ())
            ),
        )
