"""Imbalanced tabular classification on Spark: profile, prepare, train, blend and evaluate."""

from counterweight.spec import Classes, Interaction, TableSpec

__all__ = ["Classes", "Interaction", "TableSpec"]
