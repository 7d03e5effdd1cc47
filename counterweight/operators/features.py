"""Build the feature matrix: missing-value flags, imputation, encoding and interaction features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from counterweight.operators.cleaning import (
    MISSING_CATEGORY,
    fill_nulls,
    compute_medians,
    impute_with_medians,
    with_missing_flags,
)
from counterweight.operators.encoding import Vocabulary
from counterweight.runtime import run_concurrently
from counterweight.sources import files
from counterweight.spec import Interaction, TableSpec


def with_interactions(df: DataFrame, interactions: Sequence[Interaction]) -> DataFrame:
    """Add each interaction feature whose two input columns both exist in ``df``."""
    columns = set(df.columns)
    applicable = [term for term in interactions if {term.left, term.right} <= columns]
    return df.withColumns({term.name: term.column() for term in applicable})


def build_self_fitted_features(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Impute nulls and add interaction features without a fitted preprocessor.

    Numeric features are filled with medians from ``df``, and categorical features with 'missing'.
    """
    imputed_df = fill_nulls(
        impute_with_medians(df, spec.numeric),
        dict.fromkeys(spec.categorical, MISSING_CATEGORY),
    )
    return with_interactions(imputed_df, spec.interactions)


class NullCategoryStrategy(Enum):
    """How to handle a null category: impute the feature's mode, or assign a reserved code."""

    MODE = auto()
    OWN_CODE = auto()


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing that is fitted on one DataFrame and applied to any other, batch or streaming.

    Rows are transformed independently, so other datasets cannot leak into the training data.
    """

    spec: TableSpec
    fills: dict[str, float | str | None]
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        spec: TableSpec,
        null_category: str | NullCategoryStrategy = NullCategoryStrategy.MODE,
    ) -> Preprocessor:
        """Fit exact medians and vocabularies. ``null_category`` is a strategy or a fill string."""
        fill_value = null_category if isinstance(null_category, str) else None
        constant_fills = dict.fromkeys(spec.categorical, fill_value)
        medians, vocabulary = run_concurrently(
            df.sparkSession,
            lambda: compute_medians(df, spec.numeric),
            lambda: Vocabulary.fit(fill_nulls(df, constant_fills), spec.categorical),
        )
        category_fills = (
            vocabulary.modes
            if null_category is NullCategoryStrategy.MODE
            else constant_fills
        )
        return cls(spec, {**medians, **category_fills}, vocabulary)

    def impute(self, df: DataFrame) -> DataFrame:
        """Add missing-value flags for ``spec.flagged``, then fill nulls with the fitted values."""
        return fill_nulls(with_missing_flags(df, self.spec.flagged), self.fills)

    def encode(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Apply :meth:`impute`, then replace categories with their integer codes."""
        return self.vocabulary.encode(self.impute(df), key or self.spec.key)

    def matrix(
        self, df: DataFrame, keep: Sequence[str] = (), key: str | None = None
    ) -> DataFrame:
        """Build the feature matrix: the key, ``spec.matrix_columns`` in order, then ``keep``.

        Columns are matched by name. Extra columns are dropped and absent features default to 0.
        """
        return self.complete(self.encode(df, key), keep, key)

    def complete(
        self, encoded_df: DataFrame, keep: Sequence[str] = (), key: str | None = None
    ) -> DataFrame:
        """Build :meth:`matrix` from encoded rows, adding interactions before casting to 32 bits."""
        spec, key = self.spec, key or self.spec.key
        features_df = with_interactions(encoded_df, spec.interactions)
        dtypes = {
            **dict.fromkeys(spec.categorical, "int"),
            **dict.fromkeys(spec.flags, "tinyint"),
        }
        quoted_names = {name: f"`{name}`" for name in features_df.columns}
        columns = [
            expr(
                f"CAST({quoted_names.get(name, 0)} AS {dtypes.get(name, 'float')}) AS `{name}`"
            )
            for name in spec.matrix_columns
        ]
        return features_df.select(key, *columns, *keep)

    def labelled_matrix(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return :meth:`matrix` with a ``label_code`` column after the features."""
        labelled_df = df.withColumn("label_code", self.spec.label_code())
        return self.matrix(labelled_df, ["label_code", *keep])

    def save(self, path: str) -> None:
        self.vocabulary.save(f"{path}/vocabulary")
        state = {"spec": self.spec.to_dict(), "fills": self.fills}
        files.write_json(
            self.vocabulary.table.sparkSession, f"{path}/preprocessor.json", state
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        state = files.read_json(spark, f"{path}/preprocessor.json")
        vocabulary = Vocabulary.load(spark, f"{path}/vocabulary")
        return cls(TableSpec.from_dict(state["spec"]), state["fills"], vocabulary)
