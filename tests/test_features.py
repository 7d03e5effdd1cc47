from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from counterweight import Classes, TableSpec
from counterweight.lifestyle import (
    CLASSES,
    RECORDS_SPEC,
    TRAIN_ROWS,
    read_record_tables,
)
from counterweight.operators.encoding import Vocabulary
from counterweight.operators.features import NullCategoryStrategy, Preprocessor
from counterweight.operators.labels import UnknownLabelsError, require_known_labels
from counterweight.runtime import create_local_dataframe
from tests.helpers import assert_same_rows


def test_label_encoding_preserves_declared_order(spark):
    labels = ["unhealthy", "fit", "at-risk", "Fit", None]
    label_code = CLASSES.encode("label")
    df = create_local_dataframe(spark, zip(labels), "label string").select(
        label_code, CLASSES.decode(label_code)
    )
    assert df.collect() == [
        (2, "unhealthy"),
        (0, "fit"),
        (1, "at-risk"),
        *[(None, None)] * 2,
    ]


def test_error_lists_unknown_labels(spark):
    labels = ["fit", "Fit", None, " fit", "Fit"]
    df = create_local_dataframe(spark, zip(labels), "health_condition string")
    with pytest.raises(UnknownLabelsError, match=r"\[' fit', 'Fit', 'nan'\]$"):
        require_known_labels(df, RECORDS_SPEC)


def test_long_list_of_unknown_labels_is_written_to_parquet(spark):
    df = spark.range(150).selectExpr("concat('label ', id) AS health_condition")
    with pytest.raises(UnknownLabelsError) as exc_info:
        require_known_labels(df.union(df), RECORDS_SPEC)
    assert_same_rows(spark.read.parquet(str(exc_info.value).split()[-1]), df)


def test_integer_labels_are_treated_as_codes_unless_class_names_are_numeric(spark):
    df = create_local_dataframe(
        spark, enumerate([2, 0, 10, None]), "id bigint, label int"
    )
    inferred_classes = TableSpec.infer(df, "id", "label").classes
    assert inferred_classes.names == ("0", "2", "10")
    codes_df = df.select(CLASSES.encode("label"), inferred_classes.encode("label"))
    assert codes_df.collect() == [(2, 1), (0, 0), (None, 2), (None, None)]
    with pytest.raises(UnknownLabelsError, match=r"\['10', 'nan'\]$"):
        require_known_labels(df, TableSpec("id", "label", CLASSES))


def test_class_columns_use_indices_on_name_collision():
    assert Classes(("at risk", "At-Risk")).columns("p") == ["p_0", "p_1"]


def test_spec_infers_features_without_key_or_label_and_round_trips(spark, small_data):
    spec = TableSpec.infer(TRAIN_ROWS.read(spark, small_data), "id", "health_condition")
    assert spec.features == RECORDS_SPEC.features
    assert spec.classes.names == ("at-risk", "fit", "unhealthy")
    assert TableSpec.from_dict(RECORDS_SPEC.to_dict()) == RECORDS_SPEC


def test_vocabulary_encoding_matches_with_and_without_broadcast(spark, as_if_large):
    categories = [f"value {i:03d}" for i in range(200)]
    schema = "id bigint, a string, b string"
    train_df = create_local_dataframe(
        spark, [(i, value, value) for i, value in enumerate(categories)], schema
    )
    values = ["value 007"] * 100 + ["never seen"] * 100 + categories
    score_df = create_local_dataframe(
        spark, zip(range(400), values, reversed(values)), schema
    )
    vocabulary = Vocabulary.fit(train_df, ["a", "b"])

    shuffled_df = vocabulary.encode(score_df, "id", broadcast_bytes=0)

    codes = [categories.index(value) if value in categories else 0 for value in values]
    assert [(row.a, row.b) for row in sorted(shuffled_df.collect())] == list(
        zip(codes, codes[::-1])
    )
    assert_same_rows(shuffled_df, vocabulary.encode(score_df, "id"))


def test_reloaded_preprocessor_produces_same_matrix(spark, awkward_data, tmp_path):
    train_df, score_df = read_record_tables(spark, awkward_data).values()
    preprocessor = Preprocessor.fit(train_df, RECORDS_SPEC)
    preprocessor.save(str(tmp_path))
    assert_same_rows(
        Preprocessor.load(spark, str(tmp_path)).matrix(score_df),
        preprocessor.matrix(score_df),
    )


def test_missing_columns_and_their_derived_features_are_zero_filled(spark, small_data):
    train_df, score_df = read_record_tables(spark, small_data).values()
    matrix_df = Preprocessor.fit(train_df, RECORDS_SPEC).matrix(
        score_df.drop("bmi", "stress_level")
    )

    zero_filled_cols = [
        "bmi",
        "stress_level",
        "stress_level_missing",
        "heart_bmi_ratio",
    ]
    assert matrix_df.columns == ["id", *RECORDS_SPEC.matrix_columns]
    assert matrix_df.select(zero_filled_cols).distinct().collect() == [(0, 0, 0, 0)]
    assert matrix_df.agg(F.max("efficiency_ratio")).first()[0] > 0


def test_null_can_be_encoded_as_separate_category(spark):
    spec = TableSpec("id", "label", CLASSES, categorical=("kind",))
    df = create_local_dataframe(
        spark, enumerate(["a", "z", "z", None]), "id bigint, kind string"
    )

    def get_codes(**options):
        matrix_df = Preprocessor.fit(df, spec, **options).matrix(df)
        return [row.kind for row in sorted(matrix_df.collect())]

    assert get_codes() == [0, 1, 1, 1]
    assert get_codes(null_category="missing") == [0, 2, 2, 1]


def test_reserved_null_code_does_not_collide_with_string_values(spark):
    spec = TableSpec("id", "label", CLASSES, categorical=("kind",))
    df = create_local_dataframe(
        spark, enumerate(["", "missing", "nan", None]), "id bigint, kind string"
    )
    matrix_df = Preprocessor.fit(df, spec, NullCategoryStrategy.OWN_CODE).matrix(df)
    assert [row.kind for row in sorted(matrix_df.collect())] == [0, 1, 2, 3]
