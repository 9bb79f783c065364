"""Tests for pipeline stages against hand-computed results."""

import warnings
from datetime import date

import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Binarizer, VectorAssembler
from pyspark.sql.functions import col, lit, pandas_udf

from tabgrove.errors import (
    DuplicateEdgesError,
    MissingColumnsError,
    TooManyCategoriesError,
    UnseenCategoryWarning,
)
from tabgrove.functions.text import strip_punctuation
from tabgrove.operators.relational import small_table
from tabgrove.stages import (
    Branch,
    ColumnTransformer,
    FunctionTransformer,
    GroupImputer,
    ImputerModel,
    MatrixEncoder,
    ModeImputer,
    OneHotEncoder,
    OrdinalEncoder,
    QuantileBinner,
    QuantileCut,
    StandardScaler,
    TargetEncoder,
    vocabulary,
)
from tabgrove.stages.impute import fit_together
from tests.helpers import NAN, assert_rows, collect_sorted_rows


@pytest.fixture
def values(spark):
    return lambda items, data_type="double": small_table(
        spark, [(item,) for item in items], f"x {data_type}"
    )


@pytest.mark.parametrize(("strategy", "fill"), [("median", 2.5), ("mean", 4.0)])
def test_group_imputer(any_session, strategy, fill):
    schema = "key string, x double"
    train = [("a", x) for x in (1.0, 2.0, 3.0, 10.0, None, NAN, -1.0)] + [
        ("b", None),
        (None, 50.0),
    ]
    test = [
        ("a", 100.0),
        ("a", NAN),
        ("a", -1.0),
        ("b", None),
        ("c", None),
        (None, 7.0),
        (None, None),
    ]
    imputer = GroupImputer(
        "x", ["key"], strategy=strategy, missing_marker=-1, filled_flag="filled"
    )
    imputed_df = imputer.fit(small_table(any_session, train, schema)).transform(
        small_table(any_session, test, schema)
    )
    unchanged_rows = [("a", 100.0), ("b", None), ("c", None), (None, 7.0), (None, None)]
    assert_rows(
        imputed_df, [("a", fill, True)] * 2 + [(*row, False) for row in unchanged_rows]
    )


def test_unseen_group_falls_back_to_overall_statistic_or_raises(spark):
    train_df = small_table(
        spark, [("a", 1.0), ("b", 5.0), (None, 9.0)], "key string, x double"
    )
    test_df = small_table(
        spark,
        [("a", None), ("new", None), ("new", 2.0), (None, None)],
        "key string, x double",
    )
    fallback_model = GroupImputer(
        "x", ["key"], strategy="median", on_unseen="overall"
    ).fit(train_df)
    assert_rows(
        fallback_model.transform(test_df),
        [("a", 1.0), ("new", 5.0), ("new", 2.0), (None, 5.0)],
    )

    strict_model = GroupImputer("x", ["key"], on_unseen="error").fit(train_df)
    assert_rows(
        strict_model.transform(test_df.where("key = 'a' OR x = 2")),
        [("a", 1.0), ("new", 2.0)],
    )
    with pytest.raises(Exception, match="No statistic to fill column x"):
        strict_model.transform(test_df).collect()


@pytest.mark.parametrize(
    "imputer",
    [GroupImputer("x"), GroupImputer("x", strategy="median"), ModeImputer("x")],
)
def test_imputer_fitted_on_all_null_column_preserves_nulls(values, imputer):
    assert_rows(
        imputer.fit(values([None])).transform(values([None, 1.0])), [(None,), (1.0,)]
    )


def test_mode_imputer_breaks_ties_by_smallest_value(values):
    model = ModeImputer("x").fit(
        values(["z", "z", "b", "b", None, None, None], "string")
    )
    assert_rows(model.transform(values([None, "q"], "string")), [("b",), ("q",)])


def test_fit_together_scans_once_and_matches_separate_fits(any_session):
    rows_read = any_session.sparkContext.accumulator(0)
    counting_rdd = any_session.sparkContext.range(60, numSlices=2).map(
        lambda row_id: rows_read.add(1) or (row_id,)
    )
    columns = (
        "id",
        "nullif(id % 4, 3) AS g",
        "nullif(id % 7, 0) AS x",
        "IF(id % 5 = 0, NULL, string(id % 3)) AS y",
    )
    df = counting_rdd.toDF("id long").selectExpr(*columns)
    fit_specs = [
        (GroupImputer("x", ["g"], strategy="median", missing_marker=1), col("id") < 40),
        (GroupImputer("g", strategy="median", output="h"), lit(True)),
        (ModeImputer("y", ["g"]), col("id") > 9),
    ]
    jointly_fitted = PipelineModel(fit_together(df, fit_specs))
    assert rows_read.value == 60
    separately_fitted = PipelineModel(
        [imputer.fit(df.where(condition)) for imputer, condition in fit_specs]
    )
    assert_rows(jointly_fitted.transform(df), separately_fitted.transform(df))
    with pytest.raises(ValueError, match="exact medians"):
        fit_together(df, [(GroupImputer("x"), lit(True))])


def test_rejects_invalid_parameters():
    for build_stage in (
        lambda: GroupImputer("x", strategy="mode"),
        lambda: GroupImputer("x", rank_error=0),
        lambda: ModeImputer("x", on_unseen="zero"),
        lambda: OrdinalEncoder(["x"], on_unseen="warn"),
        lambda: OneHotEncoder(["x"], on_unseen="null"),
        lambda: ColumnTransformer([], remainder="keep"),
    ):
        with pytest.raises(ValueError):
            build_stage()


def test_fit_and_transform_report_missing_columns(values):
    with pytest.raises(MissingColumnsError, match="age, sex"):
        GroupImputer("age", ["sex", "x"]).fit(values([1.0]))
    with pytest.raises(MissingColumnsError, match="x"):
        StandardScaler(["x"]).fit(values([1.0])).transform(values([1.0]).toDF("y"))


def test_quantile_cut_and_binner_assign_edge_values_to_different_bins(values):
    df = values([1.0, 2.0, 3.0, 4.0, 5.0])
    assert [
        bin_id
        for _, bin_id in collect_sorted_rows(
            QuantileCut({"x": 2}).fit(df).transform(df)
        )
    ] == [0, 0, 0, 1, 1]
    assert [
        bin_id
        for _, bin_id in collect_sorted_rows(
            QuantileBinner({"x": 2}).fit(df).transform(df)
        )
    ] == [0, 0, 1, 1, 1]


def test_quantile_cut_rejects_duplicate_edges_and_binner_drops_them(values):
    df = values([1.0, 1.0, 1.0, 1.0, 2.0])
    with pytest.raises(DuplicateEdgesError, match="column x"):
        QuantileCut({"x": 2}).fit(df)
    assert_rows(
        QuantileBinner({"x": 2}).fit(df).transform(values([0.0, 9.0])),
        [(0.0, 0), (9.0, 0)],
    )


def test_fitting_on_all_missing_column_yields_null_outputs(values):
    pipeline = Pipeline(
        stages=[
            QuantileBinner({"x": 3}),
            StandardScaler(["x"]),
            OrdinalEncoder(["x"], on_unseen="null"),
        ]
    )
    assert_rows(
        pipeline.fit(values([None, NAN])).transform(values([1.0])),
        [(1.0, None, None, None)],
    )


@pytest.fixture(params=["listed", "table"])
def either_vocabulary(request, monkeypatch):
    if request.param == "table":
        monkeypatch.setattr(vocabulary, "MAX_LISTED_VALUES", 0)


@pytest.mark.parametrize(
    ("ordered", "data_type"),
    [
        ([1, 2, 10], "int"),
        ([-0.5, 0.0, 0.1 + 0.2, 1e300], "double"),
        (["", " ", "B", "a", "～", "😀"], "string"),
        ([date(1999, 12, 31), date(2024, 3, 1)], "date"),
    ],
)
def test_ordinal_codes_follow_data_type_sort_order(
    values, either_vocabulary, ordered, data_type
):
    model = OrdinalEncoder(["x"]).fit(
        values([*reversed(ordered), *ordered, None], data_type)
    )
    expected = [(value, code) for code, value in enumerate(ordered)]
    assert_rows(
        model.transform(values([*ordered, None], data_type)), [*expected, (None, None)]
    )


def test_ordinal_encoder_raises_or_returns_null_for_unseen_value(
    values, either_vocabulary
):
    with pytest.raises(Exception, match="Unseen value in column x: 5"):
        OrdinalEncoder(["x"]).fit(values([1], "int")).transform(
            values([5], "int")
        ).collect()
    assert_rows(
        OrdinalEncoder(["x"], on_unseen="null")
        .fit(values([1.0]))
        .transform(values([5.0])),
        [(5.0, None)],
    )


def test_one_hot_columns(values, either_vocabulary):
    model = OneHotEncoder(["x"]).fit(values(["b", "a.`", "B", "nan", None], "string"))
    assert [indicator.name for indicator in model.indicators()] == [
        "x_B",
        "x_a.`",
        "x_b",
        "x_nan",
        "x_nan",
    ]
    with pytest.warns(UnseenCategoryWarning, match=r"x \(1 rows\)"):
        encoded_df = model.transform(values(["b", None, "c"], "string"))
    assert encoded_df.columns == ["x_B", "x_a.`", "x_b~2", "x_nan", "x_nan~2"]
    assert_rows(encoded_df, [(0, 0, 1, 0, 0), (0, 0, 0, 0, 1), (0, 0, 0, 0, 0)])


def test_known_categories_do_not_warn(values):
    df = values(["a"], "string")
    with warnings.catch_warnings():
        warnings.simplefilter("error", UnseenCategoryWarning)
        OneHotEncoder(["x"]).fit(df).transform(df)


def test_high_cardinality_fails_transform_but_supports_active_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(vocabulary, "MAX_NAMED_CATEGORIES", 200)
    df = spark.range(300).selectExpr("id", "id AS x")
    model = OneHotEncoder(["x"]).fit(df)
    with pytest.raises(TooManyCategoriesError, match="x has 300"):
        model.transform(df)
    assert_rows(
        model.active_columns(df, ["id"]), [(n, "x", n, f"x_{n}") for n in range(300)]
    )


def test_scaler_uses_population_standard_deviation(values):
    df = values([1.0, 2.0, 3.0, 10.0])
    z_scores = [
        z_score
        for _, z_score in collect_sorted_rows(
            StandardScaler(["x"]).fit(df).transform(df)
        )
    ]
    assert z_scores == pytest.approx(
        [-0.848528, -0.565685, -0.282843, 1.697056], abs=1e-6
    )


def test_constant_column_is_centred_without_scaling(values):
    model = StandardScaler(["x"]).fit(values([0.1] * 3))
    assert collect_sorted_rows(model.transform(values([0.1, 2.1]))) == [
        (0.1, 0.0),
        (2.1, 2.0),
    ]


def test_target_encoder_shrinks_mixed_label_categories_toward_prior(any_session):
    train = [("a", 1), ("a", 1), ("a", 0), ("b", 0), ("b", 0), (None, 1), ("b", None)]
    model = TargetEncoder("x", "label", "code").fit(
        small_table(any_session, train, "x string, label int")
    )
    encoded_df = model.transform(
        small_table(any_session, [("a",), ("b",), (None,), ("new",)], "x string")
    )
    assert_rows(encoded_df, [("a", 22 / 35), ("b", 0.0), (None, 1.0), ("new", 0.5)])


def test_cross_fitted_target_encoding_does_not_leak_own_label(spark):
    def get_encodings(first_label):
        label_expr = f"IF(id = 0, {first_label}, id % 3 DIV 2) AS y"
        df = spark.range(30).selectExpr(
            "id", "id % 2 AS x", "id % 5 + 1 AS fold", label_expr
        )
        model = TargetEncoder("x", "y", "code", fold="fold").fit(df)
        return dict(model.transform(df).select("id", "code").collect())

    before, after = get_encodings(0), get_encodings(1)
    assert before[0] == after[0] and before[2] != after[2]


def test_matrix_encoder_matches_pipeline_of_individual_stages(spark, either_vocabulary):
    df = spark.range(40).selectExpr(
        "id",
        "nullif(id % 7, 3) * 5 AS o",
        "nullif(string(id % 4), '0') AS c",
        "'only' AS k",
        "sqrt(id) AS n",
    )
    model = MatrixEncoder(ordinal=["o"], one_hot=["c", "k"], trailing=["n"]).fit(df)
    assert model.feature_names == ["o", "c_1", "c_2", "c_3", "c_nan", "k_only", "n"]
    scaler = StandardScaler(model.feature_names, suffix="")
    stages = [OrdinalEncoder(["o"], suffix=""), OneHotEncoder(["c", "k"]), scaler]
    expected_df = (
        Pipeline(stages=stages).fit(df).transform(df).select("id", *model.feature_names)
    )
    numeric_df, text_df = (
        model.expand(model.transform(df), ["id"], as_text) for as_text in (False, True)
    )
    assert_rows(numeric_df, expected_df)
    parsed_rows = [
        tuple(None if text is None else float(text) for text in row)
        for row in collect_sorted_rows(text_df)
    ]
    assert parsed_rows == collect_sorted_rows(numeric_df)


def test_function_transformer_accepts_pandas_udf(values):
    @pandas_udf("string")
    def to_upper(text: pd.Series) -> pd.Series:
        return text.fillna("?").str.upper()

    assert_rows(
        FunctionTransformer(to_upper, ["x"], "x").transform(
            values(["a", None], "string")
        ),
        [("A",), ("?",)],
    )


@pytest.mark.parametrize(
    ("remainder", "rest"), [("drop", []), ("passthrough", ["note"])]
)
def test_column_transformer_branches_receive_only_raw_input(spark, remainder, rest):
    rows = [("p", 1.0, 1, "a"), ("q", None, 2, "b"), ("r", 3.0, 3, "a")]
    df = small_table(spark, rows, "note string, x double, id int, c string")
    branches = [
        Branch(GroupImputer("x"), ["x"]),
        Branch(StandardScaler(["x"]), ["x"]),
        Branch(OneHotEncoder(["c"]), ["c"]),
        Branch(None, ["c"]),
    ]
    model = ColumnTransformer(branches, keys=["id"], remainder=remainder).fit(df)
    result = model.transform(df)
    assert (
        result.columns
        == model.output_names(df.columns)
        == ["id", "x", "x_z", "c_a", "c_b", "c", *rest]
    )
    assert_rows(
        result.drop("note"),
        [
            (1, 1.0, -1.0, 1, 0, "a"),
            (2, 2.0, None, 0, 1, "b"),
            (3, 3.0, 1.0, 1, 0, "a"),
        ],
    )


def test_column_transformer_rejects_duplicate_output_columns(values):
    model = ColumnTransformer(
        [Branch(GroupImputer("x"), ["x"]), Branch(None, ["x"])]
    ).fit(values([1.0]))
    with pytest.raises(ValueError, match="repeated: x"):
        model.transform(values([1.0]))


def test_pipeline_with_custom_and_spark_stages_saves_and_loads(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "id", "nullif(id % 9, 0) / 2 AS x", "concat('c.', id % 3) AS c", "id % 2 AS y"
    )
    binarizer = Binarizer(inputCol="x", outputCol="big", threshold=2)
    branches = [Branch(StandardScaler(["x"]), ["x"]), Branch(binarizer, ["x"])]
    pipeline = Pipeline(
        stages=[
            FunctionTransformer(strip_punctuation, ["c"], "c"),
            GroupImputer("x", ["c"], strategy="median"),
            QuantileBinner({"x": 3}),
            OrdinalEncoder(["id"]),
            TargetEncoder("c", "y", "c_rate"),
            OneHotEncoder(["c"]),
            ColumnTransformer(branches, keys=["id"], remainder="passthrough"),
            MatrixEncoder(ordinal=["x_bin"], one_hot=["big"]),
            VectorAssembler(inputCols=["x_z", "c_c1"], outputCol="vector"),
        ]
    )
    pipeline.save(f"{tmp_path}/unfitted")
    fitted_model = Pipeline.load(f"{tmp_path}/unfitted").fit(df)
    fitted_model.save(f"{tmp_path}/fitted")
    loaded_model = PipelineModel.load(f"{tmp_path}/fitted")
    assert sorted(loaded_model.transform(df).collect()) == sorted(
        fitted_model.transform(df).collect()
    )
    assert all(
        str(tmp_path) in path
        for path in loaded_model.stages[1].statistics.table.inputFiles()
    )


def test_invalid_save_or_load_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="top level"):
        FunctionTransformer(lambda x: x, ["x"], "y").save(f"{tmp_path}/rule")
    StandardScaler(["x"]).save(f"{tmp_path}/scaler")
    with pytest.raises(TypeError, match="holds a StandardScaler"):
        ImputerModel.load(f"{tmp_path}/scaler")
    with pytest.raises(FileExistsError):
        StandardScaler(["y"]).save(f"{tmp_path}/scaler")
