"""Ordinal and one-hot encoding. Categories are sorted in their native data type, so 10 comes after 2."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from tabgrove.errors import UnseenCategoryWarning, check_choice
from tabgrove.functions.columns import column, columns, deduplicate_names
from tabgrove.functions.missing import present
from tabgrove.operators.relational import small_table, union_all
from tabgrove.stages.base import Stage
from tabgrove.stages.vocabulary import Vocabulary, learn_vocabularies, with_codes

# Label for the null category in feature names.
NULL_CATEGORY = "nan"


@dataclass(eq=False)
class OrdinalModel(Stage, Model):
    """Writes each value's ordinal code to `<column><suffix>`. Null and NaN map to null."""

    vocabularies: list[Vocabulary]
    suffix: str
    on_unseen: str

    def _transform(self, df: DataFrame) -> DataFrame:
        code_cols = {
            f"_code_{i}": vocabulary for i, vocabulary in enumerate(self.vocabularies)
        }
        outputs = {}
        for name, vocabulary in code_cols.items():
            code = col(name)
            value = present(df, vocabulary.source)
            if self.on_unseen == "error":
                message = concat(
                    lit(f"Unseen value in column {vocabulary.source}: "),
                    value.cast("string"),
                )
                code = when(
                    code.isNull() & value.isNotNull(), raise_error(message)
                ).otherwise(code)
            outputs[vocabulary.source + self.suffix] = code
        return with_codes(df, code_cols).withColumns(outputs).drop(*code_cols)


@dataclass(eq=False)
class OrdinalEncoder(Stage, Estimator):
    """Fits a mapping from each value to its zero-based index among the column's sorted distinct values.

    A value not seen during fitting fails the job (`on_unseen="error"`) or becomes null (`"null"`).
    """

    inputs: Sequence[str]
    suffix: str = "_code"
    on_unseen: str = "error"

    def __post_init__(self) -> None:
        super().__post_init__()
        check_choice("on_unseen", self.on_unseen, ("error", "null"))

    def _fit(self, df: DataFrame) -> OrdinalModel:
        return OrdinalModel(
            learn_vocabularies(df, self.inputs), self.suffix, self.on_unseen
        )


@dataclass(frozen=True)
class Indicator:
    """An indicator column that is 1 where `source` has category index `category_no`; `rows` is its training count."""

    source: str
    category_no: int
    category: str | None
    rows: int

    @property
    def name(self) -> str:
        return (
            f"{self.source}_{NULL_CATEGORY if self.category is None else self.category}"
        )


def warn_unseen_categories(
    indexed_df: DataFrame, sources: Sequence[str], also_evaluate: Sequence[str] = ()
) -> None:
    """Warn about rows with a null category index. The same pass evaluates `also_evaluate` to surface any errors."""
    counts = indexed_df.agg(
        *(count_if(isnull(index_col)) for index_col in columns(sources)),
        *map(F.max, columns(also_evaluate)),
    ).first()
    if summary := ", ".join(
        f"{source} ({count} rows)" for source, count in zip(sources, counts) if count
    ):
        warnings.warn(
            f"Unseen categories are encoded as all zeros: {summary}",
            UnseenCategoryWarning,
            stacklevel=3,
        )


def _feature_name(source: str, category: Column) -> Column:
    return concat(
        lit(f"{source}_"), coalesce(category.cast("string"), lit(NULL_CATEGORY))
    )


@dataclass(eq=False)
class OneHotModel(Stage, Model):
    """Replaces each source column with its indicator columns, appended after the remaining columns.

    `category_numbers` and `active_columns` return the same information with a column count that is independent of
    cardinality.
    """

    vocabularies: list[Vocabulary]
    on_unseen: str

    @property
    def sources(self) -> list[str]:
        return [vocabulary.source for vocabulary in self.vocabularies]

    def indicators(self) -> list[Indicator]:
        """Return the indicator columns in matrix order."""
        indicators = []
        for vocabulary in self.vocabularies:
            null_entries = (
                [(None, vocabulary.null_rows)] if vocabulary.null_rows else []
            )
            for index, (category, row_count) in enumerate(
                [*vocabulary.categories(), *null_entries]
            ):
                indicators.append(
                    Indicator(vocabulary.source, index, category, row_count)
                )
        return indicators

    def column_table(self, spark: SparkSession) -> DataFrame:
        """Return one (column_no, source_column, feature) row per indicator column, with no cardinality limit."""
        dfs = []
        for vocabulary, offset in zip(self.vocabularies, self._first_columns()):
            null_entry_df = small_table(
                spark,
                [(vocabulary.size,)] if vocabulary.null_rows else [],
                "code bigint",
            )
            dfs.append(
                union_all([vocabulary.entries(spark), null_entry_df]).select(
                    (col("code") + offset).cast("int").alias("column_no"),
                    lit(vocabulary.source).alias("source_column"),
                    _feature_name(vocabulary.source, col("text")).alias("feature"),
                )
            )
        return union_all(dfs)

    def category_numbers(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Write each source's zero-based category index to `<source><suffix>`; null for unseen categories."""
        code_cols = {
            f"_code_{i}": vocabulary for i, vocabulary in enumerate(self.vocabularies)
        }
        outputs = {}
        for name, vocabulary in code_cols.items():
            null_index = vocabulary.size if vocabulary.null_rows else None
            category_index = when(
                present(df, vocabulary.source).isNull(), null_index
            ).otherwise(col(name))
            outputs[vocabulary.source + suffix] = category_index.cast("int")
        return with_codes(df, code_cols).withColumns(outputs).drop(*code_cols)

    def active_columns(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the nonzero matrix entries: `column_no` and `feature` per row and `source_column`, null if unseen."""
        self.warn_of_unseen(df)
        entries = []
        for source, offset in zip(self.sources, self._first_columns()):
            category_index = column(f"{source}_category_no")
            name = _feature_name(source, present(df, source))
            entries.append(
                struct(
                    lit(source).alias("source_column"),
                    (category_index + offset).alias("column_no"),
                    when(category_index.isNotNull(), name).alias("feature"),
                )
            )
        return self.category_numbers(df, "_category_no").select(
            *columns(keys), inline(array(*entries))
        )

    def warn_of_unseen(self, df: DataFrame) -> None:
        """Emit an `UnseenCategoryWarning` for unseen categories, if enabled. Requires a scan of the source columns."""
        if self.on_unseen == "warn" and self.sources and not df.isStreaming:
            warn_unseen_categories(self.category_numbers(df), self.sources)

    def _first_columns(self) -> list[int]:
        widths = (
            vocabulary.size + bool(vocabulary.null_rows)
            for vocabulary in self.vocabularies
        )
        return list(accumulate(widths, initial=0))

    def _transform(self, df: DataFrame) -> DataFrame:
        self.warn_of_unseen(df)
        indicators = self.indicators()
        passthrough_cols = [name for name in df.columns if name not in self.sources]
        names = deduplicate_names(
            (indicator.name for indicator in indicators), taken=passthrough_cols
        )
        indicator_cols = [
            column(indicator.source)
            .eqNullSafe(indicator.category_no)
            .cast("double")
            .alias(name)
            for indicator, name in zip(indicators, names)
        ]
        return self.category_numbers(df).select(
            *columns(passthrough_cols), *indicator_cols
        )


@dataclass(eq=False)
class OneHotEncoder(Stage, Estimator):
    """Fits one indicator column, `<source>_<category>`, per category. Null, if seen, is the last category.

    A value not seen during fitting is all zeros, with a warning (`on_unseen="warn"`) or without (`"ignore"`).
    """

    inputs: Sequence[str]
    on_unseen: str = "warn"

    def __post_init__(self) -> None:
        super().__post_init__()
        check_choice("on_unseen", self.on_unseen, ("warn", "ignore"))

    def _fit(self, df: DataFrame) -> OneHotModel:
        return OneHotModel(learn_vocabularies(df, self.inputs), self.on_unseen)
