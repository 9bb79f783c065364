"""Vocabularies of sorted distinct values, for columns of any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, expr, lit, nullif

from tabgrove.errors import TooManyCategoriesError
from tabgrove.functions.columns import require_columns
from tabgrove.functions.missing import present
from tabgrove.operators.lookup import Lookup, join_lookups
from tabgrove.operators.ordered import with_rank
from tabgrove.operators.relational import small_table
from tabgrove.session import map_concurrently
from tabgrove.sources.scratch import materialize_measured

# Up to this many values, searching a literal array is cheaper than a join.
MAX_LISTED_VALUES = 128

# Maximum cardinality for expanding a column into one named column per category.
MAX_NAMED_CATEGORIES = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """Maps each non-null value of `source` to a zero-based code, in the column's native sort order.

    Small vocabularies are `listed` as (text, row count) pairs in code order. Others use a (value, code, rows) `table`.
    """

    source: str
    data_type: str
    size: int
    null_rows: int
    listed: list[tuple[str, int]] | None = None
    table: Lookup | None = None

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return one (code, text, rows) row per value."""
        if self.table is None:
            indexed_entries = [(code, *entry) for code, entry in enumerate(self.listed)]
            return small_table(
                spark, indexed_entries, "code bigint, text string, rows bigint"
            )
        return self.table.table.selectExpr("code", "string(value) AS text", "rows")

    def categories(self) -> list[tuple[str, int]]:
        """Return all (text, row count) pairs in code order, for callers that need one column per category."""
        if self.listed is not None:
            return self.listed
        if self.size > MAX_NAMED_CATEGORIES:
            raise TooManyCategoriesError(self.source, self.size)
        return [
            (text, count)
            for _, text, count in sorted(
                self.entries(self.table.table.sparkSession).collect()
            )
        ]

    def listed_code(self, value: Column) -> Column:
        values = lit([text for text, _ in self.listed]).cast(f"array<{self.data_type}>")
        return nullif(array_position(values, value), lit(0)) - 1


def learn_vocabularies(rows: DataFrame, names: Sequence[str]) -> list[Vocabulary]:
    """Build the vocabulary of each named column, using one scan and one shuffle of pre-aggregated values."""
    require_columns(rows, names)
    if not names:
        return []
    aliases = [f"value_{i}" for i in range(len(names))]
    grouped_alias = coalesce(
        *(expr(f"IF(grouping({alias}) = 0, '{alias}', NULL)") for alias in aliases)
    )
    size_exprs = [
        expr(f"array(count({a}), sum(IF(slot = '{a}' AND {a} IS NULL, rows, 0)))")
        for a in aliases
    ]
    counts_df, totals = materialize_measured(
        rows.select(
            [present(rows, name).alias(alias) for name, alias in zip(names, aliases)]
        )
        .groupingSets([[alias] for alias in aliases], *aliases)
        .agg(grouped_alias.alias("slot"), F.count("*").alias("rows")),
        *size_exprs,
    )
    sizes = {
        alias: (size, null_count or 0)
        for alias, (size, null_count) in zip(aliases, totals)
    }
    text = coalesce(*(expr(f"string({alias})") for alias in aliases))
    values_df = counts_df.withColumn("text", text).filter("text IS NOT NULL")
    low_cardinality_cols = [
        alias for alias in aliases if sizes[alias][0] <= MAX_LISTED_VALUES
    ]
    collected_rows = (
        values_df.filter(col("slot").isin(low_cardinality_cols)).collect()
        if low_cardinality_cols
        else []
    )

    def build_vocabulary(index: int) -> Vocabulary:
        name, alias = names[index], aliases[index]
        metadata = (name, rows.schema[name].dataType.simpleString(), *sizes[alias])
        if alias in low_cardinality_cols:
            entries = sorted(
                (row for row in collected_rows if row["slot"] == alias),
                key=lambda row: row[alias],
            )
            return Vocabulary(
                *metadata, listed=[(row["text"], row["rows"]) for row in entries]
            )
        distinct_df = values_df.filter(col("slot") == alias).select(
            col(alias).alias("value"), "rows"
        )
        ranked_df = with_rank(distinct_df, [], [col("value")], "rank")
        codes_df = ranked_df.selectExpr("value", "rank - 1 AS code", "rows")
        return Vocabulary(*metadata, table=Lookup.of_unique(codes_df, ["value"]))

    return map_concurrently(rows.sparkSession, build_vocabulary, range(len(names)))


def with_codes(rows: DataFrame, outputs: Mapping[str, Vocabulary]) -> DataFrame:
    """Add one column per vocabulary with the code of the row's value. Null and unseen values map to null."""
    require_columns(rows, [vocabulary.source for vocabulary in outputs.values()])
    new_cols, lookups, temp_cols = {}, [], []
    for i, (output, vocabulary) in enumerate(outputs.items()):
        value = present(rows, vocabulary.source)
        if vocabulary.table is None:
            new_cols[output] = vocabulary.listed_code(value)
        else:
            join_key, count_col = f"_value_{i}", f"_rows_{i}"
            new_cols[join_key] = value
            lookups.append(
                vocabulary.table.renamed(
                    {"value": join_key, "code": output, "rows": count_col}
                )
            )
            temp_cols += [join_key, count_col]
    return join_lookups(rows.withColumns(new_cols), *lookups).drop(*temp_cols)
