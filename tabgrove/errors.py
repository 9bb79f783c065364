"""Errors and warnings that callers may want to catch by type."""

from collections.abc import Sequence


def check_choice(setting: str, value: str, choices: Sequence[str]) -> None:
    """Raise a `ValueError` naming the setting if `value` is not in `choices`."""
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, missing: Sequence[str], present: Sequence[str]):
        super().__init__(
            f"Missing columns: {', '.join(missing)} (the table has: {', '.join(present)})"
        )
        self.missing = list(missing)


class RepeatedKeyError(ValueError):
    """Raised when a table that requires unique keys contains duplicates."""

    def __init__(self, keys: Sequence[str], values: Sequence[object]):
        super().__init__(f"Several rows have the key {dict(zip(keys, values))}")


class DuplicateEdgesError(ValueError):
    """Raised when repeated values in a column produce duplicate quantile bin edges."""

    def __init__(self, column: str, edges: Sequence[float]):
        super().__init__(
            f"Bin edges of column {column} are not distinct: {list(edges)}"
        )
        self.column = column


class TooManyCategoriesError(ValueError):
    """Raised when a column's cardinality is too high to one-hot encode into separate columns."""

    def __init__(self, column: str, count: int):
        super().__init__(
            f"Column {column} has {count} categories, too many for one named column each; "
            "use OneHotModel.active_columns or a TargetEncoder"
        )
        self.column = column


class UnseenCategoryWarning(UserWarning):
    """Issued when rows contain categories that the encoder did not see during fitting."""
