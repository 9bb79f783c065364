"""Row-level features derived from a single passenger record."""

import math

from pyspark.sql import Column

from tabgrove.functions.numeric import first_match, fixed_bins
from tabgrove.functions.text import (
    equality_flag,
    initial_or_default,
    recode,
    split_token,
    strip_punctuation,
)

# Titles grouped into shared categories. Any unlisted title remains its own category.
TITLE_GROUPS = {
    "Mrs/Ms/Miss": ("Miss", "Mrs", "Ms", "Mlle", "Lady", "Mme", "the Countess", "Dona"),
    "Dr/Military/Noble/Clergy": (
        "Dr",
        "Col",
        "Major",
        "Jonkheer",
        "Capt",
        "Sir",
        "Don",
        "Rev",
    ),
}
MARRIED_TITLE = "Mrs"

# Deck letters grouped into shared categories, and the placeholder for a missing cabin.
DECK_GROUPS = {"ABC": ("A", "B", "C", "T"), "DE": ("D", "E"), "FG": ("F", "G")}
MISSING_DECK = "M"

# Edges and labels of the right-closed family size bins.
FAMILY_SIZE_EDGES = (0, 1, 4, 6, math.inf)
FAMILY_SIZE_LABELS = ("Alone", "Small", "Medium", "Large")


def surname(full_name: Column, separator: str = ", ") -> Column:
    """Extract the surname used as the family key: the text before the first separator, without punctuation."""
    return strip_punctuation(split_token(full_name, separator, 0))


def raw_title(full_name: Column) -> Column:
    """Extract the title from `Surname, Title. Given names`. Returns null if the surname separator is missing."""
    return split_token(split_token(full_name, ", ", 1), ".", 0)


def title(full_name: Column) -> Column:
    """Return the title category, grouping rare and equivalent titles."""
    return recode(raw_title(full_name), TITLE_GROUPS)


def is_married(full_name: Column) -> Column:
    """Return 1 if the title is `MARRIED_TITLE`, else 0."""
    return equality_flag(raw_title(full_name), MARRIED_TITLE)


def deck_letter(cabin: Column) -> Column:
    """Return the deck letter of the first listed cabin, or `MISSING_DECK` if the cabin is missing."""
    return initial_or_default(cabin, MISSING_DECK)


def deck(cabin: Column) -> Column:
    """Return the deck category, grouping adjacent decks."""
    return recode(deck_letter(cabin), DECK_GROUPS)


def family_size(sibsp: Column, parch: Column) -> Column:
    """Count the passenger plus their siblings, spouses, parents and children aboard."""
    return sibsp.cast("long") + parch + 1


def family_size_group(sibsp: Column, parch: Column) -> Column:
    """Return the label of the family size bin, or null for a size below 1."""
    return fixed_bins(family_size(sibsp, parch), FAMILY_SIZE_EDGES, FAMILY_SIZE_LABELS)


def family_size_label(size: Column) -> Column:
    """Return the `family_size_group` label using only upper bounds, so a size below 1 is Small rather than null."""
    (alone_size, alone_label), *larger_bins = zip(
        FAMILY_SIZE_EDGES[1:], FAMILY_SIZE_LABELS
    )
    return first_match(
        [
            (size == alone_size, alone_label),
            *((size <= bound, label) for bound, label in larger_bins),
        ]
    )
