"""Passenger category definitions and row-level feature expressions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    substring_index,
)

from gangway.functions.categories import (
    Bins,
    collapse_values,
    cross_features,
    flag_equals,
    map_values,
)
from gangway.functions.numeric import nan_to_null, ratio, row_sum
from gangway.functions.text import (
    extract_number,
    extract_prefix,
    extract_token,
    first_char,
    text_before,
)
from gangway.operators.binning import quantile_bins
from gangway.operators.feature_encoder import ColumnRoles
from gangway.sources.tables import KEY, LABEL

# A title is the first word between a space and a dot. The listed titles are too rare to model individually.
TITLE_PATTERN = r" ([A-Za-z]+)\."
RARE_TITLES = (
    "Lady",
    "Countess",
    "Capt",
    "Col",
    "Don",
    "Dr",
    "Major",
    "Rev",
    "Sir",
    "Jonkheer",
)
RARE_TITLE = "Rare"

# Placeholders for tickets without letters and for prefixes below the minimum row count.
NO_PREFIX = "NUM"
RARE_PREFIX = "RARE"
MIN_PREFIX_ROWS = 20

# Each deck group is named after the cabin letters it covers.
DECK_GROUPS = ("ABC", "DE", "FG")
UNKNOWN_CABIN = "Unknown"

# Edges and labels of the fixed bins, and the labels of the fare quintiles.
FAMILY_TYPES = Bins(
    (-math.inf, 1, 4, math.inf), ("Single", "Small_Family", "Large_Family")
)
AGE_GROUPS = Bins(
    (0, 12, 20, 30, 50, math.inf), ("Child", "Teen", "Young_Adult", "Adult", "Senior")
)
FARE_RANGES = ("Very_Low", "Low", "Medium", "High", "Very_High")

# Grouping columns for the survival and prediction reports.
SEGMENTS = ("sex", "pclass", "age_group", "embarked", "fare_range")

# Distance features for KNN age imputation: low-cardinality integer columns, plus the continuous fare.
SIMILARITY_CELLS = ("pclass", "sibsp", "parch")
SIMILARITY_AXIS = "fare"

# The role of each engineered column in the model.
MODEL_ROLES = ColumnRoles(
    key=KEY,
    label=LABEL,
    numeric=("age", "fare", "family_size", "fare_per_person", "ticket_group_size"),
    one_hot=(
        "sex",
        "embarked",
        "deck",
        "family_type",
        "fare_range",
        "age_group",
        "age_pclass",
    ),
    target=("title", "pclass_sex"),
    passthrough=("is_alone",),
)


def title() -> Column:
    """Extract the title from the name, collapsing rare titles into one category."""
    return collapse_values(
        extract_token("full_name", TITLE_PATTERN), RARE_TITLES, RARE_TITLE
    )


def surname() -> Column:
    """Extract the part of the name before the first comma."""
    return text_before("full_name", ",")


def maiden_name() -> Column:
    """Extract the last word inside the name's first pair of parentheses."""
    parenthesized = regexp_extract("full_name", r"\A[^(]*\(([^)]*)\)", 1)
    return nullif(substring_index(rtrim(parenthesized), " ", -1), lit(""))


def ticket_number() -> Column:
    """Extract the ticket's first digit sequence. Digits in the prefix count, so ``K/7 104040`` yields 7."""
    return extract_number("ticket")


def ticket_prefix() -> Column:
    """Extract the ticket's first letter sequence."""
    return extract_prefix("ticket", NO_PREFIX)


def cabin_letter() -> Column:
    """Extract the cabin's first character."""
    return first_char("cabin")


def deck() -> Column:
    """Map the cabin to its deck group, or to null if the cabin or letter is unknown."""
    return map_values(
        cabin_letter(), {letter: group for group in DECK_GROUPS for letter in group}
    )


def family_size() -> Column:
    """Count the family members aboard, including the passenger."""
    return row_sum(["sibsp", "parch"], offset=1)


def is_alone() -> Column:
    """Return 1 if the passenger has no relatives aboard, otherwise 0."""
    return flag_equals(family_size(), 1)


def fare_per_person() -> Column:
    """Divide the fare by the family size."""
    return ratio(nan_to_null("fare"), family_size())


def pclass_sex() -> Column:
    """Cross class and sex into one category, such as ``3_male``; null if sex is missing."""
    return cross_features(["pclass", "sex"])


def add_row_level_features(passengers: DataFrame) -> DataFrame:
    """Add the features that depend on a single row only, and therefore also work on streaming input."""
    return add_derived_features(add_text_features(passengers))


def add_text_features(passengers: DataFrame) -> DataFrame:
    """Add ``title`` and ``deck``. Call before a join to keep the long name and cabin strings out of the shuffle."""
    return passengers.withColumns({"title": title(), "deck": deck()})


def add_derived_features(passengers: DataFrame) -> DataFrame:
    """Add the family, fare, age and crossed features."""
    age_group = AGE_GROUPS.label("age")
    return passengers.withColumns(
        {
            "family_size": family_size(),
            "family_type": FAMILY_TYPES.label(family_size()),
            "is_alone": is_alone(),
            "fare_per_person": fare_per_person(),
            "age_group": age_group,
            "pclass_sex": pclass_sex(),
            "age_pclass": cross_features([coalesce(age_group, lit("nan")), "pclass"]),
        }
    )


def with_segments(passengers: DataFrame) -> DataFrame:
    """Add ``age_group`` and ``fare_range`` (from this table's quantiles), without imputing missing values."""
    fare_bins = quantile_bins(passengers, "fare", FARE_RANGES, allow_equal_edges=True)
    return passengers.withColumns(
        {"age_group": AGE_GROUPS.label("age"), "fare_range": fare_bins.label("fare")}
    )
