"""Common table expressions (CTEs) and SQL fragments shared across queries."""

NULL_TOKENS = (
    "('', 'NA', 'N/A', 'n/a', '<NA>', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"
)

NAN_AS_NULL = "if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare"

PASSENGERS = f"""
stacked AS (
    SELECT 'train' AS split, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM passengers_test
),
passengers AS (SELECT * REPLACE ({NAN_AS_NULL}) FROM stacked),
train AS (SELECT * EXCLUDE (split) FROM passengers WHERE split = 'train'),
test AS (SELECT * EXCLUDE (split, survived) FROM passengers WHERE split = 'test')"""

FEED_RECORDS = (
    f"records AS (SELECT DISTINCT * REPLACE ({NAN_AS_NULL}) FROM passenger_feed)"
)

FAMILY = "regexp_replace(string_split(full_name, ',')[1], '[[:punct:]]', '', 'g')"
FAMILY_SPACED = (
    "regexp_replace(string_split(full_name, ', ')[1], '[[:punct:]]', '', 'g')"
)
FAMILY_SIZE = "(sibsp::BIGINT + parch + 1)"

RAW_TITLE = "string_split(string_split(full_name, ', ')[2], '.')[1]"
TITLE = f"""CASE
    WHEN {RAW_TITLE} IN ('Miss', 'Mrs', 'Ms', 'Mlle', 'Lady', 'Mme', 'the Countess', 'Dona') THEN 'Mrs/Ms/Miss'
    WHEN {RAW_TITLE} IN ('Dr', 'Col', 'Major', 'Jonkheer', 'Capt', 'Sir', 'Don', 'Rev') THEN 'Dr/Military/Noble/Clergy'
    ELSE {RAW_TITLE} END"""
IS_MARRIED = f"({RAW_TITLE} IS NOT DISTINCT FROM 'Mrs')::INT"

DECK_LETTER = "coalesce(left(nullif(cabin, ''), 1), 'M')"
DECK = f"""CASE
    WHEN {DECK_LETTER} IN ('A', 'B', 'C', 'T') THEN 'ABC'
    WHEN {DECK_LETTER} IN ('D', 'E') THEN 'DE'
    WHEN {DECK_LETTER} IN ('F', 'G') THEN 'FG'
    ELSE {DECK_LETTER} END"""

SIZE_LABEL = f"""CASE
    WHEN {FAMILY_SIZE} = 1 THEN 'Alone' WHEN {FAMILY_SIZE} <= 4 THEN 'Small'
    WHEN {FAMILY_SIZE} <= 6 THEN 'Medium' WHEN {FAMILY_SIZE} > 6 THEN 'Large' END"""
SIZE_GROUP = f"CASE WHEN {FAMILY_SIZE} > 0 THEN {SIZE_LABEL} END"


def group_median(column: str, group_cols: str, among: str = "split = 'train'") -> str:
    """Return SQL for the group median of `column` over rows matching `among`, or null if any group key is null."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in group_cols.split(", "))
    return f"CASE WHEN {keys_not_null} THEN median({column}) FILTER ({among}) OVER (PARTITION BY {group_cols}) END"


AGE_MEDIAN = group_median("age", "sex, pclass")
FARE_MEDIAN = group_median("fare", "pclass, sibsp, parch")


def mode_sql(column: str, table: str) -> str:
    """Return a subquery for the most frequent non-null value, breaking ties by the smallest value."""
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def nullify_text_columns(null_tokens: str) -> str:
    """Return REPLACE expressions that convert `null_tokens` to null in the passenger text columns."""
    text_cols = ("full_name", "sex", "ticket", "cabin", "embarked")
    return ", ".join(
        f"CASE WHEN {name} NOT IN {null_tokens} THEN {name} END AS {name}"
        for name in text_cols
    )


def cleaned(table: str) -> str:
    """Build the `cleaned` CTE. `table` must contain both splits, with missing values normalized to null."""
    return f"""
cleaned AS (
    SELECT split, passenger_id, survived, pclass, full_name, sex, coalesce(age, {AGE_MEDIAN}) AS age, sibsp, parch,
        ticket, coalesce(fare, {FARE_MEDIAN}) AS fare,
        coalesce(embarked, {mode_sql("embarked", table)}) AS embarked, {DECK} AS deck
    FROM {table}
)"""


CLEANED = f"""{PASSENGERS},
blanked AS (SELECT * REPLACE ({nullify_text_columns("('')")}) FROM passengers),
{cleaned("blanked")}"""


def edges(column: str, table: str, num_bins: int) -> str:
    """Build the `<column>_edges` CTE, with one (step, edge) row per interpolated quantile."""
    return f"""
{column}_edges AS (
    SELECT step, CASE WHEN share = 0 OR sorted[place] = sorted[place + 1] THEN sorted[place]
        ELSE sorted[place] * (1 - share) + sorted[place + 1] * share END AS edge
    FROM (
        SELECT sorted, unnest(range({num_bins + 1})) AS step, step * (len(sorted) - 1) // {num_bins} + 1 AS place,
            step * (len(sorted) - 1) % {num_bins} / {num_bins} AS share
        FROM (SELECT list({column} ORDER BY {column}) AS sorted FROM {table} WHERE {column} IS NOT NULL)
        WHERE sorted IS NOT NULL
    )
)"""


def right_closed_bin(column: str) -> str:
    """Return SQL for the right-closed bin index: the number of inner edges below the value."""
    inner_edges = f"(SELECT list(edge ORDER BY step)[2:-2] FROM {column}_edges)"
    return f"CASE WHEN {column} IS NOT NULL THEN len(list_filter({inner_edges}, lambda edge: edge < {column}))::INT END"


def left_closed_bin(column: str) -> str:
    """Return SQL for the left-closed bin index: the number of inner edges <= the value, ignoring zero-width bins."""
    deduped_edges = f"SELECT * FROM {column}_edges QUALIFY coalesce(edge - lag(edge) OVER (ORDER BY step) > 1e-8, true)"
    inner_edges = f"(SELECT list(edge ORDER BY step)[2:-2] FROM ({deduped_edges}))"
    return f"CASE WHEN {column} IS NOT NULL THEN len(list_filter({inner_edges}, lambda edge: edge <= {column}))::INT END"


def z_score(expr: str, among: str = "split = 'train'") -> str:
    """Return SQL that standardizes `expr` by the mean and population standard deviation of rows matching `among`."""
    agg_suffix = f"(({expr})::DOUBLE) FILTER ({among}) OVER ()"
    return f"(({expr})::DOUBLE - avg{agg_suffix}) / CASE WHEN min{agg_suffix} = max{agg_suffix} THEN 1 ELSE stddev_pop{agg_suffix} END"


def smoothed_rate(row_count: str, rate: str, prior: str) -> str:
    """Return SQL that shrinks a group's rate towards the prior."""
    scaled_variance = f"{row_count} * {prior} * (1 - {prior})"
    weight = (
        f"({scaled_variance} / nullif({scaled_variance} + {rate} * (1 - {rate}), 0))"
    )
    return f"coalesce({weight} * {rate} + (1 - {weight}) * {prior}, {prior})"


def outcome_rates_cte(table: str) -> str:
    """Build the `rated` CTE, which adds family and ticket outcome rates. `table` must contain both splits."""
    return f"""
grouped AS (
    SELECT *, {FAMILY} AS family, nullif(count(ticket) OVER (PARTITION BY ticket), 0) AS ticket_frequency,
        avg(survived) OVER () AS overall
    FROM {table}
),
family_rates AS (
    SELECT family, avg(survived) AS of_family FROM grouped
    GROUP BY family HAVING bool_or(split = 'test') AND avg({FAMILY_SIZE}) FILTER (split = 'train') > 1
),
ticket_rates AS (
    SELECT ticket, avg(survived) AS of_ticket FROM grouped
    GROUP BY ticket HAVING bool_or(split = 'test') AND avg(ticket_frequency) FILTER (split = 'train') > 1
),
rated AS (
    SELECT *, coalesce(of_family, overall) AS family_rate, (of_family IS NOT NULL)::INT AS family_flag,
        coalesce(of_ticket, overall) AS ticket_rate, (of_ticket IS NOT NULL)::INT AS ticket_flag,
        (family_rate + ticket_rate) / 2 AS survival_rate, (family_flag + ticket_flag) / 2 AS survival_rate_na
    FROM grouped LEFT JOIN family_rates USING (family) LEFT JOIN ticket_rates USING (ticket)
)"""


def rank(column: str, among: str = "true") -> str:
    """Return SQL for the zero-based dense rank of `column` against the non-null values of rows matching `among`."""
    running_distinct_count = (
        f"count(DISTINCT {column}) FILTER ({among}) OVER (ORDER BY {column})"
    )
    return f"CASE WHEN {column} IS NOT NULL THEN {running_distinct_count} - 1 END"


def exact_mean(column: str) -> str:
    """Return SQL for the mean of `column`, summed as DECIMAL so the result does not depend on row order."""
    return f"sum({column}::VARCHAR::DECIMAL(34, 24))::VARCHAR::DOUBLE / count({column})"


FOLD_VOTES = f"""votes AS (
    SELECT passenger_id, fold, {exact_mean("p1")} AS vote
    FROM (SELECT DISTINCT passenger_id, fold, CASE WHEN NOT isnan(p1) THEN p1 END AS p1 FROM fold_votes) GROUP BY ALL
)"""
