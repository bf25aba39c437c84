"""Reference SQL (DuckDB dialect) stating what the rating profile jobs return."""

from plover.plans.rating_sql import BASE_ROWS_CTE, HOLDOUT_CTES

_NAME = "CASE WHEN length(title) > 7 THEN substr(title, 1, length(title) - 7) ELSE '' END"


def _label(n: str, share: str) -> str:
    return f"format('{{:,}}', {n}) || ' (' || printf('%.1f', round_even(100 * {share}, 1)) || '%)'"


COLUMN_RANGES_SQL = (
    HOLDOUT_CTES
    + """
SELECT 'user_id' AS column_name, CAST(min(user_id) AS DOUBLE) AS min_value, CAST(max(user_id) AS DOUBLE) AS max_value FROM train
UNION ALL SELECT 'item_id', CAST(min(item_id) AS DOUBLE), CAST(max(item_id) AS DOUBLE) FROM train
UNION ALL SELECT 'rating', min(rating), max(rating) FROM train"""
)

DISTINCT_COUNTS_SQL = (
    HOLDOUT_CTES
    + f"""
SELECT 'users' AS measure, count(DISTINCT user_id) AS n_distinct FROM train
UNION ALL SELECT 'items', count(DISTINCT item_id) FROM train
UNION ALL SELECT 'titles', count(DISTINCT title) FROM train
UNION ALL SELECT 'names', count(DISTINCT {_NAME}) FROM train
UNION ALL SELECT 'genre_strings', count(DISTINCT genres) FROM train
UNION ALL SELECT 'genres', count(DISTINCT g) FROM (SELECT unnest(string_split(genres, '|')) AS g FROM train)"""
)

GLOBAL_MEAN_SQL = (
    HOLDOUT_CTES
    + """
SELECT 'base' AS scope, count(*) AS n_rows, avg(rating) AS mean_rating FROM split
UNION ALL SELECT 'train', count(*), avg(rating) FROM train
UNION ALL SELECT 'test', count(*), avg(rating) FROM test"""
)

RATINGS_PER_KEY_SQL = (
    HOLDOUT_CTES
    + """
SELECT key_name, n_keys, n_rows, n_rows / n_keys AS per_key, CAST(round_even(n_rows / n_keys, 0) AS BIGINT) AS per_key_rounded
FROM (SELECT 'item_id' AS key_name, count(DISTINCT item_id) AS n_keys, count(*) AS n_rows FROM train
      UNION ALL SELECT 'user_id', count(DISTINCT user_id), count(*) FROM train)"""
)

ITEM_RATING_PROFILE_SQL = (
    HOLDOUT_CTES
    + "\nSELECT item_id, any_value(title) AS title, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY item_id"
)

USER_RATING_PROFILE_SQL = (
    HOLDOUT_CTES + "\nSELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY user_id"
)

FIRST_ITEM_PER_TITLE_SQL = (
    HOLDOUT_CTES
    + f""",
items AS (SELECT DISTINCT item_id, title, genres, {_NAME} AS name FROM train)
SELECT name, min(item_id) AS item_id, arg_min(genres, item_id) AS genres, count(*) AS n_items FROM items GROUP BY name"""
)

_RATING_COUNTS = """,
rc AS (SELECT rating, count(*) AS n FROM train GROUP BY rating),
rs AS (SELECT rating, n, n / (SELECT sum(n) FROM rc) AS share FROM rc)"""

MOST_FREQUENT_RATING_SQL = HOLDOUT_CTES + _RATING_COUNTS + "\nSELECT * FROM rs WHERE n = (SELECT max(n) FROM rs)"

LEAST_FREQUENT_RATING_SQL = HOLDOUT_CTES + _RATING_COUNTS + "\nSELECT * FROM rs WHERE n = (SELECT min(n) FROM rs)"

RATING_HISTOGRAM_SQL = HOLDOUT_CTES + _RATING_COUNTS + f"\nSELECT rating, n, share, {_label('n', 'share')} AS label FROM rs"

_ITEM_COUNTS = ",\nic AS (SELECT item_id, count(*) AS n FROM train GROUP BY item_id)"

RATING_COUNT_RANGE_SQL = (
    HOLDOUT_CTES
    + _ITEM_COUNTS
    + "\nSELECT max(n) AS max_ratings, min(n) AS min_ratings, count(*) AS n_items, count(*) FILTER (WHERE n = 1) AS rated_once FROM ic"
)

ITEMS_RATED_ONCE_SQL = (
    HOLDOUT_CTES
    + _ITEM_COUNTS
    + "\nSELECT t.item_id, t.title, t.user_id, t.rating FROM train t JOIN ic ON t.item_id = ic.item_id WHERE ic.n = 1"
)

FREQUENCY_OF_FREQUENCIES_SQL = (
    HOLDOUT_CTES
    + _ITEM_COUNTS
    + "\nSELECT n AS n_ratings, count(*) AS n_items, (SELECT avg(n) FROM ic) AS mean_ratings FROM ic GROUP BY n"
)

GENRE_VOCABULARY_SQL = (
    HOLDOUT_CTES
    + """
SELECT (SELECT count(DISTINCT g) FROM (SELECT unnest(string_split(genres, '|')) AS g FROM train)) AS n_genres,
       (SELECT count(DISTINCT genres) FROM train) AS n_genre_strings"""
)

GENRE_DISTRIBUTION_SQL = (
    HOLDOUT_CTES
    + f""",
items AS (SELECT DISTINCT item_id, genres, {_NAME} AS name FROM train),
names AS (SELECT name, arg_min(genres, item_id) AS genres FROM items GROUP BY name),
pairs AS (SELECT unnest(string_split(genres, '|')) AS genre FROM names),
gc AS (SELECT genre, count(*) AS n_titles FROM pairs GROUP BY genre),
gs AS (SELECT genre, n_titles, n_titles / (SELECT sum(n_titles) FROM gc) AS share FROM gc)
SELECT genre, n_titles, share, CAST(row_number() OVER (ORDER BY n_titles, genre) AS INTEGER) AS rank,
       {_label('n_titles', 'share')} AS label
FROM gs"""
)

LEAST_RATED_QUARTILE_SQL = (
    HOLDOUT_CTES
    + _ITEM_COUNTS
    + """,
cut AS (SELECT quantile_cont(n, 0.25) AS cutoff FROM ic)
SELECT CAST(cutoff AS DOUBLE) AS cutoff, (SELECT count(*) FROM ic WHERE n <= cutoff) AS n_items FROM cut"""
)


def _top_sql(order: str, where: str = "") -> str:
    return (
        HOLDOUT_CTES
        + f""",
st AS (SELECT item_id, any_value(title) AS title, count(*) AS n_ratings, avg(rating) AS mean_rating
       FROM train GROUP BY item_id {where})
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, item_id, title, n_ratings, mean_rating
FROM st ORDER BY {order} LIMIT 10"""
    )


MOST_RATED_ITEMS_SQL = _top_sql("n_ratings DESC, item_id ASC")
LEAST_RATED_ITEMS_SQL = _top_sql("n_ratings ASC, item_id DESC")
BEST_RATED_ITEMS_SQL = _top_sql("mean_rating DESC, item_id ASC")
BEST_RATED_SUPPORTED_SQL = _top_sql("mean_rating DESC, item_id ASC", "HAVING count(*) > 30")
WORST_RATED_ITEMS_SQL = _top_sql("mean_rating ASC, item_id DESC")
WORST_RATED_SUPPORTED_SQL = _top_sql("mean_rating ASC, item_id DESC", "HAVING count(*) > 30")

RATING_DATE_RANGE_SQL = (
    "WITH"
    + BASE_ROWS_CTE
    + """,
d AS (SELECT CAST(make_timestamp(min(ts) * 1000000) AS DATE) AS first_date,
             CAST(make_timestamp(max(ts) * 1000000) AS DATE) AS last_date FROM base)
SELECT first_date, last_date, CAST(last_date - first_date AS INTEGER) AS n_days FROM d"""
)

RATINGS_BY_YEAR_SQL = (
    "WITH"
    + BASE_ROWS_CTE
    + """
SELECT 'rating' AS year_kind, rating_year AS "year", count(*) AS n_ratings, avg(rating) AS mean_rating FROM base GROUP BY rating_year
UNION ALL
SELECT 'release', release_year, count(*), avg(rating) FROM base GROUP BY release_year"""
)

INTERACTION_TRIPLETS_SQL = (
    HOLDOUT_CTES
    + """
SELECT user_id, item_id,
       CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_index,
       CAST(dense_rank() OVER (ORDER BY item_id) - 1 AS INTEGER) AS item_index,
       rating
FROM train"""
)
