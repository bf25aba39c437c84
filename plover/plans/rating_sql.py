"""Reference SQL (DuckDB dialect) stating what the rating jobs return.

Each constant is a complete query over the delivered tables registered as
views named films and ratings.  The tests run them next to the Spark jobs
and compare results row by row.  They are plain statements of the rules,
written for clarity rather than speed.
"""

BASE_ROWS_CTE = """
base AS (
  SELECT user_id, item_id, rating, ts, title, genres,
         CASE WHEN length(title) >= 5
               AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}')
              THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS release_year,
         CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS rating_year
  FROM (
    SELECT r.user_id, r.item_id, r.rating, r.ts, f.title, f.genres,
           row_number() OVER (PARTITION BY r.user_id, r.item_id ORDER BY r.ts DESC, r.rating DESC) AS rn
    FROM ratings r JOIN films f ON r.item_id = f.item_id
    WHERE r.user_id IS NOT NULL AND r.item_id IS NOT NULL AND r.ts IS NOT NULL
      AND r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
      AND f.title IS NOT NULL AND f.genres IS NOT NULL
  ) WHERE rn = 1
)"""

HOLDOUT_CTES = (
    "WITH"
    + BASE_ROWS_CTE
    + """,
quart AS (SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75]) AS q FROM base),
strat AS (
  SELECT b.*, CASE WHEN rating > q[4] AND q[4] > q[1] THEN 3
                   WHEN rating > q[3] AND q[3] > q[1] THEN 2
                   WHEN rating > q[2] AND q[2] > q[1] THEN 1 ELSE 0 END AS stratum
  FROM base b, quart
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum
                               ORDER BY md5('1:' || user_id || ':' || item_id), user_id, item_id) AS rn,
            count(*) OVER (PARTITION BY stratum) AS sz
  FROM strat
),
drawn AS (SELECT * EXCLUDE (rn, sz), rn <= (sz + 9) // 10 AS is_drawn FROM ranked),
split AS (
  SELECT d.*, is_drawn
              AND user_id IN (SELECT user_id FROM drawn WHERE NOT is_drawn)
              AND item_id IN (SELECT item_id FROM drawn WHERE NOT is_drawn) AS is_test
  FROM drawn d
),
train AS (SELECT * FROM split WHERE NOT is_test),
test AS (SELECT * FROM split WHERE is_test),
mu AS (SELECT avg(rating) AS mu FROM train)"""
)

BUILD_RATING_TABLE_SQL = "WITH" + BASE_ROWS_CTE + "\nSELECT * FROM base"

STRATIFIED_SPLIT_SQL = HOLDOUT_CTES + "\nSELECT user_id, item_id, rating, stratum, is_drawn FROM split"

WARM_START_REPAIR_SQL = HOLDOUT_CTES + "\nSELECT user_id, item_id, is_test, is_drawn AND NOT is_test AS moved FROM split"

HOLDOUT_SPLIT_SQL = HOLDOUT_CTES + "\nSELECT user_id, item_id, rating, stratum, is_test FROM split"

RESIDUAL_STATS_SQL = (
    HOLDOUT_CTES
    + """
SELECT 'item' AS key_type, item_id AS key_value, sum(rating - mu) AS residual_sum, count(*) AS n
FROM train, mu GROUP BY item_id, mu
UNION ALL
SELECT 'user', user_id, sum(rating - mu), count(*) FROM train, mu GROUP BY user_id, mu"""
)

PREDICT_GLOBAL_MEAN_SQL = HOLDOUT_CTES + "\nSELECT user_id, item_id, rating, mu AS prediction FROM test, mu"


def _effect_cte(key: str, name: str, shrinkage: str = "0") -> str:
    return (
        f"{name} AS (SELECT {key} AS k, sum(rating - mu) / (count(*) + {shrinkage}) AS b "
        f"FROM train, mu GROUP BY {key}, mu)"
    )


def _effects_sql(keys: list[str], shrinkage: str = "0") -> str:
    ctes = ",\n".join(_effect_cte(k, f"e_{k}", shrinkage) for k in keys)
    joins = "\n".join(f"LEFT JOIN e_{k} ON t.{k} IS NOT DISTINCT FROM e_{k}.k" for k in keys)
    total = " + ".join(f"coalesce(e_{k}.b, 0)" for k in keys)
    return (
        HOLDOUT_CTES
        + ",\n"
        + ctes
        + f"\nSELECT t.user_id, t.item_id, t.rating, mu + {total} AS prediction\nFROM test t CROSS JOIN mu\n{joins}"
    )


EFFECT_USER_SQL = _effects_sql(["user_id"])
EFFECT_ITEM_SQL = _effects_sql(["item_id"])
EFFECT_TAG_SET_SQL = _effects_sql(["genres"])
EFFECT_RELEASE_YEAR_SQL = _effects_sql(["release_year"])
EFFECT_RATING_YEAR_SQL = _effects_sql(["rating_year"])
EFFECTS_ALL_SQL = _effects_sql(["item_id", "user_id", "genres", "release_year", "rating_year"])
EFFECTS_ITEM_USER_TAGS_SQL = _effects_sql(["item_id", "user_id", "genres"])
EFFECTS_ITEM_USER_SQL = _effects_sql(["item_id", "user_id"])

EFFECT_SINGLE_TAG_SQL = (
    HOLDOUT_CTES
    + """,
train_x AS (SELECT rating, unnest(string_split(genres, '|')) AS genre FROM train),
e AS (SELECT genre, avg(rating - mu) AS b FROM train_x, mu GROUP BY genre, mu),
test_x AS (SELECT user_id, item_id, rating, unnest(string_split(genres, '|')) AS genre FROM test)
SELECT t.user_id, t.item_id, t.genre, t.rating, mu + coalesce(e.b, 0) AS prediction
FROM test_x t CROSS JOIN mu LEFT JOIN e ON t.genre = e.genre"""
)

TUNE_SHRINKAGE_SQL = (
    HOLDOUT_CTES
    + """,
si AS (SELECT item_id, sum(rating - mu) AS s, count(*) AS n FROM train, mu GROUP BY item_id, mu),
su AS (SELECT user_id, sum(rating - mu) AS s, count(*) AS n FROM train, mu GROUP BY user_id, mu),
grid AS (SELECT k / 10.0 AS "lambda" FROM range(0, 1001) r(k)),
scored AS (
  SELECT g."lambda" AS lam,
         sqrt(avg(power(mu + coalesce(si.s / (si.n + g."lambda"), 0) + coalesce(su.s / (su.n + g."lambda"), 0) - t.rating, 2))) AS rmse
  FROM test t CROSS JOIN mu CROSS JOIN grid g
  LEFT JOIN si ON t.item_id = si.item_id LEFT JOIN su ON t.user_id = su.user_id
  GROUP BY g."lambda"
)
SELECT CAST(lam AS DOUBLE) AS "lambda", rmse,
       row_number() OVER (ORDER BY rmse, lam) = 1 AS is_best
FROM scored"""
)

RMSE_BY_MODEL_SQL = (
    HOLDOUT_CTES
    + """,
si AS (SELECT item_id, avg(rating - mu) AS b FROM train, mu GROUP BY item_id, mu),
su AS (SELECT user_id, avg(rating - mu) AS b FROM train, mu GROUP BY user_id, mu),
p AS (
  SELECT t.rating, mu AS global_mean, mu + coalesce(su.b, 0) AS "user", mu + coalesce(si.b, 0) AS item,
         mu + coalesce(si.b, 0) + coalesce(su.b, 0) AS item_user
  FROM test t CROSS JOIN mu LEFT JOIN si ON t.item_id = si.item_id LEFT JOIN su ON t.user_id = su.user_id
),
m AS (
  SELECT 'global_mean' AS model, sqrt(avg(power(global_mean - rating, 2))) AS rmse, count(*) AS n FROM p
  UNION ALL SELECT 'user', sqrt(avg(power("user" - rating, 2))), count(*) FROM p
  UNION ALL SELECT 'item', sqrt(avg(power(item - rating, 2))), count(*) FROM p
  UNION ALL SELECT 'item_user', sqrt(avg(power(item_user - rating, 2))), count(*) FROM p
)
SELECT model, rmse, n, rmse < 0.8649 AS meets_goal FROM m"""
)

KFOLD_ASSIGN_SQL = (
    HOLDOUT_CTES
    + """
SELECT user_id, item_id,
       CAST((row_number() OVER (ORDER BY md5('fold:1:' || user_id || ':' || item_id), user_id, item_id) - 1) % 10 AS INTEGER) AS fold
FROM train"""
)

STREAM_ITEM_STATS_SQL = (
    "WITH" + BASE_ROWS_CTE + "\nSELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM base GROUP BY item_id"
)

SIMILAR_ITEMS_SQL = (
    "WITH"
    + BASE_ROWS_CTE
    + """,
sums AS (
  SELECT x.item_id, y.item_id AS similar_item_id, count(*) AS n, sum(x.rating) AS a, sum(y.rating) AS b,
         sum(x.rating * x.rating) AS aa, sum(y.rating * y.rating) AS bb, sum(x.rating * y.rating) AS ab
  FROM base x JOIN base y ON x.user_id = y.user_id AND x.item_id <> y.item_id
  GROUP BY ALL HAVING count(*) > 30
),
scored AS (
  SELECT *, (n * ab - a * b) / sqrt((n * aa - a * a) * (n * bb - b * b)) AS similarity
  FROM sums WHERE n * aa > a * a AND n * bb > b * b
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS INTEGER) AS rank,
       similar_item_id, similarity, n AS n_common
FROM scored QUALIFY rank <= 10"""
)
