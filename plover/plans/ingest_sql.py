"""Reference SQL (DuckDB dialect) stating what the ingest jobs return."""

from plover.plans.rating_sql import BASE_ROWS_CTE

_BLANKS = r"[\t\n\x0B\f\r \x{FEFF}]"
_STRIP = f"'^{_BLANKS}+|{_BLANKS}+$'"

PARSED_CTE = f"""
split_lines AS (
  SELECT batch_id, line_no, string_split(regexp_replace(line, {_STRIP}, '', 'g'), '::') AS f FROM rating_lines
),
texts AS (
  SELECT batch_id, line_no, len(f) AS nf,
         regexp_replace(f[1], {_STRIP}, '', 'g') AS t1, regexp_replace(f[2], {_STRIP}, '', 'g') AS t2,
         regexp_replace(f[3], {_STRIP}, '', 'g') AS t3, regexp_replace(f[4], {_STRIP}, '', 'g') AS t4
  FROM split_lines
),
typed AS (
  SELECT batch_id, line_no, nf,
         CASE WHEN regexp_full_match(t1, '-?[0-9]+') THEN try_cast(t1 AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(t2, '-?[0-9]+') THEN try_cast(t2 AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(t3, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast(t3 AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(t4, '-?[0-9]+') THEN try_cast(t4 AS BIGINT) END AS ts
  FROM texts
),
parsed AS (
  SELECT batch_id, line_no, user_id, item_id, rating, ts,
         CASE WHEN nf <> 4 THEN 'fields'
              WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'number'
              WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'range' END AS reason
  FROM typed
)"""

PARSE_RATING_LINES_SQL = "WITH" + PARSED_CTE + "\nSELECT * FROM parsed"

INGEST_RATING_BATCHES_SQL = (
    "WITH"
    + PARSED_CTE
    + """,
candidates AS (
  SELECT user_id, item_id, rating, ts, 0 AS source, -1 AS batch_id, -1 AS line_no FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  UNION ALL
  SELECT user_id, item_id, rating, ts, 1, batch_id, line_no FROM parsed WHERE reason IS NULL
)
SELECT user_id, item_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY ts DESC, source DESC, batch_id DESC, line_no DESC, rating DESC) AS rn
  FROM candidates
) WHERE rn = 1"""
)

_YEAR = """CASE WHEN length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}')
               THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END"""
_NAME = "CASE WHEN length(title) > 7 THEN substr(title, 1, length(title) - 7) ELSE '' END"

INGEST_CATALOG_SQL = f"""
SELECT item_id, title, genres, release_year, name,
       CASE WHEN genres IS NULL THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genre_list,
       release_year IS NOT NULL AND genres IS NOT NULL AS is_valid
FROM (SELECT *, {_YEAR} AS release_year, {_NAME} AS name FROM films)"""

TITLE_YEAR_PARSE_SQL = f"""
SELECT item_id, bare, "year", coalesce("year" IS NOT NULL AND suffix(title, ' (' || CAST("year" AS VARCHAR) || ')'), false) AS has_year
FROM (SELECT item_id, title, {_NAME} AS bare, {_YEAR} AS "year" FROM films)"""

RATING_QUALITY_REPORT_SQL = (
    "WITH"
    + BASE_ROWS_CTE
    + """,
tagged AS (SELECT r.*, f.item_id IS NOT NULL AS known, f.genres IS NULL AND f.item_id IS NOT NULL AS no_genres
           FROM ratings r LEFT JOIN films f ON r.item_id = f.item_id),
copies AS (SELECT user_id, item_id, rating, ts, count(*) AS c FROM ratings GROUP BY ALL),
pairs AS (SELECT user_id, item_id, count(*) AS v FROM copies GROUP BY ALL)
SELECT 'rows' AS "check", count(*) AS n_rows FROM ratings
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'bad_rating', count(*) FROM ratings
  WHERE rating IS NOT NULL AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
UNION ALL SELECT 'unknown_item', count(*) FROM tagged WHERE NOT known
UNION ALL SELECT 'item_no_genres', count(*) FROM tagged WHERE no_genres
UNION ALL SELECT 'exact_repeat', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM copies
UNION ALL SELECT 'repeated_pair', CAST(coalesce(sum(v - 1), 0) AS BIGINT) FROM pairs
UNION ALL SELECT 'base_rows', count(*) FROM base"""
)
