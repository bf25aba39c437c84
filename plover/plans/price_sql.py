"""Reference SQL (DuckDB dialect) stating what the non-recursive price jobs return."""

DAILY_CTE = """
daily AS (
  SELECT series_id, day, price, volume FROM (
    SELECT series_id, CAST(timezone('UTC', time_open) AS DATE) AS day, close AS price, volume,
           row_number() OVER (PARTITION BY series_id, CAST(timezone('UTC', time_open) AS DATE)
                              ORDER BY recorded_at DESC, close DESC, volume DESC) AS rn
    FROM price_bars WHERE close IS NOT NULL
  ) WHERE rn = 1
)"""

LOAD_DAILY_PRICES_SQL = "WITH" + DAILY_CTE + "\nSELECT * FROM daily"

PRICE_SMA_SQL = (
    "WITH"
    + DAILY_CTE
    + """,
num AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY day) AS t FROM daily)
SELECT series_id, day, price,
  CASE WHEN t >= 7 THEN avg(price) OVER (PARTITION BY series_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS sma_7,
  CASE WHEN t >= 14 THEN avg(price) OVER (PARTITION BY series_id ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS sma_14,
  CASE WHEN t >= 21 THEN avg(price) OVER (PARTITION BY series_id ORDER BY day ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS sma_21
FROM num"""
)

PRICE_DAY_INDEX_SQL = (
    "WITH"
    + DAILY_CTE
    + "\nSELECT series_id, day, CAST(day - min(day) OVER (PARTITION BY series_id) AS INTEGER) AS day_index FROM daily"
)

PRICE_DAY_GAPS_SQL = (
    "WITH"
    + DAILY_CTE
    + """,
g AS (SELECT series_id, day, day - lag(day) OVER (PARTITION BY series_id ORDER BY day) AS gap FROM daily),
span AS (SELECT series_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
                CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap FROM g GROUP BY series_id),
per_day AS (SELECT series_id, CAST(timezone('UTC', time_open) AS DATE) AS day,
                   count(DISTINCT recorded_at) AS n_rec, count(*) FILTER (WHERE close IS NULL) AS n_null
            FROM price_bars GROUP BY 1, 2),
raw AS (SELECT series_id, count(*) FILTER (WHERE n_rec > 1) AS n_revised, sum(n_null) AS n_null_close
        FROM per_day GROUP BY series_id)
SELECT s.series_id, first_day, last_day, n_days,
       CAST(last_day - first_day + 1 - n_days AS BIGINT) AS n_missing, longest_gap,
       CAST(coalesce(n_revised, 0) AS BIGINT) AS n_revised, CAST(coalesce(n_null_close, 0) AS BIGINT) AS n_null_close
FROM span s LEFT JOIN raw r ON s.series_id = r.series_id"""
)

# Indicator recursions as a recursive CTE stepping one row at a time per series.
# num carries the row number t, the moves and the trailing means that seed each recursion.
INDICATORS_CTE = (
    "WITH RECURSIVE"
    + DAILY_CTE
    + """,
moves AS (
  SELECT *, row_number() OVER w AS t,
         greatest(price - lag(price) OVER w, 0) AS up, greatest(lag(price) OVER w - price, 0) AS dn
  FROM daily WINDOW w AS (PARTITION BY series_id ORDER BY day)
),
num AS (
  SELECT *,
    avg(price) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7,
    avg(price) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS m14,
    avg(price) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS m21,
    avg(up) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mu7,
    avg(dn) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS md7,
    avg(up) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS mu14,
    avg(dn) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS md14,
    avg(up) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS mu21,
    avg(dn) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS md21
  FROM moves WINDOW w AS (PARTITION BY series_id ORDER BY day)
),
rec AS (
  SELECT series_id, t, day, price, volume,
         CAST(NULL AS DOUBLE) AS e7, CAST(NULL AS DOUBLE) AS e14, CAST(NULL AS DOUBLE) AS e21,
         CAST(NULL AS DOUBLE) AS u7, CAST(NULL AS DOUBLE) AS d7, CAST(NULL AS DOUBLE) AS u14,
         CAST(NULL AS DOUBLE) AS d14, CAST(NULL AS DOUBLE) AS u21, CAST(NULL AS DOUBLE) AS d21
  FROM num WHERE t = 1
  UNION ALL
  SELECT n.series_id, n.t, n.day, n.price, n.volume,
    CASE WHEN n.t < 7 THEN NULL WHEN n.t = 7 THEN n.m7 ELSE (2.0 / 8) * n.price + (1 - 2.0 / 8) * r.e7 END,
    CASE WHEN n.t < 14 THEN NULL WHEN n.t = 14 THEN n.m14 ELSE (2.0 / 15) * n.price + (1 - 2.0 / 15) * r.e14 END,
    CASE WHEN n.t < 21 THEN NULL WHEN n.t = 21 THEN n.m21 ELSE (2.0 / 22) * n.price + (1 - 2.0 / 22) * r.e21 END,
    CASE WHEN n.t <= 7 THEN NULL WHEN n.t = 8 THEN n.mu7 ELSE n.up / 7 + (1 - 1.0 / 7) * r.u7 END,
    CASE WHEN n.t <= 7 THEN NULL WHEN n.t = 8 THEN n.md7 ELSE n.dn / 7 + (1 - 1.0 / 7) * r.d7 END,
    CASE WHEN n.t <= 14 THEN NULL WHEN n.t = 15 THEN n.mu14 ELSE n.up / 14 + (1 - 1.0 / 14) * r.u14 END,
    CASE WHEN n.t <= 14 THEN NULL WHEN n.t = 15 THEN n.md14 ELSE n.dn / 14 + (1 - 1.0 / 14) * r.d14 END,
    CASE WHEN n.t <= 21 THEN NULL WHEN n.t = 22 THEN n.mu21 ELSE n.up / 21 + (1 - 1.0 / 21) * r.u21 END,
    CASE WHEN n.t <= 21 THEN NULL WHEN n.t = 22 THEN n.md21 ELSE n.dn / 21 + (1 - 1.0 / 21) * r.d21 END
  FROM rec r JOIN num n ON n.series_id = r.series_id AND n.t = r.t + 1
),
ind AS (
  SELECT r.series_id, r.t, r.day, r.price, r.volume,
    CASE WHEN r.t >= 7 THEN n.m7 END AS sma_7, CASE WHEN r.t >= 14 THEN n.m14 END AS sma_14,
    CASE WHEN r.t >= 21 THEN n.m21 END AS sma_21,
    e7 AS ema_7, e14 AS ema_14, e21 AS ema_21,
    CASE WHEN u7 + d7 <> 0 THEN 100 * u7 / (u7 + d7) END AS rsi_7,
    CASE WHEN u14 + d14 <> 0 THEN 100 * u14 / (u14 + d14) END AS rsi_14,
    CASE WHEN u21 + d21 <> 0 THEN 100 * u21 / (u21 + d21) END AS rsi_21
  FROM rec r JOIN num n ON n.series_id = r.series_id AND n.t = r.t
)"""
)

PRICE_EMA_SQL = INDICATORS_CTE + "\nSELECT series_id, day, price, ema_7, ema_14, ema_21 FROM ind"

PRICE_RSI_SQL = INDICATORS_CTE + "\nSELECT series_id, day, price, rsi_7, rsi_14, rsi_21 FROM ind"

_FEATURES = """,
feat AS (
  SELECT * FROM ind
  WHERE t > 21 AND volume IS NOT NULL AND sma_7 IS NOT NULL AND sma_14 IS NOT NULL AND sma_21 IS NOT NULL
    AND ema_7 IS NOT NULL AND ema_14 IS NOT NULL AND ema_21 IS NOT NULL
    AND rsi_7 IS NOT NULL AND rsi_14 IS NOT NULL AND rsi_21 IS NOT NULL
),
features AS (
  SELECT series_id, day, price, volume, sma_7, sma_14, sma_21, ema_7, ema_14, ema_21, rsi_7, rsi_14, rsi_21,
         CAST(day - min(day) OVER (PARTITION BY series_id) AS INTEGER) AS day_index
  FROM feat
)"""

PRICE_FEATURES_SQL = INDICATORS_CTE + _FEATURES + "\nSELECT * FROM features"

LAGGED_PRICE_FEATURES_SQL = (
    INDICATORS_CTE
    + """,
lagged AS (
  SELECT series_id, t, day, price,
         lag(volume) OVER w AS prev_volume, lag(sma_7) OVER w AS sma_7, lag(sma_14) OVER w AS sma_14,
         lag(sma_21) OVER w AS sma_21, lag(ema_7) OVER w AS ema_7, lag(ema_14) OVER w AS ema_14,
         lag(ema_21) OVER w AS ema_21, lag(rsi_7) OVER w AS rsi_7, lag(rsi_14) OVER w AS rsi_14,
         lag(rsi_21) OVER w AS rsi_21
  FROM ind WINDOW w AS (PARTITION BY series_id ORDER BY day)
),
kept AS (
  SELECT * FROM lagged
  WHERE t > 22 AND prev_volume IS NOT NULL AND sma_7 IS NOT NULL AND sma_14 IS NOT NULL AND sma_21 IS NOT NULL
    AND ema_7 IS NOT NULL AND ema_14 IS NOT NULL AND ema_21 IS NOT NULL
    AND rsi_7 IS NOT NULL AND rsi_14 IS NOT NULL AND rsi_21 IS NOT NULL
)
SELECT series_id, day, price, prev_volume, sma_7, sma_14, sma_21, ema_7, ema_14, ema_21, rsi_7, rsi_14, rsi_21,
       CAST(day - min(day) OVER (PARTITION BY series_id) AS INTEGER) AS day_index
FROM kept"""
)

PRICE_SPLIT_SQL = (
    INDICATORS_CTE
    + _FEATURES
    + """,
quart AS (SELECT series_id, quantile_cont(day_index, [0, 0.25, 0.5, 0.75]) AS q FROM features GROUP BY series_id),
strat AS (
  SELECT f.series_id, f.day, CASE WHEN day_index > q[4] AND q[4] > q[1] THEN 3
                                  WHEN day_index > q[3] AND q[3] > q[1] THEN 2
                                  WHEN day_index > q[2] AND q[2] > q[1] THEN 1 ELSE 0 END AS stratum
  FROM features f JOIN quart USING (series_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, stratum
                               ORDER BY md5('1:' || series_id || ':' || strftime(day, '%Y-%m-%d')), day) AS rn,
            count(*) OVER (PARTITION BY series_id, stratum) AS sz
  FROM strat
)
SELECT series_id, day, CAST(stratum AS INTEGER) AS stratum, rn <= (sz + 9) // 10 AS is_test FROM ranked"""
)
