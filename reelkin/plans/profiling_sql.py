"""DuckDB reference queries used to test the exact (non-approximate) jobs in :mod:`reelkin.plans.profiling`."""

from reelkin.plans.matrix_sql import CELLS_CTE, EUCLIDEAN_MATRIX_CTE

TITLE_SUPPORT = f"""
WITH {CELLS_CTE}
SELECT title, n_ids, coalesce(sum(n_ratings), 0)::BIGINT AS n_ratings, count(rating) AS n_users,
       avg(rating) AS mean_rating, count(rating) >= 8 AS popular
FROM (SELECT title, count(*) AS n_ids FROM movies WHERE title IS NOT NULL GROUP BY title)
LEFT JOIN cells USING (title)
GROUP BY title, n_ids
"""

USER_ACTIVITY = f"""
WITH {CELLS_CTE}
SELECT user_id, n_rows, count(rating) AS n_titles, avg(rating) AS mean_rating, count(rating) >= 5 AS active,
       count(rating) FILTER (user_cells >= 5 AND title_cells >= 4) AS n_kept
FROM (SELECT user_id, count(*) AS n_rows FROM ratings GROUP BY user_id)
LEFT JOIN counted USING (user_id)
GROUP BY user_id, n_rows
"""

_FUNNEL_STAGE_TEMPLATE = """
SELECT '{0}' AS stage, count(*) AS n_rows, count(*) - count(*) FILTER (isfinite(rating)) AS n_missing,
       count(DISTINCT user_id) AS n_users, count(DISTINCT {1}) AS n_films
FROM {0}"""

PREPARATION_FUNNEL = f"""
WITH {EUCLIDEAN_MATRIX_CTE},
raw AS (SELECT * FROM ratings),
joined AS (SELECT * FROM raw JOIN movies USING (movie_id)),
titled AS (SELECT * FROM joined WHERE title IS NOT NULL)
{_FUNNEL_STAGE_TEMPLATE.format("raw", "movie_id")} UNION ALL
{_FUNNEL_STAGE_TEMPLATE.format("joined", "movie_id")} UNION ALL
{_FUNNEL_STAGE_TEMPLATE.format("titled", "movie_id")} UNION ALL
{_FUNNEL_STAGE_TEMPLATE.format("cells", "title")} UNION ALL
{_FUNNEL_STAGE_TEMPLATE.format("kept", "title")}
"""

THRESHOLD_SWEEP = f"""
WITH {CELLS_CTE},
grid AS (
    SELECT user_min, unnest([4, 8, 20, 50]) AS title_min FROM (SELECT unnest([4, 5, 10, 20, 50]) AS user_min))
SELECT user_min, title_min, count(title) AS n_cells, count(DISTINCT user_id) AS n_users,
       count(DISTINCT title) AS n_titles, n_cells / nullif(n_users * n_titles, 0) AS density
FROM grid LEFT JOIN counted ON user_cells >= user_min AND title_cells >= title_min
GROUP BY user_min, title_min
"""

RATING_QUALITY = """
SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month_start,
       count(*) AS n_rows,
       count(*) - count(DISTINCT (user_id, r.movie_id, rating, rated_at, received_at)) AS n_repeats,
       count(*) FILTER (rating IS NULL OR isnan(rating)) AS n_missing,
       count(*) FILTER (NOT isnan(rating) AND rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))
           AS n_off_scale,
       count(*) FILTER (m.movie_id IS NULL) AS n_orphan,
       count(*) FILTER (m.movie_id IS NOT NULL AND title IS NULL) AS n_untitled,
       count(*) FILTER (rated_at IS NULL) AS n_undated,
       count(*) FILTER (received_at > rated_at + INTERVAL 24 HOUR) AS n_late,
       count(*) FILTER (rated_at > received_at) AS n_ahead
FROM ratings AS r LEFT JOIN movies AS m ON r.movie_id = m.movie_id
GROUP BY month_start
"""

ELIGIBILITY_TIMES = """
WITH raters AS (
    SELECT title, user_id, min(received_at) AS since
    FROM ratings JOIN movies USING (movie_id)
    WHERE title IS NOT NULL AND isfinite(rating)
    GROUP BY title, user_id)
SELECT title, len(times) AS n_users, times[1] AS first_at, times[4] AS fourth_at, times[8] AS eighth_at
FROM (SELECT title, list(since ORDER BY since) AS times FROM raters GROUP BY title)
"""
