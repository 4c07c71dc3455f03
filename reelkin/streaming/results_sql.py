"""DuckDB reference queries for tests, giving each streaming job's expected result once all input is processed."""

_VALID_RATINGS_CTE = """
rated AS (SELECT * FROM ratings JOIN movies USING (movie_id) WHERE title IS NOT NULL AND isfinite(rating))"""

RATING_EVENTS = """
WITH deliveries AS (SELECT * REPLACE (CASE WHEN isfinite(rating) THEN rating END AS rating) FROM ratings)
SELECT user_id, movie_id, rating, rated_at, count(*) AS n_deliveries, min(received_at) AS first_received_at,
       CASE WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'orphan'
            WHEN rating IS NULL THEN 'missing'
            WHEN rated_at IS NULL THEN 'undated'
            WHEN first_received_at > rated_at + INTERVAL 24 HOUR THEN 'late'
            ELSE 'ok' END AS status
FROM deliveries
GROUP BY user_id, movie_id, rating, rated_at
"""

TITLE_SUPPORT = f"""
WITH {_VALID_RATINGS_CTE}
SELECT title, count(*) AS n_users, avg(cell) AS mean_rating, count(*) >= 8 AS popular
FROM (SELECT title, avg(rating) AS cell FROM rated GROUP BY user_id, title)
GROUP BY title
"""

TRENDING_TITLES = f"""
WITH {_VALID_RATINGS_CTE},
windowed AS (
    SELECT title, user_id,
           to_timestamp((floor(epoch(rated_at) / 604800) - unnest([0, 1, 2, 3])) * 604800) AS window_start
    FROM rated WHERE received_at <= rated_at + INTERVAL 168 HOUR),
counts AS (
    SELECT window_start, title, count(DISTINCT user_id) AS n_users FROM windowed GROUP BY window_start, title)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n_users DESC, title)::INT AS rank,
       title, n_users
FROM counts QUALIFY rank <= 5
"""

RECENT_LIKES = f"""
WITH {_VALID_RATINGS_CTE},
latest AS (
    SELECT user_id, title, rating, coalesce(rated_at, received_at) AS liked_at FROM rated
    QUALIFY row_number() OVER (PARTITION BY user_id, title ORDER BY liked_at DESC, rating DESC) = 1)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY liked_at DESC, title)::INT AS rank,
       title, rating, liked_at
FROM latest WHERE rating >= 4 QUALIFY rank <= 5
"""

REQUEST_FOLLOWUPS = """
SELECT request_id, q.user_id, count(DISTINCT movie_id) AS n_films,
       count(DISTINCT movie_id) FILTER (rating >= 4) AS n_liked, min(rated_at) AS first_rated_at
FROM title_requests AS q
LEFT JOIN ratings AS r ON q.user_id = r.user_id AND isfinite(rating)
    AND rated_at >= requested_at AND rated_at < requested_at + INTERVAL 24 HOUR
WHERE q.user_id IS NOT NULL
GROUP BY request_id, q.user_id
"""
