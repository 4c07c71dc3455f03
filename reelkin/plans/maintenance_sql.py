"""DuckDB reference queries used to test selected jobs in :mod:`reelkin.plans.maintenance`."""

_LATEST_CHANGES_CTE = """
deciding AS (
    SELECT * FROM {} WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY {} ORDER BY changed_at DESC, change_id DESC) = 1)"""

CURRENT_RATINGS = f"""
WITH {_LATEST_CHANGES_CTE.format("rating_changes", "user_id, movie_id")},
logged AS (
    SELECT user_id, movie_id, if(isnan(rating), NULL, rating) AS value, received_at FROM ratings
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY received_at DESC, value DESC NULLS LAST) = 1)
SELECT user_id, movie_id, if(isnan(rating), NULL, rating) AS rating, changed_at AS updated_at
FROM deciding WHERE change_type = 'upsert'
UNION ALL
SELECT * FROM logged ANTI JOIN deciding USING (user_id, movie_id)
"""

CATALOGUE_OUTCOMES = f"""
WITH {_LATEST_CHANGES_CTE.format("movie_changes", "movie_id")},
merged AS (
    SELECT movie_id, title, genres FROM deciding WHERE change_type = 'upsert'
    UNION ALL
    SELECT * FROM movies ANTI JOIN deciding USING (movie_id))
SELECT movie_id,
       CASE WHEN a.movie_id IS NULL THEN 'inserted'
            WHEN b.movie_id IS NULL THEN 'deleted'
            WHEN a.title IS DISTINCT FROM b.title OR a.genres IS DISTINCT FROM b.genres THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       a.title AS old_title, b.title, b.genres
FROM movies AS a FULL JOIN merged AS b USING (movie_id)
"""

CELL_TOTALS = """
SELECT user_id, title, count(*) AS n_rows, count(*) FILTER (isfinite(rating)) AS n_ratings,
       avg(rating) FILTER (isfinite(rating)) AS rating, max(received_at) AS last_received_at
FROM ratings JOIN movies USING (movie_id)
WHERE title IS NOT NULL
GROUP BY user_id, title
"""
