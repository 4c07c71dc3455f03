"""DuckDB reference queries used to test the jobs in :mod:`reelkin.plans.matrix`."""

CELLS_CTE = """
cells AS (
    SELECT user_id, title, avg(rating) FILTER (isfinite(rating)) AS rating,
           count(*) FILTER (isfinite(rating)) AS n_ratings
    FROM ratings JOIN movies USING (movie_id)
    WHERE title IS NOT NULL
    GROUP BY user_id, title),
counted AS (
    SELECT *, count(rating) OVER (PARTITION BY user_id) AS user_cells,
              count(rating) OVER (PARTITION BY title) AS title_cells
    FROM cells)"""

_SUPPORT_FILTER_CTE = """
kept AS (
    SELECT user_id, title, rating, dense_rank() OVER (ORDER BY title) - 1 AS item_idx,
           avg(rating) OVER (PARTITION BY title) AS title_mean
    FROM counted
    WHERE user_cells >= {} AND title_cells >= {})"""

EUCLIDEAN_MATRIX_CTE = f"{CELLS_CTE},{_SUPPORT_FILTER_CTE.format(5, 4)}"
COSINE_MATRIX_CTE = f"{CELLS_CTE},{_SUPPORT_FILTER_CTE.format(4, 8)}"

JOINED_RATINGS = """
SELECT user_id, movie_id, title, CASE WHEN isfinite(rating) THEN rating END AS rating
FROM ratings JOIN movies USING (movie_id)
"""

MEAN_USER_TITLE = f"WITH {CELLS_CTE} SELECT user_id, title, rating FROM cells"

POPULAR_TITLES = f"""
WITH {CELLS_CTE} SELECT DISTINCT title, title_cells AS n_users FROM counted WHERE title_cells >= 4
"""

ACTIVE_USERS = f"""
WITH {CELLS_CTE} SELECT DISTINCT user_id, user_cells AS n_titles FROM counted WHERE user_cells >= 5
"""

SUPPORTED_CELLS = f"WITH {EUCLIDEAN_MATRIX_CTE} SELECT user_id, title, rating FROM kept"

TITLE_INDEX = (
    f"WITH {EUCLIDEAN_MATRIX_CTE} SELECT DISTINCT title, item_idx, title_mean FROM kept"
)

ZERO_FILLED_MATRIX = f"""
WITH {EUCLIDEAN_MATRIX_CTE} SELECT title, user_id, item_idx, coalesce(rating, 0) AS value FROM kept
"""

CENTERED_MATRIX = f"""
WITH {COSINE_MATRIX_CTE}
SELECT title, user_id, item_idx, title_mean, coalesce(round(rating - title_mean, 9), 0) AS value FROM kept
"""

SPARSE_ROWS = f"""
WITH {EUCLIDEAN_MATRIX_CTE},
chunked AS (
    SELECT *, ((row_number() OVER (PARTITION BY title ORDER BY user_id) - 1) // 1000)::INT AS chunk
    FROM kept WHERE rating IS NOT NULL)
SELECT title, chunk, count(*)::INT AS n_cells, list(user_id ORDER BY user_id) AS user_ids,
       list(rating ORDER BY user_id) AS cell_values
FROM chunked GROUP BY title, chunk
"""

FILLED_CELLS = f"""
WITH {EUCLIDEAN_MATRIX_CTE}
SELECT user_id, title, rating IS NOT NULL AS observed, coalesce(rating, 0) AS zero_filled,
       coalesce(rating, means.title_mean) AS imputed,
       coalesce(round(rating - means.title_mean, 9), 0) AS centered
FROM (SELECT DISTINCT user_id, title FROM movie_tags JOIN movies USING (movie_id))
JOIN (SELECT DISTINCT title, title_mean FROM kept) AS means USING (title)
LEFT JOIN kept USING (user_id, title)
WHERE user_id IN (SELECT user_id FROM kept)
"""
