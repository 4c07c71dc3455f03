"""DuckDB reference queries used to test selected jobs in :mod:`reelkin.plans.audience`."""

from reelkin.plans.matrix_sql import CELLS_CTE, COSINE_MATRIX_CTE

CORATED_NEIGHBORS = f"""
WITH {COSINE_MATRIX_CTE},
entries AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY title)) AS norm FROM kept WHERE rating IS NOT NULL),
pairs AS (
    SELECT a.title AS seed_title, b.title, count(*) AS n_common,
           round(sum(a.rating * b.rating) / nullif(a.norm * b.norm, 0), 9) AS score
    FROM entries AS a JOIN entries AS b ON a.user_id = b.user_id AND a.title <> b.title
    GROUP BY a.title, b.title, a.norm, b.norm)
SELECT seed_title, row_number() OVER (PARTITION BY seed_title ORDER BY score DESC, title)::INT AS rank,
       title, score, n_common
FROM pairs WHERE score > 0 QUALIFY rank <= 5
"""

ALSO_LIKED = f"""
WITH {CELLS_CTE},
likes AS (SELECT user_id, title, count(*) OVER (PARTITION BY title) AS fans FROM cells WHERE rating >= 4),
pairs AS (
    SELECT a.title AS seed_title, b.title, count(*) AS n_both, n_both / a.fans AS confidence,
           round(confidence * (SELECT count(DISTINCT user_id) FROM likes) / b.fans, 9) AS lift
    FROM likes AS a JOIN likes AS b ON a.user_id = b.user_id AND a.title <> b.title
    GROUP BY a.title, b.title, a.fans, b.fans)
SELECT seed_title,
       row_number() OVER (PARTITION BY seed_title ORDER BY lift DESC, n_both DESC, title)::INT AS rank,
       title, n_both, confidence, lift
FROM pairs WHERE n_both >= 4 QUALIFY rank <= 5
"""

RATED_NEXT = """
WITH firsts AS (
    SELECT user_id, title, epoch_us(min(rated_at)) AS micros,
           dense_rank() OVER (PARTITION BY user_id ORDER BY min(rated_at)) AS step
    FROM ratings JOIN movies USING (movie_id)
    WHERE isfinite(rating) AND rated_at IS NOT NULL AND title IS NOT NULL
    GROUP BY user_id, title),
follows AS (
    SELECT a.title AS seed_title, b.title, count(DISTINCT a.user_id) OVER (PARTITION BY a.title) AS n_followed
    FROM firsts AS a JOIN firsts AS b ON a.user_id = b.user_id AND b.step = a.step + 1
    WHERE b.micros - a.micros <= 1800000000)
SELECT seed_title, row_number() OVER (PARTITION BY seed_title ORDER BY count(*) DESC, title)::INT AS rank,
       title, count(*) AS n_users, count(*) / n_followed AS share
FROM follows GROUP BY seed_title, title, n_followed QUALIFY rank <= 5
"""
