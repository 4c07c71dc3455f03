"""DuckDB reference queries used to test selected jobs in :mod:`reelkin.plans.content`."""

from reelkin.plans.matrix_sql import CELLS_CTE

_GENRES_CTE = """
genres AS (
    SELECT *, count(*) OVER (PARTITION BY title) AS n_genres
    FROM (SELECT DISTINCT title, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE title IS NOT NULL AND genre NOT IN ('', '(none)'))"""

GENRE_NEIGHBORS = f"""
WITH {CELLS_CTE}, {_GENRES_CTE},
pairs AS (
    SELECT a.title AS seed_title, b.title, count(*) / (a.n_genres + b.n_genres - count(*)) AS score,
           (SELECT count(rating) FROM cells WHERE cells.title = b.title) AS n_users
    FROM genres AS a JOIN genres AS b ON a.genre = b.genre AND a.title <> b.title
    GROUP BY a.title, b.title, a.n_genres, b.n_genres)
SELECT seed_title,
       row_number() OVER (PARTITION BY seed_title ORDER BY score DESC, n_users DESC, title)::INT AS rank,
       title, score, n_users
FROM pairs QUALIFY rank <= 5
"""

# DuckDB lowercases character by character, so apply the Unicode rules for dotted I and final sigma explicitly.
_LOWERCASE_TAG_EXPR = r"lower(regexp_replace(replace(tag_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"

TAG_NEIGHBORS = f"""
WITH tags AS (
    SELECT title, trim({_LOWERCASE_TAG_EXPR}, ' ') AS tag, count(DISTINCT user_id) AS n_users
    FROM movie_tags JOIN movies USING (movie_id)
    WHERE title IS NOT NULL AND tag <> ''
    GROUP BY title, tag),
weights AS (
    SELECT title, tag,
           n_users * ln((SELECT count(DISTINCT title) FROM tags) / count(*) OVER (PARTITION BY tag)) AS weight
    FROM tags),
units AS (
    SELECT title, tag, weight / sqrt(sum(weight * weight) OVER (PARTITION BY title)) AS weight
    FROM weights WHERE weight > 0),
pairs AS (
    SELECT a.title AS seed_title, b.title, round(sum(a.weight * b.weight), 9) AS score
    FROM units AS a JOIN units AS b ON a.tag = b.tag AND a.title <> b.title
    GROUP BY a.title, b.title)
SELECT seed_title, row_number() OVER (PARTITION BY seed_title ORDER BY score DESC, title)::INT AS rank,
       title, score
FROM pairs WHERE score > 0 QUALIFY rank <= 5
"""

TOP_TITLES = f"""
WITH {CELLS_CTE}, {_GENRES_CTE},
scored AS (
    SELECT title, count(rating) AS n_users,
           round((sum(rating) + 8 * (SELECT avg(rating) FROM cells)) / (n_users + 8), 9) AS score
    FROM cells GROUP BY title HAVING n_users >= 8),
shelves AS (
    SELECT title, genre FROM genres WHERE genre <> '(all)' UNION ALL SELECT title, '(all)' FROM scored)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY score DESC, title)::INT AS rank,
       title, n_users, score
FROM scored JOIN shelves USING (title) QUALIFY rank <= 5
"""
