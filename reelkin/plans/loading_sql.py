"""DuckDB reference queries used to test the CSV loading jobs in :mod:`reelkin.plans.loading`."""

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""

# Split each line of `source` into unquoted fields and join it to its file's header.
_SPLIT_LINES_CTE = rf"""
bare AS (
    SELECT file_name, line_no, regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g') AS line FROM source),
split AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},)+') THEN list_transform(
               regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
               lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM bare WHERE line <> ''),
lines AS (
    SELECT data.*, head.fields AS header
    FROM split AS data LEFT JOIN split AS head ON data.file_name = head.file_name AND head.line_no = 1
    WHERE data.line_no <> 1)"""

_NULL_MARKERS = "('', 'NA', 'N/A', 'NaN', 'null')"
_INVALID_ID_PREDICATE = (
    "(NOT regexp_full_match({0}, '[+-]?[0-9]+') OR try_cast({0} AS BIGINT) IS NULL)"
)

MOVIE_LINES = f"""
WITH source AS (SELECT * FROM movie_csv_lines), {_SPLIT_LINES_CTE},
checked AS (
    SELECT file_name, line_no,
           fields[list_position(header, 'movieId')] AS movie,
           fields[list_position(header, 'title')] AS name,
           CASE WHEN NOT coalesce(list_has_all(header, ['movieId', 'title']), false) THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
                WHEN {_INVALID_ID_PREDICATE.format("movie")} THEN 'bad_id'
                ELSE 'ok' END AS status
    FROM lines)
SELECT file_name, line_no, status,
       CASE WHEN status = 'ok' THEN try_cast(movie AS BIGINT) END AS movie_id,
       CASE WHEN status = 'ok' AND name NOT IN {_NULL_MARKERS} THEN name END AS title
FROM checked
"""

RATING_LINES = rf"""
WITH source AS (SELECT * FROM rating_csv_lines), {_SPLIT_LINES_CTE},
checked AS (
    SELECT file_name, line_no,
           fields[list_position(header, 'userId')] AS rater,
           fields[list_position(header, 'movieId')] AS movie,
           fields[list_position(header, 'rating')] AS stars,
           CASE WHEN NOT coalesce(list_has_all(header, ['userId', 'movieId', 'rating']), false)
                    THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
                WHEN {_INVALID_ID_PREDICATE.format("rater")} OR {_INVALID_ID_PREDICATE.format("movie")} THEN 'bad_id'
                WHEN stars NOT IN {_NULL_MARKERS} AND NOT regexp_full_match(stars, '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN 'bad_rating'
                ELSE 'ok' END AS status
    FROM lines)
SELECT file_name, line_no, status,
       CASE WHEN status = 'ok' THEN try_cast(rater AS BIGINT) END AS user_id,
       CASE WHEN status = 'ok' THEN try_cast(movie AS BIGINT) END AS movie_id,
       CASE WHEN status = 'ok' AND stars NOT IN {_NULL_MARKERS} THEN try_cast(stars AS DOUBLE) END AS rating
FROM checked
"""
