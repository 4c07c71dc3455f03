"""Test data generators. All titles, requests, tags and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelkin.sources.tables import SCHEMAS

Tables = dict[str, list[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
}
START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
LONG_TITLE = "The Very Long Account of " + ", ".join(
    f"the {n}th Winter Crossing" for n in range(4, 14)
)
_GENRES = ["Drama", "Comedy", "Space", "Horror", "drama"]
_LARGE_ID_OFFSET = 2**40


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write one Parquet file per table in SCHEMAS. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table_name].split(", "))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def at(days: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from START_TIME."""
    return START_TIME + timedelta(days=days, seconds=seconds)


def make_edge_case_tables() -> Tables:
    """Build a small dataset containing nulls, duplicates, ties, hot keys and malformed values."""
    rng = random.Random(7)
    movies = _make_movies(rng)
    ratings = _make_ratings(rng, movies)
    return {
        "movies": movies,
        "ratings": ratings + _make_session_ratings(),
        "title_requests": _make_requests(rng, movies, ratings),
        "movie_tags": _make_tags(rng, movies),
        "rating_changes": _make_rating_changes(rng, ratings),
        "movie_changes": _make_movie_changes(movies),
        "movie_csv_lines": _make_movie_lines(movies),
        "rating_csv_lines": _make_rating_lines(ratings),
        "embeddings": _make_embeddings(rng),
        "title_list_requests": _make_list_requests(rng, movies),
    }


def _make_movies(rng: random.Random) -> list[tuple]:
    titles = [
        f"{adjective} {noun} ({rng.randrange(1980, 2024)})"
        for adjective in ("Amber", "Cold", "Dusty", "Far", "Quiet", "Salted")
        for noun in ("Road", "Orbit", "Waltz", "Lantern")
    ]
    titles += [
        titles[1],
        titles[2].upper(),
        titles[2].lower(),
        titles[3] + " ",
        titles[4][:-2] + "x)",
        None,
        "",
        "NA",
    ]
    titles += [
        "İnce Yol (1994)",
        "ΟΔΟΣ ΜΑΚΡΑ (1971)",
        "Moon 🌙 Fair (2013)",
        "Moon ～ Fair (2013)",
        LONG_TITLE,
    ]
    titles += [
        'Harbor, The "Lost" (1999)',
        "Two\nLines \\ (2001)",
        "Café Nord (2005)",
        "Cafe\u0301 Nord (2005)",
    ]
    edge_case_genres = [None, "(none)", "Drama|Drama|", "(all)|Space", " Drama"]
    movies = [
        (
            movie_id,
            title,
            (
                rng.choice(edge_case_genres)
                if movie_id % 4 == 3
                else "|".join(rng.sample(_GENRES, 1 + movie_id % 3))
            ),
        )
        for movie_id, title in enumerate(titles)
    ]
    special_titles = [
        "Twin A",
        "Twin B",
        "Always Three",
        "Always Zero",
        "Island One",
        "Island Two",
        "Rare Bird",
        "Unrated",
    ]
    return movies + [
        (_LARGE_ID_OFFSET + offset, f"{title} (2020)", "Drama")
        for offset, title in enumerate(special_titles)
    ]


def _make_ratings(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    regular_ids = [movie_id for movie_id, _, _ in movies if movie_id < _LARGE_ID_OFFSET]

    def sample_rating() -> float | None:
        edge_cases = [None, math.nan, math.inf, 0.0, -1.0, 3.75, 10.0]
        return rng.choice(edge_cases) if rng.random() < 0.06 else rng.randint(2, 10) / 2

    ratings = [
        (user, movie, sample_rating())
        for user in range(1, 90)
        for movie in [0, *rng.choices(regular_ids, k=user % 17)]
    ]
    ratings += [
        (_LARGE_ID_OFFSET, movie, sample_rating()) for movie in [*regular_ids * 6, 999]
    ]
    for user in range(5, 17):
        shared_rating = rng.randint(6, 10) / 2
        ratings += [
            (user, _LARGE_ID_OFFSET + offset, value)
            for offset, value in enumerate([shared_rating, shared_rating])
        ]
        ratings += [
            (user + 17, _LARGE_ID_OFFSET + 2, 3.0),
            (user + 34, _LARGE_ID_OFFSET + 3, 0.0),
        ]
    ratings += [
        (user, _LARGE_ID_OFFSET + offset, 0.5)
        for user in range(200, 209)
        for offset in (4, 5)
    ]
    ratings += [
        (14, _LARGE_ID_OFFSET + 6, 5.0),
        (15, _LARGE_ID_OFFSET + 6, 2.0),
        (300, 999, 4.0),
        (301, 1, None),
    ]

    rows = []
    for user, movie, value in ratings:
        rated_at = at(
            rng.randrange(30, 34) if user == _LARGE_ID_OFFSET else rng.randrange(366),
            rng.randrange(24) * 3600,
        )
        delay = timedelta(
            seconds=rng.choice(
                [0, 0, 5, -3600, 86_400, 86_401, 7 * 86_400, 7 * 86_400 + 1]
            )
        )
        rows.append(
            (
                user,
                movie,
                value,
                None if rng.random() < 0.04 else rated_at,
                rated_at + delay,
            )
        )
    rows += rng.sample(rows[:700], 20) + [
        (*row[:4], row[4] + timedelta(days=2)) for row in rng.sample(rows[:700], 20)
    ]
    rng.shuffle(rows)
    return rows


def _make_session_ratings() -> list[tuple]:
    """Build sessionization edge cases: tied timestamps, gaps of exactly and just over 30 minutes, and a re-rating."""
    events = [(1, 0), (2, 0), (3, 1_800), (4, 3_601), (1, 3_602)]
    return [
        (user, movie, 4.0, at(9, second), at(10))
        for user in (310, 311)
        for movie, second in events[: user - 306]
    ]


def _make_requests(
    rng: random.Random, movies: list[tuple], ratings: list[tuple]
) -> list[tuple]:
    titles = [title for _, title, _ in movies if title]
    queries = [
        None,
        "",
        "  ",
        "???",
        "cold",
        "twin x (2020)",
        "pasted\n" * 400,
        *[titles[0]] * 12,
    ]
    queries += [
        rng.choice(
            [title.upper(), title[:-7], title[1:] + " ", title.replace("a", "e")]
        )
        for title in titles
    ]
    metrics = [
        None,
        None,
        "cosine",
        "l1",
        "chebyshev",
        "minkowski",
        "Cosine",
        "canberra",
    ]
    requests = []
    for request_id, query in enumerate(queries):
        user, _, _, rated_at, received_at = rng.choice(ratings)
        requested_at = rng.choice([rated_at or received_at, received_at]) - timedelta(
            hours=rng.choice([0, 0, 3, 24])
        )
        top_n = rng.choice([None, None, 1, 3, 100, 0, -1, 2**31 - 1])
        requests.append(
            (
                request_id,
                None if request_id % 9 == 8 else user,
                query,
                top_n,
                rng.choice(metrics),
                requested_at,
            )
        )
    return requests + rng.sample(requests, 6)


def _make_list_requests(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    titles = [title for _, title, _ in movies if title]
    query_lists = [
        None,
        [],
        [None, "", "  "],
        ["???"],
        titles,
        titles[4:],
        [titles[0], titles[0].upper(), "???", None],
    ]
    query_lists += [
        [title[1:] for title in rng.sample(titles, rng.randint(1, 5))]
        for _ in range(21)
    ]
    top_n_values = [None, 3, 100, 0, None, 2**31 - 1, None, -1]
    requests = [
        (i, None, queries, top_n_values[i % 8], at(i))
        for i, queries in enumerate(query_lists)
    ]
    return requests + requests[5:9]


def _make_tags(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    texts = [
        "slow",
        "Slow ",
        " SLOW",
        "twisty",
        "funny",
        "\tfunny",
        "İyi",
        "ΟΔΟΣ",
        "οδος",
        "x" * 2000,
        "",
        "  ",
        None,
    ]
    tags = [
        (rng.randrange(1, 100), rng.choice(movies)[0], rng.choice(texts), at(i * 2))
        for i in range(160)
    ]
    return (
        tags
        + tags[:10]
        + [(1, movie_id, "film", None) for movie_id, _, _ in movies]
        + [(1, 999, "slow", None)]
    )


def _make_rating_changes(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    keys = [row[:2] for row in ratings[:40]] + [(400, 1), (400, 998), (401, 2)]
    operations = ["upsert", "upsert", "upsert", "delete", "UPSERT", None]
    changes = [
        (
            change_id,
            *rng.choice(keys),
            rng.choice(operations),
            rng.choice([5.0, 1.5, 4.0, None, math.nan]),
            at(rng.randrange(3)),
        )
        for change_id in range(120)
    ]
    return changes + changes[:8]


def _make_movie_changes(movies: list[tuple]) -> list[tuple]:
    changes = [
        (1, 5, "delete", None, None, at(2)),
        (2, 5, "upsert", "Too Late (2000)", "Drama", at(1)),
        (3, 6, "upsert", movies[7][1], None, at(1)),
        (4, 8, "upsert", *movies[8][1:], at(1)),
        (5, 9, "delete", None, None, at(1)),
        (6, 9, "upsert", None, None, at(1)),
        (7, 999, "upsert", "Found Again (1990)", "Space", at(1)),
        (8, 998, "delete", None, None, at(1)),
        (9, 10, "rename", "Ignored", None, at(1)),
        (10, 11, None, None, None, at(1)),
        (11, 29, "upsert", *movies[29][1:], at(1)),
    ]
    return changes + changes[:2]


def _enumerate_lines(files: dict[str, list[str | None]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_movie_lines(movies: list[tuple]) -> list[tuple]:
    quoted_lines = [
        '"{}",x,{}\r'.format(
            (title or "").replace('"', '""').replace("\n", " "), movie_id
        )
        for movie_id, title, _ in movies
    ]
    edge_case_lines = [
        "movieId,title",
        "",
        None,
        "\r",
        "7",
        "7,a,b",
        '7,"open',
        '7,a"b',
        '7,"a" ',
        " 7,a",
        ",a",
        "7.0,a",
    ]
    edge_case_lines += [
        "9223372036854775808,a",
        "-9223372036854775808, a ",
        "+0500,N/A",
        '"501","null"',
        "٣,a",
        "\ufeff502,b",
    ]
    files = {
        "a.csv": ['\ufeff"title",note,movieId\r', *quoted_lines, quoted_lines[1]],
        "b.csv": [
            "movieId,title",
            *edge_case_lines,
            '503,"' + 'long, ""note"" ' * 2000 + '"',
        ],
        "c.csv": ["movieId,Title", "1,a"],
        "d.csv": ["", "movieId,title", "1,a"],
        "e.csv": ['movieId,"title', "1,a"],
        "f.csv": ["title,movieId,title", "first,504,second"],
    }
    return [*_enumerate_lines(files), ("headless.csv", 2, "1,a")]


def _make_rating_lines(ratings: list[tuple]) -> list[tuple]:
    values = [
        "four",
        '"3,5"',
        "4/5",
        "",
        "NA",
        '"NaN"',
        "-1",
        "+4.50",
        ".5",
        "1e1",
        " 4",
        "Infinity",
    ]
    files = {
        "a.csv": [
            "movieId,timestamp,userId,rating",
            *[f"{row[1]},0,{row[0]},{row[2]}" for row in ratings],
        ],
        "b.csv": [
            "userId,movieId,rating",
            *[f"3,2,{value}" for value in values],
            "NA,2,four",
            "3,,4",
            "3,2,3,5",
        ],
        "c.csv": ["userId,movieId,stars", "1,1,1"],
    }
    return _enumerate_lines(files)


def _make_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(40)]
    vectors += [vectors[0]] * 8 + [
        [-value for value in vectors[1]],
        [0.0] * 64,
        [0.0] * 64,
        [0.25] * 64,
    ]
    vectors += [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        [None] + [1.0] * 63,
        [math.nan] * 64,
        [1.0] * 63 + [-math.inf],
    ]
    return [(3 * i - 5, vector) for i, vector in enumerate(vectors)]
