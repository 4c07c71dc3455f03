"""Brute-force reference implementations of the jobs, using dictionaries, dense matrices and all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, namedtuple
from collections.abc import Callable, Iterable
from difflib import SequenceMatcher
from fractions import Fraction
from functools import cache
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq

from reelkin.plans.inputs import HOLDOUT_START

EUCLIDEAN, COSINE = (5, 4), (4, 8)
Cells = dict[tuple[int, str], float | None]


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@cache
def ratio(title: str, query: str) -> int:
    title, query = title.lower(), query.lower()
    matched = sum(
        block.size
        for block in SequenceMatcher(
            None, title, query, autojunk=False
        ).get_matching_blocks()
    )
    return round(Fraction(200 * matched, len(title) + len(query))) if matched else 0


def cosine(x: np.ndarray, y: np.ndarray) -> float | None:
    norm_product = math.sqrt((x @ x) * (y @ y))
    return float(x @ y) / norm_product if norm_product else None


DISTANCES = {
    "euclidean": math.dist,
    "sqeuclidean": lambda x, y: ((x - y) ** 2).sum(),
    "manhattan": lambda x, y: abs(x - y).sum(),
    "chebyshev": lambda x, y: abs(x - y).max(),
    "cosine": lambda x, y: 1 - (cosine(x, y) or 0),
    "correlation": lambda x, y: 1 - (cosine(x - x.mean(), y - y.mean()) or 0),
    "canberra": lambda x, y: (abs(x - y)[x != y] / (abs(x) + abs(y))[x != y]).sum(),
    "braycurtis": lambda x, y: (
        abs(x - y).sum() / abs(x + y).sum() if (x + y).any() else None
    ),
}


def best(scores: dict, limit: int | None = 5, descending: bool = True) -> list[tuple]:
    """Return the top (rank, key, score) tuples by rounded score, with None last and ties broken by key."""
    scored = [
        (key, None if score is None else round(float(score), 9))
        for key, score in scores.items()
    ]
    scored.sort(
        key=lambda item: (
            item[1] is None,
            (item[1] or 0) * (-1 if descending else 1),
            item[0],
        )
    )
    return [(rank, *item) for rank, item in enumerate(scored[:limit], 1)]


def find_neighbors(
    vectors: dict,
    seed: object,
    metric_fn: Callable,
    limit: int | None = 5,
    skip: Iterable = (),
) -> list[tuple]:
    candidate_keys = vectors.keys() - {seed, *skip}
    return best(
        {key: metric_fn(vectors[seed], vectors[key]) for key in candidate_keys},
        limit,
        metric_fn is cosine,
    )


def find_all_neighbors(
    vectors: dict, metric_fn: Callable, limit: int = 5
) -> list[tuple]:
    return [
        (seed, *hit)
        for seed in vectors
        for hit in find_neighbors(vectors, seed, metric_fn, limit)
    ]


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def compute_mean_cells(movies: Iterable[tuple], ratings: Iterable[tuple]) -> Cells:
    titles = group_by_key(movie[:2] for movie in movies if movie[1] is not None)
    cell_ratings = group_by_key(
        ((row[0], title), row[2]) for row in ratings for title in titles[row[1]]
    )
    return {
        key: fmean(filter(is_finite, values)) if any(map(is_finite, values)) else None
        for key, values in cell_ratings.items()
    }


def observed(cells: Cells) -> Cells:
    return {key: value for key, value in cells.items() if value is not None}


def filter_by_support(cells: Cells, user_min: int, title_min: int) -> Cells:
    users = Counter(user for user, _ in observed(cells))
    titles = Counter(title for _, title in observed(cells))
    return {
        key: value
        for key, value in cells.items()
        if users[key[0]] >= user_min and titles[key[1]] >= title_min
    }


def to_dense_matrix(cells: Cells) -> tuple[dict, dict, np.ndarray]:
    """Return the title row indices, the user column indices and the rating matrix, with NaN for missing ratings."""
    users, titles = (
        {name: i for i, name in enumerate(sorted({key[axis] for key in cells}))}
        for axis in (0, 1)
    )
    matrix = np.full((len(titles), len(users)), np.nan)
    for (user, title), value in observed(cells).items():
        matrix[titles[title], users[user]] = value
    return titles, users, matrix


def candidates(
    titles: Iterable[str], text: str | None, cutoff: int = 60
) -> list[tuple[int, str]]:
    return sorted(
        (
            (ratio(title, text), title)
            for title in titles
            if text and ratio(title, text) >= cutoff
        ),
        reverse=True,
    )


class ReferenceModel:
    """Dense SVD of the rating matrix after filtering by minimum support."""

    def __init__(
        self,
        cells: Cells,
        thresholds: tuple[int, int],
        centered: bool = False,
        rank: int = 10,
    ) -> None:
        self.kept = filter_by_support(cells, *thresholds)
        self.n_users = Counter(title for _, title in observed(self.kept))
        self.titles, self.users, ratings = to_dense_matrix(self.kept)
        self.is_rated = ~np.isnan(ratings)
        means = np.nansum(ratings, axis=1, keepdims=True) / np.maximum(
            self.is_rated.sum(axis=1, keepdims=True), 1
        )
        self.matrix = np.nan_to_num(ratings - centered * means)
        _, self.sigma, vt = np.linalg.svd(self.matrix, full_matrices=False)
        self.right = vt[:rank].T
        for column in self.right.T:
            column *= np.sign(max(self.matrix @ column, key=abs)) or 1
        self.vectors = {
            title: self.place(self.matrix[row]) for title, row in self.titles.items()
        }
        self.directed = {
            title: vector for title, vector in self.vectors.items() if vector.any()
        }

    def place(self, row: np.ndarray) -> np.ndarray:
        vector = row @ self.right
        return vector * (np.linalg.norm(vector) >= 1e-9 * self.sigma[0])


class ExpectedResults:
    """Expected output rows for the tables in a data directory, with one method named after each job."""

    def __init__(self, data_dir: str) -> None:
        self._data_dir = data_dir
        self.movies, self.ratings = self.table("movies"), self.table("ratings")
        self.requests = set(self.table("title_requests"))
        self.titles = Counter(
            movie.title for movie in self.movies if movie.title is not None
        )
        self.cells = compute_mean_cells(self.movies, self.ratings)
        self.rated = observed(self.cells)
        self.training = observed(
            compute_mean_cells(
                self.movies,
                [row for row in self.ratings if row.received_at < HOLDOUT_START],
            )
        )
        self.test = {
            key: value for key, value in self.rated.items() if key not in self.training
        }
        self.genres = defaultdict(set)
        for movie in self.movies:
            self.genres[movie.title] |= set((movie.genres or "").split("|")) - {
                "",
                "(none)",
            }
        self.model = cache(lambda *settings: ReferenceModel(self.cells, *settings))

    def table(self, name: str) -> list[tuple]:
        table = pq.read_table(f"{self._data_dir}/{name}.parquet")
        row_type = namedtuple("Row", table.column_names)
        return [row_type(**row) for row in table.to_pylist()]

    def seeds(self, model: ReferenceModel) -> list[tuple]:
        return [
            (request, matches[0][1])
            for request in self.requests
            if (matches := candidates(model.titles, request.query_text))
        ]

    def answers(self, model: ReferenceModel, metric_fn: Callable) -> list[tuple]:
        return [
            (request.request_id, seed, *hit)
            for request, seed in self.seeds(model)
            for hit in find_neighbors(model.vectors, seed, metric_fn)
        ]

    def recommend_from_tables(self):
        return self.answers(self.model(COSINE), cosine)

    stream_recommendations = recommend_from_tables

    def recommend_knn_centered(self):
        return self.answers(self.model(EUCLIDEAN, True), math.dist)

    def recommend_cosine_centered(self):
        return self.answers(self.model(COSINE, True), cosine)

    def recommend_from_saved_model(self):
        aliases = dict.fromkeys([None, "euclidean", "l2", "minkowski"], "euclidean")
        aliases |= dict.fromkeys(["manhattan", "l1", "cityblock"], "manhattan") | {
            "chebyshev": "chebyshev",
            "cosine": "cosine",
        }
        model = self.model(EUCLIDEAN)
        for request, seed in self.seeds(model):
            top_n = 5 if request.top_n is None else request.top_n
            if request.metric in aliases and top_n >= 1:
                for hit in find_neighbors(
                    model.vectors, seed, DISTANCES[aliases[request.metric]], top_n
                ):
                    yield request.request_id, seed, *hit

    def recommend_unseen_for_requests(self):
        model = self.model(EUCLIDEAN)
        titles = {movie.movie_id: movie.title for movie in self.movies}
        history = group_by_key((row.user_id, row) for row in self.ratings)
        for request, seed in self.seeds(model):
            seen = {
                titles.get(row.movie_id)
                for row in history[request.user_id]
                if row.received_at < request.requested_at
            }
            for hit in find_neighbors(model.vectors, seed, math.dist, skip=seen):
                yield request.request_id, seed, *hit

    def request_seed_vectors(self):
        model = self.model(EUCLIDEAN)
        return [
            (request.request_id, seed, model.vectors[seed].tolist())
            for request, seed in self.seeds(model)
        ]

    def svd_item_features(self):
        vectors = self.model(EUCLIDEAN).vectors
        return [
            (title, *entry)
            for title in vectors
            for entry in enumerate(vectors[title].tolist(), 1)
        ]

    def feature_shape(self):
        return [
            (len(self.model(EUCLIDEAN).titles), self.model(EUCLIDEAN).right.shape[1])
        ]

    def svd_spectrum(self):
        for variant, model in (
            ("raw", self.model(EUCLIDEAN)),
            ("centered", self.model(EUCLIDEAN, True)),
        ):
            energy = (model.matrix**2).sum()
            for component, value in enumerate(model.sigma[:20], 1):
                explained_ratio = (
                    (model.sigma[:component] ** 2).sum() / energy if energy else None
                )
                yield variant, component, *model.matrix.shape, value, explained_ratio

    def rank_sweep(self):
        def get_neighbor_pairs(rank: int) -> set:
            return {
                (seed, title)
                for seed, _, title, _ in find_all_neighbors(
                    self.model(EUCLIDEAN, False, rank).vectors, math.dist
                )
            }

        n_titles = len(self.model(EUCLIDEAN).titles)
        baseline = get_neighbor_pairs(10)
        return [
            (
                rank,
                n_titles,
                (
                    len(get_neighbor_pairs(rank) & baseline) / n_titles
                    if n_titles
                    else None
                ),
            )
            for rank in (2, 5, 20)
        ]

    def reconstruction_error(self):
        model = self.model(EUCLIDEAN)
        squared_errors = (
            model.matrix - model.matrix @ model.right @ model.right.T
        ) ** 2
        for title, row in model.titles.items():
            rated_mask = model.is_rated[row]
            energy = (model.matrix[row] ** 2).sum()
            rmse = (
                math.sqrt(squared_errors[row, rated_mask].mean())
                if rated_mask.any()
                else None
            )
            yield title, model.n_users[title], rmse, (
                squared_errors[row].sum() / energy if energy else None
            )

    def similar_titles_cosine(self):
        return find_all_neighbors(self.model(COSINE).vectors, cosine)

    def similar_titles_euclidean(self):
        return find_all_neighbors(self.model(EUCLIDEAN).vectors, math.dist)

    def similar_titles_whitened(self):
        vectors = self.model(EUCLIDEAN).vectors
        if len(vectors) < 2:
            return
        covariance = np.atleast_2d(np.cov(np.array(list(vectors.values())).T))
        for metric, metric_cov in (
            ("seuclidean", np.diag(np.diag(covariance))),
            ("mahalanobis", covariance),
        ):
            inverse = np.linalg.pinv(
                metric_cov * (abs(metric_cov) > 1e-20), rcond=1e-12
            )
            for row in find_all_neighbors(
                vectors,
                lambda x, y, inverse=inverse: math.sqrt(
                    abs((x - y) @ inverse @ (x - y))
                ),
            ):
                yield metric, *row

    def seed_scores(self):
        model = self.model(COSINE)
        seed = max(
            model.titles, key=lambda title: (model.n_users[title], title), default=None
        )
        euclidean = {
            title: (score, rank)
            for rank, title, score in find_neighbors(
                model.vectors, seed, math.dist, None
            )
        }
        for rank, title, score in find_neighbors(model.vectors, seed, cosine, None):
            yield seed, title, score, euclidean[title][0], rank, euclidean[title][1]

    def fold_in_rare_titles(self):
        model = self.model(COSINE)
        for seed in {
            title
            for _, title in self.cells
            if model.titles and title not in model.titles
        }:
            vector = model.place(
                np.array([self.cells.get((user, seed)) or 0.0 for user in model.users])
            )
            if vector.any():
                yield from (
                    (seed, *hit)
                    for hit in best(
                        {
                            title: cosine(vector, other)
                            for title, other in model.directed.items()
                        }
                    )
                )

    def diverse_neighbors(self):
        vectors = self.model(COSINE).directed
        for seed in vectors:
            pool, selected = {
                title: score
                for _, title, score in find_neighbors(vectors, seed, cosine, 20)
            }, []
            while pool and len(selected) < 5:
                mmr_scores = {
                    title: score
                    - max(
                        (
                            round(cosine(vectors[title], vectors[other]), 9)
                            for other in selected
                        ),
                        default=0,
                    )
                    for title, score in pool.items()
                }
                selected.append(best(mmr_scores)[0][1])
                yield seed, len(selected), selected[-1], pool.pop(selected[-1])

    def hybrid_neighbors(self):
        vectors = self.model(COSINE).directed

        def score(a: str, b: str) -> float:
            jaccard = len(self.genres[a] & self.genres[b]) / max(
                len(self.genres[a] | self.genres[b]), 1
            )
            return (
                jaccard
                + (
                    cosine(vectors[a], vectors[b])
                    if a in vectors and b in vectors
                    else 0
                )
            ) / 2

        for seed in self.titles:
            yield from (
                (seed, *hit)
                for hit in best(
                    {
                        title: score(seed, title)
                        for title in self.titles
                        if title != seed
                    }
                )
                if hit[2] > 0
            )

    def stored_vectors(self) -> dict:
        valid_rows = [
            row
            for row in self.table("embeddings")
            if len(row.embedding or []) == 64 and all(map(is_finite, row.embedding))
        ]
        return {row.vec_id: np.array(row.embedding) for row in valid_rows}

    def vector_knn_by_metric(self):
        return [
            (name, *row)
            for name, metric_fn in DISTANCES.items()
            for row in find_all_neighbors(self.stored_vectors(), metric_fn)
        ]

    def vector_knn_custom_metric(self):
        return find_all_neighbors(
            self.stored_vectors(), lambda x, y: np.log(1 + abs(x - y)).sum()
        )

    def fuzzy_title_join(self):
        texts = {(request.query_text or "").lower() for request in self.requests}
        return [
            (text, title, score)
            for text in texts
            for score, title in candidates(self.titles, text)
        ]

    def title_match_candidates(self):
        for request in self.requests:
            for rank, (score, title) in enumerate(
                candidates(self.model(EUCLIDEAN).titles, request.query_text), 1
            ):
                yield request.request_id, rank, title, score

    def resolve_requests(self):
        titles = self.model(COSINE).titles
        for request in self.requests:
            if matches := candidates(titles, request.query_text):
                (score, title), *rest = matches
                yield request.request_id, (
                    "tied" if rest and rest[0][0] == score else "matched"
                ), title, score, titles[title]
            else:
                yield request.request_id, "unmatched", None, None, None

    def unmatched_requests(self):
        for text, count in Counter(
            (request.query_text or "").lower() for request in self.requests
        ).items():
            if not candidates(self.model(COSINE).titles, text):
                score, title = next(iter(candidates(self.titles, text)), (None, None))
                yield text, count, (
                    "empty" if not text else "filtered" if score else "unknown"
                ), title, score

    def match_cutoff_sweep(self):
        for cutoff in (60, 70, 80, 90, 100):
            counts = [
                len(
                    candidates(self.model(EUCLIDEAN).titles, request.query_text, cutoff)
                )
                for request in self.requests
            ]
            yield cutoff, len(counts), sum(count > 0 for count in counts), sum(
                count > 1 for count in counts
            ), sum(counts)

    def near_duplicate_titles(self):
        edges = [
            pair for pair in combinations(sorted(self.titles), 2) if ratio(*pair) >= 90
        ]
        degrees = Counter(title for pair in edges for title in pair)
        return [
            (title, self.titles[title], degrees[title], min(component), len(component))
            for component in find_connected_components(edges)
            for title in component
        ]

    def support_core(self):
        core = self.rated
        while core != (pruned := filter_by_support(core, *COSINE)):
            core = pruned
        counts = Counter(node for key in core for node in key)
        return [
            (user, title, value, counts[user], counts[title])
            for (user, title), value in core.items()
        ]

    def rating_graph_components(self):
        for component in find_connected_components(self.rated):
            titles = [node for node in component if isinstance(node, str)]
            stats = (
                min(titles),
                len(titles),
                len(component) - len(titles),
                sum(user in component for user, _ in self.rated),
            )
            yield from ((title, *stats) for title in titles)

    def genre_walk_ranking(self):
        titles, _, ratings = to_dense_matrix(self.rated)
        adjacency = 1.0 * ~np.isnan(ratings)
        transition = (adjacency / adjacency.sum(axis=1, keepdims=True)) @ (
            adjacency / adjacency.sum(axis=0)
        ).T
        for genre in set().union(*(self.genres[title] for title in titles)):
            in_genre = np.array([genre in self.genres[title] for title in titles])
            pagerank = np.linalg.solve(
                np.eye(len(titles)) - 0.85 * transition.T,
                0.15 * in_genre / in_genre.sum(),
            )
            yield from (
                (genre, *row)
                for row in zip(titles, in_genre.tolist(), pagerank.tolist())
            )

    def rating_biases(self):
        counts = Counter(node for key in self.rated for node in key)
        mean = fmean(self.rated.values() or [0])
        node_index = {node: i for i, node in enumerate(counts)}
        normal_matrix = 5 * np.eye(len(node_index))
        rhs = np.zeros(len(node_index))
        for (user, title), value in self.rated.items():
            indices = [node_index[user], node_index[title]]
            normal_matrix[np.ix_(indices, indices)] += 1
            rhs[indices] += value - mean
        for node, bias in zip(counts, np.linalg.solve(normal_matrix, rhs)):
            yield "title" if isinstance(node, str) else "user", str(node), counts[
                node
            ], mean + bias

    def recommend_for_users(self):
        model = self.model(COSINE)
        neighbors = {
            seed: find_neighbors(model.directed, seed, cosine)
            for seed in model.directed
        }
        for user, likes in group_by_key(
            key for key, value in observed(model.kept).items() if value >= 4
        ).items():
            votes = group_by_key(
                (title, (seed, score))
                for seed in likes
                for _, title, score in neighbors.get(seed, [])
            )
            totals = {
                title: sum(score for _, score in votes[title])
                for title in votes
                if (user, title) not in self.cells
            }
            for rank, title, score in best(totals):
                yield user, rank, title, score, best(dict(votes[title]))[0][1]

    def recommend_by_reconstruction(self):
        model = self.model(EUCLIDEAN)
        reconstructed = model.matrix @ model.right @ model.right.T
        for user, scores in zip(model.users, reconstructed.T):
            unseen = {
                title: score
                for title, score in zip(model.titles, scores)
                if (user, title) not in self.cells
            }
            yield from ((user, *hit) for hit in best(unseen) if hit[2] > 1e-6)

    def predict_ratings_neighbors(self):
        model = ReferenceModel(self.training, COSINE)
        history = group_by_key(model.kept)
        means = {
            title: fmean(values)
            for title, values in group_by_key(
                (key[1], value) for key, value in model.kept.items()
            ).items()
        }
        for (user, title), actual in self.test.items():
            if title in means:
                ranked = best(
                    {
                        other: cosine(model.vectors[title], model.vectors[other])
                        for other in history[user]
                    }
                )
                neighbors = [
                    (model.kept[user, other] - means[other], score)
                    for _, other, score in ranked
                    if (score or 0) > 0
                ]
                offset = (
                    sum(residual * score for residual, score in neighbors)
                    / sum(score for _, score in neighbors)
                    if neighbors
                    else 0
                )
                yield user, title, actual, len(neighbors), means[title] + offset

    def hit_rate(self, model: ReferenceModel, method: str) -> tuple[int, float | None]:
        supported = group_by_key(model.kept)
        seen = group_by_key(self.training)
        held_out = group_by_key(self.test)

        @cache
        def rank_titles(seed: str) -> list[tuple]:
            if method == "popular":
                return best(model.n_users, None)
            return find_neighbors(
                model.vectors, seed, cosine if method == "cosine" else math.dist, None
            )

        hits = []
        for user in supported.keys() & held_out.keys():
            seed = best({title: model.kept[user, title] for title in supported[user]})[
                0
            ][1]
            recommended = [
                title
                for _, title, _ in rank_titles(seed)[: len(seen[user]) + 5]
                if title not in seen[user]
            ][:5]
            hits.append(any(title in held_out[user] for title in recommended))
        return len(hits), fmean(hits) if hits else None

    def holdout_hit_rate(self):
        model = ReferenceModel(self.training, COSINE)
        return [
            (method, *self.hit_rate(model, method))
            for method in ("cosine", "euclidean", "popular")
        ]

    def tune_recommender(self):
        rows = [
            (
                rank,
                centered,
                metric,
                *self.hit_rate(
                    ReferenceModel(self.training, COSINE, centered, rank), metric
                ),
            )
            for rank, centered, metric in product(
                (5, 10, 20), (False, True), ("cosine", "euclidean")
            )
        ]
        best_row = min(rows, key=lambda row: (-(row[4] or 0), row[:3]))
        return [(*row, row is best_row) for row in rows]

    def preset_agreement(self):
        euclidean_vectors = self.model(EUCLIDEAN).vectors
        cosine_vectors = self.model(COSINE).vectors
        for title in euclidean_vectors.keys() & cosine_vectors.keys():
            euclidean_top = [
                hit[1] for hit in find_neighbors(euclidean_vectors, title, math.dist)
            ]
            cosine_top = [
                hit[1] for hit in find_neighbors(cosine_vectors, title, cosine)
            ]
            yield title, len(set(euclidean_top) & set(cosine_top)), next(
                iter(euclidean_top), None
            ), next(iter(cosine_top), None)

    def recommendation_exposure(self):
        model = self.model(COSINE)
        ranks = {
            (seed, title): rank
            for seed, rank, title, _ in find_all_neighbors(model.directed, cosine)
        }
        seeds_by_title = group_by_key((title, seed) for seed, title in ranks)
        for title in model.titles:
            seeds = seeds_by_title[title]
            n_first = sum(ranks[seed, title] == 1 for seed in seeds)
            n_mutual = sum((title, seed) in ranks for seed in seeds)
            yield title, model.n_users[title], len(seeds), n_first, n_mutual, sum(
                model.n_users[seed] for seed in seeds
            )

    def recommend_from_several_titles(self):
        model = self.model(EUCLIDEAN)
        for request in {
            request.request_id: request for request in self.table("title_list_requests")
        }.values():
            seeds = {
                matches[0][1]
                for text in request.query_texts or []
                if (matches := candidates(model.titles, text))
            }
            if seeds:
                centroid = np.mean([model.vectors[seed] for seed in seeds], axis=0)
                distances = {
                    title: math.dist(centroid, model.vectors[title])
                    for title in model.vectors.keys() - seeds
                }
                hits = best(
                    distances,
                    5 if request.top_n is None else max(request.top_n, 0),
                    descending=False,
                )
                yield from ((request.request_id, len(seeds), *hit) for hit in hits)

    def replay_requests(self):
        titles = dict(movie[:2] for movie in self.movies)
        valid_ratings = [row for row in self.ratings if is_finite(row.rating)]
        rating_times = group_by_key(
            ((row.user_id, titles.get(row.movie_id)), row.received_at)
            for row in valid_ratings
        )
        dated_requests = (
            (request.requested_at.date(), request) for request in self.requests
        )
        quarters = group_by_key(
            (day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1), request)
            for day, request in dated_requests
        )
        for day, requests in quarters.items():
            prior_ratings = [
                row for row in self.ratings if row.received_at.date() < day
            ]
            model = ReferenceModel(
                compute_mean_cells(self.movies, prior_ratings), EUCLIDEAN
            )
            for request, seed in (
                pair for pair in self.seeds(model) if pair[0] in requests
            ):
                for rank, title, score in find_neighbors(
                    model.vectors, seed, math.dist
                ):
                    times = rating_times[request.user_id, title]
                    outcome = (
                        "unrated"
                        if not times
                        else (
                            "seen"
                            if min(times) < request.requested_at
                            else "rated_later"
                        )
                    )
                    yield request[0], day, seed, rank, title, score, (
                        "visitor" if request.user_id is None else outcome
                    )

    def refreshed_lists(self) -> dict:
        def apply_changes(
            rows: list[tuple], feed: str, key_length: int, value_slice: slice
        ) -> list[tuple]:
            valid = [
                change
                for change in self.table(feed)
                if change.change_type in ("upsert", "delete")
            ]
            latest = {
                change[1 : 1 + key_length]: change
                for change in sorted(valid, key=lambda c: (c.changed_at, c.change_id))
            }
            upserts = [
                key + change[value_slice]
                for key, change in latest.items()
                if change.change_type == "upsert"
            ]
            return [row for row in rows if row[:key_length] not in latest] + upserts

        cells = compute_mean_cells(
            apply_changes(self.movies, "movie_changes", 1, slice(3, 5)),
            apply_changes(self.ratings, "rating_changes", 2, slice(4, 5)),
        )
        return {
            row[:2]: row[2]
            for row in find_all_neighbors(ReferenceModel(cells, COSINE).vectors, cosine)
        }

    def refresh_similar_titles(self):
        old = {row[:2]: row[2] for row in self.similar_titles_cosine()}
        new = self.refreshed_lists()
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                outcome = (
                    "inserted"
                    if key not in old
                    else "deleted" if key not in new else "replaced"
                )
                yield *key, outcome, old.get(key), new.get(key)


get_expected_results = cache(ExpectedResults)
