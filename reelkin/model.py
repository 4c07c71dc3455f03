"""The fitted recommender model: fit once, save, and serve requests with fuzzy title matching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    struct,
    when,
)

from reelkin.functions.vectors import divide_by_scalar, weighted_sum
from reelkin.kernels.metrics import ALIASES, Metric, MetricLike, resolve_metric
from reelkin.operators.catalogue import Catalogue, index_titles, decode_ranked_lists
from reelkin.operators.cells import CELL_KEY, RatingMatrix, aggregate_cells
from reelkin.operators.embedding import Embedding
from reelkin.operators.matching import TitleMatcher, query_text
from reelkin.operators.neighbors import VectorIndex, join_seed_vectors
from reelkin.operators.ranking import add_group_row_numbers
from reelkin.operators.unseen import recommend_unseen_as_of_request
from reelkin.operators.whitening import WHITENED_METRICS, whiten
from reelkin.scratch import lasting_stages, stage, temporary_stages
from reelkin.settings import (
    EUCLIDEAN_PRESET,
    DEFAULT_TOP_N,
    MATCH_CUTOFF,
    ModelSettings,
)
from reelkin.sources.stored import publish, publish_all, read_published

ANSWER_COLUMNS = ["request_id", "seed_title", "rank", "title", "score"]
# Distance metrics that a request may specify. Their aliases are also accepted.
REQUEST_METRICS = ("euclidean", "manhattan", "chebyshev", "cosine")
_REJECT_COLUMNS = ["request_id", "query_text", "reason"]


class EmptyModelError(ValueError):
    """Raised when no ratings remain after the minimum support filter."""


class NoMatchError(ValueError):
    """Raised when no title in the model matches the query text."""


@dataclass(frozen=True)
class Recommendations:
    """Recommendation results: ``answers`` and ``rejects(request_id, query_text, reason)``.

    Single-request results also include ``candidates(query_text, rank, title, match_score)``, which show
    whether the intended movie was matched.
    """

    answers: DataFrame
    rejects: DataFrame
    candidates: DataFrame | None = None

    def publish(self, output_dir: str, **extra_tables: DataFrame) -> DataFrame:
        """Write ``recommendations``, ``rejects``, any ``candidates`` and extra tables; return the stored answers."""
        if self.candidates is not None:
            extra_tables["candidates"] = self.candidates
        return publish_all(
            output_dir,
            recommendations=self.answers,
            rejects=self.rejects,
            **extra_tables,
        )["recommendations"]


class _SearchSpace(NamedTuple):
    """The vectors, index and metric used for a nearest-neighbor search."""

    vectors: DataFrame
    index: VectorIndex
    metric: Metric


class Recommender:
    """A model holding latent vectors in ``titles(title_id, title, n_users, features)`` and its fit settings.

    Every ``metric`` argument accepts the name of a distance or similarity, a :class:`Metric`
    or a function of two vectors. It defaults to the metric in the settings.
    """

    def __init__(
        self, titles: DataFrame, settings: ModelSettings, singular_values: list[float]
    ) -> None:
        self.titles = titles
        self.settings = settings
        self.singular_values = singular_values
        self._indexed: dict[str | None, tuple[DataFrame, VectorIndex]] = {}

    @classmethod
    def fit(
        cls,
        movies: DataFrame,
        ratings: DataFrame,
        settings: ModelSettings = EUCLIDEAN_PRESET,
    ) -> Recommender:
        """Fit on ``movies(movie_id, title)`` and ``ratings(user_id, movie_id, rating)``."""
        with temporary_stages():
            catalogue = Catalogue.of(movies.select("movie_id", "title"))
            model = cls.from_cells(
                stage(aggregate_cells(catalogue.attach(ratings)).drop("n_ratings")),
                catalogue,
                settings,
            )
        if not model.width:
            raise EmptyModelError(
                f"no rating is left by a user with {settings.user_min}+ titles "
                f"of a title with {settings.title_min}+ raters"
            )
        return model

    @classmethod
    def from_cells(
        cls, cells: DataFrame, catalogue: Catalogue, settings: ModelSettings
    ) -> Recommender:
        """Fit on ``cells(user_id, title_id, rating)``; the model is empty if no title passes the support filter."""
        with temporary_stages():
            matrix = RatingMatrix.of(
                cells, settings.user_min, settings.title_min, reused=False
            )
            embedding = Embedding.of(matrix, settings.rank, settings.centered)
            titles = catalogue.decode(embedding.vectors).select(
                "title_id", "title", "n_users", "features"
            )
            with lasting_stages():
                return cls(stage(titles), settings, embedding.singular_values.tolist())

    def save(self, model_dir: str) -> None:
        """Write the indexed vectors and one row of parameters as a single table, so they update atomically."""
        parameters = self._one_row(
            settings=struct(
                *[
                    lit(value).alias(name)
                    for name, value in asdict(self.settings).items()
                ]
            ),
            singular_values=lit(self.singular_values).cast("array<double>"),
        )
        publish(
            index_titles(self.titles.drop("title_id")).unionByName(
                parameters, allowMissingColumns=True
            ),
            model_dir,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Recommender:
        """Load the latest model saved in ``model_dir``. Its ``title_id`` is the contiguous, zero-based title index."""
        model_df = read_published(spark, model_dir)
        settings, singular_values = (
            model_df.select("settings", "singular_values").dropna().first()
        )
        titles = model_df.select(
            col("item_idx").alias("title_id"), "title", "n_users", "features"
        ).dropna()
        return cls(titles, ModelSettings(**settings.asDict()), singular_values)

    @property
    def width(self) -> int:
        """The dimension of the latent vectors."""
        return len(self.singular_values)

    @cached_property
    def matcher(self) -> TitleMatcher:
        """The fuzzy matcher for this model's titles."""
        with lasting_stages():
            return TitleMatcher(self.titles)

    def shape(self) -> DataFrame:
        """Return one row with the number of titles and the vector dimension."""
        return self.titles.agg(
            count("*").alias("n_titles"), lit(self.width).alias("width")
        )

    def resolve(self, requests: DataFrame, cutoff: int = MATCH_CUTOFF) -> DataFrame:
        """Deduplicate requests and add the ``seed_id`` that best matches each ``query_text``, or null if none."""
        queries = requests.select("*", query_text())
        return stage(
            queries.join(self._seeds(queries, cutoff), "query", "left")
            .drop("query")
            .distinct()
        )

    def candidates(self, *texts: str) -> DataFrame:
        """Return ``(query_text, rank, title, match_score)`` for all fuzzy matches of each text, ranked best first."""
        queries = self._one_row(
            query_text=explode(array_distinct(lit(list(texts))))
        ).select("*", query_text())
        matches = (
            self.matcher.candidates(queries)
            .join(self.titles, "title_id")
            .select("query", "title", "match_score")
        )
        ranked = add_group_row_numbers(
            stage(matches), "query", [desc("match_score"), desc("title")], "rank"
        )
        rank = (col("rank") + 1).cast("int").alias("rank")
        return queries.join(ranked, "query").select(
            "query_text", rank, "title", "match_score"
        )

    def similar_titles(
        self, top_n: int = DEFAULT_TOP_N, metric: MetricLike | None = None
    ) -> DataFrame:
        """Return the nearest neighbors of every title in the model as ``(seed_title, rank, title, score)``."""
        space = self._space(metric)
        return decode_ranked_lists(
            space.index.nearest_others(space.metric, top_n), self.titles
        )

    def recommend(
        self,
        requests: DataFrame,
        top_n: int = DEFAULT_TOP_N,
        metric: MetricLike | None = None,
        cutoff: int = MATCH_CUTOFF,
    ) -> Recommendations:
        """Recommend titles for ``requests(request_id, query_text)``, searching each distinct seed only once."""
        space = self._space(metric)
        queries = requests.select("request_id", "query_text", query_text())
        seeds = self._seeds(queries, cutoff)
        distinct_requests = queries.distinct()
        seed_vectors = join_seed_vectors(
            seeds.select("seed_id").distinct(), space.vectors
        )
        neighbors = decode_ranked_lists(
            space.index.nearest(seed_vectors, space.metric, top_n, skip="seed_id"),
            self.titles,
            "seed_id",
        )
        answers = distinct_requests.join(seeds.join(neighbors, "seed_id"), "query")
        return _build_recommendations(
            answers,
            distinct_requests.join(seeds, "query", "left"),
            _match_failure_reason(),
        )

    def recommend_title(
        self, text: str, top_n: int = DEFAULT_TOP_N, metric: MetricLike | None = None
    ) -> Recommendations:
        """Recommend titles for one text, as request 0. Unlike the batch method, raise if no title matches."""
        request = self._one_row(request_id=lit(0).cast("bigint"), query_text=lit(text))
        result = self.recommend(request, top_n, metric)
        if not result.rejects.isEmpty():
            raise NoMatchError(f"no title resembles {text!r}")
        return replace(result, candidates=self.candidates(text))

    def recommend_lists(
        self, requests: DataFrame, metric: MetricLike | None = None
    ) -> Recommendations:
        """Recommend the titles nearest to the seed centroid of each of ``requests(request_id, query_texts, top_n)``.

        Answers are ``(request_id, n_seeds, rank, title, score)``. Seeds are deduplicated per request, and a null
        ``top_n`` defaults to five. Rejects have a row per unmatched text, and a row with a null ``query_text``
        per unanswered request.
        """
        space = self._space(metric)
        filled_requests = requests.fillna({"top_n": DEFAULT_TOP_N})
        resolved = self.resolve(
            filled_requests.select(
                "request_id", "top_n", explode_outer("query_texts").alias("query_text")
            )
        )
        seeds = stage(resolved.drop("query_text").dropna().distinct())
        vector_sum = weighted_sum("features", "1", self.width).alias("features")
        grouped_seeds = join_seed_vectors(seeds, space.vectors).groupBy(
            "request_id", "top_n"
        )
        centroids = grouped_seeds.agg(
            count("*").cast("int").alias("n_seeds"), vector_sum
        )
        centroids = centroids.withColumn(
            "features", divide_by_scalar("features", "n_seeds", self.width)
        )
        excluded_titles = seeds.select("request_id", col("seed_id").alias("title_id"))
        neighbors = space.index.nearest_unseen(
            centroids, space.metric, col("top_n"), excluded_titles
        )
        answers = neighbors.join(self.titles, "title_id").select(
            "request_id", "n_seeds", "rank", "title", "score"
        )

        reject_reason = when(count("seed_id") == 0, "no_seed").when(
            F.max("top_n") < 1, "bad_top_n"
        )
        unanswered = resolved.groupBy("request_id").agg(
            lit(None).cast("string"), reject_reason
        )
        unmatched = (
            resolved.dropna(subset="query_text")
            .withColumn("reason", _match_failure_reason())
            .select(_REJECT_COLUMNS)
        )
        return Recommendations(
            answers, unmatched.union(unanswered).dropna(subset="reason")
        )

    def recommend_titles(
        self, texts: Sequence[str], top_n: int = DEFAULT_TOP_N
    ) -> Recommendations:
        """Recommend titles for one list of texts, as request 0. Unlike the batch method, raise if none matches."""
        texts_col = lit(list(texts)).cast("array<string>")
        request = self._one_row(
            request_id=lit(0).cast("bigint"), query_texts=texts_col, top_n=lit(top_n)
        )
        result = self.recommend_lists(request)
        if not result.rejects.filter(col("reason") == "no_seed").isEmpty():
            raise NoMatchError(f"no title resembles any of {list(texts)!r}")
        return replace(result, candidates=self.candidates(*texts))

    def recommend_as_asked(self, requests: DataFrame) -> Recommendations:
        """Recommend titles using each request's ``top_n`` and ``metric``; nulls default to five and Euclidean."""
        resolved = self.resolve(
            requests.select("request_id", "query_text", "top_n", "metric")
            .fillna({"top_n": DEFAULT_TOP_N, "metric": "euclidean"})
            .replace(ALIASES, subset=["metric"])
        )
        reject_reason = (
            _match_failure_reason()
            .when(~col("metric").isin(*REQUEST_METRICS), "unknown_metric")
            .when(col("top_n") < 1, "bad_top_n")
        )
        space = self._space("euclidean")
        search_keys = ["seed_id", "metric", "top_n"]
        seeds = stage(
            join_seed_vectors(
                resolved.filter(reject_reason.isNull()).select(search_keys).distinct(),
                space.vectors,
            )
        )
        neighbors_per_metric = [
            space.index.nearest(
                seeds.filter(col("metric") == name), name, col("top_n"), skip="seed_id"
            )
            for name in REQUEST_METRICS
        ]
        neighbors = stage(
            decode_ranked_lists(
                reduce(DataFrame.unionByName, neighbors_per_metric),
                self.titles,
                *search_keys,
            )
        )
        return _build_recommendations(
            resolved.join(neighbors, search_keys), resolved, reject_reason
        )

    def recommend_unseen(
        self, requests: DataFrame, history: DataFrame, top_n: int = DEFAULT_TOP_N
    ) -> Recommendations:
        """Recommend titles, excluding those that the request's ``user_id`` rated before ``requested_at``.

        ``history(user_id, title, received_at)`` holds the rating rows that count as seen.
        """
        resolved = self.resolve(
            requests.select("request_id", "user_id", "query_text", "requested_at")
        )
        matched_requests = resolved.dropna(subset="seed_id").drop("query_text")
        first_seen = (
            history.join(
                stage(matched_requests.select("user_id").distinct()),
                "user_id",
                "left_semi",
            )
            .join(self.titles, "title")
            .groupBy(CELL_KEY)
            .agg(F.min("received_at").alias("first_at"))
        )
        answers = recommend_unseen_as_of_request(
            matched_requests, stage(first_seen), *self._space(None), top_n
        )
        return _build_recommendations(
            decode_ranked_lists(answers, self.titles, "request_id"),
            resolved,
            _match_failure_reason(),
        )

    def _seeds(self, queries: DataFrame, cutoff: int) -> DataFrame:
        return stage(
            self.matcher.best(queries, cutoff).select(
                "query", col("title_id").alias("seed_id")
            )
        )

    def _space(self, metric: MetricLike | None) -> _SearchSpace:
        metric = self.settings.metric if metric is None else metric
        whitening = metric if metric in WHITENED_METRICS else None
        search_metric = resolve_metric("euclidean" if whitening else metric)
        if whitening not in self._indexed:
            with lasting_stages():
                vectors = (
                    stage(whiten(self.titles, self.width, whitening))
                    if whitening
                    else self.titles
                )
            self._indexed[whitening] = vectors, VectorIndex(vectors)
        return _SearchSpace(*self._indexed[whitening], search_metric)

    def _one_row(self, **columns: Column) -> DataFrame:
        return (
            self.titles.sparkSession.range(1, numPartitions=1)
            .withColumns(columns)
            .drop("id")
        )


def _match_failure_reason() -> Column:
    return when(query_text() == "", "empty_text").when(
        col("seed_id").isNull(), "no_match"
    )


def _build_recommendations(
    answers: DataFrame, resolved: DataFrame, reject_reason: Column
) -> Recommendations:
    rejects = (
        resolved.withColumn("reason", reject_reason)
        .select(_REJECT_COLUMNS)
        .dropna(subset="reason")
    )
    return Recommendations(answers.select(ANSWER_COLUMNS), rejects)
