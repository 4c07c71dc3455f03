"""Allow or block URLs by the longest matching rule, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path. Its weights are embedded
as an array literal, so scoring a URL uses Spark expressions only.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from reelkin.llm.expressions import let, double_array_literal, positions, encode_utf32
from reelkin.scratch import stage, temporary_stages

ALLOW, BLOCK = "allow", "block"

_NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return _lower_ascii(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hashed feature and an intercept."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        n_features: int = 1 << 15,
        reg_param: float = 1e-4,
        sample_rows: int = 100_000,
    ) -> UrlModel:
        """Train on at most ``sample_rows`` distinct rows of ``labelled_urls(url, blocked)``, sampled by hash.

        Rows with nulls are dropped. With no rows the model blocks nothing, and with a single class it always
        predicts that class.
        """
        examples = (
            labelled_urls.select("url", col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
        )
        sample = examples.orderBy(xxhash64("url", "label")).limit(sample_rows)
        with temporary_stages():
            train_df = stage(
                sample.select(
                    _ngram_hashes(
                        extract_host(col("url")), extract_path(col("url"))
                    ).alias("grams"),
                    "label",
                )
            )
            if train_df.isEmpty():
                return cls((0.0,), 0.0)
            pipeline_stages = [
                HashingTF(
                    numFeatures=n_features,
                    binary=True,
                    inputCol="grams",
                    outputCol="present",
                ),
                Normalizer(inputCol="present", outputCol="features"),
                LogisticRegression(
                    regParam=reg_param,
                    standardization=False,
                    family="binomial",
                    tol=1e-4,
                ),
            ]
            lr_model = Pipeline(stages=pipeline_stages).fit(train_df).stages[-1]
        return cls(
            tuple(lr_model.coefficients.toArray().round(5).tolist()), lr_model.intercept
        )

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked. Feature indices match ``HashingTF`` in training."""
        weights = double_array_literal(self.weights)

        def margin(indices: Column) -> Column:
            weight_sum = aggregate(
                indices, lit(0.0), lambda acc, index: acc + weights[index]
            )
            return self.intercept + weight_sum / sqrt(greatest(size(indices), lit(1)))

        feature_indices = transform(
            _ngram_hashes(host, path),
            lambda ngram: pmod(F.hash(ngram), lit(len(self.weights))),
        )
        return 1 / (1 + exp(-let(array_distinct(feature_indices), margin)))


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, block_probability)`` for each row of ``pages(page_id, url)``.

    A row of ``rules(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence, with ties broken by block over allow and then by the longer host. If no rule
    matches, a URL is blocked when the model's probability exceeds ``threshold``. Rules are applied with a join, so
    there is no limit on their number.

    A null URL, or one without ``://``, has an empty host and path. A null rule path is treated as empty, and rules
    with a null host or verdict are dropped. Null and duplicate ids pass through. Other columns are ignored.
    """
    parsed_urls = stage(
        pages.select(
            "page_id",
            extract_host(col("url")).alias("host"),
            extract_path(col("url")).alias("path"),
        )
    )
    matching_rules = F.filter(
        "rules", lambda rule: col("path").startswith(rule["path"])
    )
    scored = parsed_urls.join(
        _rules_by_host(parsed_urls, rules), "host", "left"
    ).withColumns(
        {
            "winner": array_max(matching_rules),
            "block_probability": model.block_probability(col("host"), col("path")),
        }
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    rule = concat("winner.host", "winner.path")
    verdict = coalesce("winner.verdict", model_verdict)
    return scored.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        verdict.alias("verdict"),
        "block_probability",
    )


def _rules_by_host(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(host, rules)`` with the rules for each host and its parent domains, as structs that sort by precedence."""
    rules = rules.select(_lower_ascii(col("host")).alias("host"), "path", "verdict")
    rules = rules.fillna({"path": ""}).dropna().distinct()
    precedence = (
        F.length(concat("host", "path")),
        col("verdict") == BLOCK,
        F.length("host"),
    )
    domain_rules = rules.select(
        "host", struct(*precedence, "host", "path", "verdict")
    ).toDF("domain", "rule")

    max_depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    suffixes = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    domains = (
        parsed_urls.select("host")
        .distinct()
        .select("host", explode(array_distinct(suffixes)).alias("domain"))
    )
    return stage(
        domains.join(domain_rules, "domain")
        .groupBy("host")
        .agg(collect_list("rule").alias("rules"))
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Hash the character n-grams of the host and path, giving each part boundary markers and its own salt."""

    def hash_part(salt: int, utf32: Column) -> Column:
        def hash_ngrams(length: int) -> Column:
            starts = positions((F.length(utf32) / 4).cast("int") - length + 1)
            return transform(
                starts,
                lambda start: xxhash64(
                    lit(salt), utf32.substr(4 * start + 1, lit(4 * length))
                ),
            )

        return concat(*map(hash_ngrams, _NGRAM_LENGTHS))

    host = encode_utf32(concat(lit("."), host, lit("/")))
    path = encode_utf32(concat(lower(path), lit("/")))
    return concat(
        let(host, lambda utf32: hash_part(0, utf32)),
        let(path, lambda utf32: hash_part(1, utf32)),
    )
