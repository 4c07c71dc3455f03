"""Detect credentials in text using regex patterns and a randomness score.

Two character-level Markov chains are trained on labelled strings, one on random keys and one on ordinary
identifiers. A long token is flagged as a secret if its likelihood is much higher under the first than the second.
Training and scanning use Spark expressions only.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sha2,
    shiftright,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
    zip_with,
)

from reelkin.llm.expressions import Detector, detect_spans, let, double_array_literal
from reelkin.llm.tables import sample_by_hash, text_or_empty

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""

PATTERN_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 1)) >= 6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Detector("hex", "[0-9a-f]{24,}"),
)

# Characters allowed in keys and identifiers. Markov states are ASCII codes, with a space as the start state.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
_START_CHAR = " "
_NUM_ASCII_CODES = 128
_SMOOTHING = 0.5

# Common source code words, so that the model recognises identifiers even if the corpus is all prose.
CODE_WORDS = """
abstract access account action adapter address api application array async attribute auth base binary block body
buffer build builder byte cache callback change check class client close code column command common component
config connection container content context controller convert count create current custom data database date
debug default delete description device directory display document download element enable encode engine entry
environment error event exception execute export factory field file filter find first format frame function
generate get global group handler header helper http image implementation import index info init input instance
interface internal item java json key label layout length level library line link list listener load local
logger main manager map max memory message method model module name network node number object offset open
option output package page parameter parse path policy position process project property provider proxy public
query queue read record reference register remove request resource response result row schema script search
select server service session set size source start state static status storage stream string style system
table target task template test text thread time timeout type update url user utils validate value version view
widget window worker wrapper write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random versus ordinary strings, in bits, for each ASCII bigram."""

    step_bits: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit the model on the bigram counts of all rows in ``samples(value, is_random)``.

        Rows with nulls and characters outside the token alphabet are dropped. Counts are smoothed, so a class
        without samples gets a uniform distribution. At most two tables of 67 by 66 counts are collected to the driver.
        """
        token = regexp_replace("value", f"[^{_TOKEN_CHARACTERS}]", "")
        bigrams = samples.select(
            col("is_random").cast("boolean"),
            explode(_bigram_indices(token)).alias("step"),
        )
        counts, totals = Counter(), Counter()
        for is_random, bigram, count in (
            bigrams.dropna().groupBy("is_random", "step").count().collect()
        ):
            counts[is_random, bigram] = count
            totals[is_random, bigram // _NUM_ASCII_CODES] += count

        def transition_prob(is_random: bool, bigram: int) -> float:
            total = totals[is_random, bigram // _NUM_ASCII_CODES] + _SMOOTHING * len(
                _ALPHABET
            )
            return (counts[is_random, bigram] + _SMOOTHING) / total

        return cls(
            tuple(
                round(
                    math.log2(
                        transition_prob(True, bigram) / transition_prob(False, bigram)
                    ),
                    3,
                )
                for bigram in range(_NUM_ASCII_CODES**2)
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token in bits. Positive values indicate a random string."""
        log_ratios = double_array_literal(self.step_bits)
        return aggregate(
            _bigram_indices(token),
            lit(0.0),
            lambda acc, bigram: acc + log_ratios[bigram],
        )

    def detector(
        self, min_length: int = 16, min_bits_per_character: float = 1.0
    ) -> Detector:
        """Build a detector of kind ``random`` for whole tokens that meet the length and mean score thresholds."""
        return Detector(
            "random",
            f"(?<![{_TOKEN_CHARACTERS}])[{_TOKEN_CHARACTERS}]{{{min_length},}}",
            lambda token: self.log_ratio(token)
            >= min_bits_per_character * length(token),
        )


def scan_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return ``(doc_id, spans)`` with the secrets in each row of ``documents(doc_id, text)``, without a shuffle.

    Spans are ``(kind, start, end)`` in code points, ordered by start and then by kind: ``assign``, ``access``, ``hex``,
    ``random``. Each kind is detected independently, so spans may overlap. A null or empty text has no spans. Rows
    are scanned independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    return documents.select(
        "doc_id",
        detect_spans(text_or_empty(), [*PATTERN_DETECTORS, model.detector()]).alias(
            "spans"
        ),
    )


def generate_training_samples(
    documents: DataFrame, max_texts: int = 400, n_keys: int = 2_000
) -> DataFrame:
    """Generate synthetic ``(value, is_random)`` training samples for an unlabelled corpus.

    Positive samples are ``n_keys`` digests in common key encodings. Negative samples are identifiers in common
    naming styles, built from :data:`CODE_WORDS` and the words of at most ``max_texts`` texts sampled by hash.
    """
    key_ids = documents.sparkSession.range(n_keys)
    digest = sha2(col("id").cast("string"), 256)
    base64_digest = base64(unhex(digest))
    alphanumeric = regexp_replace(base64_digest, "[+/]", "")
    keys = [
        digest,
        upper(digest),
        base64_digest,
        translate(base64_digest, "+/", "-_"),
        alphanumeric,
    ]
    keys += [upper(alphanumeric), lower(alphanumeric)]

    texts = sample_by_hash(documents, "text", max_texts)
    tokenized = texts.select(
        regexp_extract_all(lower("text"), lit(r"\b[a-z]{3,24}\b"), 0).alias("words")
    )
    word_bigrams = zip_with(
        "words", F.slice("words", 2, size("words")), lambda a, b: struct(a, b)
    )
    code_words = split(lit(" ".join(CODE_WORDS)), " ")
    sampled_words = (
        code_words[pmod(F.hash("id", lit(salt)), lit(len(CODE_WORDS)))]
        for salt in range(2)
    )
    word_pairs = tokenized.select(inline(word_bigrams)).union(
        documents.sparkSession.range(8 * n_keys).select(*sampled_words)
    )
    identifier = _synthetic_identifier(col("a"), col("b"))
    identifiers = (
        word_pairs.toDF("a", "b").dropna().distinct().select(identifier, lit(False))
    )
    return key_ids.select(
        explode(array(*keys)).alias("value"), lit(True).alias("is_random")
    ).union(identifiers)


def _synthetic_identifier(a: Column, b: Column) -> Column:
    """Build a name, path or serial number from two words, choosing the style by their hash."""
    digits = F.abs(shiftright(xxhash64(a, b), 1)).cast("string")
    styles = [
        concat(a, b),
        concat(a, initcap(b)),
        concat(initcap(a), initcap(b)),
        concat(initcap(a), initcap(b), right(digits, lit(2))),
        upper(concat(a, b)),
        upper(concat_ws("_", a, b)),
        concat_ws("_", a, b),
        concat_ws("-", a, b, right(digits, lit(4)), left(digits, lit(2))),
        concat_ws("/", a, right(digits, lit(4)), b, a),
        reverse(digits),
    ]
    return array(*styles)[pmod(F.hash(a, b), lit(len(styles)))]


def _bigram_indices(token: Column) -> Column:
    """Map each (previous, current) character pair of an ASCII token to its index in the flattened bigram table."""

    def to_indices(codes: Column) -> Column:
        return transform(
            F.slice(codes, 2, size(codes)),
            lambda code, i: codes[i] * _NUM_ASCII_CODES + code,
        )

    return let(
        transform(split(concat(lit(_START_CHAR), token), ""), F.ascii), to_indices
    )
