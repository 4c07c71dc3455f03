"""Detect and redact personally identifiable information (PII) and the terms that could reveal it after masking.

Protected entities are email addresses, IP addresses, card numbers and phone numbers, detected by regex.
Following Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a
term t discloses the fraction PMI(c; t) / IC(c) of the information in an entity c, with probabilities estimated over
all documents. A term that reaches the disclosure threshold is generalised to its stem if that is safe, and
otherwise removed. The implementation uses only Spark expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    forall,
    greatest,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from reelkin.llm.expressions import (
    SPANS_SCHEMA,
    Detector,
    slice_utf32,
    detect_spans,
    merge_span_arrays,
    let,
    matches,
    prefix_scan,
    encode_utf32,
)
from reelkin.llm.tables import text_digest, text_or_empty, row_as_struct
from reelkin.scratch import stage, staged

GENERALISED, REMOVED = "generalised", "removed"
STEM_LENGTH, STEM_MARK = 3, "*"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and passes the Luhn check."""
    weighted_digits = transform(
        split(reverse(_extract_digits(match)), ""),
        lambda digit, i: digit.cast("int") * (1 + i % 2),
    )
    checksum = aggregate(
        weighted_digits,
        lit(0),
        lambda acc, value: acc + when(value > 9, value - 9).otherwise(value),
    )
    return when(
        length(_extract_digits(match)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


# Lookbehinds and possessive quantifiers do not change the matches. They keep matching linear and avoid stack
# overflows on long inputs.
ENTITY_DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
        hint="+",
    ),
)
# The patterns above merge adjacent numbers into one match that fails validation. These find them by common formats.
EMBEDDED_ENTITY_DETECTORS = (
    Detector(
        "card",
        r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
        _is_card_number,
    ),
    Detector(
        "phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
        hint="+",
    ),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """The entities to protect and the disclosure threshold for terms.

    A term-entity pair counts only if it occurs in at least ``min_texts`` distinct texts, because within a single
    text every rare word appears to identify every entity. Add a :class:`Detector` to protect other entities, such
    as a list of names.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    detectors: Sequence[Detector] = ENTITY_DETECTORS


def find_personal_data(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``(doc_id, spans)`` with the PII spans for each row of ``documents(doc_id, text)``.

    Spans are ``(kind, start, end)`` in code points, ordered by start and then by detector. Each entity kind is
    detected independently, so spans may overlap. Terms that disclose an entity in the same text are added as
    ``generalised`` or ``removed``, so a text without entities, including a null or empty one, has no spans. An
    entity present in every row has zero information content. Null and duplicate ids pass through unchanged.
    Duplicate rows count towards probabilities, but as a single text for ``min_texts``. Other columns are ignored.
    """
    doc_digests = documents.select("doc_id", text_digest().alias("digest"))
    docs_with_spans = doc_digests.join(
        _spans_by_text(documents, policy), "digest", "left"
    )
    return docs_with_spans.select(
        "doc_id", coalesce("spans", array().cast(SPANS_SCHEMA)).alias("spans")
    )


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact the spans found by :func:`find_personal_data` in ``text``, preserving all rows and columns.

    An entity is replaced by its kind (``[EMAIL]``), a generalised term by its stem (``car*``), and any other
    disclosing term by ``[REMOVED]``. Overlapping spans get a single replacement. A null text stays null. Rows
    without entities are not shuffled.
    """
    scanned = documents.select("text", row_as_struct(documents), _entity_spans(policy))
    pii_docs = scanned.filter(size("entities") > 0).withColumn("digest", text_digest())
    docs_with_spans = pii_docs.join(_spans_by_text(documents, policy), "digest")
    redacted = docs_with_spans.select(
        col("row").withField("text", _redact_spans(col("text"), col("spans")))
    )
    return (
        scanned.filter(size("entities") == 0)
        .select("row")
        .union(redacted)
        .select("row.*")
    )


def _entity_spans(policy: DisclosurePolicy) -> Column:
    """Detect entity spans in ``text``. The ``explode`` blocks predicate pushdown, so the regexes run only once."""
    return explode(array(detect_spans(text_or_empty(), policy.detectors))).alias(
        "entities"
    )


@staged
def _spans_by_text(documents: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``(digest, spans)`` for each distinct text that contains an entity."""
    texts = documents.select(text_or_empty().alias("text"))
    scanned = texts.select("text", _entity_spans(policy))
    deduplicated = (
        scanned.filter(size("entities") > 0)
        .groupBy("text", "entities")
        .agg(count("*").alias("copies"))
    )
    pii_texts = stage(deduplicated.withColumn("digest", text_digest()))

    disclosing_terms = stage(_find_disclosing_terms(texts, pii_texts, policy))
    affected_texts = pii_texts.join(
        disclosing_terms.select("digest").distinct(), "digest"
    )
    words = affected_texts.select(
        "digest", inline(matches(col("text"), _TERM_PATTERN))
    ).withColumn("term", lower("value"))
    term_spans = words.join(disclosing_terms, ["digest", "term"]).groupBy("digest")
    term_spans = term_spans.agg(
        collect_list(struct("kind", "start", "end")).alias("terms")
    )

    def drop_covered_terms(spans: Column) -> Column:
        def should_keep(span: Column, max_end: Column) -> Column:
            return ~span["kind"].isin(GENERALISED, REMOVED) | (span["end"] > max_end)

        return let(
            _running_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(span, max_ends[i])
            ),
        )

    merged_spans = let(
        merge_span_arrays(col("entities"), col("terms")), drop_covered_terms
    )
    spans = when(isnull("terms"), col("entities")).otherwise(merged_spans)
    return pii_texts.join(term_spans, "digest", "left").select(
        "digest", spans.alias("spans")
    )


def _entity_mentions(pii_texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``(digest, copies, entity, entity_rows)`` for entities found in at least ``min_texts`` texts.

    Entities that occur in exactly the same texts have identical statistics and share one ``entity`` key. This limits
    join fan-out: a list of a thousand addresses is joined to its text's terms once, not a thousand times.
    """

    def extract_values(utf32: Column) -> Column:
        return transform(
            "entities",
            lambda span: lower(slice_utf32(utf32, span["start"], span["end"])),
        )

    value = explode(array_distinct(let(encode_utf32(col("text")), extract_values)))
    mentions = pii_texts.select("digest", "copies", value.alias("value"))
    entity_key = bit_xor(xxhash64("digest")).alias("entity")
    entities = mentions.groupBy("value").agg(
        entity_key, F.sum("copies").alias("entity_rows"), count("*").alias("texts")
    )
    frequent_entities = stage(entities.filter(col("texts") >= policy.min_texts))
    return stage(
        mentions.join(frequent_entities, "value")
        .select("digest", "copies", "entity", "entity_rows")
        .distinct()
    )


def _find_disclosing_terms(
    texts: DataFrame, pii_texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``(digest, term, kind)`` for terms that reach the disclosure threshold for an entity in the same text."""
    information_content = log(texts.count() / col("entity_rows"))

    def discloses(cooccurrence_col: str) -> Column:
        pmi = information_content + log(col(cooccurrence_col) / col("term_rows"))
        return (information_content > 0) & (
            pmi >= policy.max_disclosure * information_content
        )

    # A term in fewer than min_texts rows cannot be part of a pair that meets the minimum support.
    frequencies = (
        texts.select(_explode_terms_and_stems())
        .groupBy("term")
        .agg(count("*").alias("term_rows"))
    )
    frequencies = stage(frequencies.filter(col("term_rows") >= policy.min_texts))
    mentions = _entity_mentions(pii_texts, policy)
    text_terms = pii_texts.join(mentions, "digest", "left_semi").select(
        "digest", _explode_terms_and_stems()
    )

    # Prune by the PMI upper bound: most terms are too common to disclose an entity even if they occur in all its rows.
    candidate_pairs = stage(
        text_terms.join(frequencies, "term")
        .join(mentions, "digest")
        .filter(discloses("entity_rows"))
    )
    cooccurrences = candidate_pairs.groupBy(
        "entity", "entity_rows", "term", "term_rows"
    ).agg(F.sum("copies").alias("shared_rows"), count("*").alias("texts"))
    risky_pairs = stage(
        cooccurrences.filter(
            (col("texts") >= policy.min_texts) & discloses("shared_rows")
        )
    )

    risky_terms = stage(
        candidate_pairs.join(risky_pairs, ["entity", "term"])
        .select("digest", "term")
        .distinct()
    )
    risky_stems = risky_terms.select(
        "digest", col("term").alias("stem"), lit(True).alias("stem_is_risky")
    )
    words = risky_terms.filter(~col("term").endswith(STEM_MARK)).withColumn(
        "stem", _stem(col("term"))
    )
    can_generalise = isnull("stem_is_risky") & (length("term") > STEM_LENGTH)
    words_with_stem_risk = words.join(risky_stems, ["digest", "stem"], "left")
    return words_with_stem_risk.select(
        "digest",
        "term",
        when(can_generalise, GENERALISED).otherwise(REMOVED).alias("kind"),
    )


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, STEM_LENGTH), lit(STEM_MARK))


def _explode_terms_and_stems() -> Column:
    """Explode ``text`` into one ``term`` row per distinct lowercased word and per distinct stem."""
    words = array_distinct(regexp_extract_all("text", lit(_TERM_PATTERN), 0))
    terms_and_stems = let(
        transform(words, lower),
        lambda terms: array_union(terms, transform(terms, _stem)),
    )
    return explode(terms_and_stems).alias("term")


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each sorted span, followed by the overall maximum."""
    return concat(array(lit(0)), prefix_scan(spans["end"], greatest))


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact(utf32: Column, max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            replacement = when(
                span["kind"] == GENERALISED,
                _stem(slice_utf32(utf32, span["start"], span["end"])),
            ).otherwise(tag)
            return when(
                span["start"] >= max_ends[i],
                concat(slice_utf32(utf32, max_ends[i], span["start"]), replacement),
            )

        suffix = slice_utf32(utf32, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    return let(
        encode_utf32(text),
        lambda utf32: let(
            _running_max_ends(spans), lambda max_ends: redact(utf32, max_ends)
        ),
    )
