"""Compare secret and PII detection with reference regular expressions. All credentials and people are fictitious."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit, size

from reelkin.llm import jobs
from reelkin.llm.personal_data import find_personal_data, sanitise
from reelkin.llm.secret_scan import (
    RandomnessModel,
    scan_secrets,
    generate_training_samples,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import generate_text, table


def digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def passes_luhn(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
ENTITY_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def find_expected_spans(text, patterns):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(spans_df):
    return {
        row.doc_id: [tuple(span) for span in row.spans] for row in spans_df.collect()
    }


def generate_random_texts(fragments):
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(600)
    ] + [None, ""]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    documents_df = table(
        spark, [(doc_id, generate_text(rng, 300)) for doc_id in range(30)] + [(0, None)]
    )
    return RandomnessModel.fit(generate_training_samples(documents_df))


def test_secret_spans_match_reference_regexes(spark, model):
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "ſecret",
        ": ",
        *"=\"' \n🌙é",
        "abc",
        "a1b2c3",
    ]
    texts = generate_random_texts(
        [*fragments, "AKIA", "EXAMPLE123", "0123456789abcdef", "token=", "secret='"]
    )
    texts += ["x" * 500_000 + " token=abcdef", "token=abcdef " * 20_000]
    spans_by_id = collect_spans_by_id(
        scan_secrets(table(spark, enumerate(texts)), model)
    )
    for doc_id, text in enumerate(texts):
        assert [
            span for span in spans_by_id[doc_id] if span[0] != "random"
        ] == find_expected_spans(text, SECRET_PATTERNS)


def test_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.hexdigits[:16],
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 48)))
        for alphabet in alphabets * 100
    ]
    identifiers = [
        "numberOfRetriesRemaining",
        "DEFAULT_SOCKET_BACKLOG",
        "src/main/resources/logging",
        "1234567890123456",
    ]
    identifiers += [
        "internationalization",
        "annual-report-2024-final",
        "compute_rolling_average",
        "ShoppingBasketRepository",
    ]
    identifiers += [generate_text(rng, 6).replace(" ", "_") for _ in range(100)]
    spans_by_id = collect_spans_by_id(
        scan_secrets(
            table(spark, enumerate(f"é {value}." for value in keys + identifiers)),
            model,
        )
    )
    flagged = [
        ("random", 2, 2 + len(value)) in spans_by_id[doc_id]
        for doc_id, value in enumerate(keys + identifiers)
    ]
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys)
    assert not any(flagged[len(keys) :])


def test_log_ratio_matches_smoothed_markov_chains(spark):
    samples = [
        ("ab", True),
        ("ab", True),
        ("a é c", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = RandomnessModel.fit(
        table(spark, samples, "value string, is_random boolean")
    )
    expected = math.log2((2.5 / 35) ** 2 / (1.5 / 34 * 0.5 / 34))
    assert spark.range(1).select(model.log_ratio(lit("ab"))).first()[
        0
    ] == pytest.approx(expected, abs=0.002)


def test_entity_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "b_",
        "@",
        ".",
        "x.org",
        "+",
        "+1 ",
        "(555)",
        "-",
        " ",
        "🌙",
        "1",
        "0.",
        "255.",
        "256",
        "007",
        "\n",
    ]
    texts = generate_random_texts(
        [*fragments, "4111 1111 1111 1111", "192.0.2.1", "555-0100", "a@b.c"]
    )
    expected = {
        doc_id: find_expected_spans(text, ENTITY_PATTERNS)
        for doc_id, text in enumerate(texts)
    }
    assert {span[0] for spans in expected.values() for span in spans} == set(
        ENTITY_PATTERNS
    )
    long_texts = {
        -1: "@" + "a" * 500_000 + " a@b.c",
        -2: "1 " * 200_000,
        -3: "a@b" + ".c" * 100_000,
    }
    expected |= {-1: [("email", 500_002, 500_007)], -2: [], -3: [("email", 0, 200_003)]}
    spans_by_id = collect_spans_by_id(
        find_personal_data(table(spark, [*enumerate(texts), *long_texts.items()]))
    )
    assert {
        doc_id: [span for span in spans if span[0] in ENTITY_PATTERNS]
        for doc_id, spans in spans_by_id.items()
    } == expected


@pytest.fixture(scope="module")
def biographies():
    rng = random.Random(3)
    texts = [
        f"The Zyxwarden and cartographer {generate_text(rng, 8)} is ann@example.org in town"
        for _ in range(5)
    ]
    texts += [
        f"The cart {generate_text(rng, 30)} is in town and near" for _ in range(200)
    ]
    return texts + ["A lone Qwopper: 192.0.2.1"] * 4


def test_quasi_identifiers_match_reference_pmi(spark, biographies):
    term_sets = [set(re.findall(r"[^\W_]+", text.lower())) for text in biographies]
    doc_freq, cooccurrences = (
        Counter(term for doc_terms in docs for term in doc_terms)
        for docs in (term_sets, term_sets[:5])
    )
    information_content = math.log(len(term_sets) / 5)
    risky_terms = {
        t
        for t, n in cooccurrences.items()
        if n >= 2
        and math.log(n / doc_freq[t]) + information_content >= 0.9 * information_content
    }
    spans_by_id = collect_spans_by_id(
        find_personal_data(table(spark, enumerate(biographies)))
    )
    flagged_terms = {
        biographies[0][start:end].lower()
        for kind, start, end in spans_by_id[0]
        if kind not in ENTITY_PATTERNS
    }
    assert (
        flagged_terms
        == risky_terms - {"ann", "example", "org"}
        == {"zyxwarden", "cartographer"}
    )


def test_sanitise_generalises_and_redacts_pii_and_preserves_clean_texts(
    spark, biographies
):
    overlapping = "\ufeff🌙 +411111111117 and 192.0.2.1\ufeff"
    rows = [
        *enumerate(biographies),
        (-1, None),
        (-2, ""),
        (None, overlapping),
        (None, overlapping),
    ]
    documents_df = table(spark, rows)
    sanitised_df = sanitise(documents_df)
    assert sanitised_df.columns == documents_df.columns

    def redact(text):
        replacements = {
            "Zyxwarden": "[REMOVED]",
            "cartographer": "car*",
            "ann@example.org": "[EMAIL]",
        }
        replacements |= {"192.0.2.1": "[IP]", "+411111111117": "[PHONE]"}
        return text and re.sub(
            "|".join(map(re.escape, replacements)),
            lambda match: replacements[match[0]],
            text,
        )

    assert_same_rows(
        sanitised_df.select("doc_id", "text"),
        [(doc_id, redact(text)) for doc_id, text in rows],
    )


def test_finds_pii_in_long_near_duplicate_email_lists(spark, biographies):
    email_list = " ".join(f"nick{i} user{i}@example.net" for i in range(8_000))
    spans_df = find_personal_data(
        table(
            spark,
            [*enumerate(biographies), (-1, email_list), (-2, f"{email_list} and more")],
        )
    )
    assert Counter(span[0] for span in collect_spans_by_id(spans_df)[-1]) == {
        "email": 8_000,
        "removed": 8_000,
    }


def test_empty_tables(spark):
    empty_df = table(spark, [])
    assert find_personal_data(empty_df).isEmpty()
    assert scan_secrets(
        empty_df, RandomnessModel.fit(generate_training_samples(empty_df))
    ).isEmpty()


def test_secret_scan_preserves_null_and_duplicate_ids_without_python_udfs(spark, model):
    spans_df = scan_secrets(
        table(spark, [(None, "token=abcdef"), (1, None), (1, None)]), model
    )
    assert_same_rows(
        spans_df.select("doc_id", size("spans")), [(None, 1), (1, 0), (1, 0)]
    )
    assert not re.search(
        "Python|Pandas|InArrow",
        spans_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize(
    ("job", "kinds"),
    [
        (jobs.document_secrets, SECRET_PATTERNS),
        (jobs.document_personal_data, ENTITY_PATTERNS),
    ],
)
def test_job_reports_match_reference(spark, sample_dir, job, kinds):
    def build_expected_row(doc_id, text):
        spans = find_expected_spans(text, kinds)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in kinds),
            digest,
        )

    rows = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    assert_same_rows(
        job(spark, sample_dir).drop("spans"), [build_expected_row(*row) for row in rows]
    )
