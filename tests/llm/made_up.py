"""Synthetic text data for tests. All words, addresses, numbers and credentials here are fictitious."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelkin.operators.tallies import create_report_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "aa": "ka lu mi no ra ti ve so pa".split(),
    "bb": "sch ung eit ber ach zu ö pf".split(),
    "cc": "да но ми ка ро ст ия ль".split(),
}

# Names of the intermediate columns that the operators use internally.
_CONFLICTING_COLUMNS = """
row digest node copies cell class_id component links block label_ tier spans entities term matches score draw
rank kind segment parts host path rule verdict sequence_id load home linked head_id tokens
""".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return (
        create_report_df(spark, list(rows), schema)
        .repartition(3)
        .withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))
    )


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, language: str = "aa") -> str:
    """Generate a text of `count` random words in a synthetic language."""
    return " ".join(words(rng, count, language))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def find_component_ids(ids: list, adjacency: list[set[int]]) -> list:
    """Return the minimum ID in each node's connected component. `adjacency` refers to nodes by their index in `ids`."""
    labels = list(ids)
    while True:
        new_labels = [
            min([labels[i], *(labels[j] for j in neighbors)])
            for i, neighbors in enumerate(adjacency)
        ]
        if new_labels == labels:
            return labels
        labels = new_labels
