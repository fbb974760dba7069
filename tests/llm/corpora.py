"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """doc tag row line key size start seed bucket fingerprint payload suspect kept keep_id component_id verdict
    n_words n_tokens copies target name length sequence found license count _copy _rank""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words that are almost always unique to the seed, with a stop word at regular intervals."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        "the" if i % 7 == 3 else word for i, word in enumerate(random_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n\r\n"),
    (9003, "one"),
    (9004, "Two WORDS É\x00\x1c\U0001f600"),
    (9005, generate_text(9005, 70)),
    (9005, generate_text(9005, 70)),
    (9005, generate_text(9006, 60)),
    (None, generate_text(9007, 55)),
    (None, generate_text(9008, 65)),
    (-9009, generate_text(9009, 30_000)),
]


def make_corpus(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns that expose name collisions."""
    return (
        make_dataframe(spark, schema, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))
    )


def assert_rows_equal(actual_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert sorted((tuple(row) for row in actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
