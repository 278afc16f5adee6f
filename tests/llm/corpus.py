"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string"
WORDS = [
    "".join(syllables)
    for syllables in product(
        ["ba", "ko", "mi", "su", "te", "lo", "ré", "vü", "da", "ne"], repeat=3
    )
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "digest size family cell tokens words line line_no lines place document key label fold score features f value "
    "start end path rows bytes part shard slot kept n_words leaks contaminated evidence pii_spans piece_ids "
    "decoded_text n_removed_lines component_id quality_score toxicity_score x y a.b"
).split()


def generate_text(seed: object, length: int) -> str:
    """Generate a single line of ``length`` random words, grouped into sentences."""
    rng = random.Random(str(seed))
    words = rng.choices(WORDS, k=length)
    return " ".join(
        word + "." * (i % 9 == 8 or i == length - 1) for i, word in enumerate(words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word insertions, deletions or substitutions to the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.choice((0, 1, 1))] = rng.choices(
            WORDS, k=rng.choice((0, 1, 1))
        )
    return " ".join(words)


LONG_TEXT = generate_text("long", 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, generate_text(4, 30)),
    (4, generate_text(4, 30)),
    (5, generate_text(4, 30)),
    (6, generate_text(6, 30)),
    (6, generate_text("other", 30)),
    (None, generate_text("unnamed", 30)),
    (None, None),
    (-7, "\0 😀 İẞ x y"),
    (2**62, LONG_TEXT),
]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
