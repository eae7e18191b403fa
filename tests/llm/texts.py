"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.rows import make_df

_SYLLABLES = "ba ko mi ten ru sha vo el dan pi qua zor".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate one line of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return make_df("doc_id bigint, text string", rows)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a dummy column for each space-separated name, to test collisions with an operator's own columns."""
    return df.withColumns({name: F.lit("junk") for name in column_names.split()})


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\n"),
    (-4, "?!… 123"),
    (-5, "One"),
    (-6, "ÉCOLE Straße ΣΊΣΥΦΟΣ 東京 😀 a\x00b İ\u00a0x\u2028y e\u0301"),
    (-7, generate_text("repeated", 30)),
    (-7, generate_text("repeated", 30)),
    (None, generate_text("nameless", 30)),
    (1 << 62, generate_text("long", 80_000)),
]
"""Nulls, blanks, unusual characters, a duplicate row and one very long line."""
