"""Synthetic text for the corpus tests."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "key",
    "size",
    "digest",
    "offset",
    "position",
    "statistics",
    "new",
    "_salt",
    "_place",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random sentences that share no word 5-grams with text from other seeds."""
    rng = random.Random(seed)
    syllables = ["ka", "to", "mir", "en", "sul", "o"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", "", ",", ".", ".\n"])
        for word in words
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def add_conflicting_columns(df):
    """Add each of the ``CONFLICTING_COLUMNS`` missing from ``df``, using the column name as its value."""
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )
