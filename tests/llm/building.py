"""Build small test corpora. All text is synthetic."""

import random
import string

from coinloom.sources.tables import literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names the operators use for output and intermediate columns.
CLASHING_NAMES = (
    *(
        "row",
        "_salt",
        "_pieces",
        "count",
        "words",
        "host",
        "line",
        "digest",
        "removed",
        "items",
    ),
    *(
        "owner",
        "group",
        "size",
        "pattern",
        "draw",
        "bucket",
        "copies",
        "copy",
        "guess",
        "margin",
    ),
    *(
        "rejected",
        "held_out",
        "score",
        "secrets",
        "length",
        "item",
        "ids",
        "offset",
        "token",
    ),
    *("address", "rule", "verdict", "label", "N_WORDS", "odd.name"),
)


def generate_text(
    num_words: int, seed: object, alphabet: str = string.ascii_lowercase[6:]
) -> str:
    """Generate random words, twelve per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def generate_language_text(language: str, num_words: int, seed: object) -> str:
    """Generate text in a synthetic language whose vocabulary is seeded only by its name."""
    vocabulary = generate_text(300, language).split()
    return " ".join(random.Random(f"{language}{seed}").choices(vocabulary, k=num_words))


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " two\twords\n",
    "no\xa0break\u2028here \x85 \x1c İİ ẞ ΣΑΣ e\u0301 \u0301x",
    "😀 wide 😀 wide 😀 wide 😀",
    "a a a a a a a a",
    "it's <|endoftext|> \x01 \x00 a\x01 12,5% <b>&amp;</b> #|*$",
    "same line\nsame line\r\nsame line\n\n \n \n",
    generate_text(30_000, "very long"),
)


def documents(spark, rows, clashing: bool = False):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, None, None)[:4] + (len(row[1]) if row[1] else None,) for row in rows
    ]
    table = literal_table(spark, padded_rows, DOCUMENT_SCHEMA)
    return with_clashing_columns(table) if clashing else table


def with_clashing_columns(table):
    """Add each missing ``CLASHING_NAMES`` column, set to ``mine``, to test for name collisions."""
    names = [name for name in CLASHING_NAMES if name not in table.columns]
    return table.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))
