"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": ["th", "ing", "er", "and", "ly", "wh", "ed", "ou"],
    "de": ["sch", "ung", "ein", "keit", "ü", "pf", "ge", "ß"],
    "fi": ["kka", "ää", "lla", "nen", "yy", "ssa", "tu", "ko"],
}

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "spans score count label key digest document fingerprint identity kept word term weight rate "
    "n_words n_tokens item_ids bucket doc variant domain size start end row"
).split()


def generate_text(seed, n_words=80, lang="en"):
    """Generate sentences in a synthetic language where shorter words are more frequent."""
    rng = random.Random(f"{seed} {lang}")
    syllable_counts = rng.choices([1, 2, 3, 4], [4, 3, 2, 1], k=n_words)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    ]
    return " ".join(" ".join(words[i : i + 10]) + "." for i in range(0, n_words, 10))


def documents(spark, rows):
    """Create a documents DataFrame from texts or (doc_id, text[, lang]) tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        (
            doc_id,
            text,
            lang[0] if lang else "en",
            "web",
            None if text is None else len(text),
        )
        for doc_id, text, *lang in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA)


def make_edge_case_rows():
    """Return rows with nulls in each field, empty and very long texts, duplicate rows and IDs."""
    return [
        (900, None, "en"),
        (901, "", None),
        (902, " \n\t ", "en"),
        (903, "1234 ... \x00 \U0001f600", "en"),
        (904, generate_text("long", 40_000), "en"),
        (905, "x" * 70_000, None),
        (906, generate_text("twice"), "en"),
        (906, generate_text("twice"), "en"),
        (907, generate_text("one"), "en"),
        (907, generate_text("other"), "en"),
        (None, generate_text("nameless"), "en"),
        (None, None, None),
    ]


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
