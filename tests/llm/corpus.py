"""Small test corpora. All text here, and in the tests that use it, is synthetic."""

import random

from pyspark.sql import functions as F

from reelscope.storage.frames import create_local_df

SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two words",
    "12345 !!! 67",
    "naïve ÉCOLE 漢字　かな 😀😀 é  x\u0085y\x1cz\x00",
    "it's  they'll\n\nDon't   stop \n x<|endoftext|>y ",
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    "row",
    "serial",
    "id",
    "size",
    "part",
    "verdict",
    "coded",
    "strong",
    "entities",
    "label",
    "a.b",
]


def table(spark, texts):
    return create_local_df(spark, enumerate(texts), SCHEMA)


def make_edge_case_rows(*texts):
    """Return rows for the edge-case texts and `texts`, plus a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], "another text under the same id"),
        (None, rows[-1][1]),
    ]


def with_clashing_columns(df, *output_columns):
    return df.withColumns(
        {name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *output_columns]}
    )


def input_columns_preserved(rows):
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def random_prose(
    rng: random.Random, n_words: int, letters: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def span_tuples(spans):
    return [(span.kind, span.start, span.end) for span in spans]
