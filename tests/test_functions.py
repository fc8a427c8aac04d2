import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reelscope.functions.exact import (
    decimal_mean,
    exact_product,
    format_percent,
    ratio_sort_key,
    round_ratio,
)
from reelscope.functions.numbers import bucket, parse_number, ratio, truncate
from reelscope.functions.scores import bayesian_average
from reelscope.functions.tags import TagField, distinct_tags, first_tag, split_tokens
from reelscope.functions.text import distinct_words, normalize_text
from reelscope.storage.frames import create_local_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, configure, request):
    """Return a function that evaluates a column expression over rows or scalar values."""
    configure({"spark.sql.ansi.enabled": request.param})

    def run(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in create_local_df(spark, rows, schema).select(expression).collect()
        ]

    return run


def test_parse_number_accepts_only_plain_decimals(evaluate):
    valid = {"7": 7.0, " +7.50 ": 7.5, "-0.5": -0.5, "007": 7.0}
    invalid = ["", " ", "7.", ".5", "1e3", "NaN", "7d", "8,5", "7\n", "\t7", "７", None]
    assert evaluate(parse_number("t", "double"), "t string", valid) == list(
        valid.values()
    )
    assert set(evaluate(parse_number("t", "double"), "t string", invalid)) == {None}


def test_parse_number_preserves_bigint_precision(evaluate):
    cases = {
        f"{2**63 - 1}.9": 2**63 - 1,
        str(2**63): None,
        "-12.9": -12,
        " 1994.0 ": 1994,
    }
    assert evaluate(parse_number("t", "bigint"), "t string", cases) == list(
        cases.values()
    )


def test_truncate_rounds_toward_zero_and_bucket_floors(evaluate):
    assert evaluate(truncate("x"), "x double", [1994.75, -1.5, math.inf]) == [
        1994,
        -1,
        math.inf,
    ]
    assert evaluate(bucket("x"), "x int", [1999, -1, -(2**31), None]) == [
        1990,
        -10,
        -2147483650,
        None,
    ]
    assert evaluate(bucket("x", 0.5), "x double", [7.49, 7.5, -0.25]) == [
        7.0,
        7.5,
        -0.5,
    ]


def test_ratio_is_null_for_a_zero_denominator(evaluate):
    assert evaluate(ratio("a", "b"), "a int, b int", [(1, 4), (1, 0), (None, 2)]) == [
        0.25,
        None,
        None,
    ]


@pytest.mark.parametrize("places", [0, 2, 4])
def test_round_ratio_matches_exact_fractions(evaluate, places):
    rng = random.Random(places)
    cases = [
        (rng.randint(-4000, 4000), rng.choice([2, 3, 8, 40, 200, 800, 20_000]))
        for _ in range(400)
    ]
    cases += [(5 * 10**15 - 1, 10**18), (5 * 10**15, 10**18)]

    def round_half_up(a, b):
        return (
            math.copysign(
                math.floor(abs(Fraction(a, b)) * 10**places + Fraction(1, 2)), a
            )
            / 10**places
        )

    assert evaluate(round_ratio("a", "b", places), "a long, b long", cases) == [
        round_half_up(*c) for c in cases
    ]


def test_decimal_mean_rounds_half_up_without_floating_point_error(evaluate):
    scores = [8.1, 8.1, 8.1, 8.0]
    assert evaluate(decimal_mean("x"), "x double", [*scores, None, math.nan]) == [8.08]
    assert evaluate(decimal_mean("x"), "x double", [-score for score in scores]) == [
        -8.08
    ]
    assert evaluate(decimal_mean("x"), "x double", [8.074999999999998]) == [8.07]
    assert evaluate(decimal_mean("x"), "x double", [None]) == [None]


def test_percentages_have_two_decimals(evaluate):
    cases = [(17, 500), (1, 20_000), (0, 3), (3, 3), (0, 0)]
    assert evaluate(format_percent("a", "b"), "a long, b long", cases) == [
        "3.40%",
        "0.01%",
        "0.00%",
        "100.00%",
        None,
    ]


def test_ratio_sort_key_exceeds_double_precision(evaluate):
    big = 10**10
    key = ratio_sort_key(exact_product("a", "b"), exact_product("c", "d"))
    cases = [
        (big + 1, big - 1, big, big),
        (big + 7, 3 * big, 3 * big + 21, big),
        (1, 1, 1, 1),
    ]
    just_below_one, one_from_large_operands, one_from_small_operands = evaluate(
        key, "a long, b long, c long, d long", cases
    )
    assert just_below_one < one_from_large_operands == one_from_small_operands


def test_bayesian_average_converges_from_prior_to_score(evaluate):
    weighted_score = bayesian_average(F.lit(9.0), "votes", F.lit(100), F.lit(6.0))
    assert evaluate(
        weighted_score, "votes long", [0, 100, 2**63 - 1]
    ) == pytest.approx([6.0, 7.5, 9.0])


@pytest.mark.parametrize("sep", ["/", "|", ".", "::", "、"])
def test_separator_is_literal_text(evaluate, sep):
    text = sep.join([" b ", "a  c", "", "b", "junk"])
    field = TagField("t", "tag", exclude=("junk",), sep=sep)
    assert evaluate(split_tokens("t", sep), "t string", [text]) == [
        [" b ", "a  c", "", "b", "junk"]
    ]
    assert evaluate(distinct_tags(field), "t string", [text, " ", None]) == [
        ["b", "a  c"],
        [],
        None,
    ]
    assert evaluate(first_tag(field), "t string", [text, "junk", None]) == [
        "b",
        None,
        None,
    ]


def test_unicode_whitespace_trimming_is_opt_in(evaluate):
    tokens = ["\ta", "a\N{IDEOGRAPHIC SPACE}", "\N{NO-BREAK SPACE}"]
    text = ["/".join(tokens)]
    assert evaluate(distinct_tags(TagField("t", "tag")), "t string", text) == [tokens]
    assert evaluate(
        distinct_tags(TagField("t", "tag", unicode_trim=True)), "t string", text
    ) == [["a"]]


def test_normalize_text_composes_accents(evaluate):
    decomposed = "\N{IDEOGRAPHIC SPACE}ME\N{COMBINING ACUTE ACCENT}LO\t"
    composed = "m\N{LATIN SMALL LETTER E WITH ACUTE}lo"
    assert evaluate(normalize_text("t"), "t string", [decomposed, None]) == [
        composed,
        None,
    ]


def test_distinct_words_tokenizes_mixed_scripts(evaluate):
    assert evaluate(distinct_words("t"), "t string", ["War, war: 江湖恩怨and 2"]) == [
        ["war", "江湖", "恩怨", "and", "2"]
    ]
