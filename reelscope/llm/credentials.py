"""Secret scanning that links the parts of a credential. Built-in functions only.

Some findings speak for themselves: a long value assigned to `password`, an access key id, a long
hexadecimal string. Others are far too common to report alone: a user name, a URL, a random-looking word.
They count only beside a complementary part, since it takes a secret together with an account or an
address to log in.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.rows import text_or_empty, unwrap_row, with_row_id, wrap_row
from reelscope.llm.spans import (
    Rule,
    find_spans,
    get_rule_kinds,
    empty_spans,
    sort_spans,
)

_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"


def _has_long_value(hit: Column) -> Column:
    return F.length(F.regexp_extract(hit, _ASSIGNMENT, 1)) >= 6


def _build_setting_pattern(names: str) -> str:
    return rf"""(?<![A-Za-z])(?i:{names}){_ASSIGNMENT_OPERATOR}[^\s"',;&]{{3,}}"""


STRONG_RULES = (
    Rule("assign", _ASSIGNMENT, _has_long_value),
    Rule("access", r"AKIA[A-Z0-9]{16,}", literal="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

_BASE64 = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*[{needed}])" for needed in ("0-9", "A-Z", "a-z")
)
WEAK_RULES = (
    Rule(
        "account",
        _build_setting_pattern(
            "user(?:_?name|_?id)?|login|uid|(?:client|app|key)_?id|account(?:_?s?id|_?name)?"
        ),
    ),
    Rule("host", _build_setting_pattern("host(?:name)?|server|endpoint")),
    Rule(
        "url",
        r"""(?<![A-Za-z0-9+])[A-Za-z][A-Za-z0-9+]*+://[^\s"'<>]+""",
        literal="://",
    ),
    Rule("userinfo", r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)", literal=":"),
    Rule(
        "passphrase",
        _build_setting_pattern(
            "pass(?:word|wd|phrase)?|pwd|pin|secret|(?:account|access)?key|auth"
        ),
    ),
    Rule(
        "opaque",
        rf"(?<!{_BASE64})(?={_BASE64}{{20}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64}++={{0,2}}",
    ),
)
# Every weak candidate holds one of these characters.
WEAK_PREFILTER_PATTERN = "[:=0-9]"
SECRET_KINDS = ("assign", "hex", "userinfo", "passphrase", "opaque")
# Inside another part these are only its value or its path, and no secret of their own.
INCIDENTAL_KINDS = ("passphrase", "opaque")
# A blank line, a `---` line or a `[section]` header begins a new scope.
SCOPE_BREAK = Rule(
    "break",
    r"\n(?=[\x20\t]*+(?:-{3,}+|\[[^\]\n]++\])?[\x20\t\r]*+\n)\s*+",
    literal="\n",
)


def find_secrets(
    docs: DataFrame, text_col: str = "text", reach: int = 200
) -> DataFrame:
    """Add `spans`: every strong finding, and each weak candidate that has a complementary part nearby.

    Secrets complement accounts and endpoints, and the other way round. Nearby means in the same scope
    with at most `reach` code points between them. Pass the spans to `spans.redact` to mask them.

    Only documents with weak candidates are shuffled. Each row is judged alone, so repeated rows and
    null ids stay as they are. A null or empty text has no spans, a long one is scanned to its end, and an
    empty table stays empty. Spans that start together are in the order of the rules. All columns are kept,
    except that an existing `spans` is replaced.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    text = F.col("text")
    rows = wrap_row(docs, text=text_or_empty(text_col)).withColumn(
        "strong", find_spans(text, STRONG_RULES)
    )
    weak = find_spans(text, WEAK_RULES)
    has_weak = F.when(text.rlike(WEAK_PREFILTER_PATTERN), F.size(weak) > 0).otherwise(
        False
    )

    parts = {"weak": weak, "breaks": SCOPE_BREAK.spans(text)}
    suspects = with_row_id(rows.filter(has_weak).withColumns(parts).drop(text))
    linked = (
        _linked_candidates(_extract_credential_parts(suspects), reach)
        .groupBy("serial")
        .agg(F.collect_list("part").alias("linked"))
    )
    spans = sort_spans(
        F.concat("strong", F.coalesce("linked", empty_spans())),
        get_rule_kinds(STRONG_RULES + WEAK_RULES),
    )
    judged = unwrap_row(suspects.join(linked, "serial", "left"), spans=spans)
    return unwrap_row(rows.filter(~has_weak), spans=F.col("strong")).union(judged)


def _extract_credential_parts(suspects: DataFrame) -> DataFrame:
    """One row for each part, with the number of its `scope` within the document."""
    part = F.explode(F.concat("strong", "weak", "breaks")).alias("part")
    parts = suspects.select("serial", part).select("*", "part.*")
    kind = F.col("kind")
    is_weak = F.col("kind").isin(get_rule_kinds(WEAK_RULES))
    earlier = Window.partitionBy("serial").orderBy(
        "start", F.desc("end"), is_weak, kind
    )
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    described = parts.withColumns(
        {
            "scope": F.count_if(kind == SCOPE_BREAK.kind).over(earlier),
            "is_inside": F.coalesce(
                F.max("end").over(earlier) >= F.col("end"), F.lit(False)
            ),
            "is_secret": kind.isin(*SECRET_KINDS),
            "is_weak": is_weak,
        }
    )
    return described.filter(
        (kind != SCOPE_BREAK.kind)
        & ~(F.col("is_inside") & kind.isin(*INCIDENTAL_KINDS))
    )


def _linked_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """Interval-join each weak part, widened by `reach`, to the parts that complement it.

    Positions are cut into bins of `reach`, and a bin's parts are reduced to their extent, so no pairs of
    parts are formed. That is exact: a widened part is longer than a bin and cannot fall between two of them.
    """

    def bins(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))

    low = F.col("start") - reach
    high = F.col("end") + reach
    extents = (
        parts.withColumn("bin", bins(F.col("start"), F.col("end")))
        .groupBy("serial", "scope", "bin", (~F.col("is_secret")).alias("is_secret"))
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    candidates = parts.filter("is_weak").withColumn("bin", bins(low, high))
    same_bin = [
        F.col(f"candidate.{key}") == F.col(f"extent.{key}")
        for key in ("serial", "scope", "bin", "is_secret")
    ]
    overlaps = [F.col("first") <= high, F.col("last") >= low]
    linked = candidates.alias("candidate").join(
        extents.alias("extent"), same_bin + overlaps, "left_semi"
    )
    return linked.select("serial", "part").distinct()
