"""Find and replace text spans using only built-in Spark functions.

A span is a struct of `kind`, `start`, `end` and `replacement`. Offsets are 0-based code point positions, and
the end is exclusive. Runtime is near-linear, even for long texts with many spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"
PAGE_LENGTH = 512


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex, filtered by `accepts`.

    The pattern must not match the empty string. `literal` is a substring that every match contains; it acts
    as a prefilter so that most texts skip the regex.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    literal: str = ""

    def spans(self, text: Column) -> Column:
        """Return the matching spans in order, with the bracketed kind as their replacement, such as `[EMAIL]`."""
        matches = F.when(
            text.contains(self.literal),
            F.regexp_extract_all(text, F.lit(self.pattern), 0),
        )
        return let(
            matches,
            lambda hits: F.when(F.size(hits) > 0, self._locate(text, hits)).otherwise(
                empty_spans()
            ),
        )

    def _locate(self, text: Column, matches: Column) -> Column:
        """Build spans from the cumulative lengths of gaps and matches, since Spark does not report match offsets."""
        gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )

        def to_span_or_null(match: Column, end: Column) -> Column:
            candidate = span(
                F.lit(self.kind),
                end - F.length(match),
                end,
                F.lit(f"[{self.kind.upper()}]"),
            )
            return (
                candidate
                if self.accepts is None
                else F.when(self.accepts(match), candidate)
            )

        return F.filter(
            F.zip_with(matches, ends, to_span_or_null),
            lambda candidate: candidate.isNotNull(),
        )


def span(kind: Column, start: Column, end: Column, replacement: Column) -> Column:
    return F.struct(
        kind.alias("kind"),
        start.alias("start"),
        end.alias("end"),
        replacement.alias("replacement"),
    )


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def find_spans(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the spans of all rules, sorted by start offset and then rule order. Different kinds may overlap."""
    return sort_spans(
        F.concat(*[rule.spans(text) for rule in rules]), get_rule_kinds(rules)
    )


def get_rule_kinds(rules: Sequence[Rule]) -> list[str]:
    return [rule.kind for rule in rules]


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    kind_order = F.array(*map(F.lit, kinds))
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start"], F.array_position(kind_order, s["kind"]), s.alias("span")
        ),
    )
    return F.sort_array(keyed)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace the spans, which must be sorted by start. Overlapping spans collapse into the first one's replacement."""
    return _replace_spans(
        text,
        spans,
        lambda s, cursor: F.when(s["start"] >= cursor, s["replacement"]).otherwise(""),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Overwrite the spans with spaces, preserving all offsets. Spans must be sorted by start."""
    return _replace_spans(
        text,
        spans,
        lambda s, pos: F.repeat(F.lit(" "), s["end"] - F.greatest(s["start"], pos)),
    )


def _replace_spans(
    text: Column, spans: Column, replacer: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with `replacer(span, cursor)`, where `cursor` is the maximum end offset of earlier spans."""

    def rebuild_text(pages: Column, cursors: Column) -> Column:
        gaps = F.transform(
            spans, lambda s, i: paged_substring(pages, cursors[i], s["start"])
        )
        parts = F.zip_with(
            gaps,
            F.transform(spans, lambda s, i: replacer(s, cursors[i])),
            lambda a, b: F.concat(a, b),
        )
        return F.concat(
            F.array_join(parts, ""), F.substr(text, F.element_at(cursors, -1) + 1)
        )

    max_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    rewritten = let(
        paginate(text),
        lambda pages: let(max_ends, lambda cursors: rebuild_text(pages, cursors)),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def paginate(text: Column) -> Column:
    """Split text into pages for `paged_substring`. A plain `substring` would scan from the start on every call."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_LENGTH}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return code points [`start`, `end`) of a paginated text, or an empty string if `end` precedes `start`."""
    length = F.greatest(end - start, F.lit(0))
    page_slice = F.slice(
        pages,
        (start / PAGE_LENGTH).cast("int") + 1,
        (length / PAGE_LENGTH).cast("int") + 2,
    )
    return F.substr(F.array_join(page_slice, ""), start % PAGE_LENGTH + 1, length)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array of non-negative integers in O(log n) doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
        )

    return let(numbers, scan)
