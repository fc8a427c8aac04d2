"""Personal data, and the words that would give it away. Built-in functions only.

Masking an address achieves little if the surname beside it occurs with no other address. Following
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a term t
discloses an entity c by the share of c's information that it carries:

    PMI(c, t) / IC(c)  =  log(p(c | t) / p(c)) / -log p(c)

That is 0 if they are independent, and 1 if t settles c. The probabilities are document counts over the
whole corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import as_column
from reelscope.llm.rows import (
    MAX_BROADCAST_ROWS,
    text_or_empty,
    unwrap_row,
    with_row_id,
    wrap_row,
)
from reelscope.llm.spans import (
    Rule,
    mask_spans,
    paged_substring,
    find_spans,
    get_rule_kinds,
    let,
    empty_spans,
    paginate,
    redact,
    sort_spans,
    span,
)
from reelscope.operators.joins import join_lookup
from reelscope.storage.scratch import materialize_to_scratch


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]+", "")


def _is_ip_address(hit: Column) -> Column:
    return F.forall(
        F.split(hit, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(hit: Column) -> Column:
    """14 to 19 digits that pass the Luhn check: from the right, every second one counts as its double's digit sum."""
    digits = _digits(hit)
    values = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0),
        lambda digit, i: F.when(
            i % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    checksum = F.aggregate(
        values, F.lit(0), lambda total, value: total + value.cast("int")
    )
    return F.when(F.length(digits).between(14, 19), checksum % 10 == 0)


def _is_phone_number(hit: Column) -> Column:
    return F.length(_digits(hit)).between(10, 15)


# The look-behinds and possessive quantifiers change no match. They keep long runs of letters or digits
# from costing quadratic time or overflowing the stack.
_MAILBOX = "[A-Za-z0-9._%+-]"
ENTITY_RULES = (
    Rule(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        literal="@",
    ),
    Rule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card_number),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, literal="+"),
)
TERM = Rule("term", r"[\p{L}\p{M}\p{N}]+")
STEM_LENGTH = 3
GENERALISED, REMOVED = "generalised", "removed"


def find_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[Rule] = ENTITY_RULES,
    max_disclosure: float = 0.9,
) -> DataFrame:
    """Add `spans`: the entities that `rules` match, and the terms that disclose them.

    A term co-occurs with an entity if a document holds both, however far apart. In such a document it is
    unsafe if its disclosure is `max_disclosure` or more, even if the two were seen together only once. An unsafe
    term is marked throughout that document: `generalised` to its first three characters and `*` if that form is
    safe, and otherwise `removed`. Documents without an entity get no spans and are not shuffled.

    Every row counts as a document and is returned, repeated rows and null ids included. A null or empty
    text has no spans, a long one is scanned to its end, and an empty table stays empty. Spans that start
    together are in the order of the rules. All columns are kept, except that an existing `spans` is replaced.
    """
    rows = wrap_row(docs, text=text_or_empty(text_col)).withColumn(
        "entities", find_spans(F.col("text"), rules)
    )
    has_entity = F.size("entities") > 0
    holders = with_row_id(rows.filter(has_entity))

    unsafe = materialize_to_scratch(_unsafe_forms(rows, holders, max_disclosure))
    marked = _find_term_spans(holders, _unsafe_terms(unsafe))

    spans = sort_spans(
        F.concat("entities", F.coalesce("terms", empty_spans())),
        [*get_rule_kinds(rules), GENERALISED, REMOVED],
    )
    judged = unwrap_row(holders.join(marked, "serial", "left"), spans=spans)
    return unwrap_row(rows.filter(~has_entity), spans=empty_spans()).union(judged)


def sanitise(
    docs: DataFrame, text_col: str = "text", length_col: str | None = None, **options
) -> DataFrame:
    """The same rows and columns, with the spans of `find_personal_data` replaced in the text. Null stays null.

    If `length_col` names a column that holds the text's length, it is corrected where the text changed.
    """
    found = find_personal_data(wrap_row(docs, text=as_column(text_col)), **options)
    found = found.withColumn("text", redact(F.col("text"), F.col("spans")))
    changed = F.col("row").withField(f"`{text_col}`", F.col("text"))
    if length_col:
        changed = changed.withField(
            f"`{length_col}`", F.length("text").cast(docs.schema[length_col].dataType)
        )
    return unwrap_row(
        found.select(
            F.when(F.size("spans") > 0, changed).otherwise(F.col("row")).alias("row")
        )
    )


def _normalize_entity(pages: Column, mention: Column) -> Column:
    """The same name for mentions that differ only in case, spaces, dashes or brackets."""
    written = paged_substring(pages, mention["start"], mention["end"])
    return F.concat_ws(":", mention["kind"], F.lower(F.translate(written, " -()", "")))


def _mask_entities() -> Column:
    return mask_spans(F.col("text"), F.col("entities"))


def _stem(term: Column) -> Column:
    return F.concat(F.left(term, F.lit(STEM_LENGTH)), F.lit("*"))


def _terms_and_stems() -> Column:
    """A document's different terms and their different stems, all in lower case."""
    spellings = F.array_distinct(
        F.regexp_extract_all(_mask_entities(), F.lit(TERM.pattern), 0)
    )
    terms = F.array_distinct(F.transform(spellings, lambda spelling: F.lower(spelling)))
    return let(
        terms, lambda own: F.concat(own, F.array_distinct(F.transform(own, _stem)))
    )


def _extract_mentions(holders: DataFrame) -> DataFrame:
    """A row for each document and `entity` in it, with the number of documents `n_entity` that hold the entity.

    Entities in exactly the same documents, told by a 128-bit hash, are disclosed by the same terms. One stands
    for them all, so that a long list of addresses is paired with its words once and not once for each address.
    """
    names = let(
        paginate(F.col("text")),
        lambda pages: F.transform("entities", lambda m: _normalize_entity(pages, m)),
    )
    mentions = materialize_to_scratch(
        holders.select("serial", F.explode(F.array_distinct(names)).alias("entity"))
    )
    documents = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "serial")) for seed in (1, 2)]
    )
    counted = mentions.groupBy("entity").agg(
        F.count("*").alias("n_entity"), documents.alias("documents")
    )
    delegates = (
        counted.groupBy("n_entity", "documents")
        .agg(F.min("entity").alias("entity"))
        .drop("documents")
    )
    return join_lookup(mentions, delegates, ["entity"], "inner")


def _unsafe_forms(
    rows: DataFrame, holders: DataFrame, max_disclosure: float
) -> DataFrame:
    """A row for each document and `form` in it that discloses one of its entities, a form being a term or a stem."""
    information = F.log(F.lit(rows.count()) / F.col("n_entity"))

    def discloses(n_both: Column) -> Column:
        return (
            F.try_divide(information + F.log(n_both / F.col("n_form")), information)
            >= max_disclosure
        )

    forms = materialize_to_scratch(
        holders.select("serial", F.explode(_terms_and_stems()).alias("form"))
    )
    counted = join_lookup(forms, _form_counts(rows, forms), ["form"], "inner")
    # Two things share at most the documents of the rarer one. A pair that is safe even then needs no counting.
    pairs = materialize_to_scratch(
        counted.join(_extract_mentions(holders), "serial").filter(
            discloses(F.least("n_entity", "n_form"))
        )
    )
    together = pairs.groupBy("entity", "form", "n_entity", "n_form").agg(
        F.count("*").alias("n_both")
    )
    unsafe = together.filter(discloses(F.col("n_both"))).select("entity", "form")
    return (
        join_lookup(pairs, unsafe, ["entity", "form"], "inner")
        .select("serial", "form")
        .distinct()
    )


def _form_counts(rows: DataFrame, forms: DataFrame) -> DataFrame:
    """In how many of all documents each `form` of `forms` occurs.

    If those forms are few enough to broadcast, no others are counted. Otherwise all are, since each task's
    counts are far smaller than what a join of single occurrences would shuffle.
    """
    held = rows.select(F.explode(_terms_and_stems()).alias("form"))
    wanted = forms.select(F.xxhash64("form").alias("key")).distinct()
    if wanted.count() <= MAX_BROADCAST_ROWS:
        held = held.join(
            F.broadcast(wanted), F.xxhash64("form") == F.col("key"), "left_semi"
        )
    return held.groupBy("form").agg(F.count("*").alias("n_form"))


def _unsafe_terms(unsafe: DataFrame) -> DataFrame:
    """Each document's unsafe terms, with `unsafe_stem` set where the stem is unsafe too and null elsewhere."""
    form = F.col("form")
    terms = unsafe.filter(~form.endswith("*")).select(
        "serial", form.alias("term"), _stem(form).alias("form")
    )
    stems = unsafe.filter(form.endswith("*")).withColumn("unsafe_stem", F.lit(True))
    return terms.join(stems, ["serial", "form"], "left").drop("form")


def _find_term_spans(holders: DataFrame, unsafe_terms: DataFrame) -> DataFrame:
    """The spans of all occurrences of each document's unsafe `terms`.

    A sieve with one of 64 bits set for each such term keeps most other words out of the join.
    """

    def word(place: Column, spelling: Column) -> Column:
        return F.struct(
            place["start"].alias("start"),
            place["end"].alias("end"),
            F.lower(spelling).alias("term"),
        )

    def words(prose: Column) -> Column:
        return F.zip_with(
            TERM.spans(prose), F.regexp_extract_all(prose, F.lit(TERM.pattern), 0), word
        )

    term = F.col("term")
    start = F.col("start")
    end = F.col("end")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(term), F.lit(64))
    )
    sieves = unsafe_terms.groupBy("serial").agg(F.bit_or(bit).alias("sieve"))
    found = holders.join(sieves, "serial").select(
        "serial", "sieve", F.inline(let(_mask_entities(), words))
    )
    places = found.filter(F.col("sieve").bitwiseAND(bit) != 0).join(
        unsafe_terms, ["serial", "term"]
    )
    marked = F.when(
        F.isnull("unsafe_stem") & (F.length(term) > STEM_LENGTH),
        span(F.lit(GENERALISED), start, end, _stem(term)),
    ).otherwise(span(F.lit(REMOVED), start, end, F.lit("[REMOVED]")))
    return places.groupBy("serial").agg(F.collect_list(marked).alias("terms"))
