"""Detect and redact personal data (PII) by bootstrapped contextual extraction, using only Spark SQL functions.

Validated emails, IP addresses, card numbers and phone numbers serve as seeds. Their surrounding words yield lexical
patterns, such as "call me _". Patterns and identifiers are then scored iteratively, as in Espresso (Pantel and
Pennacchiotti 2006): a pattern's reliability comes from the identifiers it co-occurs with, and an identifier takes the
score of its best pattern. This finds identifiers in formats that no rule covers.

Spans depend only on the text and are keyed by its digest, so ids are unused and duplicate texts are handled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.rows import (
    record,
    explode_matching_records,
    with_columns_evaluated_once,
)
from starloom.llm.texts import digest, sanitize_text
from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace, materialize

RULE = "rule"
CONTEXT = "context"
MARGIN = "margin"

# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching time linear and prevent
# stack overflows on long runs of characters.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SEED_KINDS = list(SEED_PATTERNS)

# Candidate identifiers: 7+ digits with optional separators, or 6+ characters that include a digit or an @.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9._%+@-])(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![\p{L}_@])"
    r"|(?=[\p{L}._%+-]*+[0-9@])[\p{L}0-9._%+@-]{5,}[\p{L}0-9])"
)
_IP_ADDRESS_PATTERN = r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z"
_CONTEXT_CHARACTERS = 48
_OFFSET_COLUMNS = ("start", "end", "byte_start", "byte_end")


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting a pattern during bootstrapping.

    A pattern's reliability for a kind is the total confidence of its known identifiers of that kind, divided by
    (its total identifier count + 1). It must reach `min_reliability` with at least `min_support` known identifiers.
    Bootstrapping stops when no new identifiers are found, or after `iterations` rounds.
    """

    min_reliability: float = 0.7
    min_support: int = 3
    iterations: int = 4


def detect_pii_spans(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    trust: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return one row per PII span in each distinct `text`, for use with `with_spans` and `redact`.

    `start` and `end` are zero-based code point offsets, end exclusive. `origin` is `rule` for a seed pattern match,
    `context` for a discovered identifier, and `margin` for a candidate that overlaps and extends beyond a match, such
    as an address with accented letters. `seeds` can supply additional known identifiers (`kind`, `value`) of any kind.

    Other columns are ignored, and null or empty texts have no spans. Each identifier counts once, regardless of how
    often it occurs. Ties between kinds resolve to the kind whose name sorts last.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        mentions = scratch.keep(_extract_mentions(documents))
        matched = mentions.where(F.isnotnull("kind"))
        unmatched = mentions.where(F.isnull("kind")).drop("kind")
        known = matched.where(F.col("origin") == RULE).select("value", "kind")
        if seeds is not None:
            known = known.union(seeds.select("value", "kind").dropna())
        known = _bootstrap_identifiers(
            mentions.where(F.col("origin") != MARGIN), known, trust, scratch
        )
        spans = matched.withColumn("confidence", F.lit(1.0)).unionByName(
            lookup(unmatched, known, "value", "inner")
        )
        return materialize(
            spans.select("digest", "kind", *_OFFSET_COLUMNS, "origin", "confidence")
        )


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add or replace `spans`, an array of rule and context spans sorted by kind (seed kinds first), then by start.

    All rows are preserved, including duplicates. The array is empty if no PII was found.
    """
    rank = F.array_position(F.array(*map(F.lit, SEED_KINDS), "kind"), F.col("kind"))
    ranked_span = record(
        rank=rank, span=F.struct("kind", "start", "end", "origin", "confidence")
    )
    text_results = spans.where(F.col("origin") != MARGIN).groupBy("digest")
    text_results = text_results.agg(
        F.sort_array(F.collect_list(ranked_span))["span"].alias("found")
    )
    return _join_text_results(documents.drop("spans"), text_results).select(
        "row.*", F.coalesce("found", F.array()).alias("spans")
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and take the kind of the first. All rows and other columns are preserved, and texts
    without spans, including nulls, are unchanged.
    """
    span_window = Window.partitionBy("digest").orderBy("start", F.desc("end"), "kind")
    max_previous_end = F.coalesce(
        F.max("byte_end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    redaction = F.when(
        F.col("byte_start") >= F.col("covered"),
        F.struct("covered", "byte_start", "kind"),
    )
    text_results = spans.withColumn("covered", max_previous_end).groupBy("digest")
    text_results = text_results.agg(
        record(
            cuts=F.sort_array(F.collect_list(redaction)), rest=F.max("byte_end")
        ).alias("found")
    )

    # Slice bytes for constant-time seeks; slicing a string would rescan it from the start each time.
    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("bytes", start + 1, end - start).cast("string")

    def render_segment(redaction: Column) -> Column:
        return F.concat(
            slice_text(redaction["covered"], redaction["byte_start"]),
            F.lit("<"),
            F.upper(redaction["kind"]),
            F.lit(">"),
        )

    rows = _join_text_results(documents, text_results)
    rows = with_columns_evaluated_once(
        rows,
        {
            "bytes": F.when(
                F.isnotnull("found"), sanitize_text("row.text").cast("binary")
            )
        },
    )
    redacted_text = F.concat(
        F.array_join(F.transform("found.cuts", render_segment), ""),
        slice_text(F.col("found.rest"), F.length("bytes")),
    )
    return rows.select(
        F.col("row")
        .withField("text", F.coalesce(redacted_text, "row.text"))
        .alias("row")
    ).select("row.*")


def _may_contain_identifier() -> Column:
    return sanitize_text().rlike("[0-9@]")


def _join_text_results(documents: DataFrame, text_results: DataFrame) -> DataFrame:
    """Join each `row` to the `found` result for its text. Texts that cannot contain an identifier skip the shuffle."""
    row = F.struct("*").alias("row")
    candidates = documents.where(_may_contain_identifier()).select(
        row, digest(sanitize_text()).alias("digest")
    )
    passthrough = documents.where(~_may_contain_identifier()).select(row)
    return (
        lookup(candidates, text_results, "digest")
        .drop("digest")
        .unionByName(passthrough, allowMissingColumns=True)
    )


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract valid matches, their `margin` spans and other candidates (null `kind`), each with lexical `patterns`."""
    running_window = Window.partitionBy("digest", "kind").orderBy("number")
    end, byte_end = (
        F.sum(name).over(running_window).cast("int") for name in ("characters", "bytes")
    )
    start_offsets = {
        "start": F.col("end") - F.length("value"),
        "byte_start": F.col("byte_end") - F.octet_length("value"),
    }
    mentions = (
        _matches(documents)
        .repartition("digest")
        .withColumns({"end": end, "byte_end": byte_end})
    )
    mentions = mentions.withColumns(start_offsets).where(
        _is_valid_identifier(F.col("kind"), F.col("value"))
    )

    is_match = F.isnotnull("kind")
    text_window = Window.partitionBy("digest")
    previous_match = F.max(F.when(is_match, F.struct("end", "kind"))).over(
        text_window.orderBy("start")
    )
    next_match = F.min(F.when(is_match, F.struct("start", "kind"))).over(
        text_window.orderBy(F.desc("start"))
    )
    overlap_kind = F.when(F.col("before.end") > F.col("start"), F.col("before.kind"))
    overlap_kind = overlap_kind.when(
        F.col("after.start") < F.col("end"), F.col("after.kind")
    )
    origin = (
        F.when(is_match, RULE).when(overlap_kind.isNotNull(), MARGIN).otherwise(CONTEXT)
    )
    return (
        mentions.withColumns({"before": previous_match, "after": next_match})
        .where(is_match | F.isnull("before") | (F.col("before.end") < F.col("end")))
        .withColumns({"kind": F.coalesce("kind", overlap_kind), "origin": origin})
        .select("digest", "kind", "origin", *_OFFSET_COLUMNS, "value", "patterns")
    )


def _matches(documents: DataFrame) -> DataFrame:
    """Return each regex's numbered matches, with the distance between match ends in `characters` and `bytes`."""
    text = F.col("text")

    def extract_matches(kind: str | None, pattern: str) -> tuple[Column, Column]:
        values = F.regexp_extract_all(text, F.lit(pattern), 0)
        return text.rlike(pattern), record(
            kind=F.lit(kind).cast("string"), value=values, before=F.split(text, pattern)
        )

    matches_by_kind = explode_matching_records(
        extract_matches(*spec)
        for spec in [*SEED_PATTERNS.items(), (None, _CANDIDATE_PATTERN)]
    )
    after = F.slice("before", 2, F.size("value")).alias("after")
    return (
        documents.where(_may_contain_identifier())
        .select(sanitize_text().alias("text"))
        .withColumn("digest", digest(text))
        .select("digest", matches_by_kind)
        .select(
            "digest",
            "kind",
            F.posexplode(F.arrays_zip("value", "before", after)).alias(
                "number", "match"
            ),
        )
        .select("digest", "kind", "number", "match.*")
        .where(F.isnotnull("value"))
        .select(
            *("digest", "kind", "number", "value"),
            (F.length("before") + F.length("value")).alias("characters"),
            (F.octet_length("before") + F.octet_length("value")).alias("bytes"),
            _lexical_patterns(F.col("before"), F.col("value"), F.col("after")).alias(
                "patterns"
            ),
        )
        .distinct()
    )


def _lexical_patterns(before: Column, value: Column, after: Column) -> Column:
    """Build patterns from the nearest one or two words and a slot: `<code>` if `value` has letters, else `<number>`."""
    left_words, right_words = (
        F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        for context in (
            F.right(before, F.lit(_CONTEXT_CHARACTERS)),
            F.left(after, F.lit(_CONTEXT_CHARACTERS)),
        )
    )
    slot = F.when(value.rlike(r"\p{L}"), "<code> ").otherwise("<number> ")

    def build_pattern(*offsets: int) -> Column:
        words = (
            (
                F.try_element_at(
                    left_words if offset < 0 else right_words, F.lit(offset)
                )
                if offset
                else None
            )
            for offset in offsets
        )
        return F.concat(
            *(slot if word is None else F.concat(word, F.lit(" ")) for word in words)
        )

    return F.array(
        build_pattern(-1, 0),
        build_pattern(-2, -1, 0),
        build_pattern(-1, 0, 1),
        build_pattern(0, 1, 2),
    )


def _is_valid_identifier(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(_IP_ADDRESS_PATTERN))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(
            kind == "card",
            F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(
                False
            ),
        )
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def checksum_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), checksum_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _bootstrap_identifiers(
    mentions: DataFrame, seeds: DataFrame, trust: BootstrapConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per seed or discovered `value`, with its `kind` and `confidence`."""
    spark = mentions.sparkSession
    edges = (
        mentions.select("value", F.explode("patterns").alias("pattern"))
        .dropna()
        .distinct()
    )
    identifier_counts = edges.groupBy("pattern").agg(F.count("*").alias("identifiers"))
    edges = scratch.keep(
        lookup(
            edges,
            identifier_counts.where(F.col("identifiers") > trust.min_support),
            "pattern",
            "inner",
        )
    )

    def select_best_kinds(scored: DataFrame) -> tuple[DataFrame, int]:
        best = scored.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        stored = scratch.write(
            best.select("value", "best.*"), {"identifiers": F.count("*")}
        )
        return stored.read(spark), stored.figures["identifiers"]

    reliability = F.round(F.sum("confidence") / (F.max("identifiers") + 1), 9)
    is_reliable = (F.col("confidence") >= trust.min_reliability) & (
        F.col("support") >= trust.min_support
    )
    known, count = select_best_kinds(seeds.withColumn("confidence", F.lit(1.0)))
    for _ in range(trust.iterations):
        patterns = lookup(edges, known, "value", "inner").groupBy("pattern", "kind")
        patterns = patterns.agg(
            reliability.alias("confidence"), F.count("*").alias("support")
        ).where(is_reliable)
        discovered = lookup(edges, patterns, "pattern", "inner").select(*known.columns)
        previous_count, (known, count) = count, select_best_kinds(
            known.union(discovered)
        )
        if count == previous_count:
            break
    return known
