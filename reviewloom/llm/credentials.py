"""Detect and redact secrets, including credential parts that are only sensitive in combination.

A credential often consists of an identifier, a secret and an endpoint. High-confidence matches are always reported.
Low-confidence matches, such as a username, a short password or a URL, are common in ordinary text, so they are reported
only if a complementary match occurs nearby in the same paragraph. A secret complements an identifier or an endpoint,
and vice versa. Uses only built-in Spark functions, and only match positions are joined.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    explode,
    floor,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from reviewloom.functions.arrays import let, coalesce_array
from reviewloom.llm.documents import join_lookup, row_key, unwrap_documents
from reviewloom.plans.lineage import checkpoint
from reviewloom.plans.lookup import LookupTable

LINK_DISTANCE = 200
REDACTION = "[REDACTED]"

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_BREAK = "scope break"


class DetectionRule(NamedTuple):
    """Regex rule that detects one part of a credential.

    ``pattern`` captures the value in its only group, which must end the match. ``hints`` are prefilter substrings:
    every match contains at least one. Values of at least ``sure_length`` characters are high-confidence and reported on
    their own. Shorter values are low-confidence and labeled ``weak_kind``. If ``is_named`` is set, the match starts at
    the name the value is assigned to.
    """

    kind: str
    role: str
    pattern: str
    hints: tuple[str, ...] = ("",)
    sure_length: int | None = None
    weak_kind: str | None = None
    is_named: bool = False


def _build_assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    return rf"""(?i:{name_pattern})["']?\x20*+[:=]\x20*+["']?({value_pattern})"""


_ASSIGNMENT_OPERATORS = (":", "=")
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_OPAQUE_KEY = (
    f"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{20}})"
    + "".join(
        f"(?={_KEY_CHARACTER}*?[{char_range}])" for char_range in ("0-9", "A-Z", "a-z")
    )
    + f"({_KEY_CHARACTER}+={{0,2}})"
)
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAMES = "user(?:_?name)?|login|account|(?:user|client|account|app|key)_?id"
_HOST_NAMES = "host(?:_?name)?|server|endpoint"

RULES = (
    DetectionRule(
        "assign",
        SECRET,
        _build_assignment_pattern(_SECRET_NAMES, "[A-Za-z0-9+/_.=-]+"),
        _ASSIGNMENT_OPERATORS,
        12,
        "short_secret",
        is_named=True,
    ),
    DetectionRule("access", IDENTIFIER, "(AKIA[A-Z0-9]{14,})", ("AKIA",), 18),
    DetectionRule("hex", SECRET, "([0-9a-f]{16,})", sure_length=16),
    DetectionRule("opaque_key", SECRET, _OPAQUE_KEY),
    DetectionRule("url_password", SECRET, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", ("://",)),
    DetectionRule(
        "url_user", IDENTIFIER, r"://([^\s:/@]++)(?=(?::[^\s/@]*+)?@)", ("://",)
    ),
    DetectionRule(
        "account",
        IDENTIFIER,
        _build_assignment_pattern(_ACCOUNT_NAMES, "[A-Za-z0-9@_.+-]+"),
        _ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]*+@)?([A-Za-z0-9.-]++(?::[0-9]+)?)",
        ("://",),
    ),
    DetectionRule(
        "host",
        ENDPOINT,
        _build_assignment_pattern(_HOST_NAMES, "[A-Za-z0-9.-]++(?!://)(?::[0-9]+)?"),
        _ASSIGNMENT_OPERATORS,
    ),
    DetectionRule("blank_line", SCOPE_BREAK, r"(\n[\t\r\x20]*+\n)", ("\n",)),
)
HIGH_CONFIDENCE_KINDS = tuple(rule.kind for rule in RULES if rule.sure_length)
MIN_WEAK_LENGTH = 3


def _contains_hint(text: Column, rule: DetectionRule) -> Column:
    return reduce(or_, map(text.contains, rule.hints))


def _extract_rule_matches(text: Column, rule_index: int, rule: DetectionRule) -> Column:
    """Return the rule's matches in order, with ``length``, ``named_length`` and ``stride``.

    ``stride`` is the distance from the end of the previous match to the end of this one.
    """
    strides = regexp_extract_all(text, lit(rf"\G(?s:.*?){rule.pattern}"), 0)
    extracted = [
        strides.alias("stride"),
        regexp_extract_all(text, lit(rule.pattern), 1).alias("part"),
    ]
    if rule.is_named:
        extracted.append(regexp_extract_all(text, lit(rule.pattern), 0).alias("whole"))
    source_fields = {
        "stride": "stride",
        "length": "part",
        "named_length": "whole" if rule.is_named else "part",
    }

    def to_match_struct(match: Column, match_index: Column) -> Column:
        lengths = [
            length(match[source]).alias(name) for name, source in source_fields.items()
        ]
        return struct(
            lit(rule_index).alias("rule"), match_index.alias("turn"), *lengths
        )

    matches = transform(arrays_zip(*extracted), to_match_struct)
    return coalesce_array(when(_contains_hint(text, rule), matches))


def _lookup_by_rule(values: list) -> Column:
    return array(*map(lit, values))[col("rule")]


def _find_candidates(documents: DataFrame) -> DataFrame:
    """Return each candidate's position and scope, for documents that match a high-confidence or secret rule."""
    text = col("text")
    prefilter_rules = [
        rule for rule in RULES if rule.sure_length or rule.role == SECRET
    ]
    matching_docs = documents.where(
        reduce(
            or_,
            [
                _contains_hint(text, rule) & text.rlike(rule.pattern)
                for rule in prefilter_rules
            ],
        )
    )
    matches = concat(
        *[
            _extract_rule_matches(text, rule_index, rule)
            for rule_index, rule in enumerate(RULES)
        ]
    )
    matches_by_key = matching_docs.select(
        row_key().alias("key"), matches.alias("matches")
    ).dropDuplicates(["key"])

    end = F.sum("stride").over(Window.partitionBy("key", "rule").orderBy("turn"))
    is_high_confidence = coalesce(
        col("length") >= _lookup_by_rule([rule.sure_length for rule in RULES]),
        lit(False),
    )
    kinds = [rule.kind for rule in RULES]
    weak_kinds = [rule.weak_kind or rule.kind for rule in RULES]
    candidates = matches_by_key.select("key", inline("matches")).withColumns(
        {
            "start": end - col("length"),
            "named_start": end
            - when(is_high_confidence, col("named_length")).otherwise(col("length")),
            "end": end,
            "kind": when(is_high_confidence, _lookup_by_rule(kinds)).otherwise(
                _lookup_by_rule(weak_kinds)
            ),
            "role": _lookup_by_rule([rule.role for rule in RULES]),
            "is_sure": is_high_confidence,
        }
    )
    is_break = col("role") == SCOPE_BREAK
    candidates = candidates.withColumn(
        "scope", count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    )
    candidates = candidates.where(~is_break & (col("length") >= MIN_WEAK_LENGTH))
    is_secret = (col("role") == SECRET).alias("is_secret")
    return candidates.select(
        "key",
        "scope",
        "start",
        "named_start",
        "end",
        "rule",
        "kind",
        "is_sure",
        is_secret,
    )


def _find_linked_candidates(candidates: DataFrame, distance: int) -> DataFrame:
    """Return low-confidence candidates with a complementary match within ``distance`` characters in the same scope.

    This is a binned range join. The candidates in each bin are first aggregated to a bounding interval, which avoids
    generating pairs. The result is exact because a candidate's search window is too wide to fit in a gap within a bin.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(
            sequence(floor(start / (distance + 1)), floor(end / (distance + 1)))
        ).alias("cell")

    binned = candidates.select("*", explode_bins(col("start"), col("end")))
    bin_bounds = binned.groupBy(
        "key", "scope", "cell", (~col("is_secret")).alias("is_secret")
    )
    bin_bounds = bin_bounds.agg(
        F.min("start").alias("first"), F.max("end").alias("last")
    ).alias("hull")

    search_start = col("start") - distance
    search_end = col("end") + distance
    probes = (
        candidates.where(~col("is_sure"))
        .select("*", explode_bins(search_start, search_end))
        .alias("seeker")
    )
    key_conditions = [
        col(f"seeker.{name}") == col(f"hull.{name}")
        for name in ("key", "scope", "cell", "is_secret")
    ]
    overlap_conditions = [col("first") <= search_end, search_start <= col("last")]
    return (
        probes.join(bin_bounds, key_conditions + overlap_conditions, "semi")
        .drop("cell")
        .distinct()
    )


def _with_findings(documents: DataFrame, distance: int) -> DataFrame:
    """Wrap the documents and add sorted ``spans``. A span's ``covered`` is the maximum end of all preceding spans."""
    candidates = checkpoint(_find_candidates(documents))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = candidates.where("is_sure").unionByName(
        _find_linked_candidates(candidates, distance)
    )
    findings = findings.withColumn("covered", F.max("end").over(preceding_window))
    spans = sort_array(
        collect_list(struct("start", "rule", "end", "kind", "covered", "named_start"))
    )
    return join_lookup(
        documents,
        row_key(),
        LookupTable.of(findings.groupBy("key").agg(spans.alias("spans"))),
    )


def with_secrets(
    documents: DataFrame, distance: int = LINK_DISTANCE, with_names: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each finding, in code points.

    Matches are leftmost and non-overlapping within a rule. Findings are sorted by start, then by :data:`RULES` order.
    Null, empty or clean text gives an empty list. Duplicate rows get the same findings, while rows that only share an
    id are scanned independently. An ``assign`` finding spans the assigned value, or the whole match starting at the
    name if ``with_names`` is set.
    """

    def to_sortable_span(span: Column) -> Column:
        start = span["named_start" if with_names else "start"]
        return struct(
            start.alias("start"),
            *[span[name].alias(name) for name in ("rule", "end", "kind")],
        )

    def to_finding(span: Column) -> Column:
        return struct(*[span[name].alias(name) for name in ("kind", "start", "end")])

    findings = transform(sort_array(transform("spans", to_sortable_span)), to_finding)
    return unwrap_documents(
        _with_findings(documents, distance), secrets=coalesce_array(findings)
    )


def redact_secrets(
    documents: DataFrame, distance: int = LINK_DISTANCE, marker: str = REDACTION
) -> DataFrame:
    """Replace each finding of :func:`with_secrets` with ``marker``, merging overlapping or adjacent findings.

    Null texts and texts without findings are unchanged.
    """
    text, spans = col("row.text"), col("spans")

    def redact(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit("\ufeff".encode("utf-32-be")), segment), "UTF-32")

        leading_spans = F.filter(
            spans, lambda span: span["start"] > coalesce(span["covered"], lit(-1))
        )
        clean_segments = transform(
            leading_spans,
            lambda span: slice_text(coalesce(span["covered"], lit(0)), span["start"]),
        )
        return array_join(
            array_append(
                clean_segments, slice_text(array_max(spans["end"]), length(text))
            ),
            marker,
        )

    # UTF-32 is fixed-width, so seeking takes constant time. Slicing a string would rescan it from the start each time.
    redacted_text = when(spans.isNull(), text).otherwise(
        let(encode(make_valid_utf8(text), "UTF-32"), redact)
    )
    return unwrap_documents(_with_findings(documents, distance), text=redacted_text)
