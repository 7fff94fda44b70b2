"""Named entity extraction using a gazetteer and number, money and date patterns.

Only names in the gazetteer are matched. ``reviewloom.learning.recognizer`` also recognises unlisted names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    exists,
    get,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reviewloom.functions import ratings, text
from reviewloom.functions.arrays import collect_in_order, coalesce_array
from reviewloom.functions.mentions import MONTH_NAMES
from reviewloom.plans.layout import with_column_evaluated_once
from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.ranking import top_k_per_group

# Entity types reported by default.
ENTITY_LABELS = ("PERSON", "ORG", "GPE", "PRODUCT", "DATE", "MONEY", "CARDINAL")
# Entity types for which comparing review ratings is meaningful.
RATED_LABELS = ("ORG", "PRODUCT", "GPE")

# Vocabulary for the number, date and money patterns.
NUMBER_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)
TIME_UNITS = (
    "hour",
    "hours",
    "day",
    "days",
    "week",
    "weeks",
    "month",
    "months",
    "year",
    "years",
)
CURRENCY_WORDS = ("dollar", "dollars")
# The longest pattern is a date such as "May 5 , 2020".
_PATTERN_TOKENS = 4

_SENTENCE_KEYS = ("review_id", "sent_id")


def normalize_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Return ``(name, label, entity_label)``, normalizing each phrase to lower-case tokens joined by spaces.

    ``label`` is the minimum label per name. Entities require a type, so ``entity_label`` is the minimum non-empty label.
    """
    name = lower(array_join(text.cased_tokens("phrase"), " "))
    label = col("label")
    valid_entries = gazetteer.select(name.alias("name"), label).where(
        (col("name") != "") & label.isNotNull()
    )
    entity_label = F.min(nullif(label, lit(""))).alias("entity_label")
    return valid_entries.groupBy("name").agg(F.min(label).alias("label"), entity_label)


def find_proper_noun_spans(tagged_tokens: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each maximal span of consecutive proper nouns in a sentence, with its ``phrase`` and any ``aggregates``."""
    run_id = col("pos") - row_number().over(
        Window.partitionBy(*_SENTENCE_KEYS).orderBy("pos")
    )
    return (
        tagged_tokens.where(col("tag").isin("NNP", "NNPS"))
        .withColumn("run", run_id)
        .groupBy(*_SENTENCE_KEYS, "run")
        .agg(
            F.min("pos").alias("start_pos"),
            F.max("pos").alias("end_pos"),
            array_join(collect_in_order("token", "pos"), " ").alias("phrase"),
            *aggregates,
        )
        .drop("run")
    )


def chunk_entities(tagged_tokens: DataFrame, gazetteer: LookupTable) -> DataFrame:
    """Return the spans from :func:`find_proper_noun_spans` with their gazetteer ``label``, or null if unmatched."""
    chunks = find_proper_noun_spans(tagged_tokens)
    return gazetteer.join(chunks.withColumn("name", lower("phrase")), "name").select(
        *chunks.columns, "label"
    )


def _is_number(word: Column) -> Column:
    starts_with_digit = F.ascii(word).between(ord("0"), ord("9"))
    return word.isin(*NUMBER_WORDS) | (
        starts_with_digit & word.rlike(r"\A[0-9]++(?:[.,][0-9]++)*+\z")
    )


def _span(length: Column, label: str | None = None) -> Column:
    return struct(
        length.alias("length"), lit(label).cast("string").alias("pattern_label")
    )


def _match_pattern_spans(tokens: Column) -> Column:
    """Return ``(length, pattern_label)`` for each pattern that matches at the start of a token array."""
    first, second, third, fourth = (
        lower(get(tokens, offset)) for offset in range(_PATTERN_TOKENS)
    )
    is_number = _is_number(first)
    is_month_day = first.isin(*MONTH_NAMES) & second.rlike(r"\A[0-9]{1,2}\z")
    patterns = [
        (is_number, 1, "CARDINAL"),
        (
            ((first == "$") & _is_number(second))
            | (is_number & second.isin(*CURRENCY_WORDS)),
            2,
            "MONEY",
        ),
        (is_month_day | (is_number & second.isin(*TIME_UNITS)), 2, "DATE"),
        (is_month_day & (third == ",") & fourth.rlike(r"\A[0-9]{4}\z"), 4, "DATE"),
    ]
    return array_compact(
        array(
            *[when(is_match, _span(lit(n), label)) for is_match, n, label in patterns]
        )
    )


def _find_candidate_starts(
    sentences: DataFrame, passthrough_columns: Sequence[str], gazetteer: LookupTable
) -> DataFrame:
    """Return tokens that could start a name or pattern, with lookahead tokens (``ahead``) and candidate name ``lengths``."""
    name_tokens = split("name", " ")
    word = col("word")
    first_token_lookup = LookupTable.of(
        gazetteer.table.groupBy(name_tokens[0].alias("word")).agg(
            collect_set(size(name_tokens)).alias("lengths")
        )
    )
    max_span_length = max(
        _PATTERN_TOKENS,
        first_token_lookup.table.agg(F.max(array_max("lengths"))).first()[0] or 0,
    )
    lookahead = F.slice("_tokens", col("start_pos") + 1, max_span_length)
    tokens = (
        with_column_evaluated_once(sentences, "_tokens", text.cased_tokens("sentence"))
        .select(
            *passthrough_columns,
            "_tokens",
            posexplode("_tokens").alias("start_pos", "token"),
        )
        .select(
            *passthrough_columns,
            "start_pos",
            lower("token").alias("word"),
            lookahead.alias("ahead"),
        )
    )
    is_candidate = (
        col("lengths").isNotNull() | _is_number(word) | word.isin("$", *MONTH_NAMES)
    )
    return first_token_lookup.join(tokens, "word").where(is_candidate)


def _candidates(
    sentences: DataFrame, passthrough_columns: Sequence[str], gazetteer: LookupTable
) -> DataFrame:
    """Return every token span that matches a gazetteer name or a pattern, including overlapping spans."""
    length = col("length")
    name_spans = transform(coalesce_array(col("lengths")), lambda n: _span(n))
    mention = array_join(F.slice("ahead", 1, length), " ")
    spans = (
        _find_candidate_starts(sentences, passthrough_columns, gazetteer)
        .select(
            *passthrough_columns,
            "start_pos",
            "ahead",
            inline(concat(name_spans, _match_pattern_spans(col("ahead")))),
        )
        .where(length <= size("ahead"))
        .withColumns(
            {
                "end_pos": col("start_pos") + length - 1,
                "mention": mention,
                "name": lower(mention),
            }
        )
        .drop("ahead")
    )
    return (
        gazetteer.join(spans, "name")
        .select(
            *passthrough_columns,
            "start_pos",
            "end_pos",
            coalesce("pattern_label", "entity_label").alias("label"),
            "mention",
        )
        .where(col("label").isNotNull())
    )


def _drop_overlaps(
    candidates: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Greedily select non-overlapping spans, preferring the longest, then the leftmost, then the smallest label.

    Each chain of overlapping spans is resolved independently, which keeps groups small even for long sentences.
    """
    start, end = col("start_pos"), col("end_pos")
    sentence_window = Window.partitionBy(*_SENTENCE_KEYS).orderBy(
        "start_pos", "end_pos", "label"
    )
    max_previous_end = F.max(end).over(
        sentence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chain_id = F.max(when(start > coalesce("reached", lit(-1)), start)).over(
        sentence_window
    )

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        has_overlap = exists(
            acc,
            lambda other: (other.start_pos <= span.end_pos)
            & (span.start_pos <= other.end_pos),
        )
        return when(has_overlap, acc).otherwise(array_append(acc, span))

    ranked_span = struct(
        (start - end).alias("priority"), start, end, "label", "mention"
    )
    span_array_type = "array<struct<priority int, start_pos int, end_pos int, label string, mention string>>"
    return (
        candidates.withColumn("reached", max_previous_end)
        .withColumn("chain", chain_id)
        .groupBy(*passthrough_columns, "chain")
        .agg(sort_array(collect_list(ranked_span)).alias("spans"))
        .select(
            *passthrough_columns,
            inline(
                aggregate("spans", array().cast(span_array_type), append_if_disjoint)
            ),
        )
        .drop("priority")
    )


def extract_entities(
    sentences: DataFrame,
    gazetteer: LookupTable,
    labels: Sequence[str] | None = ENTITY_LABELS,
) -> DataFrame:
    """Return one row per entity in each ``sentence``: the other input columns, token span, ``label`` and ``mention``.

    Overlaps are resolved across all entity types before filtering by ``labels``; ``None`` keeps every type.
    """
    passthrough_columns = [name for name in sentences.columns if name != "sentence"]
    entities = _drop_overlaps(
        _candidates(sentences, passthrough_columns, gazetteer), passthrough_columns
    )
    return entities if labels is None else entities.where(col("label").isin(*labels))


def entity_counts(entities: DataFrame) -> DataFrame:
    """Return ``(label, n)`` with the mention count of each entity type present."""
    return entities.groupBy("label").agg(count("*").alias("n"))


def top_entities(entities: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(label, rank, mention, n)`` for the ``k`` most frequent lower-cased mentions of each entity type."""
    counts = entities.groupBy("label", lower("mention").alias("mention")).agg(
        count("*").alias("n")
    )
    return top_k_per_group(counts, ["label"], k, [desc("n"), "mention"])


def entity_sentiment(
    entities: DataFrame, labels: Sequence[str] = RATED_LABELS
) -> DataFrame:
    """Aggregate review ratings per mentioned entity. ``entities`` must include ``sentiment`` and ``rating_num``."""
    return (
        entities.where(col("label").isin(*labels))
        .select(
            "review_id",
            "sentiment",
            "rating_num",
            "label",
            lower("mention").alias("mention"),
        )
        .distinct()
        .groupBy("label", "mention")
        .agg(*ratings.rating_summary())
    )
