"""Unsupervised sentence boundary detection, inspired by Kiss and Strunk (2006).

A sentence starter is a normally lowercase word that often appears capitalised after an unambiguous sentence boundary.
An abbreviation is a word that usually ends with a period but is rarely followed by a starter. The criteria compare
proportions, so they apply to a corpus of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    rtrim,
    size,
    try_divide,
    when,
)

from reviewloom.functions import text
from reviewloom.functions.arrays import collect_in_order
from reviewloom.functions.text import CLOSING_PUNCTUATION, NON_SPACE, SPACE
from reviewloom.plans.layout import repartition_by_keys
from reviewloom.plans.lineage import checkpoint, checkpoint_and_sum
from reviewloom.plans.lookup import LookupTable
from reviewloom.sources.storage import OutputFolder

# A word is an abbreviation candidate only if at least this fraction of its occurrences end with a period.
MIN_PERIOD_SHARE = 0.6
# Critical value of the log-likelihood ratio at the 0.1% significance level.
MIN_LOG_LIKELIHOOD_RATIO = 10.83

_WORD = r"(?<![\p{L}\p{N}])(?<!\p{L}\.)\p{L}++(?:\.\p{L}++)*+"
# Matches text up to the next candidate sentence boundary, including trailing whitespace.
_SEGMENT = rf"(?s)(?={NON_SPACE}).*?(?:[.!?]{CLOSING_PUNCTUATION}*+{SPACE}++|\z)"


def _split_segments(reviews: DataFrame) -> DataFrame:
    """Return one row per segment, with any ``word`` before a single final period and any capitalised ``next_word``."""
    segments = col("pieces")
    segment_pairs = arrays_zip(
        segments.alias("piece"), F.slice(segments, 2, size(segments)).alias("next")
    )
    return (
        reviews.select(
            "review_id", text.extract_matches("review_text", _SEGMENT).alias("pieces")
        )
        .select("review_id", posexplode(segment_pairs).alias("pos", "pair"))
        .select(
            "review_id",
            "pos",
            "pair.piece",
            col("pair.next").isNull().alias("is_last"),
            lower(regexp_extract("pair.piece", rf"({_WORD})\.{SPACE}++\z", 1)).alias(
                "word"
            ),
            lower(regexp_extract("pair.next", rf"\A(?=\p{{Lu}}){_WORD}", 0)).alias(
                "next_word"
            ),
        )
    )


def _count_words(reviews: DataFrame) -> DataFrame:
    token = col("token")
    return (
        reviews.select(
            explode(
                text.extract_matches("review_text", rf"{_WORD}(?:\.(?!\.))?")
            ).alias("token")
        )
        .groupBy(lower(rtrim(token, lit("."))).alias("word"))
        .agg(
            count("*").alias("n"),
            count_if(token.endswith(".")).alias("n_with_period"),
            count_if(token == lower(token)).alias("n_lower"),
        )
    )


def _log_likelihood_ratio(
    joint_count_column: str, n_events: int, n_words: int
) -> Column:
    """Compute Dunning's log-likelihood ratio for a word (count ``n``) and an event; null unless positively associated."""
    n = col("n")
    n_joint = col(joint_count_column)
    event_rate = n_events / max(1, n_words)
    cells = [
        (n_joint, n * event_rate),
        (n - n_joint, n * (1 - event_rate)),
        (n_events - n_joint, (n_words - n) * event_rate),
        (n_words - n - n_events + n_joint, (n_words - n) * (1 - event_rate)),
    ]
    llr = 2 * sum(
        coalesce(observed * log(try_divide(observed, expected)), lit(0.0))
        for observed, expected in cells
    )
    return when(n_joint > n * event_rate, llr)


@dataclass(frozen=True)
class SentenceSplitter:
    """Sentence splitter backed by two ``(word, evidence)`` lookup tables of lowercase words."""

    abbreviations: LookupTable
    starters: LookupTable

    @classmethod
    def fit(cls, reviews: DataFrame) -> SentenceSplitter:
        word_counts = checkpoint(_count_words(reviews))
        n_words, n_periods = (
            total or 0
            for total in word_counts.agg(F.sum("n"), F.sum("n_with_period")).first()
        )
        is_significant = col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO
        abbrev_candidates = LookupTable.of(
            word_counts.where(col("n_with_period") >= MIN_PERIOD_SHARE * col("n"))
            .select(
                "word",
                _log_likelihood_ratio("n_with_period", n_periods, n_words).alias(
                    "evidence"
                ),
            )
            .where(is_significant)
        )

        boundaries = checkpoint(
            _split_segments(reviews)
            .where(~col("is_last"))
            .groupBy("word", "next_word")
            .count()
        )
        unambiguous = abbrev_candidates.join(boundaries, "word", "anti").groupBy(
            col("next_word").alias("word")
        )
        starts, n_unambiguous = checkpoint_and_sum(
            unambiguous.agg(F.sum("count").alias("n_starts")), col("n_starts")
        )
        starter_rows, n_with_starter = checkpoint_and_sum(
            starts.join(word_counts, "word")
            .where(2 * col("n_lower") >= col("n") - col("n_starts"))
            .select(
                "word",
                "n_starts",
                _log_likelihood_ratio("n_starts", n_unambiguous, n_words).alias(
                    "evidence"
                ),
            )
            .where(is_significant),
            col("n_starts"),
        )
        starters = LookupTable.of(starter_rows.select("word", "evidence"))

        next_word_lookup = starters.renamed(
            {"word": "next_word", "evidence": "starter"}
        )
        starter_share = F.sum(
            col("count") * col("starter").isNotNull().cast("int")
        ) / F.sum("count")
        abbreviations = (
            next_word_lookup.join(
                abbrev_candidates.join(boundaries, "word", "inner"), "next_word"
            )
            .groupBy("word", "evidence")
            .agg(starter_share.alias("starter_share"))
            .where(col("starter_share") <= n_with_starter / max(1, n_unambiguous) / 3)
        )
        return cls(LookupTable.of(abbreviations.select("word", "evidence")), starters)

    def save(self, folder: OutputFolder) -> None:
        folder.write_all(
            {
                "abbreviations": self.abbreviations.table,
                "sentence_starters": self.starters.table,
            }
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> SentenceSplitter:
        return cls(
            LookupTable.of_stored(folder.read("abbreviations")),
            LookupTable.of_stored(folder.read("sentence_starters")),
        )

    def split(self, reviews: DataFrame) -> DataFrame:
        """Return ``(review_id, sent_id, sentence)``. An abbreviation ends a sentence only if a starter follows it."""
        segments = _split_segments(repartition_by_keys(reviews, "review_id"))
        segments = self.abbreviations.renamed({"evidence": "abbreviation"}).join(
            segments, "word"
        )
        segments = self.starters.renamed(
            {"word": "next_word", "evidence": "starter"}
        ).join(segments, "next_word")
        ends_sentence = col("abbreviation").isNull() | col("starter").isNotNull()
        preceding_window = (
            Window.partitionBy("review_id")
            .orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sentence = regexp_extract(
            array_join(collect_in_order("piece", "pos"), ""), rf"(?s)\A.*{NON_SPACE}", 0
        )
        return (
            segments.withColumn(
                "sent_id", count_if(ends_sentence).over(preceding_window).cast("int")
            )
            .groupBy("review_id", "sent_id")
            .agg(sentence.alias("sentence"))
        )
