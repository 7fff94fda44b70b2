"""Concept hierarchy traversal and aggregation of review mentions by concept and topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    lit,
)

from reviewloom.functions.arrays import coalesce_array, word_array, create_word_df
from reviewloom.operators import normalize
from reviewloom.operators.dictionary import Dictionary
from reviewloom.operators.reviews import with_sentiment
from reviewloom.operators.stopwords import StopWordList
from reviewloom.plans.lineage import checkpoint, checkpoint_and_sum
from reviewloom.plans.lookup import LookupTable

# Default topics to track.
TOPICS = ("quality", "product", "excellent", "broken")


def hypernym_closure(hypernyms: DataFrame) -> DataFrame:
    """Compute the transitive closure as ``(synset_id, ancestor_id, distance)``, using shortest-path distances.

    Uses path doubling: once all distances up to ``max_distance`` are known, paths of exactly that length are extended
    by a known path. Each join doubles the distance covered, so even deep hierarchies converge in a few iterations.
    Cycles are allowed.
    """
    distance = col("distance")
    paths = hypernyms.select(
        "synset_id", col("hypernym_id").alias("ancestor_id"), lit(1).alias("distance")
    )
    max_distance = 1
    while True:
        shortest_paths = (
            paths.where(col("synset_id") != col("ancestor_id"))
            .groupBy("synset_id", "ancestor_id")
            .agg(F.min(distance).alias("distance"))
        )
        closure, frontier_size = checkpoint_and_sum(
            shortest_paths, distance == max_distance
        )
        if not frontier_size:
            return closure
        frontier = closure.where(distance == max_distance).select(
            "synset_id", col("ancestor_id").alias("via")
        )
        extensions = closure.select(
            col("synset_id").alias("via"),
            "ancestor_id",
            (distance + max_distance).alias("distance"),
        )
        paths = closure.unionByName(
            LookupTable.of_stored(extensions).join(frontier, "via", "inner").drop("via")
        )
        max_distance *= 2


def concept_rollup(
    reviews: DataFrame,
    stop_words: StopWordList,
    dictionary: Dictionary,
    hypernyms: DataFrame,
) -> DataFrame:
    """Count noun mentions, distinct words and reviews per concept, rolled up from each noun's first sense."""
    nouns = LookupTable.of(
        dictionary.first_senses().where(col("pos") == "n").select("word", "synset_id")
    )
    words = normalize.explode_content_words(reviews, stop_words).select(
        "review_id", "word"
    )
    mentions = checkpoint(nouns.join(words, "word", "inner"))

    ancestors = (
        hypernym_closure(hypernyms)
        .groupBy("synset_id")
        .agg(collect_list("ancestor_id").alias("above"))
    )
    ancestors_and_self = array_append(coalesce_array(col("above")), col("synset_id"))
    mentioned_synsets = LookupTable.of(
        mentions.groupBy("synset_id")
        .agg(count("*").alias("n_mentions"), count_distinct("word").alias("n_words"))
        .join(ancestors, "synset_id", "left")
        .select(
            "synset_id", "n_mentions", "n_words", ancestors_and_self.alias("lineage")
        )
    )
    # Each word has one first sense, so mention and word counts are additive up the hierarchy. Review counts are not.
    additive_counts = (
        mentioned_synsets.table.select(
            explode("lineage").alias("synset_id"), "n_mentions", "n_words"
        )
        .groupBy("synset_id")
        .agg(F.sum("n_mentions").alias("n_mentions"), F.sum("n_words").alias("n_words"))
    )
    review_counts = (
        mentioned_synsets.join(mentions.select("review_id", "synset_id"), "synset_id")
        .groupBy("review_id")
        .agg(array_distinct(flatten(collect_list("lineage"))).alias("concepts"))
        .select(explode("concepts").alias("synset_id"))
        .groupBy("synset_id")
        .agg(count("*").alias("n_reviews"))
    )
    synset_names = dictionary.synsets.select("synset_id", "synset_name")
    return synset_names.join(additive_counts, "synset_id").join(
        review_counts, "synset_id"
    )


def synonym_mentions(
    reviews: DataFrame,
    stop_words: StopWordList,
    lemmas: LookupTable,
    dictionary: Dictionary,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Count reviews mentioning each topic, grouped by sentiment.

    ``n_direct`` counts reviews that mention the topic word itself, and ``n_any`` also includes its synonyms. A review
    mentions a term if one of its content words, or that word's lemma, equals the term.
    """
    topic_words = create_word_df(reviews.sparkSession, topics)
    terms = dictionary.all_synonyms(topic_words).unionByName(
        topic_words.withColumn("synonym", col("word"))
    )
    terms = terms.select(col("word").alias("topic"), col("synonym").alias("lemma"))
    word_forms = terms.withColumn("word", col("lemma")).unionByName(
        terms.join(lemmas.table, "lemma")
    )
    topic_lookup = LookupTable.of(
        word_forms.select(
            "word", "topic", (col("lemma") == col("topic")).alias("direct")
        )
    )

    labelled = with_sentiment(reviews)
    words = normalize.explode_content_words(labelled, stop_words).select(
        "review_id", "sentiment", "word"
    )
    topic_counts = (
        topic_lookup.join(words, "word", "inner")
        .groupBy("review_id", "sentiment", "topic")
        .agg(F.max("direct").alias("direct"))
        .groupBy("topic", "sentiment")
        .agg(count_if("direct").alias("n_direct"), count("*").alias("n_any"))
    )
    totals = labelled.groupBy("sentiment").agg(count("*").alias("n_reviews"))
    topic_sentiment_pairs = totals.withColumn("topic", explode(word_array(topics)))
    return topic_sentiment_pairs.join(
        topic_counts, ["topic", "sentiment"], "left"
    ).fillna(0, ["n_direct", "n_any"])
