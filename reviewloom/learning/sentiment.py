"""Text sentiment classification, using review ratings as training labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col

from reviewloom.functions.arrays import word_array
from reviewloom.functions.ratings import NEUTRAL, SENTIMENTS
from reviewloom.operators.reviews import with_sentiment
from reviewloom.operators.stopwords import StopWordList
from reviewloom.operators.term_vectors import TermModel
from reviewloom.plans.lineage import checkpoint
from reviewloom.sources.storage import OutputFolder


@dataclass(frozen=True)
class SentimentModel:
    """Logistic regression on TF-IDF vectors."""

    terms: TermModel
    classifier: PipelineModel

    @classmethod
    def fit(
        cls, reviews: DataFrame, stop_words: StopWordList, passes: int = 20
    ) -> SentimentModel:
        """Train on reviews with a numeric rating. If the vocabulary is empty, the model always predicts neutral."""
        rated_reviews = with_sentiment(reviews).where(col("rating_num").isNotNull())
        term_model = TermModel.fit(rated_reviews, stop_words)
        if not term_model.size:
            fallback = SQLTransformer(
                statement=f"SELECT *, {SENTIMENTS.index(NEUTRAL)} AS prediction FROM __THIS__"
            )
            return cls(term_model, PipelineModel([fallback]))
        label = array_position(word_array(SENTIMENTS), col("sentiment")) - 1
        training_data = checkpoint(
            term_model.with_weights(rated_reviews).select(
                "weights", label.alias("label")
            )
        )
        estimator = LogisticRegression(
            featuresCol="weights",
            family="multinomial",
            maxIter=passes,
            regParam=1 / term_model.n_reviews,
            standardization=False,
        )
        return cls(term_model, PipelineModel([estimator.fit(training_data)]))

    def save(self, folder: OutputFolder) -> None:
        folder.write("vocabulary", self.terms.vocabulary)
        self.classifier.write().overwrite().save(folder.claim("classifier"))

    @classmethod
    def load(cls, folder: OutputFolder, stop_words: StopWordList) -> SentimentModel:
        return cls(
            TermModel(folder.read("vocabulary"), stop_words),
            PipelineModel.load(folder.path("classifier")),
        )

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add a ``predicted`` sentiment column based only on the review text."""
        predicted = word_array(SENTIMENTS)[col("prediction").cast("int")].alias(
            "predicted"
        )
        return self.classifier.transform(self.terms.with_weights(reviews)).select(
            *reviews.columns, predicted
        )
