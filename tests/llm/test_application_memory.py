"""Tests for the driver memory usage of the training-data operators."""

from pyspark.sql.functions import col

from reviewloom.llm.near_copies import find_near_duplicate_groups
from reviewloom.llm.quality import QualityModel
from tests.llm.support import make_numbered_documents_df, words


def test_quality_model_fit_does_not_collect_features(spark, monkeypatch):
    def to_arrow_spy(df):
        collected_columns.extend(df.columns)
        return original_to_arrow(df)

    # The low-quality text is synthetic test data.
    documents_df = make_numbered_documents_df(
        spark, ["$$$ ### 111 111", "A plain sentence, written with some care."] * 20
    )
    collected_columns = []
    original_to_arrow = type(documents_df).toArrow
    monkeypatch.setattr(type(documents_df), "toArrow", to_arrow_spy)
    model = QualityModel.fit(
        documents_df,
        documents_df.select("doc_id", col("text").startswith("A").alias("label")),
    )
    assert "features" not in collected_columns
    assert [row.text[0] for row in model.keep_good(documents_df).collect()] == [
        "A"
    ] * 20


def test_near_duplicate_search_frees_unreferenced_jvm_objects(spark):
    jvm = spark._jvm
    strong_ref = jvm.java.util.concurrent.atomic.AtomicReference(jvm.java.lang.Object())
    weak_ref = jvm.java.lang.ref.WeakReference(strong_ref.get())
    # Like a long-lived broadcast, the object is in the old generation when it is released, so minor GCs miss it.
    jvm.System.gc()
    strong_ref.set(None)
    base_words = words("base", 200)
    groups_df = find_near_duplicate_groups(
        make_numbered_documents_df(
            spark, [" ".join(base_words[start:]) for start in range(3)]
        )
    )
    assert weak_ref.get() is None
    assert sorted(row.kept for row in groups_df.collect()) == [False, False, True]
