import random

from pyspark.sql.functions import col, lit, try_parse_url

from reviewloom.llm.boilerplate import audit_boilerplate, remove_boilerplate_lines
from tests.llm import plain
from tests.llm.support import EDGE_CASE_TEXTS, collect_column
from tests.support import make_df


def make_pages_df(spark, pages):
    rows = [(doc_id, host, text, None) for doc_id, (host, text) in enumerate(pages)]
    return make_df(
        spark, rows, "doc_id bigint, host string, text string, n_chars bigint"
    )


def test_detects_boilerplate_by_per_host_document_frequency(session):
    pages = [
        ("a", "Menu\nhalf\n\none\n Menu\r"),
        ("a", "Menu\nhalf\n"),
        ("a", "Menu"),
        ("a", "often\noften\noften\n"),
        ("b", "Menu\nalone"),
        *[(None, "Menu")] * 3,
    ]
    result_df = audit_boilerplate(
        make_pages_df(session, pages), col("host"), ratio=0.5, min_pages=2
    )
    assert collect_column(result_df, "text") == [
        "half\n\none",
        "half\n",
        "",
        *[text for _, text in pages[3:]],
    ]
    assert collect_column(result_df, "n_lines_dropped") == [2, 1, 1, 0, 0, 0, 0, 0]
    assert collect_column(result_df, "n_chars")[:3] == [9, 5, 0]


def test_matches_reference_on_random_and_edge_case_pages(session):
    rng = random.Random(0)

    def make_random_page():
        return "\n".join(
            f"line {int(rng.paretovariate(0.4))}{rng.choice(['', ' '])}"
            for _ in range(20)
        )

    long_page = "\n".join(map(str, range(20_000)))
    pages = [(rng.choice("aaabc"), make_random_page()) for _ in range(300)] + [
        ("odd", text) for text in EDGE_CASE_TEXTS * 3
    ]
    pages += [("long", f"{long_page}\nown {i}") for i in range(3)]
    cleaned_texts = collect_column(
        remove_boilerplate_lines(make_pages_df(session, pages), col("host"), 0.04, 3),
        "text",
    )
    assert cleaned_texts == plain.remove_boilerplate(pages, 0.04, 3)


def test_accepts_host_parsed_from_url(spark):
    pages = [(f"https://example.com/{i}", f"Home\npage {i}") for i in range(3)] + [
        ("no url", "Home")
    ]
    cleaned_df = remove_boilerplate_lines(
        make_pages_df(spark, pages), try_parse_url("host", lit("HOST"))
    )
    assert collect_column(cleaned_df, "text") == ["page 0", "page 1", "page 2", "Home"]
