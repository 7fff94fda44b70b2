import logging
import random

import pytest

from reviewloom.jobs import loading
from reviewloom.operators.exports import Exports, with_review_ids
from reviewloom.queries import exports_sql
from reviewloom.sources.dataset import SCHEMAS
from reviewloom.sources.export_files import read_export_files
from tests.odd_tables import EXPORTS
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    make_df,
    to_sorted_rows,
    run_sql,
    write_export,
)

ACCEPTED_ROWS = (
    f"{exports_sql.PARSED_RECORDS} SELECT file_id, row_no, fields FROM accepted"
)
ACCEPTED_REVIEWS = f"""{exports_sql.PARSED_RECORDS}
SELECT file_id, row_no, fields[coalesce(text_no, 1)] AS body, fields[rating_no] FROM accepted WHERE body IS NOT NULL
"""


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("exports")
    for file_id, records in EXPORTS.items():
        write_export(directory / f"{file_id}.tsv", records)
    return str(directory)


@pytest.fixture(scope="module")
def exports(spark, export_dir):
    return Exports(read_export_files(spark, export_dir))


def test_parses_ragged_records(exports):
    assert [
        row.fields
        for row in exports.rows().where("file_id = 1").orderBy("row_no").collect()
    ] == [
        ["1", "ok", "5"],
        ["2", "short", None],
        ["4", 'a "q"\tb\nc', "1"],
        ["5", None, "3"],
        ["6", None, None],
        ["7", '5" screen \\ "fits"', " 2 "],
        ["8", "\n\n", "1.5"],
        ["1", "ok", "5"],
        [None, None, None],
    ]


def test_export_files_match_stored_records(exports, odd_dir):
    assert_same_rows(exports.rows(), run_sql(odd_dir, ACCEPTED_ROWS))
    assert_same_rows(exports.audit(), run_sql(odd_dir, exports_sql.EXPORT_AUDIT))


def test_reassembles_records_across_input_splits(spark, tmp_path):
    rng = random.Random(2)

    def random_field():
        value = "".join(rng.choices('""\t\n\n\raé\\', k=rng.choice([0, 2, 5, 40])))
        needs_quotes = "\t" in value or "\n" in value or value.startswith('"')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    records = ["header"] + [
        "\t".join(random_field() for _ in range(rng.randint(1, 4))) for _ in range(300)
    ]
    write_export(tmp_path / "1.tsv", records)
    session = spark.newSession()
    for key, value in {
        **TINY_LIMITS,
        "spark.sql.files.maxPartitionBytes": "700",
    }.items():
        session.conf.set(key, value)
    rows = read_export_files(session, str(tmp_path)).orderBy("line_no").collect()
    assert [row.raw_line for row in rows] == records


def test_reassembles_records_across_part_files(spark, tmp_path):
    write_export(tmp_path / "file_id=9" / "part-0", ["body", '"one'])
    write_export(tmp_path / "file_id=9" / "part-1", ['two"', "three"])
    write_export(tmp_path / "shop A+B 50%.tsv", ["text", "other"])
    reviews_df = Exports(read_export_files(spark, str(tmp_path))).reviews()
    assert to_sorted_rows(reviews_df.where("file_id = 9")) == [
        (9, 0, "one\ntwo", None),
        (9, 1, "three", None),
    ]
    assert [row.review_text for row in reviews_df.where("file_id <> 9").collect()] == [
        "other"
    ]


def test_reads_single_file_with_bom_and_crlf(spark, tmp_path, output, caplog):
    path = tmp_path / "3.tsv"
    path.write_bytes('﻿body\tstars\r\n"a\r\nb"\t5\r\nlast\t1'.encode())
    exports = Exports(read_export_files(spark, str(path), crlf=True))
    assert to_sorted_rows(exports.column_roles()) == [
        (3, "3.tsv", "body", False, "stars")
    ]
    assert to_sorted_rows(exports.reviews()) == [
        (3, 0, "a\r\nb", "5"),
        (3, 1, "last", "1"),
    ]
    crlf_disabled_df = loading.load_review_exports(
        Exports(read_export_files(spark, str(path))), output
    )
    assert (
        crlf_disabled_df.where("row_no = 0").first().rating == "5\r"
        and "unless crlf is set" in caplog.text
    )


def make_valid_records(n_records, template="review {0}\t{0}"):
    return [template.format(index) for index in range(n_records)]


# Intentionally malformed exports.
MALFORMED_EXPORTS = {
    1: ["body\tstars", "fine\t1", '"never closed\t2', *make_valid_records(1000)],
    2: [
        "body\tstars",
        '"never closed\t2',
        *make_valid_records(20),
        *make_valid_records(20, '"quoted\n{0}"\t{0}'),
        '"nor this',
    ],
    3: [
        f"{record}\r"
        for record in [
            "stars\tbody",
            "1\tfine",
            "2\t",
            "3\tNA",
            "",
            '4\t"two\r\nlines"',
        ]
    ],
}


@pytest.mark.parametrize("fixture", ["spark", "cramped_spark"])
def test_unclosed_quotes_and_carriage_returns_do_not_drop_records(
    request, tmp_path, fixture
):
    session = request.getfixturevalue(fixture)
    for file_id, records in MALFORMED_EXPORTS.items():
        write_export(tmp_path / f"{file_id}.tsv", records)
    rows = [
        (file_id, *record)
        for file_id, records in MALFORMED_EXPORTS.items()
        for record in enumerate(records)
    ]
    file_records_df = read_export_files(session, str(tmp_path))
    assert [row.raw_line for row in sorted(file_records_df.collect())] == [
        row[2] for row in rows
    ]

    audit_rows = (
        Exports(make_df(session, rows, SCHEMAS["export_lines"])).audit().collect()
    )
    loaded_counts = dict(
        Exports(file_records_df).reviews().groupBy("file_id").count().collect()
    )
    assert (
        loaded_counts
        == {row.file_id: row.n_accepted - row.n_without_text for row in audit_rows}
        == {1: 1002, 2: 42, 3: 4}
    )


def test_export_summary_reconciles_with_quarantine(exports, odd_dir, output):
    summary_df = loading.explore_exports(exports, output)
    assert_same_rows(summary_df, run_sql(odd_dir, exports_sql.EXPORT_ACCOUNTS))
    skipped_counts_df = summary_df.where("n_skipped > 0").select("file_id", "n_skipped")
    assert_same_rows(
        skipped_counts_df, output.read("quarantine").groupBy("file_id").count()
    )


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No review exports found.*nowhere"):
        read_export_files(spark, str(tmp_path / "nowhere"))


def test_column_roles_follow_header_order_unless_overridden(exports):
    assert to_sorted_rows(exports.column_roles().drop("export_name")) == [
        (1, "body", False, "stars"),
        (2, "review_id", False, None),
        (3, "remarks", True, None),
        (4, "Review_Score", False, "Review_Score"),
    ]
    overridden = Exports(
        exports.records.drop("export_name"),
        text_column="review_text",
        rating_column="flag",
    )
    assert to_sorted_rows(overridden.column_roles())[:2] == [
        (1, "body", False, "stars"),
        (2, "review_text", False, "flag"),
    ]


def test_typed_table_infers_column_types(exports):
    typed_df = exports.typed_table(1)
    assert typed_df.dtypes == [
        ("row_no", "bigint"),
        ("id", "bigint"),
        ("body", "string"),
        ("stars", "double"),
    ]
    assert typed_df.where("id = 7").first().stars == 2.0


def test_load_logs_warning_and_is_idempotent(exports, odd_dir, output, caplog):
    loading.load_review_exports(exports, output)
    with caplog.at_level(logging.WARNING):
        loading.load_review_exports(exports, output)
    assert "3.tsv ('remarks')" in caplog.text
    assert_same_rows(output.read("reviews"), run_sql(odd_dir, ACCEPTED_REVIEWS))


def test_audit_quarantines_raw_records_with_extra_fields(exports, output):
    loading.audit_exports(exports, output)
    assert to_sorted_rows(output.read("quarantine")) == [
        (1, "1.tsv", 3, "3\tlong\t4\textra"),
        (1, "1.tsv", 4, "3\tlong\t4\t"),
    ]


def test_review_ids_follow_file_and_row_order(cramped_spark, export_dir):
    reviews_df = with_review_ids(
        Exports(read_export_files(cramped_spark, export_dir)).reviews()
    )
    review_ids = [
        row.review_id for row in reviews_df.orderBy("file_id", "row_no").collect()
    ]
    assert review_ids == [0, 1, 2, 5, 6, 7, 8, 9, 10]
