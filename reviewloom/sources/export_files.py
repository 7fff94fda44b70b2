"""Read TSV exports into complete records, in parallel even within a single file.

Spark's CSV reader must read a file in one task if quoted fields can contain line breaks. This reader splits files at
any line feed and finds multiline records using only a few metadata columns for the lines that contain quotes.
Each chunk of those lines is scanned under both initial quote states (inside and outside a quoted field), and a small
table of per-chunk results then resolves the actual state. Only the text of multiline records is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    url_decode,
    when,
    xxhash64,
)

from reviewloom.functions import tsv
from reviewloom.functions.arrays import collect_in_order
from reviewloom.plans.lineage import checkpoint, checkpoint_and_sum
from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.settings import LINES_PER_CHUNK
from reviewloom.sources import storage

_SPLIT_KEYS = ["file", "split"]
_CHUNK_KEYS = ["file_id", "chunk"]
_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}


def export_id(name: Column) -> Column:
    """Return an export's ``file_id``: 7 for the names ``7.tsv`` and ``file_id=7``, or a hash for other name formats."""
    int_pattern = "(0|-?[1-9][0-9]*)"
    matches = [
        regexp_extract(name, pattern, 1)
        for pattern in (rf"^{int_pattern}\.tsv$", f"^file_id={int_pattern}$")
    ]
    return coalesce(*[match.try_cast("long") for match in matches], xxhash64(name))


def _export_name(spark: SparkSession, path: str, file_uri: Column) -> Column:
    """Return the name of the export, directly under the input path, that a file URI belongs to."""
    depth = storage.depth(spark, path) + (0 if storage.is_file(spark, path) else 1)
    encoded_name = split(regexp_replace(file_uri, "^[^/]*(?://[^/]*)?", ""), "/")[depth]
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def _preceding_rows_window(
    partition_cols: list[str], order_cols: list[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_quote_state(df: DataFrame, preceding_window: WindowSpec) -> DataFrame:
    """Add ``continues_<initial state>``: whether a quoted field is open before each row (a line or a chunk of lines).

    ``after_<state>`` indicates whether a row leaves a field open, given the state before it. If both columns agree,
    the row resets the state to that value; otherwise it preserves or flips the state.
    """
    after_outside = col("after_outside")
    after_inside = col("after_inside")
    flips = col("flips")
    last_reset = last(
        when(after_outside == after_inside, after_inside.cast("int") + flips),
        ignorenulls=True,
    )
    return df.withColumn(
        "flips", count_if(after_outside & ~after_inside).over(preceding_window)
    ).withColumns(
        {
            f"continues_{state}": (
                coalesce(last_reset.over(preceding_window), lit(int(inside))) + flips
            )
            % 2
            == 1
            for state, inside in _INITIAL_QUOTE_STATES.items()
        }
    )


def _select_by_quote_state(starts_inside: Column, prefix: str) -> Column:
    return when(starts_inside, col(f"{prefix}_inside")).otherwise(
        col(f"{prefix}_outside")
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_id, export_name, line_no, line)`` for every physical line."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
    )
    lines = checkpoint(lines)
    name = _export_name(spark, path, col("file")).alias("export_name")
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        name, count("*").alias("n_lines"), F.min("serial").alias("first_serial")
    )
    lines_before = coalesce(
        F.sum("n_lines").over(_preceding_rows_window(["export_name"], _SPLIT_KEYS)),
        lit(0),
    )
    split_cols = {
        "file_id": export_id(col("export_name")),
        "shift": lines_before - col("first_serial"),
    }
    joined = LookupTable.of(splits.withColumns(split_cols), uses="n_lines").join(
        lines, _SPLIT_KEYS
    )
    return joined.select(
        "file_id",
        "export_name",
        (col("serial") + col("shift")).alias("line_no"),
        "line",
    )


def _find_quote_transitions(lines: DataFrame) -> DataFrame:
    """Compute the quote state transition of each line with an unescaped quote, independently of other lines."""
    line = col("line")
    return lines.where(tsv.has_unescaped_quote(line)).select(
        "file_id",
        floor(col("line_no") / LINES_PER_CHUNK.read(lines.sparkSession)).alias("chunk"),
        "line_no",
        tsv.closes_field(line).alias("closes"),
        *[
            tsv.ends_inside_quotes(line, inside).alias(f"after_{state}")
            for state, inside in _INITIAL_QUOTE_STATES.items()
        ],
    )


def _with_next_transition(transitions: DataFrame) -> DataFrame:
    """Add the ``next`` transition in the export, and leave a field open only if that transition closes it."""
    transition = struct("line_no", "closes")
    chunk_heads = transitions.groupBy(*_CHUNK_KEYS).agg(
        F.min(transition).alias("first")
    )
    next_heads = chunk_heads.select(
        *_CHUNK_KEYS,
        lead("first")
        .over(Window.partitionBy("file_id").orderBy("chunk"))
        .alias("next"),
    )
    next_in_chunk = lead(transition).over(
        Window.partitionBy(*_CHUNK_KEYS).orderBy("line_no")
    )
    next_closes = coalesce("next.closes", lit(False))
    with_next = transitions.join(next_heads, _CHUNK_KEYS).withColumn(
        "next", coalesce(next_in_chunk, "next")
    )
    return with_next.withColumns(
        {
            f"after_{state}": col(f"after_{state}") & next_closes
            for state in _INITIAL_QUOTE_STATES
        }
    )


def _scan_chunks(transitions: DataFrame) -> DataFrame:
    """For each initial chunk state, find each transition's record start (if within the chunk) and resulting state."""
    chunk_window = _preceding_rows_window(_CHUNK_KEYS, ["line_no"])
    result_cols = []
    for state in _INITIAL_QUOTE_STATES:
        is_continuation = col(f"continues_{state}")
        record_start = when(~is_continuation, col("line_no"))
        result_cols.append(
            coalesce(record_start, F.max(record_start).over(chunk_window)).alias(
                f"start_{state}"
            )
        )
        result_cols.append(
            _select_by_quote_state(is_continuation, "after").alias(f"after_{state}")
        )
    return checkpoint(
        _with_quote_state(transitions, chunk_window).select(
            *_CHUNK_KEYS, "line_no", "next", *result_cols
        )
    )


def _resolve_chunk_states(scanned: DataFrame) -> DataFrame:
    """Find whether each chunk ``starts_inside`` quotes, and the last record start before it (``earlier_start``)."""
    result_cols = [
        f"{prefix}_{state}"
        for prefix in ("start", "after")
        for state in _INITIAL_QUOTE_STATES
    ]
    chunk_ends = scanned.groupBy(*_CHUNK_KEYS).agg(
        *[max_by(name, "line_no").alias(name) for name in result_cols]
    )
    file_window = _preceding_rows_window(["file_id"], ["chunk"])
    starts_inside = col("continues_outside")
    earlier_start = (
        F.max(_select_by_quote_state(starts_inside, "start"))
        .over(file_window)
        .alias("earlier_start")
    )
    return _with_quote_state(chunk_ends, file_window).select(
        *_CHUNK_KEYS, starts_inside.alias("starts_inside"), earlier_start
    )


def _find_record_starts(transitions: DataFrame) -> DataFrame:
    """Return ``(file_id, line_no, start)`` for every line that belongs to a multiline record."""
    scanned = _scan_chunks(_with_next_transition(transitions))
    starts_inside = col("starts_inside")
    start = coalesce(_select_by_quote_state(starts_inside, "start"), "earlier_start")
    first_line = when(start == col("line_no"), start).otherwise(col("line_no") + 1)
    open_quotes = scanned.join(_resolve_chunk_states(scanned), _CHUNK_KEYS).where(
        _select_by_quote_state(starts_inside, "after")
    )
    line_numbers = explode(sequence(first_line, "next.line_no")).alias("line_no")
    return open_quotes.select("file_id", line_numbers, start.alias("start"))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    transitions, n_open_quotes = checkpoint_and_sum(
        _find_quote_transitions(lines), col("after_outside")
    )
    if not n_open_quotes:
        return lines
    with_start = LookupTable.of(_find_record_starts(transitions)).join(
        lines, ["file_id", "line_no"]
    )
    start = col("start")
    by_record = with_start.where(start.isNotNull()).groupBy(
        "file_id", "export_name", "start"
    )
    multiline_records = by_record.agg(
        array_join(collect_in_order("line", "line_no"), "\n")
    )
    return (
        with_start.where(start.isNull()).select(*lines.columns).union(multiline_records)
    )


def read_export_files(spark: SparkSession, path: str, crlf: bool = False) -> DataFrame:
    """Read one ``(file_id, line_no, raw_line, export_name)`` row per unparsed record, numbered by its first line.

    ``path`` is a UTF-8 file or a directory of exports. Each export in a directory is a file, or a directory of part
    files concatenated in name order. A quoted field spans a line break only if the next unescaped quote closes a field.
    Otherwise the quote is literal text, so an unclosed quote never loses a record. With ``crlf``, a carriage return at
    the end of a record is treated as part of the line terminator and removed.
    """
    storage.require_input(spark, path, "review exports")
    raw_line = regexp_replace("line", r"\r\z", "") if crlf else col("line")
    records = _merge_multiline_records(_read_numbered_lines(spark, path))
    return records.select(
        "file_id", "line_no", raw_line.alias("raw_line"), "export_name"
    )
