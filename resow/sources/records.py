"""Parse export files into records, which span multiple lines if a quoted field has a line break.

Spark reads a multiline CSV file in a single task, because a split cannot tell whether it starts
inside a quote. This module reads the splits in parallel as plain lines and then reassembles them:

1. Each line is evaluated for both start states, outside and inside a quote. It either preserves
   the quote state, toggles it, or resets it to a fixed value.
2. The same holds for each chunk (``piece``) of several thousand lines. A prefix sum over the chunks
   finds those that start inside a quote, from the parity of the toggles since the last reset.
3. Such a chunk's leading lines are reassigned to the chunk where their record started, and the same
   prefix sum within a chunk finds all record boundaries. Chunks with no open quote skip the shuffle.

A stray quote corrupts only its own line. A quote opens a field only at the start of that field, and
a line that cannot continue an open field starts a new record. A record that is unterminated or
longer than ``MAX_RECORD_BYTES`` is emitted as individual lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resow.functions.sql import aliased_columns
from resow.scaling.lookup import Lookup
from resow.storage.scratch import staged

# A chunk has at most 2**PIECE_BITS lines and never crosses a split boundary.
PIECE_BITS = 14
MAX_RECORD_BYTES = 256 << 20

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
COMPLETE_FIELDS_PATTERN = rf'(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^;]*+;)*+'
ENDS_IN_QUOTE_PATTERN = rf'{COMPLETE_FIELDS_PATTERN}"{QUOTED_TEXT_PATTERN}\z'
OPENS_QUOTE_PATTERN = rf"\A{ENDS_IN_QUOTE_PATTERN}"
STAYS_IN_QUOTE_PATTERN = rf'\A{QUOTED_TEXT_PATTERN}(?:\z|";{ENDS_IN_QUOTE_PATTERN})'
CLOSES_QUOTE_PATTERN = rf'\A{QUOTED_TEXT_PATTERN}"(?:;|\r?\z)'


def read_lines(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Read the files at a path as ``raw_line`` bytes with a ``file_id`` and increasing ``line_id``.

    The result is staged because Spark may split a file differently each time it plans a scan.
    """
    # A file's splits map to partitions in file order.
    lines = spark.read.text(path, lineSep=line_end).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").cast("binary").alias("raw_line"),
    )
    # Quotes and semicolons are the same bytes in every supported encoding.
    text = F.decode("raw_line", "ISO-8859-1")
    has_quote = F.col("raw_line").cast("string").contains('"')
    # Whether a line that starts inside a quote also ends in one; null if it cannot start in one.
    from_inside = F.when(~has_quote | text.rlike(STAYS_IN_QUOTE_PATTERN), True).when(
        text.rlike(CLOSES_QUOTE_PATTERN), False
    )
    end_states = {
        "from_outside": has_quote & text.rlike(OPENS_QUOTE_PATTERN),
        "from_inside": from_inside,
    }
    return staged(lines.withColumns(end_states))


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file, without a trailing carriage return."""
    first_line_ids = Lookup.of(
        lines.groupBy("file_id").agg(*aliased_columns(line_id="min(line_id)"))
    )
    first_lines = first_line_ids.join_to(lines, ["file_id", "line_id"], "left_semi")
    return first_lines.select("file_id", "line_id", _strip_carriage_return())


def assemble_records(lines: DataFrame, line_end: str = "\n") -> DataFrame:
    """Return one row per record, with its first ``line_id`` and its line count as ``file_lines``.

    Line breaks within ``raw_line`` are preserved; the record terminator is removed.
    """
    lines = lines.withColumn("piece", F.shiftright("line_id", PIECE_BITS))
    multiline_chunks = Lookup.of(_find_multiline_chunks(lines))
    standalone_lines = multiline_chunks.join_to(
        lines, ["file_id", "piece"], "left_anti"
    )
    single_line_records = standalone_lines.selectExpr(
        "file_id", "line_id", "raw_line", "1 AS file_lines"
    )
    merged_records = _merge_record_lines(
        _assign_to_start_chunk(
            multiline_chunks.join_to(lines, ["file_id", "piece"], "inner")
        ),
        line_end,
    )
    return single_line_records.union(merged_records).select(
        "file_id", "line_id", _strip_carriage_return(), "file_lines"
    )


def _strip_carriage_return() -> Column:
    stripped_sql = "substring(raw_line, 1, length(raw_line) - 1)"
    return F.expr(
        f"IF(endswith(raw_line, X'0D'), {stripped_sql}, raw_line) AS raw_line"
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add the quote state a line resets to, if any (``fixed``), and a toggle flag (``flips``)."""
    from_inside_sql = "coalesce(from_inside, from_outside)"
    return lines.select(
        "*",
        *aliased_columns(
            fixed=f"IF(from_outside = {from_inside_sql}, int(from_outside), NULL)",
            flips=f"int(from_outside AND NOT {from_inside_sql})",
        ),
    )


def _with_quote_states(
    steps: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``begins_open`` and ``ends_open`` flags. Each window partition starts outside a quote."""
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    toggle_count = F.sum("flips").over(window.rowsBetween(Window.unboundedPreceding, 0))
    last_reset_offset = F.last(F.expr("fixed + flipped"), ignorenulls=True)
    return (
        steps.withColumn("flipped", toggle_count)
        .withColumn(
            "anchor",
            last_reset_offset.over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "begins_open", F.expr("(coalesce(anchor, 0) + flipped - flips) % 2 = 1")
        )
        .withColumn(
            "ends_open", F.expr("coalesce(fixed, int(begins_open) + flips) = 1")
        )
    )


def _find_multiline_chunks(lines: DataFrame) -> DataFrame:
    """Find chunks that may hold multiline records. Lines up to ``last_lead`` continue a record.

    ``home`` is the chunk where that record started, or null if it is unterminated or too long.
    """
    # Pack the line ID and a one-bit flag into a single number that sorts by line ID.
    chunk_stats = (
        _with_quote_transitions(lines)
        .groupBy("file_id", "piece")
        .agg(
            *aliased_columns(
                last_fixed="max(2 * line_id + fixed)",
                flipping="collect_list(IF(flips = 1, 2 * line_id, NULL))",
                lead_end="min(IF(from_inside, NULL, 2 * line_id + int(from_inside IS NOT NULL)))",
                last_line="max(line_id)",
                bytes="sum(length(raw_line) + 1)",
                opens="bool_or(from_outside)",
            )
        )
    )
    toggles_since_reset = "size(filter(flipping, line -> line > last_fixed))"
    chunk_transitions = chunk_stats.select(
        "*",
        *aliased_columns(
            fixed=f"(last_fixed + {toggles_since_reset}) % 2",
            flips="size(flipping) % 2",
        ),
    )
    record_spans_chunk = "(begins_open AND lead_end IS NULL)"
    preceding_window = "PARTITION BY file_id ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    start_chunk = f"IF(begins_open, max(IF({record_spans_chunk}, NULL, piece)) OVER ({preceding_window}), NULL)"
    record_window = "OVER (PARTITION BY file_id, began_in)"
    is_valid_record = f"""bool_or(lead_end % 2 = 1) {record_window}
                   AND sum(IF({record_spans_chunk}, bytes, 0)) {record_window} <= {MAX_RECORD_BYTES}"""
    target_chunk = f"IF({is_valid_record}, began_in, NULL)"
    last_continuation_id = (
        "IF(begins_open, coalesce((lead_end - 1) DIV 2, last_line), -1)"
    )
    return (
        _with_quote_states(chunk_transitions.drop("flipping"), ["file_id"], "piece")
        .select("*", *aliased_columns(began_in=start_chunk))
        .filter("begins_open OR opens")
        .select(
            "file_id",
            "piece",
            *aliased_columns(home=target_chunk, last_lead=last_continuation_id),
        )
    )


def _assign_to_start_chunk(lines: DataFrame) -> DataFrame:
    """Reassign continuation lines to their record's start chunk. Orphan lines stay separate."""
    is_orphan = "line_id <= last_lead AND home IS NULL"
    return lines.select(
        "file_id",
        "line_id",
        "raw_line",
        *aliased_columns(
            piece="IF(line_id <= last_lead, coalesce(home, piece), piece)",
            from_outside=f"from_outside AND NOT ({is_orphan})",
            from_inside=f"IF({is_orphan}, NULL, from_inside)",
        ),
    )


def _merge_record_lines(lines: DataFrame, line_end: str) -> DataFrame:
    """Merge lines into records with one shuffle by chunk. Chunks must start outside a quote."""
    chunk_keys = ["file_id", "piece"]
    running_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    record_start_id = F.expr(
        "IF(begins_open AND from_inside IS NOT NULL, NULL, line_id)"
    )
    records = (
        _with_quote_states(_with_quote_transitions(lines), chunk_keys, "line_id")
        .withColumn("record", F.max(record_start_id).over(running_window))
        .groupBy(*chunk_keys, "record")
        .agg(
            *aliased_columns(
                parts="sort_array(collect_list(struct(line_id, raw_line, 1 AS file_lines)))",
                closes="NOT bool_and(ends_open)",
                bytes="sum(length(raw_line) + 1)",
            )
        )
    )
    raw_line = F.array_join(
        F.col("parts.raw_line").cast("array<string>"), line_end
    ).cast("binary")
    merged_record = F.struct(
        F.col("record").alias("line_id"),
        raw_line.alias("raw_line"),
        F.size("parts").alias("file_lines"),
    )
    is_valid_record = F.col("closes") & (F.col("bytes") <= MAX_RECORD_BYTES)
    return records.select(
        "file_id",
        F.inline(
            F.when(is_valid_record, F.array(merged_record)).otherwise(F.col("parts"))
        ),
    )
