"""Detect record boundaries in delimited files that are read line by line in parallel.

A line that ends inside a quoted cell is merged with the following lines only if the result is a
*well-formed* record: the quoting is valid, the last cell is closed, and the cell count is correct.
Otherwise the quote is treated as stray. Its line becomes a separate record and parsing resumes on
the next line, so a malformed row never consumes the rows after it.

Only lines containing a quote affect record boundaries, and only a few numbers per line are
shuffled. These lines are processed in tiles (line ranges of bounded size). A tile's initial quote
state is unknown, so it is evaluated for both the open and the closed state, and the results are
propagated across tiles to resolve the actual one. The text of single-line records is not shuffled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfspark.functions.cells import UNCLOSED_QUOTED_CELL, QUOTED_CELL, VALID_CELL
from shelfspark.operators.membership import BloomKeyFilter
from shelfspark.sinks.workspace import materialize

# Maximum lines per record; more than the number of characters a spreadsheet cell can hold.
MAX_RECORD_LINES = 2**16
# Tile size as a multiple of the maximum record length. Each tile overlaps the next by that length.
RECORDS_PER_TILE = 16

_LINE_KEY = ["file", "line"]
_TILE_KEY = ["file", "tile"]
_STRICT_CELL_PATTERN = rf'(?:{QUOTED_CELL}|[^,"]*+)'
_OPENS_QUOTE_PATTERN = rf"\A(?:{VALID_CELL},)*+{UNCLOSED_QUOTED_CELL}\z"
_CONTINUES_QUOTE_PATTERN = rf"\A(?:{_STRICT_CELL_PATTERN},)*+{UNCLOSED_QUOTED_CELL}\z"
_CLOSES_QUOTE_PATTERN = rf"\A(?:{_STRICT_CELL_PATTERN},)*+{_STRICT_CELL_PATTERN}\r?\z"
_CELL_AND_COMMA_PATTERN = rf"\G{VALID_CELL},"


def find_records(
    text_df: DataFrame,
    num_columns: int | None = None,
    line_end: str = "\n",
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Return each ``record`` in a text scan with its ``file`` and 1-based starting ``line``.

    The output is unordered, and every line belongs to exactly one record. ``is_first`` flags each
    file's first non-empty record, and the scan's partition columns are preserved. Lines are merged
    only if the record has ``num_columns`` cells (when given) and at most ``max_record_lines`` lines.
    """
    lines, has_unclosed_quotes = _add_line_numbers(text_df)
    source_columns = [*(name for name in text_df.columns if name != "value"), "file"]
    output_columns = [
        *source_columns,
        "line",
        "is_first",
        F.col("value").alias("record"),
    ]
    if not has_unclosed_quotes:
        return lines.select(output_columns)

    multiline_df = materialize(
        _find_multiline_record_lines(lines, num_columns, max_record_lines)
    )
    flagged_df = BloomKeyFilter(multiline_df, *_LINE_KEY).mark(
        lines, "may_be_joined", *_LINE_KEY
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "value")))["value"]
    merged_df = (
        flagged_df.where("may_be_joined")
        .join(multiline_df, _LINE_KEY, "left")
        .groupBy(*source_columns, F.coalesce("first_line", "line"))
        .agg(F.bool_or("is_first"), F.array_join(sorted_lines, line_end))
    )
    return flagged_df.where("NOT may_be_joined").select(output_columns).union(merged_df)


def _add_line_numbers(text_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lines numbered per file, and whether any line ends inside a quoted cell."""
    value, row_id = F.col("value"), F.col("place")
    lines = materialize(
        text_df.select(
            "*",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            (value.contains('"') & value.rlike(_OPENS_QUOTE_PATTERN)).alias("opens"),
        )
    )
    blocks = lines.groupBy("file", "block").agg(
        F.count("*").alias("lines"),
        F.max(row_id).alias("last"),
        F.min(F.when(value != "", row_id)).alias("filled"),
        F.bool_or("opens").alias("opens"),
    )
    file_window = Window.partitionBy("file")
    line_offset = F.sum("lines").over(file_window.orderBy("block")) - F.col("last")
    blocks = materialize(
        blocks.withColumn("shift", line_offset).select(
            "file",
            "block",
            "shift",
            F.min(F.col("filled") + F.col("shift"))
            .over(file_window)
            .alias("first_filled"),
            F.bool_or("opens").over(file_window).alias("file_opens"),
        )
    )
    # Safe to broadcast: there is one row per input split, and the driver already tracks every split.
    numbered_df = (
        lines.join(F.broadcast(blocks), ["file", "block"])
        .withColumn("line", row_id + F.col("shift"))
        .withColumn("is_first", F.col("line").eqNullSafe(F.col("first_filled")))
    )
    return numbered_df, not blocks.where("file_opens").isEmpty()


def _find_multiline_record_lines(
    lines: DataFrame, num_columns: int | None, max_lines: int
) -> DataFrame:
    """Map each ``line`` of a multiline record to the record's ``first_line``."""
    tile_window = Window.partitionBy(_TILE_KEY)
    file_window = Window.partitionBy("file")
    boundaries = _with_last_line(
        _build_tiles(lines, max_lines), num_columns, max_lines
    ).where("is_own")
    can_start_record = F.col("last_line").isNotNull()
    line_states = _propagate_quote_state(
        boundaries, can_start_record, F.col("stays_open"), tile_window.orderBy("line")
    )
    is_last = F.lead("line").over(tile_window.orderBy("line")).isNull()
    line_states = line_states.withColumn("is_last", is_last)
    line_states = materialize(line_states.where(can_start_record | F.col("is_last")))

    tiles = line_states.where("is_last").select(*_TILE_KEY, "after.*")
    tile_states = _propagate_quote_state(
        tiles, F.col("if_closed"), F.col("if_open"), file_window.orderBy("tile")
    )
    tile_states = tile_states.select(
        *_TILE_KEY, F.col("before.if_closed").alias("starts_open")
    )
    return (
        line_states.join(tile_states, _TILE_KEY)
        .where(
            can_start_record
            & ~F.expr("if(starts_open, before.if_open, before.if_closed)")
        )
        .select("file", "line", F.explode(F.sequence("line", "last_line")))
        .toDF("file", "first_line", "line")
    )


def _build_tiles(lines: DataFrame, max_lines: int) -> DataFrame:
    """Compute how each line with a quote would parse as the continuation of an open record.

    Each line is assigned to its own ``tile``, and also to the previous one if it is in the overlap.
    """
    value = F.col("value")
    line = F.col("line")
    tile_size = RECORDS_PER_TILE * max_lines
    continuation = F.concat(F.lit('"'), value)
    own_tile, overlap_tile = (
        F.floor((line - offset) / tile_size) for offset in (0, max_lines)
    )
    return (
        lines.where(F.col("file_opens") & value.contains('"'))
        .select(
            *_LINE_KEY,
            F.when(F.col("opens"), _count_delimiters(value)).alias("opening_commas"),
            continuation.rlike(_CONTINUES_QUOTE_PATTERN).alias("stays_open"),
            continuation.rlike(_CLOSES_QUOTE_PATTERN).alias("closes"),
            _count_delimiters(continuation).alias("commas"),
        )
        .withColumn("tile", F.explode(F.sequence(overlap_tile, own_tile)))
        .withColumn("is_own", F.col("tile") == own_tile)
    )


def _with_last_line(
    tiles: DataFrame, num_columns: int | None, max_lines: int
) -> DataFrame:
    """Add the ``last_line`` of the well-formed record that could start at each line, if any."""
    desc_window = Window.partitionBy(_TILE_KEY).orderBy(F.desc("line"))
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    end_candidate = F.when(
        ~F.col("stays_open"), F.struct("line", "closes", "later_commas")
    )
    end = F.col("stop")
    cell_count = 1 + F.col("opening_commas") + F.col("later_commas") - end.later_commas
    has_valid_count = (
        cell_count == num_columns if num_columns else cell_count.isNotNull()
    )
    is_well_formed = (
        end.closes & has_valid_count & (end.line - F.col("line") < max_lines)
    )
    return (
        tiles.withColumn(
            "later_commas", F.sum("commas").over(desc_window) - F.col("commas")
        )
        .withColumn(
            "stop", F.last(end_candidate, ignorenulls=True).over(lookahead_window)
        )
        .withColumn("last_line", F.when(is_well_formed, end.line))
        .select(*_TILE_KEY, "line", "last_line", "stays_open", "is_own")
    )


def _count_delimiters(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_CELL_AND_COMMA_PATTERN))


def _propagate_quote_state(
    df: DataFrame, if_closed: Column, if_open: Column, window: WindowSpec
) -> DataFrame:
    """Add the quote state ``before`` and ``after`` each row, for both possible initial states.

    ``if_closed`` and ``if_open`` indicate whether a record is open after a row, given the state
    just before it. Each row preserves the state, toggles it or resets it to a fixed value, so the
    running state follows from the latest reset and the parity of the toggles since then.
    """

    def build_state(from_closed: Column, from_open: Column) -> Column:
        return F.struct(from_closed.alias("if_closed"), from_open.alias("if_open"))

    parity = F.col("flipped")
    initial_states = [F.lit(False), F.lit(True)]
    parity_df = df.withColumn(
        "flipped", F.count_if(if_closed & ~if_open).over(window) % 2 == 1
    )
    last_reset = F.last(
        F.when(if_closed == if_open, if_closed != parity), ignorenulls=True
    )
    after = build_state(
        *(
            F.coalesce(last_reset.over(window), state) != parity
            for state in initial_states
        )
    )
    before = F.coalesce(F.lag("after").over(window), build_state(*initial_states))
    return (
        parity_df.withColumn("after", after)
        .withColumn("before", before)
        .drop("flipped")
    )
