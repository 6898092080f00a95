"""Assemble notices into letters, one per notice type and patron.

A letter lists its notices by date, barcode and branch, and takes its sender and date from the
first one. An institutional card can cause heavy data skew, so the print outputs are built from
individual entries or pages and never collect a whole letter in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import format_long_date
from shelfspark.functions.text import wrap_text
from shelfspark.operators.ordering import (
    with_row_number,
    with_running_total,
    sort_balanced,
    top_n_per_group,
)
from shelfspark.reports.notices import wording
from shelfspark.reports.notices.rules import LETTER_TYPES, Stationery
from shelfspark.reports.notices.wording import LINE_BREAK, PARAGRAPH_BREAK

LETTER_KEY = ["noticetype", "patronid"]
LINE_ORDER = ["noticedate", "item", "noticebranch"]
PAGE_BREAK = "\f"
OPENING, ENTRY, CLOSING = range(3)


def with_line_numbers(notices: DataFrame) -> DataFrame:
    """Add ``line_no`` within each letter, and flag the first (``opens``) and last (``closes``) line."""
    line_no = F.col("line_no")
    return (
        with_row_number(notices, LETTER_KEY, _line_sort_keys(), "line_no")
        .withColumns({"opens": line_no == 1, "closes": line_no == F.col("group_rows")})
        .drop("group_rows")
    )


def render_blocks(notices: DataFrame, stationery: Stationery) -> DataFrame:
    """Render a ``text`` block for each ``part`` of a letter: the opening, each entry and the closing.

    The opening and closing rows also include the letter's ``notice_date`` and ``salutation``.
    """
    entries = notices.select(
        *LETTER_KEY,
        *LINE_ORDER,
        F.lit(ENTRY).alias("part"),
        wording.render_item_entry(stationery).alias("text"),
    )
    opening = wording.opening(stationery)
    closing = wording.render_closing(stationery)
    text_by_part = F.create_map(F.lit(OPENING), opening, F.lit(CLOSING), closing)
    boundary_blocks = top_n_per_group(notices, LETTER_KEY, _line_sort_keys(), 1).select(
        *LETTER_KEY,
        "noticebranch",
        format_long_date("noticedate").alias("notice_date"),
        wording.salutation().alias("salutation"),
        F.explode(text_by_part).alias("part", "text"),
    )
    blocks = entries.unionByName(boundary_blocks, allowMissingColumns=True)
    return blocks.withColumn("text", F.replace("text", F.lit(PAGE_BREAK), F.lit(" ")))


def build_letter_slices(blocks: DataFrame) -> DataFrame:
    """Range-partition the blocks and concatenate them in order per letter and partition (``slice``)."""
    partitioned = blocks.repartitionByRange(*LETTER_KEY, *_block_sort_keys())
    # Structs sort nulls first, so prefix each field with an is-null flag to sort nulls last.
    sort_key = [field for name in LINE_ORDER for field in (F.isnull(name), name)]
    sorted_blocks = F.sort_array(F.collect_list(F.struct("part", *sort_key, "text")))
    heading = F.struct("noticebranch", "notice_date", "salutation")
    return (
        partitioned.withColumn("slice", F.spark_partition_id())
        .groupBy(*LETTER_KEY, "slice")
        .agg(
            F.count_if(F.col("part") == ENTRY).alias("item_count"),
            F.when(F.count("item") > 0, F.array_join(sorted_blocks["item"], ",")).alias(
                "items"
            ),
            F.array_join(
                F.array_remove(sorted_blocks["text"], ""), PARAGRAPH_BREAK
            ).alias("text"),
            F.max(F.when(F.col("part") == OPENING, heading)).alias("heading"),
        )
    )


def assemble_letters(blocks: DataFrame) -> DataFrame:
    """Return one row per letter, with its barcodes and full text.

    This is the only output that holds a letter as a single value, so it must fit in one task's
    memory. That task only concatenates the few slices that upstream tasks sorted and merged.
    """
    slices = F.sort_array(F.collect_list(F.struct("slice", "items", "text")))
    slices_by_letter = build_letter_slices(blocks).groupBy(*LETTER_KEY)
    return slices_by_letter.agg(
        F.sum("item_count").alias("item_count"),
        F.array_join(slices["items"], ",").alias("items"),
        F.max("heading").alias("heading"),
        F.array_join(F.array_remove(slices["text"], ""), PARAGRAPH_BREAK).alias(
            "letter"
        ),
    ).select(
        _section_index().alias("section"),
        *LETTER_KEY,
        "item_count",
        "items",
        "heading.*",
        "letter",
    )


def build_print_batch(blocks: DataFrame) -> DataFrame:
    """Return the text blocks sorted by section and patron, with a page break after each letter."""
    sorted_blocks = sort_balanced(
        blocks, _section_index(), "patronid", *_block_sort_keys()
    )
    terminator = F.when(F.col("part") == CLOSING, LINE_BREAK + PAGE_BREAK).otherwise(
        LINE_BREAK
    )
    return sorted_blocks.select(F.concat("text", terminator).alias("value"))


def pages(blocks: DataFrame, width: int, height: int) -> DataFrame:
    """Return one row per page of at most ``height`` lines of ``width`` characters, plus a footer.

    Each letter starts on a new page. The footer includes the card number so that loose pages can
    be matched to their envelope. ``item_count`` is the number of entries that start on the page.
    """
    separator = F.when(F.col("part") == CLOSING, "").otherwise(LINE_BREAK)
    lines = F.split(
        F.concat(wrap_text("text", width, wording.INDENT), separator), LINE_BREAK
    )
    with_line_offsets = with_running_total(
        blocks.withColumn("lines", lines),
        keys=LETTER_KEY,
        order=_block_sort_keys(),
        value=F.size("lines"),
        running="last_line",
        total="letter_lines",
    )
    line_no = F.col("first_line") + F.col("pos")
    footer = F.format_string("Card %s, page %d of %d", "patronid", "page", "pages")
    return (
        with_line_offsets.withColumn(
            "first_line", F.col("last_line") - F.size("lines") + 1
        )
        .select("*", F.posexplode("lines").alias("pos", "line"))
        .groupBy(
            _section_index().alias("section"),
            *LETTER_KEY,
            F.ceil(line_no / height).alias("page"),
            F.ceil(F.col("letter_lines") / height).alias("pages"),
        )
        .agg(
            F.count_if((F.col("part") == ENTRY) & (F.col("pos") == 0)).alias(
                "item_count"
            ),
            F.sort_array(F.collect_list(F.struct(line_no, "line"))).alias("body"),
        )
        .withColumn(
            "text",
            F.concat_ws(PARAGRAPH_BREAK, F.array_join("body.line", LINE_BREAK), footer),
        )
        .drop("body")
    )


def build_print_document(letter_pages: DataFrame) -> DataFrame:
    """Return the text of each page in print order, followed by a page break."""
    sorted_pages = letter_pages.orderBy("section", "patronid", "page")
    return sorted_pages.select(
        F.concat("text", F.lit(LINE_BREAK + PAGE_BREAK)).alias("value")
    )


def _line_sort_keys() -> list[Column]:
    return [F.asc_nulls_last(name) for name in LINE_ORDER]


def _block_sort_keys() -> list[Column | str]:
    return ["part", *_line_sort_keys(), "text"]


def _section_index() -> Column:
    return F.array_position(F.lit(list(LETTER_TYPES)), F.col("noticetype")).cast("int")
