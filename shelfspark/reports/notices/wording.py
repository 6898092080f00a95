"""Column expressions that render the text of a letter from an enriched notice.

Missing values are omitted together with their labels.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.amounts import format_dollars
from shelfspark.functions.conditions import first_match
from shelfspark.functions.dates import format_long_date, format_long_date_with_weekday
from shelfspark.functions.text import concat_non_empty, null_if_empty
from shelfspark.reports.notices.rules import (
    BILL,
    OVERDUE,
    PICKUP,
    Stationery,
    LetterTemplate,
)

LINE_BREAK = "\n"
PARAGRAPH_BREAK = "\n\n"
INDENT = "    "


def salutation() -> Column:
    """Return the first name, or the last name if it is null, with each word capitalized."""
    return F.initcap(F.coalesce("firstname", "lastname"))


def recipient() -> Column:
    """Format the patron's name and address."""
    full_name = concat_non_empty(" ", "firstname", "lastname")
    return concat_non_empty(
        LINE_BREAK,
        full_name,
        "street1",
        concat_non_empty(" ", "city1", "state1", "zip1"),
    )


def sender(stationery: Stationery) -> Column:
    """Format the sending branch's name and address, falling back to head office."""
    city_line = concat_non_empty(" ", "sender_city", "sender_zipcode")
    branch_address = concat_non_empty(
        LINE_BREAK, "sender_name", "sender_address1", city_line
    )
    return _with_head_office_fallback(
        branch_address, LINE_BREAK.join(stationery.head_office_address)
    )


def contact(stationery: Stationery) -> Column:
    """Format the sending branch's name and phone number, falling back to head office."""
    branch_contact = concat_non_empty(" at ", "sender_name", "sender_phone")
    return _with_head_office_fallback(branch_contact, stationery.head_office_contact)


def item_fields() -> dict[str, Column]:
    """Return a copy's text fields by name. Fields unused by the notice type are null."""
    notice_type = F.col("noticetype")
    barcode = F.when(notice_type != PICKUP, F.concat(F.lit("("), "item", F.lit(")")))
    return {
        "title_line": concat_non_empty(" - ", "title", "author"),
        "call_line": concat_non_empty(" ", "callnumber", barcode),
        "date_text": format_long_date_with_weekday("dueornotneededafterdate"),
        "cost_text": F.when(notice_type == BILL, format_dollars("amountdebited")),
        "pickup": F.when(notice_type == PICKUP, F.col("sender_name")),
    }


def opening(stationery: Stationery) -> Column:
    """Render the part of the letter above the item list."""
    return concat_non_empty(
        PARAGRAPH_BREAK,
        concat_non_empty(
            LINE_BREAK, F.lit(stationery.library_name), sender(stationery)
        ),
        recipient(),
        format_long_date("noticedate"),
        F.concat(_format_labelled_value(stationery.greeting, salutation()), F.lit(",")),
        _text_by_notice_type(stationery, lambda template: template.heading),
        _text_by_notice_type(stationery, lambda template: template.introduction),
    )


def render_item_entry(stationery: Stationery) -> Column:
    """Render one copy's entry in the item list as indented lines."""
    fields = item_fields()
    lines = (
        fields["title_line"],
        fields["call_line"],
        _format_labelled_value(
            _text_by_notice_type(stationery, lambda template: template.date_label),
            fields["date_text"],
        ),
        _format_labelled_value(stationery.cost_label, fields["cost_text"]),
        _format_labelled_value(stationery.pickup_label, fields["pickup"]),
    )
    return F.concat_ws(
        LINE_BREAK, *(F.concat(F.lit(INDENT), null_if_empty(line)) for line in lines)
    )


def render_closing(stationery: Stationery) -> Column:
    """Render the part of the letter below the item list."""
    return concat_non_empty(
        PARAGRAPH_BREAK,
        _text_by_notice_type(stationery, lambda template: template.warning),
        F.concat(
            _format_labelled_value(stationery.contact_label, contact(stationery)),
            F.lit("."),
        ),
        F.lit(stationery.sign_off),
    )


def _with_head_office_fallback(branch_text: Column, head_office_text: str) -> Column:
    return F.when(F.col("sender_address1").isNull(), head_office_text).otherwise(
        branch_text
    )


def _format_labelled_value(label: Column | str, value: Column) -> Column:
    return F.concat(F.lit(label), F.lit(" "), null_if_empty(value))


def _text_by_notice_type(
    stationery: Stationery, get_text: Callable[[LetterTemplate], str]
) -> Column:
    templates = {
        BILL: stationery.bill,
        PICKUP: stationery.pickup,
        OVERDUE: stationery.overdue,
    }
    return first_match(
        (F.col("noticetype") == code, get_text(template))
        for code, template in templates.items()
    )
