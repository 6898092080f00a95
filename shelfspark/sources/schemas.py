"""Schema definitions and validation for all input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfspark.functions.amounts import MONEY

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()

# A large log should be partitioned by this column, the date of its ``systemtimestamp``.
LOG_DATE_COLUMN = "event_date"


class SchemaError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "titles": _build_schema(
        bid=LONG,
        author=TEXT,
        title=TEXT,
        isbn=TEXT,
        upc=TEXT,
        format=INT,
        publishingdate=TEXT,
        callnumber=TEXT,
        bibtype=INT,
        acqtype=INT,
    ),
    "copies": _build_schema(
        item=TEXT,
        bid=LONG,
        status=TEXT,
        media=INT,
        location=INT,
        branch=INT,
        owningbranch=INT,
        cn=TEXT,
        price=MONEY,
        circhistory=INT,
        cumulativehistory=INT,
        inhousecirc=INT,
        creationdate=TIME,
        editdate=TIME,
        statusdate=TIME,
    ),
    "txlog": _build_schema(
        item=TEXT,
        patronid=TEXT,
        transactiontype=TEXT,
        systemtimestamp=TIME,
        envbranch=INT,
        envbranch_code=TEXT,
        loaded_at=TIME,
    ),
    "holds": _build_schema(
        bid=LONG,
        item=TEXT,
        patronid=TEXT,
        transcode=TEXT,
        renew=INT,
        transdate=TIME,
    ),
    "order_lines": _build_schema(
        bid=LONG,
        vendorcode=TEXT,
        fund=TEXT,
        status=TEXT,
        destination=TEXT,
        copycount=INT,
        unitsreceivedcount=INT,
        price=MONEY,
        cost=MONEY,
        statusdate=TIME,
    ),
    "notices": _build_schema(
        item=TEXT,
        patronid=TEXT,
        media=INT,
        location=INT,
        noticebranch=INT,
        holdingbranch=INT,
        noticetype=TEXT,
        noticeformat=TEXT,
        noticedeliverytype=TEXT,
        processed=TEXT,
        amountdebited=LONG,
        noticedate=TIME,
        transdate=TIME,
        dueornotneededafterdate=TIME,
        lastactiondate=TIME,
        returndate=TIME,
    ),
    "patrons": _build_schema(
        patronid=TEXT,
        firstname=TEXT,
        middlename=TEXT,
        lastname=TEXT,
        suffixname=TEXT,
        street1=TEXT,
        city1=TEXT,
        state1=TEXT,
        zip1=TEXT,
        bty=INT,
    ),
    "title_tags": _build_schema(bid=LONG, tagid=LONG, tagnumber=TEXT, worddata=TEXT),
    "isbn_probes": _build_schema(row_no=LONG, raw_isbn=TEXT),
    "monitor_messages": _build_schema(
        message_id=LONG,
        thread_id=LONG,
        label=TEXT,
        sent_at=TIME,
        sender=TEXT,
        subject=TEXT,
        body=TEXT,
    ),
    "code_lists": _build_schema(
        kind=TEXT,
        code=TEXT,
        abbrev=TEXT,
        name=TEXT,
        address1=TEXT,
        city=TEXT,
        zipcode=TEXT,
        phone=TEXT,
    ),
    "vendor_ledger": _build_schema(
        row_no=LONG,
        vendor=TEXT,
        vendor_name=TEXT,
        amount_1=MONEY,
        amount_2=MONEY,
        amount_3=MONEY,
        amount_4=MONEY,
        spent=MONEY,
        balance=MONEY,
        encumbered=MONEY,
    ),
    "collection_forms": _build_schema(
        form_id=LONG,
        staff=TEXT,
        **{
            f"{column}_{bound}": DateType()
            for column in ("creationdate", "statusdate", "editdate")
            for bound in ("from", "to")
        },
        status=ArrayType(TEXT),
        branch=ArrayType(INT),
        location=ArrayType(INT),
        media=ArrayType(INT),
        **{
            f"{rule}_{field}": data_type
            for rule in (
                "old_and_out",
                "inactive",
                "old_but_active",
                "heavy_use",
                "constant_use",
            )
            for field, data_type in (
                ("limit", INT),
                ("flag", BooleanType()),
                ("filter", BooleanType()),
            )
        },
    ),
}


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and select the declared columns.

    Raises ``SchemaError`` listing every missing column and type mismatch. Undeclared columns are
    dropped, so a source can add columns without breaking a report. The log's ``LOG_DATE_COLUMN``
    is preserved if present.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    has_date_column = table == "txlog" and actual_types.get(LOG_DATE_COLUMN) == "date"
    return df.selectExpr(
        *SCHEMAS[table].names, *([LOG_DATE_COLUMN] if has_date_column else [])
    )
