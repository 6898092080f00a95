"""Small synthetic job inputs with hand-calculated expected results.

Most rows are boundary values, at or next to a threshold, so changing a comparison changes the result.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from shelfspark.defaults import RUN_TIME

ONE_MICROSECOND = timedelta(microseconds=1)


class Example(NamedTuple):
    """A job test case: the input ``tables`` and the expected ``rows`` for selected ``columns``."""

    job: str
    tables: Mapping[str, list[dict]]
    columns: str
    rows: list[tuple]
    options: Mapping[str, object] = {}


def ago(days: float) -> datetime:
    """Return the timestamp ``days`` days before the run time."""
    return RUN_TIME - timedelta(days=days)


def table(columns: str, *rows: tuple, **common_values) -> list[dict]:
    """Build row dicts from space-separated ``columns``, adding ``common_values`` to each row."""
    return [
        common_values | dict(zip(columns.split(), row, strict=True)) for row in rows
    ]


def titles(*bids: int, **common_values) -> list[dict]:
    """Build a standard catalogue record for each ID in ``bids``."""
    return [{"bid": bid, "bibtype": 0, "acqtype": 0, **common_values} for bid in bids]


def copies(columns: str, *rows: tuple, **common_values) -> list[dict]:
    """Build copy rows, defaulting to holdable copies of title 1 on the shelf at branch 3."""
    defaults = {
        "bid": 1,
        "status": "S",
        "media": 1,
        "location": 1,
        "branch": 3,
        "owningbranch": 3,
    }
    return table(columns, *rows, **defaults | common_values)


def holds(bid: int, count: int, **common_values) -> list[dict]:
    """Build ``count`` active holds on a title."""
    return [{"bid": bid, "transcode": "R*", **common_values}] * count


def log(columns: str, *rows: tuple, **common_values) -> list[dict]:
    """Build transaction log rows, defaulting to checkouts at branch 3."""
    defaults = {"transactiontype": "CH", "envbranch": 3, "loaded_at": RUN_TIME}
    return table(columns, *rows, **defaults | common_values)
