"""The codes and thresholds that define demand and supply."""

from dataclasses import dataclass


@dataclass(frozen=True)
class HoldRules:
    """Filter criteria for holds, copies and order lines, and holds-per-copy thresholds."""

    active_hold: str = "R*"

    # Copies that can fill a hold: on loan, on the hold shelf, in transit or on the shelf,
    # and those in process unless head office owns them.
    holdable_statuses: tuple[str, ...] = (
        "C",
        "CT",
        "H",
        "HT",
        "I",
        "IT",
        "IH",
        "S",
        "ST",
    )
    shelf_statuses: tuple[str, ...] = ("S", "ST")
    in_process_status: str = "SP"
    head_office: int = 13
    unholdable_media: tuple[int, ...] = (42, 43)
    outposts: tuple[int, ...] = (2, 11)

    # Codes that identify open and received order lines.
    order_statuses: tuple[str, ...] = (
        "N",
        "O",
        "O$",
        "R",
        "RC",
        "RF",
        "RG",
        "RI",
        "RN",
        "RP",
    )
    closed_funds: tuple[str, ...] = ("2017ALL",)
    received_statuses: tuple[str, ...] = ("R", "RC", "RF")
    outpost_destinations: tuple[str, ...] = ("BGL-RS", "WVL-RS")
    placeholder_prefix: str = "B"

    # Holds per copy: the general limit, then (regex, threshold) pairs matched against the format
    # name. Matching is case-insensitive, and the first match applies.
    max_ratio: int = 4
    format_thresholds: tuple[tuple[str, int], ...] = (
        ("DVD|Blu", 10),
        (r"book\z|large", 4),
        ("music", 5),
        ("CD|playaway", 6),
    )
