"""Configuration for detecting stuck copies and routing them to branch search lists."""

from dataclasses import dataclass

DESK_BRANCHES = tuple((f"E{number:02d}", f"BR{number:02d}") for number in range(1, 15))


@dataclass(frozen=True)
class TransitRules:
    """Transit time limit, status codes and the mapping from branches to search lists."""

    max_days: int = 5

    # Statuses for copies in transit to their home branch, and in transit to fill a hold.
    homebound_statuses: tuple[str, ...] = ("I", "IT")
    for_hold_status: str = "IH"

    # (desk code in the log, branch abbreviation) pairs. Unknown desks default to head office.
    desk_branches: tuple[tuple[str, str], ...] = DESK_BRANCHES
    default_branch: str = "BR13"

    # The outposts, head office and the web desk have no staff to run searches, so they share a list.
    unstaffed_branches: tuple[str, ...] = ("BR02", "BR11", "BR13", "BR14")
    shared_route: str = "SYSTEM"
