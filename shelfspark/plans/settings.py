"""Library-specific configuration (codes, thresholds and message text), loaded from a TOML file."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass, replace

from shelfspark.reports.circulation.events import TrafficRules
from shelfspark.reports.collection.forms import CheckForm
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.monitoring.runs import MonitorRules
from shelfspark.reports.notices.rules import NoticeRules, Stationery
from shelfspark.reports.transit.rules import TransitRules
from shelfspark.reports.vendors.spending import VendorRules


@dataclass(frozen=True)
class Settings:
    """Rules shared across jobs, plus per-job option overrides in ``jobs``, keyed by job name."""

    fund_prefix: str | None = None
    traffic: TrafficRules = TrafficRules()
    holds: HoldRules = HoldRules()
    transit: TransitRules = TransitRules()
    vendors: VendorRules = VendorRules()
    notices: NoticeRules = NoticeRules()
    stationery: Stationery = Stationery()
    monitoring: MonitorRules = MonitorRules()
    collection: CheckForm = CheckForm()
    jobs: Mapping[str, Mapping[str, object]] = field(default_factory=dict)

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Parse TOML text and merge it over the defaults. Unknown keys raise ``ValueError``."""
        return apply_override(cls(), tomllib.loads(text))


def apply_override(default: object, override: object) -> object:
    """Override a default with a TOML value. Tables are merged recursively into dataclasses."""
    if isinstance(override, list):
        return tuple(apply_override(None, value) for value in override)
    if not isinstance(override, Mapping):
        return override
    if is_dataclass(default):
        if unknown_keys := sorted(override.keys() - vars(default).keys()):
            raise ValueError(
                f"{type(default).__name__} has no setting {', '.join(unknown_keys)}"
            )
        changes = {
            name: apply_override(getattr(default, name), value)
            for name, value in override.items()
        }
        return replace(default, **changes)
    return override
