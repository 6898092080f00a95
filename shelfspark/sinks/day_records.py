"""A persistent, append-only set of days."""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import SparkSession

from shelfspark.functions.days import DaySet
from shelfspark.sinks.workspace import try_claim_dir, list_dir


@dataclass(frozen=True)
class DayManifest:
    """Date ranges stored as subfolder names, so concurrent writers cannot lose updates."""

    spark: SparkSession
    folder: str

    def read(self) -> DaySet:
        """Return all days recorded in the manifest."""
        spans = (name.split("_until_") for name in list_dir(self.spark, self.folder))
        day_sets = (
            DaySet.between(*map(date.fromisoformat, span))
            for span in spans
            if len(span) == 2
        )
        return reduce(or_, day_sets, DaySet())

    def add(self, days: DaySet) -> None:
        """Record any ``days`` that are not already in the manifest."""
        for start, end in (days - self.read()).spans:
            try_claim_dir(self.spark, f"{self.folder}/{start}_until_{end}")
