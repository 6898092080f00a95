"""Tests for the referential integrity audit."""

from shelfspark.reports.quality import jobs
from shelfspark.sinks.tables import StoredTable
from tests.support import collect_sorted


def test_orphaned_keys_are_stored_with_row_counts(spark, extract, out_dir):
    holds = [{"bid": 1, "item": ""}, {"bid": 2, "item": "lost"}, {"bid": 2}]
    audit_df = jobs.orphan_audit(
        spark, extract(titles=[{"bid": 1}], holds=holds), out_dir
    )

    assert collect_sorted(audit_df.where("link LIKE 'holds%'")) == [
        ("holds.bid", 3, 0, 2, 1),
        ("holds.item", 3, 2, 1, 1),
    ]
    orphans_table = StoredTable(
        spark, out_dir, "link string, value string, row_count long"
    )
    assert collect_sorted(orphans_table.read()) == [
        ("holds.bid", "2", 2),
        ("holds.item", "lost", 1),
    ]
