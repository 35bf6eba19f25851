"""Test the shuffle volume of a cold-start similar-accounts lookup. All posts are synthetic."""

from __future__ import annotations

from chattermap.queries.learning import similar_accounts
from tests.support import measured_work, write_datasets


def test_cold_start_lookup_has_bounded_shuffle_bytes(spark, tmp_path):
    posts = [(i, f"u{i}", None, 0, f"@u{i - i % 11}") for i in range(11_000)]
    data_dir = write_datasets(tmp_path / "data", posts=posts)
    with measured_work(spark) as metrics:
        neighbors = similar_accounts(
            spark, data_dir, "u0", str(tmp_path / "store")
        ).collect()
    assert {row.node for row in neighbors} == {f"u{i}" for i in range(1, 11)}
    assert metrics.bytes_shuffled < 3 * 11_000 * 32 * 8
