"""Recommendations of unseen songs against scores of all songs, and the mismatch review list."""

from __future__ import annotations

import numpy as np
import pytest
from earshot.plans import listens


def check_lists(found, users: dict, items: dict, seen: dict, k: int = 10) -> None:
    lists = {}
    for r in found:
        lists.setdefault(r[0], []).append((r[1], r[2], r[3]))
    for user, x in users.items():
        scores = {i: float(np.dot(x, y)) for i, y in items.items() if i not in seen[user]}
        rows = sorted(lists.get(user, []))
        assert [r[0] for r in rows] == list(range(1, min(k, len(scores)) + 1))
        assert len({r[1] for r in rows}) == len(rows) and not {r[1] for r in rows} & seen[user]
        assert np.allclose([r[2] for r in rows], sorted(scores.values(), reverse=True)[:k], atol=1e-4)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mismatches_are_compared_by_edit_distance(spark, request, folder):
    root = request.getfixturevalue(folder)
    impact = {r.song_id: r.removed_plays for r in listens.mismatch_impact_by_song(spark, root).collect()}
    records = {r.line_no: r for r in listens.unresolved_mismatches(spark, root).collect()}
    found = listens.mismatch_review_list(spark, root).collect()
    assert sorted(r.line_no for r in found) == sorted(records)
    for row in found:
        record = records[row.line_no]
        assert row.removed_plays == impact[row.song_id]
        for what in ("artist", "title"):
            a, b = record[f"song_{what}"], record[f"track_{what}"]
            similarity = row[f"{what}_similarity"]
            assert (similarity is None) == (a is None)
            if a is not None:
                longer = max(len(a), len(b))
                assert abs(similarity - (1 - distance(a.lower(), b.lower()) / longer if longer else 1)) < 1e-9
