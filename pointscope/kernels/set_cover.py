"""Greedy set cover for one group of sites, while other groups are processed in parallel."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa

SELECTED_SITES_SCHEMA = pa.schema({"site_id": pa.int64(), "n_added": pa.int64()})


def settle_sites(covers: pa.Table) -> pa.Table:
    """Return the greedy selections that no site outside the group can affect.

    Each row records that a site covers a ``patch`` with a given ``weight``, along with the best
    external site that also covers it (``rival_gain, rival_id``). A site outranked by an external
    site is deferred, as is every lower-ranked site sharing an uncovered patch with a deferred one.
    """
    covers = covers.sort_by("site_id")
    columns = "site_id", "patch", "weight", "rival_gain", "rival_id"
    site, patch, weight, rival_gain, rival_id = (
        covers[name].to_numpy() for name in columns
    )
    site_ids, starts, sizes = np.unique(site, return_index=True, return_counts=True)
    patches, patch = np.unique(patch, return_inverse=True)
    is_uncovered = np.ones(len(patches), bool)
    is_blocked = np.zeros(len(patches), bool)
    heap = np.column_stack(
        [-np.add.reduceat(weight, starts), site_ids, starts, sizes]
    ).tolist()
    heapq.heapify(heap)
    selected = []
    while heap:
        priority, site_id, start, size = heapq.heappop(heap)
        rows = start + np.flatnonzero(is_uncovered[patch[start : start + size]])
        gain = int(weight[rows].sum())
        if gain < -priority:
            if gain:
                heapq.heappush(heap, [-gain, site_id, start, size])
            continue
        is_outranked = rival_gain[rows] + (rival_id[rows] < site_id) > gain
        if (is_outranked | is_blocked[patch[rows]]).any():
            is_blocked[patch[rows]] = True
        else:
            is_uncovered[patch[rows]] = False
            selected.append({"site_id": site_id, "n_added": gain})
    return pa.Table.from_pylist(selected, SELECTED_SITES_SCHEMA)
