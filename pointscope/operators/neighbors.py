"""Counting the points within a radius, exactly, without listing the pairs of a hot spot.

Piles of copies are one weighted position. Tiles that are crowded even with distinct positions are
cut into boxes, most of which lie wholly inside or outside a disc and need no measuring.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import Setting, validate_radius
from pointscope.functions.geometry import (
    BOX_AGGREGATES,
    BOX_MAX_DISTANCE,
    BOX_MIN_DISTANCE,
    operand,
)
from pointscope.operators.pairs import (
    assign_home_tiles,
    join_hot_tiles,
    join_tiles,
    explode_overlapping_tiles,
)
from pointscope.operators.points import count_positions
from pointscope.plans import skew
from pointscope.plans.frames import (
    aggregate,
    with_sql_columns,
    explode_values,
    union_all,
)
from pointscope.plans.lineage import materialize
from pointscope.plans.sizing import get_shuffle_partitions

# A tile is crowded if it has more pairs than this, and more rows than that on both sides. In any
# other tile, the pairs per row are bounded.
CROWDED_PAIRS = 64_000_000
CROWDED_SIDE = 1_000

# Boxes are cut into BOX_CUTS x BOX_CUTS pieces until they hold at most BOX_POSITIONS positions.
BOX_POSITIONS = 128
BOX_CUTS = 4


class Matches(NamedTuple):
    """Every (probe, position) pair within the radius, each accounted for exactly once."""

    # Pairs measured one by one: the probe's columns, the position's as ``other_*``, ``dist``.
    pairs: DataFrame
    # Pairs settled a box at a time, as (hits, members) that match on ``_tile``. A hit has the
    # probe's columns, the box's ``other_copies``, and its farthest corner's ``dist``.
    boxes: Sequence[tuple[DataFrame, DataFrame]] = ()
    # Columns that are constant per probe and that ``pairs`` is already partitioned by.
    layout: Sequence[str] = ()


def _sub_box_sql() -> str:
    """SQL: which piece of its box a position falls in."""
    column, row = (
        f"least(floor(try_divide({c} - min_{c}, max_{c} - min_{c}) * {BOX_CUTS}), {BOX_CUTS - 1})"
        for c in "xy"
    )
    return f"{column} * {BOX_CUTS} + {row}"


def _match_by_boxes(
    probes: DataFrame, targets: DataFrame, keys: list[str], radii: Sequence[Setting]
) -> Matches:
    """Cut tiles into ever smaller boxes, following only the boxes that a disc's edge crosses."""
    probe_columns = probes.columns
    target_columns = targets.columns
    # Behind a generator, the two formulas are not copied into the filter once per radius, which
    # would make the generated method too long for the JVM to compile.
    bounds = f"inline(array(struct({BOX_MIN_DISTANCE} AS _near, {BOX_MAX_DISTANCE} AS dist)))"
    crossed = " OR ".join(f"(_near <= {r} AND dist > {r})" for r in map(operand, radii))
    is_large = f"_positions > {BOX_POSITIONS}"
    sizes = {"_positions": "count(*)", "other_copies": "sum(copies)"}
    pairs, settled = [], []
    targets = with_sql_columns(targets, _piece="0")
    while True:
        boxes = aggregate(targets, [*keys, "_piece"], **sizes, **BOX_AGGREGATES)
        boxes = materialize(
            with_sql_columns(boxes, _box="monotonically_increasing_id()")
        )
        members = skew.salted_join(targets, boxes, [*keys, "_piece"])
        members = materialize(
            with_sql_columns(members, _tile="_box", _piece=_sub_box_sql())
        )
        spread = probes.repartition(
            get_shuffle_partitions(probes)
        )  # each probe meets many boxes
        hits = skew.salted_join(spread, boxes, keys, like=probes)
        hits = with_sql_columns(hits, _tile="_box").selectExpr("*", bounds)

        inside = hits.filter(f"NOT ({crossed}) AND dist <= {operand(radii[-1])}")
        inside = inside.select(*probe_columns, "other_copies", "dist")
        settled.append((inside, members.select(target_columns)))

        visits = materialize(hits.filter(crossed).select(*probe_columns, "_positions"))
        small_visits = visits.filter(f"NOT {is_large}").select(probe_columns)
        small_members = members.filter(f"NOT {is_large}").select(target_columns)
        pairs.append(join_hot_tiles(small_visits, small_members, keys, radii[-1]))

        probes = visits.filter(is_large).select(probe_columns)
        if probes.isEmpty():
            return Matches(union_all(pairs), settled)
        targets = members.filter(is_large).select(*target_columns, "_piece")


def _find_heavy_tiles(
    probe_sample: DataFrame, target_sample: DataFrame, keys: list[str]
) -> DataFrame | None:
    """The hot or ``_crowded`` tiles with their ``_probes`` and ``_targets``; None if too many."""
    sides = [
        with_sql_columns(probe_sample, _is_probe="true"),
        with_sql_columns(target_sample, _is_probe="false"),
    ]
    load = aggregate(
        union_all(side.select(*keys, "_is_probe") for side in sides),
        keys,
        _probes=skew.extrapolate_count_sql("count_if(_is_probe)"),
        _targets=skew.extrapolate_count_sql("count_if(NOT _is_probe)"),
    )
    crowded = f"_probes * _targets > {CROWDED_PAIRS} AND least(_probes, _targets) > {CROWDED_SIDE}"
    heavy = with_sql_columns(load, _crowded=crowded).filter(
        f"_crowded OR greatest(_probes, _targets) > {skew.SLICE_ROWS}"
    )
    listed = heavy.limit(skew.MAX_HOT_KEYS + 1).toArrow()
    if listed.num_rows > skew.MAX_HOT_KEYS:
        return None
    return heavy.sparkSession.createDataFrame(listed, heavy.schema)


def _match_tiled_probes(
    probes: DataFrame,
    points: DataFrame,
    as_targets: Callable[[DataFrame], DataFrame],
    keys: list[str],
    radii: Sequence[Setting],
    probes_at_home: bool,
) -> Matches:
    """Match tiled probes with ``as_targets(points)``, by the method that each tile calls for."""
    targets, radius = as_targets(points), radii[-1]
    heavy = _find_heavy_tiles(
        skew.sample_for_load_estimate(probes),
        as_targets(skew.sample_for_load_estimate(points)),
        keys,
    )
    if heavy is None:
        return _match_by_boxes(probes, materialize(targets), keys, radii)
    loads = with_sql_columns(heavy, _rows="_probes"), with_sql_columns(
        heavy, _rows="_targets"
    )
    crowded = heavy.filter("_crowded").select(keys)
    if not crowded.isEmpty():
        sides = probes, materialize(targets)
        roomy = (side.join(F.broadcast(crowded), keys, "anti") for side in sides)
        packed = (
            materialize(side.join(F.broadcast(crowded), keys, "semi")) for side in sides
        )
        pairs, boxes, _ = _match_by_boxes(*packed, keys, radii)
        return Matches(
            pairs.unionByName(join_hot_tiles(*roomy, keys, radius, *loads)), boxes
        )
    if (
        probes_at_home
    ):  # in a self-join without a crowded tile, only piles of probes can be hot
        probes, targets, salted = skew.salt_hot_keys(
            probes, targets, keys, load=loads[0]
        )
        return Matches(join_tiles(probes, targets, salted, radius), layout=salted)
    return Matches(join_hot_tiles(probes, targets, keys, radius, *loads))


def match_discs(
    discs: DataFrame, points: DataFrame, scales: Sequence[float]
) -> Matches:
    """Match rows that each have their own ``reach`` with the positions of the points.

    ``scales`` are ascending bounds on the reach. A disc visits the tiles of the first that fits.
    """
    fits = " ".join(
        f"WHEN reach <= {bound} THEN {bound}" for bound in map(operand, scales)
    )
    visits = explode_overlapping_tiles(
        with_sql_columns(discs, _scale=f"CASE {fits} END"), "reach", "_scale"
    )

    def as_targets(rows: DataFrame) -> DataFrame:
        return assign_home_tiles(
            explode_values(count_positions(rows), "_scale", scales), "_scale"
        )

    keys = ["_tile", "_scale"]
    return _match_tiled_probes(
        visits, points, as_targets, keys, ["reach"], probes_at_home=False
    )


def match_self(points: DataFrame, radii: Sequence[float]) -> Matches:
    """Match the points with their own positions, finely enough to count at each ascending radius.

    Here the positions do the visiting, so that a point's counts add up without another shuffle.
    """

    def as_targets(rows: DataFrame) -> DataFrame:
        return explode_overlapping_tiles(count_positions(rows), radii[-1])

    probes = assign_home_tiles(points, radii[-1])
    return _match_tiled_probes(
        probes, points, as_targets, ["_tile"], radii, probes_at_home=True
    )


def count_matches(
    matches: Matches, probe_columns: Sequence[str], radii: Mapping[str, Setting]
) -> DataFrame:
    """Per probe with a match, the number of points within each named radius."""
    found = union_all([matches.pairs, *(hits for hits, _ in matches.boxes)])
    counts = {
        name: f"sum(IF(dist <= {operand(r)}, other_copies, 0))"
        for name, r in radii.items()
    }
    return aggregate(found, [*probe_columns, *matches.layout], **counts).drop(
        *matches.layout
    )


def count_within(
    probes: DataFrame,
    points: DataFrame,
    radii: Mapping[str, Setting],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add to distinct probe rows one count of points per radius; ``radii`` ascend and name them.

    Probes with no point within the largest radius are left out.
    """
    ascending = list(radii.values())

    def as_targets(rows: DataFrame) -> DataFrame:
        return assign_home_tiles(count_positions(rows, by), ascending[-1])

    visits = explode_overlapping_tiles(probes, ascending[-1])
    matches = _match_tiled_probes(
        visits, points, as_targets, ["_tile", *by], ascending, probes_at_home=False
    )
    return count_matches(matches, probes.columns, radii)


def count_around_positions(points: DataFrame, radii: Mapping[str, float]) -> DataFrame:
    """The position table with one count of points per radius; ``radii`` ascend and name them.

    A pile is measured once, as a probe and as a target.
    """
    ascending = list(radii.values())
    positions = materialize(count_positions(points))

    def as_targets(rows: DataFrame) -> DataFrame:
        return explode_overlapping_tiles(rows, ascending[-1])

    probes = assign_home_tiles(positions, ascending[-1])
    matches = _match_tiled_probes(
        probes, positions, as_targets, ["_tile"], ascending, probes_at_home=True
    )
    return count_matches(matches, positions.columns, radii)


def neighbor_counts(points: DataFrame, d: float) -> DataFrame:
    """``point_id`` and ``neighbors``: the number of points within ``d``, itself included."""
    validate_radius("d", d)
    matches = match_self(points.select("point_id", "x", "y"), [d])
    return count_matches(matches, ["point_id"], {"neighbors": d})
