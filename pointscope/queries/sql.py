"""Building blocks of the DuckDB statements beside the queries.

They follow the definitions literally and share no pruning with the operators. Each builder takes
a table name or a parenthesized query, and returns a parenthesized query.
"""

from __future__ import annotations

from collections.abc import Sequence

# Parquet statistics leave out NaN, and DuckDB skips a range test that they seem to settle.
VALID_POINT_FILTER = "abs(x) <= 1e9 AND abs(y) <= 1e9 AND isfinite(x + y)"

POINTS = f"(SELECT * EXCLUDE (note) FROM points WHERE {VALID_POINT_FILTER})"
PROBES = f"(SELECT * FROM probe_points WHERE {VALID_POINT_FILTER})"
READINGS = f"(SELECT DISTINCT * FROM point_feed WHERE {VALID_POINT_FILTER})"
POSITIONS = f"""(
    SELECT min(point_id) AS point_id, x, y, count(*) AS copies FROM {POINTS} GROUP BY x, y)"""

NUMBER_PATTERN = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"


def number(text: str) -> str:
    """The value of a decimal number in text, or null."""
    value = f"coalesce(try_cast(trim({text}, ' ' || chr(9)) AS DOUBLE), 'inf'::DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') THEN {value} END"


LINES = f"""(
    SELECT *, coalesce({VALID_POINT_FILTER}, false) AS good
    FROM (SELECT *, {number("split_part(line, ',', 1)")} AS x,
                    {number("split_part(line, ',', 2)")} AS y
          FROM point_lines))"""


def centers(center_set: str) -> str:
    """The valid centers of a set."""
    return f"(SELECT * FROM centers WHERE center_set = '{center_set}' AND {VALID_POINT_FILTER})"


def dist(a: str = "a", b: str = "b") -> str:
    """The distance between the rows of two table aliases."""
    return (
        f"sqrt(({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y))"
    )


def within_distance(d: float | str) -> str:
    """A join condition: ``a`` and ``b`` are within ``d``. The loose band only saves time."""
    return f"b.x BETWEEN a.x - {d} - 1 AND a.x + {d} + 1 AND {dist()} <= {d}"


def _keys(by: Sequence[str], alias: str = "") -> str:
    return "".join(f"{alias}{name}, " for name in by)


def _group_join_condition(by: Sequence[str]) -> str:
    return "".join(f"a.{name} IS NOT DISTINCT FROM b.{name} AND " for name in by)


def with_neighbors(source: str, d: float | str, by: Sequence[str] = ()) -> str:
    """The rows with their ``neighbors``. A string ``d`` names one of the ``by`` columns."""
    radius = f"a.{d}" if isinstance(d, str) else d
    return f"""(
    WITH spots AS (SELECT {_keys(by)}x, y, count(*) AS copies FROM {source} GROUP BY ALL),
         totals AS (SELECT {_keys(by, "a.")}a.x, a.y, sum(b.copies)::BIGINT AS neighbors
                    FROM spots a JOIN spots b ON {_group_join_condition(by)}{within_distance(radius)}
                    GROUP BY ALL)
    SELECT a.*, neighbors FROM {source} a JOIN totals b ON {_group_join_condition(by)}a.x = b.x AND a.y = b.y)"""


def with_cell_index(source: str, d: float | str) -> str:
    """The rows with their cell ``i, j``."""
    side = f"({d}::DOUBLE / (2 * sqrt(2)))"
    return f"""(
    SELECT *, floor(x / {side})::BIGINT AS i, floor(y / {side})::BIGINT AS j FROM {source})"""


def cells(source: str, d: float | str, by: Sequence[str] = ()) -> str:
    """The non-empty cells and their ``size``."""
    return f"(SELECT {_keys(by)}i, j, count(*) AS size FROM {with_cell_index(source, d)} GROUP BY ALL)"


def explode_neighbor_cells(source: str, reach: int) -> str:
    """Each row once per cell ``ni, nj`` of its block; ``ring`` is that cell's distance in cells."""
    offsets = f"range(-{reach}, {reach + 1})"
    return f"""(
    SELECT s.*, i + di AS ni, j + dj AS nj, greatest(abs(di), abs(dj)) AS ring
    FROM {source} s, {offsets} u(di), {offsets} v(dj))"""


def classified_cells(
    source: str, d: float | str, m: int | str, by: Sequence[str] = ()
) -> str:
    """The non-empty cells with ``size, n3, n7, status``."""
    return f"""(
    WITH grid AS {cells(source, d, by)}
    SELECT *, if(n7 <= {m}, 'sure', if(n3 <= {m}, 'uncertain', 'inlier')) AS status
    FROM (SELECT {_keys(by, "a.")}a.i, a.j, a.size,
                 (sum(b.size) FILTER (ring <= 1))::BIGINT AS n3, sum(b.size)::BIGINT AS n7
          FROM {explode_neighbor_cells("grid", 3)} a JOIN grid b ON {_group_join_condition(by)}b.i = ni AND b.j = nj
          GROUP BY ALL))"""


def grid_counts(
    source: str, d: float | str, m: int | str, by: Sequence[str] = ()
) -> str:
    """``n_cells, n_points, n_sure, n_uncertain``."""
    return f"""(
    SELECT {_keys(by)}count(*) AS n_cells, coalesce(sum(size), 0)::BIGINT AS n_points,
           coalesce(sum(size) FILTER (status = 'sure'), 0)::BIGINT AS n_sure,
           coalesce(sum(size) FILTER (status = 'uncertain'), 0)::BIGINT AS n_uncertain
    FROM {classified_cells(source, d, m, by)} GROUP BY ALL)"""


def exact_count(
    source: str, d: float | str, m: int | str, by: Sequence[str] = ()
) -> str:
    """``n_exact``."""
    return f"""(
    SELECT {_keys(by)}count(*) FILTER (neighbors <= {m}) AS n_exact
    FROM {with_neighbors(source, d, by)} GROUP BY ALL)"""


def nearest_center_assignments(source: str, chosen: str, by: Sequence[str] = ()) -> str:
    """``point_id, x, y`` with the nearest center's ``center_rank`` and ``dist``."""
    return f"""(
    SELECT {_keys(by)}point_id, x, y, best.center_rank, best.dist
    FROM (SELECT {_keys(by, "a.")}a.point_id, a.x, a.y,
                 min({{dist: {dist()}, center_rank: b.center_rank}}) AS best
          FROM {source} a JOIN {chosen} b ON {_group_join_condition(by)}true
          GROUP BY ALL))"""


def farthest_first_traversal(
    source: str, go_on: str, by: Sequence[str] = (), gap: str = "'inf'::DOUBLE"
) -> str:
    """Farthest-first centers: ``center_rank, point_id, x, y, dist, radius``.

    ``go_on`` says, in terms of ``step`` and the proposed center ``c``, whether to accept it.
    """
    group = f"PARTITION BY {', '.join(by)}" if by else ""
    proposal = f"""first_value({{id: point_id, x: x, y: y, gap: gap}})
                   OVER ({group} ORDER BY gap DESC, point_id) AS c"""
    return f"""(
    WITH RECURSIVE walk AS (
        SELECT *, {proposal}
        FROM (SELECT {_keys(by)}1 AS step, point_id, x, y, {gap} AS gap FROM {source})
        WHERE gap > 0
        UNION ALL
        SELECT *, {proposal}
        FROM (SELECT {_keys(by)}step + 1 AS step, point_id, x, y,
                     least(w.gap, {dist("w", "w.c")}) AS gap
              FROM walk w WHERE {go_on})
        WHERE gap > 0)
    SELECT {_keys(by)}step AS center_rank, point_id, x, y, gap AS dist,
           coalesce(lead(gap) OVER ({group} ORDER BY step), 0) AS radius
    FROM walk WHERE point_id = c.id
    QUALIFY {go_on})"""


def two_round_centers(k: int, parts: int) -> str:
    """The final centers of two-round k-center on the stored points."""
    split = (
        f"(SELECT *, (point_id % {parts} + {parts}) % {parts} AS part FROM {POINTS})"
    )
    return farthest_first_traversal(
        farthest_first_traversal(split, f"step <= {k}", ["part"]), f"step <= {k}"
    )


def two_round_radius(k: int, parts: int) -> str:
    """The ``radius`` of ``two_round_centers``."""
    return f"(SELECT max(dist) AS radius FROM {nearest_center_assignments(POINTS, two_round_centers(k, parts))})"
