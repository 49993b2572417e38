"""Small synthetic datasets and DataFrame helpers for tests."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A worked example with one cluster and several outliers, small enough to check by hand.
FIFTEEN_POINTS = [
    (0.4, 0.9),
    (0.5, 4.1),
    (0.8, 0.91),
    (0.81, 1.1),
    (1.1, 5.0),
    (1.11, 5.1),
    (1.5, 1.1),
    (1.52, 1.11),
    (1.53, 1.12),
    (1.54, 1.13),
    (1.51, 3.2),
    (1.52, 3.6),
    (3.21, 4.6),
    (4.11, 4.11),
    (4.32, 4.3),
]


def frame(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_by_key(df: DataFrame, value_col: str, key_col: str = "point_id") -> dict:
    """Collect two columns as a key-to-value dict, asserting that the keys are unique."""
    pairs = collect_sorted(df, key_col, value_col)
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


@dataclass
class PointSet:
    """In-memory points in ascending id order."""

    ids: np.ndarray
    xy: np.ndarray

    @classmethod
    def of(cls, coordinates) -> PointSet:
        """Create a point set from coordinates, assigning sequential ids starting at 1."""
        xy = np.array(coordinates, float).reshape(-1, 2)
        return cls(np.arange(1, len(xy) + 1), xy)

    def __getitem__(self, selection) -> PointSet:
        return PointSet(self.ids[selection], self.xy[selection])

    def __len__(self) -> int:
        return len(self.ids)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the points as a DataFrame in a seeded random order unrelated to their ids."""
        table = pa.table({"point_id": self.ids, "x": self.xy[:, 0], "y": self.xy[:, 1]})
        return spark.createDataFrame(
            table.take(np.random.default_rng(0).permutation(len(self)))
        )

    def centers(self, spark: SparkSession) -> DataFrame:
        """Return the points as a centers DataFrame, using each id as the center rank."""
        return self.frame(spark).selectExpr("int(point_id) AS center_rank", "x", "y")

    def distances_to(self, other: PointSet) -> np.ndarray:
        """Return the Euclidean distance matrix from these points to those in `other`."""
        dx, dy = (self.xy[:, None, axis] - other.xy[:, axis] for axis in (0, 1))
        return np.sqrt(dx * dx + dy * dy)

    @cached_property
    def distances(self) -> np.ndarray:
        """The pairwise distance matrix."""
        return self.distances_to(self)

    def neighbors(self, d: float) -> np.ndarray:
        """Count each point's neighbors within distance `d`, including the point itself."""
        return (self.distances <= d).sum(1)

    def keyed(self, values, selection=slice(None)) -> dict:
        """Map each selected point's id to its value."""
        return dict(
            zip(
                self.ids[selection].tolist(),
                np.asarray(values)[selection].tolist(),
                strict=True,
            )
        )


def make_edge_case_points(seed: int = 0, extremes: bool = True) -> PointSet:
    """Generate about 900 points, a third coincident, with ties and edge-case ids and coordinates."""
    rng = np.random.default_rng(seed)
    angles = np.linspace(0, 2 * np.pi, 40, endpoint=False)
    xy = np.concatenate(
        [
            np.tile([41.25, -17.5], (300, 1)),
            rng.normal([35, -15], 9, (150, 2)),
            rng.normal([-60, 40], 0.001, (60, 2)),
            [(-100 + 3 * i, -100 + 4 * j) for i in range(10) for j in range(10)],
            [(120, 3.1 * j) for j in range(60)],
            np.column_stack([25 * np.cos(angles), 120 + 25 * np.sin(angles)]),
            rng.uniform(-150, 150, (170, 2)),
            [
                (0.0, 0.0),
                (-0.0, 0.0),
                (0.0, -0.0),
                (1e-200, 0.0),
                (-0.1, -0.1),
                (200, 9),
                (200, 9),
            ],
            (
                [(1e9, 1e9), (1e9 - 6, 1e9 - 8), (-1e9, 1e9)]
                if extremes
                else np.empty((0, 2))
            ),
        ]
    )
    ids = np.sort(rng.choice(10**5, len(xy), replace=False)) - 2_000
    ids[-50:] += 2**60
    return PointSet(ids, rng.permutation(xy))
