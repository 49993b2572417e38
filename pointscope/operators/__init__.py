"""DataFrame transformations.

All operators follow the same conventions:

* A *point table* has valid ``x`` and ``y`` columns (see ``points.filter_valid_points``). It is a
  multiset: rows at the same position count separately. Operators that break ties also require a
  unique ``point_id`` and prefer the lowest id.
* A *position table* has one row per distinct ``(x, y)``, with the number of points in ``copies``.
* ``d`` is the neighborhood radius, and a point is an outlier if at most ``m`` points, itself
  included, lie within that distance.
* ``by`` lists non-null grouping columns. Groups are processed independently within a single query
  plan. A parameter typed ``Setting`` accepts either a number or the name of a grouping column.
* Operators may scan their input more than once. Pass a stored table, or call
  ``plans.lineage.materialize`` on an expensive plan first.
"""
