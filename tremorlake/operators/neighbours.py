"""Find each event's nearest neighbour in time within a geographic radius.

Events are joined to candidates on space-time grid cells (slots). Small slots are searched by brute force. Dense slots
are searched on a finer grid with progressively wider time windows. An event's search stops at the first window with a
match, since all remaining candidates are further away in time. Denser swarms therefore finish sooner.

A slot that still has too many pairs is sorted by time, location and label and indexed with a bounding-box tree, which
is traversed one level per iteration (branch and bound). Each event evaluates every box's first and last candidate and
prunes the boxes that cannot contain a better match. All of these strategies give exact results.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from tremorlake.functions.geo import chord_length, distance_km, unit_vector
from tremorlake.functions.times import shift_millis
from tremorlake.operators.ordered import rows_before, with_window_columns
from tremorlake.scratch import IterationStore, materialize, staged

# Slots with more candidates than this are treated as dense.
SMALL_SLOT = 512
# Growth factor of the time window between dense-slot searches, and the maximum number of children per tree node.
FAN_OUT = 16
# Up to this many pairs per dense slot, a direct join is cheaper than building a tree.
DIRECT_PAIRS = 16_000_000

# Slot side length, in search radii. An event probes about three coarse slots or seven fine ones.
_COARSE, _FINE = 8, 3

_AXES = ("x", "y", "z")
_FIELDS = ("time", "longitude", "latitude", "label")
_CURVE_BITS = 21


@dataclass(frozen=True)
class NeighbourSearch:
    """Matching criteria for a nearest-neighbour search.

    A candidate qualifies if it is within `radius_km`, its time minus the event's is in [`earliest_ms`, `latest_ms`], and
    `accepts(event_label, candidate_label)` is true for their values in the `label` column. If `accepts` is true for any
    label in a set, it must also be true for the set's minimum or maximum, as is the case for `!=` and `<`.
    """

    radius_km: float
    earliest_ms: int
    latest_ms: int
    label: str
    accepts: Callable[[Column, Column], Column]

    def nearest(self, events: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return `id`, `match_id`, `time_diff_ms` and `distance_km` for each event that has a neighbour.

        The match is the neighbour nearest in time, with ties broken by smallest id. Both inputs need `id`,
        `time`, `longitude`, `latitude` and the label column, and are scanned several times.
        """
        # Deduplicate candidates that differ only by id, since only the smallest id can win the tie-break.
        deduplicated = (
            self._points(candidates)
            .groupBy(*_FIELDS, *_AXES)
            .agg(F.min("id").alias("id"))
        )
        candidates = materialize(self._filed(deduplicated, _COARSE))
        slot_counts = candidates.groupBy("slot").count()
        probes = self._visits(self._points(events), _COARSE)
        max_slot_rows = slot_counts.agg(F.max("count")).first()[0] or 0
        dense_matches = []
        if max_slot_rows > SMALL_SLOT:
            dense_slots = materialize(slot_counts.filter(col("count") > SMALL_SLOT))
            query_events = (
                probes.join(dense_slots, "slot", "left_semi").drop("slot").distinct()
            )
            with staged(
                candidates.join(dense_slots, "slot", "left_semi").select("candidate.*")
            ) as dense_candidates:
                dense_matches = self._search_outwards(
                    query_events, dense_candidates, max_slot_rows
                )
            candidates = candidates.join(dense_slots, "slot", "left_anti")
        best_matches = _select_best_matches(
            reduce(
                DataFrame.unionByName,
                dense_matches,
                self._matches(probes.join(candidates, "slot")),
            )
        )
        return best_matches.select(
            "id", "match.match_id", "match.time_diff_ms", "match.distance_km"
        )

    @property
    def _chord(self) -> float:
        # Add a small tolerance so floating-point error never drops a neighbour before the exact distance check.
        return chord_length(self.radius_km) * (1 + 1e-6)

    def _points(self, rows: DataFrame) -> DataFrame:
        points = rows.withColumn("label", col(self.label)).select("id", *_FIELDS)
        return points.withColumns(dict(zip(_AXES, unit_vector(), strict=True)))

    def _grid(self, side_radii: int) -> dict[str, tuple[Column, Column, float]]:
        """Return an event's lower and upper search bounds and the slot size for each dimension."""
        spatial_dims = {
            axis: (
                col(axis) - self._chord,
                col(axis) + self._chord,
                side_radii * self._chord,
            )
            for axis in _AXES
        }
        duration_ms = 2 * (self.latest_ms - self.earliest_ms) + 1
        return {
            **spatial_dims,
            "time": (
                shift_millis("time", self.earliest_ms),
                shift_millis("time", self.latest_ms),
                duration_ms,
            ),
        }

    def _filed(self, candidates: DataFrame, side_radii: int) -> DataFrame:
        slot = xxhash64(
            *[
                floor(col(name) / size)
                for name, (_, _, size) in self._grid(side_radii).items()
            ]
        )
        return candidates.select(slot.alias("slot"), struct("*").alias("candidate"))

    def _visits(self, events: DataFrame, side_radii: int) -> DataFrame:
        probes, grid = events, self._grid(side_radii)
        for name, (lower, upper, size) in grid.items():
            indices = sequence(floor(lower / size), floor(upper / size))
            probes = probes.withColumn(f"slot_{name}", explode(indices))
        return probes.select(
            *events.columns, xxhash64(*[f"slot_{name}" for name in grid]).alias("slot")
        )

    def _match(self, candidate: Column) -> Column:
        """Return a match struct that sorts best first, or null if the candidate does not qualify."""
        time_diff = try_subtract(candidate["time"], col("time"))
        distance = distance_km(
            "longitude", "latitude", candidate["longitude"], candidate["latitude"]
        )
        is_eligible = time_diff.between(
            self.earliest_ms, self.latest_ms
        ) & self.accepts(col("label"), candidate["label"])
        sort_keys = F.abs(time_diff).alias("lapse"), candidate["id"].alias("match_id")
        match = struct(
            *sort_keys, time_diff.alias("time_diff_ms"), distance.alias("distance_km")
        )
        # Prefilter on chord distance: it needs no trigonometry and rejects nearly all candidates outside the radius.
        deltas = [candidate[axis] - col(axis) for axis in _AXES]
        return when(
            (sum(delta * delta for delta in deltas) <= self._chord**2)
            & is_eligible
            & (distance <= self.radius_km),
            match,
        )

    def _matches(self, pairs: DataFrame) -> DataFrame:
        return pairs.select("id", self._match(col("candidate")).alias("match")).dropna()

    def _search_outwards(
        self, query_events: DataFrame, dense_candidates: DataFrame, max_slot_rows: int
    ) -> list[DataFrame]:
        """Return each query event's best match in the dense slots, as one materialized DataFrame per time window."""
        matches, unmatched_store = [], IterationStore()
        for search in self._widening_searches(max_slot_rows):
            query_events = unmatched_store.store(query_events)
            matches.append(
                materialize(
                    _select_best_matches(
                        search._matches(search._pairs(query_events, dense_candidates))
                    )
                )
            )
            query_events = query_events.join(matches[-1], "id", "left_anti")
        return matches

    def _widening_searches(self, max_slot_rows: int) -> list["NeighbourSearch"]:
        """Return searches with progressively wider time windows, ending with this one.

        The first window is sized to reduce a slot of `max_slot_rows` candidates to `SMALL_SLOT` or fewer.
        """
        max_offset_ms = max(abs(self.earliest_ms), abs(self.latest_ms)) // FAN_OUT
        narrower = replace(
            self,
            earliest_ms=max(self.earliest_ms, -max_offset_ms),
            latest_ms=min(self.latest_ms, max_offset_ms),
        )
        if (
            max_slot_rows <= SMALL_SLOT
            or narrower == self
            or narrower.earliest_ms > narrower.latest_ms
        ):
            return [self]
        return [*narrower._widening_searches(max_slot_rows // FAN_OUT), self]

    def _pairs(self, query_events: DataFrame, dense_candidates: DataFrame) -> DataFrame:
        """Join query events to candidates on the fine grid, using a tree search for slots with too many pairs."""
        probes = self._visits(query_events, _FINE)
        candidates = self._filed(dense_candidates, _FINE)
        slot_counts = (
            candidates.groupBy("slot").count().filter(col("count") > SMALL_SLOT)
        )
        probe_counts = probes.groupBy("slot").agg(count("*").alias("visitors"))
        skewed_slots = materialize(
            slot_counts.join(probe_counts, "slot").filter(
                col("count") > DIRECT_PAIRS / col("visitors")
            )
        )
        max_slot_rows = skewed_slots.agg(F.max("count")).first()[0]
        if max_slot_rows is None:
            return probes.join(candidates, "slot")
        direct_pairs = probes.join(
            candidates.join(skewed_slots, "slot", "left_anti"), "slot"
        )
        return direct_pairs.unionByName(
            self._descend(
                probes,
                candidates.join(skewed_slots, "slot", "left_semi"),
                max_slot_rows,
            )
        )

    def _descend(
        self, probes: DataFrame, dense_candidates: DataFrame, max_slot_rows: int
    ) -> DataFrame:
        """Traverse the bounding-box tree to pair each probe with the candidates that could be its best match."""
        sort_keys = {
            name: col("candidate")[name] for name in ("time", "label", "id")
        } | {"curve": _z_order_index()}
        with staged(dense_candidates.withColumns(sort_keys)) as with_sort_keys:
            ranked = with_window_columns(
                with_sort_keys,
                ["slot"],
                ["time", "curve", "label", "id"],
                rank=rows_before(),
            )
            ranked = materialize(ranked.select("slot", "rank", "candidate"))
        box_sizes = [
            FAN_OUT**level
            for level in range(max_slot_rows.bit_length(), 0, -1)
            if FAN_OUT**level < max_slot_rows
        ]
        frontier = probes.withColumn("box", lit(0))
        frontier_store = IterationStore()
        for box_size in box_sizes:
            with staged(_build_bounding_boxes(ranked, box_size)) as boxes:
                overlapping = frontier.join(boxes, ["slot", "box"]).filter(
                    self._may_hold_a_neighbour()
                )
                boundary_match = least(
                    self._match(col("first")), self._match(col("last"))
                )
                overlapping = overlapping.withColumn(
                    "best", F.min(boundary_match).over(Window.partitionBy("id"))
                )
                boxes_to_expand = overlapping.filter(
                    col("best").isNull() | _may_contain_best_match()
                )
                frontier = frontier_store.store(
                    boxes_to_expand.select(
                        *probes.columns, col("inner_box").alias("box")
                    )
                )
        leaves = ranked.selectExpr("slot", f"rank div {FAN_OUT} AS box", "candidate")
        return frontier.join(leaves, ["slot", "box"]).drop("box")

    def _may_hold_a_neighbour(self) -> Column:
        earliest, latest, _ = self._grid(_FINE)["time"]
        deltas = [
            greatest(col(f"min_{a}") - col(a), col(a) - col(f"max_{a}"), lit(0.0))
            for a in _AXES
        ]
        return (
            (
                self.accepts(col("label"), col("min_label"))
                | self.accepts(col("label"), col("max_label"))
            )
            & (col("max_time") >= earliest)
            & (col("min_time") <= latest)
            & (sum(delta * delta for delta in deltas) <= self._chord**2)
        )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("id").agg(F.min("match").alias("match"))


def _z_order_index() -> Column:
    """Return a candidate's Z-order (Morton) index, a sort key that approximately preserves spatial locality."""
    cells = [
        f"bigint((candidate.{axis} + 1) * {2 ** (_CURVE_BITS - 1) - 1})"
        for axis in _AXES
    ]
    # Parsing binary digits as octal inserts two zero bits between them, so the three axes can be interleaved.
    return expr(
        " + ".join(
            f"bigint(conv(bin({cell}), 8, 10)) * {2**shift}"
            for shift, cell in enumerate(cells)
        )
    )


def _build_bounding_boxes(ranked: DataFrame, box_size: int) -> DataFrame:
    """Compute the bounds of each group of `box_size` consecutive candidates, keyed by `inner_box` with parent `box`."""
    candidate = col("candidate")
    dimensions = (*_AXES, "time", "label")
    boxes = ranked.groupBy("slot", expr(f"rank div {box_size}").alias("inner_box")).agg(
        *[F.min(candidate[name]).alias(f"min_{name}") for name in (*dimensions, "id")],
        *[F.max(candidate[name]).alias(f"max_{name}") for name in dimensions],
        min_by(candidate, struct(candidate["time"], candidate["id"])).alias("first"),
        min_by(
            candidate, struct(bitwise_not(candidate["time"]), candidate["id"])
        ).alias("last"),
    )
    return boxes.withColumn("box", expr(f"inner_box div {FAN_OUT}"))


def _may_contain_best_match() -> Column:
    time, best_match = col("time"), col("best")
    min_time_diff = F.abs(
        greatest(col("min_time"), least(time, col("max_time"))) - time
    )
    return (min_time_diff < best_match["lapse"]) | (
        (min_time_diff == best_match["lapse"])
        & (col("min_id") <= best_match["match_id"])
    )
