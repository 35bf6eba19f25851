"""Streaming jobs that incrementally update a stored graph from incoming edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.operators.components import component_labels
from chattermap.operators.degrees import vertex_degrees, vertices
from chattermap.operators.mentions import (
    symmetrize_edges,
    distinct_links,
    filter_links,
    undirected_links,
)
from chattermap.operators.triangles import triangle_count
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import (
    join_edge_endpoints,
    join_lookup,
    join_many_to_many,
    filter_new_rows,
)
from chattermap.plans.ordering import running_total
from chattermap.sources.datasets import EDGES_SCHEMA
from chattermap.streaming.batch_table import INITIAL_BATCH_ID
from chattermap.streaming.job import StreamJob

_EDGE_COLUMNS = ["src", "dst"]
_DEGREES_SCHEMA = "node string, in_degree long, out_degree long"


class Degrees(StreamJob):
    """Track each vertex's in-degree and out-degree over distinct edges with non-null endpoints."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = self.table("edges", EDGES_SCHEMA, bucket_by=_EDGE_COLUMNS)
        self._degrees = self.table("degrees", _DEGREES_SCHEMA, ["node"])

    def start_from(self, edges: DataFrame) -> None:
        """Store the initial graph and its degrees, unless already initialized."""
        self._add_edges(INITIAL_BATCH_ID, self.select(edges).distinct())

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select(_EDGE_COLUMNS).dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = snapshot(batch.distinct())
        existing = self._edges.read(before=batch_id, keys=incoming)
        self._add_edges(batch_id, filter_new_rows(incoming, existing, _EDGE_COLUMNS))

    def result(self) -> DataFrame:
        return self._degrees.read()

    def _add_edges(self, batch_id: int, new_edges: DataFrame) -> None:
        self._edges.write(batch_id, new_edges)
        self._degrees.add(
            batch_id, vertex_degrees(self._edges.written_by(batch_id)).fillna(0)
        )


class TriangleGrowth(StreamJob):
    """Track new and cumulative directed triangle counts per ``batch_no`` of an edge stream.

    An edge is assigned its minimum ``batch_no``, and a triangle the maximum across its edges.
    Late data can backdate an edge, and its triangles, to an earlier ``batch_no``. The initial
    graph has a null ``batch_no``. Only triangles with new or backdated edges are evaluated. Each
    edge is expanded from its lower-degree endpoint to avoid loading a hub's adjacency list.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = self.table(
            "edges", f"{EDGES_SCHEMA}, batch_no long", _EDGE_COLUMNS
        )
        adjacency_schema = "node string, third string, forward boolean"
        self._neighbours = self.table(
            "neighbours", adjacency_schema, bucket_by=["node", "forward"]
        )
        self._degrees = self.table("degrees", _DEGREES_SCHEMA, ["node"])
        self._counts = self.table(
            "counts", "batch_no long, new_triangles long", ["batch_no"]
        )

    def start_from(self, edges: DataFrame) -> None:
        """Store the initial graph and its triangle count, unless already initialized."""
        if self._counts.has(INITIAL_BATCH_ID):
            return
        null_batch_no = "bigint(NULL) AS batch_no"
        self._edges.write(
            INITIAL_BATCH_ID, distinct_links(edges).selectExpr("*", null_batch_no)
        )
        graph = self._edges.written_by(INITIAL_BATCH_ID).select(_EDGE_COLUMNS)
        self._index(INITIAL_BATCH_ID, graph)
        initial_count = triangle_count(graph, stored=True).toDF("new_triangles")
        self._counts.write(
            INITIAL_BATCH_ID, initial_count.selectExpr("*", null_batch_no)
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select("batch_no", *_EDGE_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changed = self._new_or_moved(batch, batch_id)
        deltas = batch.selectExpr("batch_no", "0L AS change")
        if changed.rows:
            self._edges.write(batch_id, changed.frame)
            self._index(
                batch_id, changed.frame.where("NOT existed").select(_EDGE_COLUMNS)
            )
            deltas = deltas.union(self._triangle_moves(changed))
        self._counts.add(
            batch_id, aggregate(deltas, ["batch_no"], new_triangles="sum(change)")
        )

    def result(self) -> DataFrame:
        order_by = [F.asc_nulls_first("batch_no")]
        increment = F.col("new_triangles")
        totals = running_total(
            self._counts.read(), [], order_by, increment, "total_triangles"
        )
        return totals.dropna(subset="batch_no")

    def _index(self, batch_id: int, new_edges: DataFrame) -> None:
        self._neighbours.write(
            batch_id, symmetrize_edges(new_edges).toDF("node", "third", "forward")
        )
        self._degrees.add(batch_id, vertex_degrees(new_edges).fillna(0))

    def _new_or_moved(self, batch: DataFrame, batch_id: int) -> Snapshot:
        incoming = snapshot(
            aggregate(filter_links(batch), _EDGE_COLUMNS, batch_no="min(batch_no)")
        )
        existing = self._edges.read(
            before=batch_id, keys=incoming.select(*_EDGE_COLUMNS)
        )
        previous = existing.selectExpr(
            *_EDGE_COLUMNS, "batch_no AS old_batch_no", "true AS existed"
        )
        joined = incoming.frame.join(previous, _EDGE_COLUMNS, "left").fillna(False)
        return snapshot(joined.where("NOT existed OR batch_no < old_batch_no"))

    def _triangle_moves(self, changed: Snapshot) -> DataFrame:
        """Emit +1 for each affected triangle's ``batch_no`` and -1 for its previous one, if any."""
        stack_expr = (
            "stack(3, cycle[0], cycle[1], cycle[1], cycle[2], cycle[2], cycle[0])"
        )
        cycle_edges = self._possible_cycles(changed.frame).selectExpr(
            "*", f"{stack_expr} AS (src, dst)"
        )
        existing = self._edges.read(keys=cycle_edges.select(_EDGE_COLUMNS))
        edge_history = existing.join(
            changed.frame.drop("batch_no"), _EDGE_COLUMNS, "left"
        )
        triangles = aggregate(
            join_lookup(cycle_edges, edge_history, _EDGE_COLUMNS),
            ["cycle"],
            sides="count(*)",
            now="max(batch_no)",
            was="max(IF(existed IS NULL, batch_no, old_batch_no))",
            existed="bool_and(existed IS NOT false)",
        )
        deltas_expr = "stack(2, now, 1L, was, -bigint(existed)) AS (batch_no, change)"
        return triangles.where("sides = 3").selectExpr(deltas_expr)

    def _possible_cycles(self, edges: DataFrame) -> DataFrame:
        """Build candidate 3-cycles from the smaller of dst's successors and src's predecessors."""
        with_degrees = join_edge_endpoints(
            edges, snapshot(self._degrees.read(keys=vertices(edges)))
        )
        oriented = with_degrees.selectExpr(
            *_EDGE_COLUMNS, "dst_out_degree <= src_in_degree AS forward"
        )
        lookups = checkpoint(
            oriented.withColumn("node", F.expr("IF(forward, dst, src)"))
        )
        neighbours = checkpoint(
            self._neighbours.read(keys=lookups.select("node", "forward"))
        )
        paths = join_many_to_many(lookups, neighbours, ["node", "forward"])
        cycle_expr = "least(array(src, dst, third), array(dst, third, src), array(third, src, dst))"
        return checkpoint(paths.selectExpr(f"{cycle_expr} AS cycle").distinct())


class WeakComponents(StreamJob):
    """Track each vertex's weakly connected component ID (its minimum vertex) and component size.

    Each vertex maps to a label, and each label to a component ID and size. Merges use union by
    size: the largest component keeps its label and only the smaller ones are relabelled, so each
    of n vertices is rewritten O(log n) times.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        label_schema = "node string, label string"
        self._labels = self.table("labels", label_schema, ["node"])
        self._members = self.table(
            "members", label_schema, ["node", "label"], bucket_by=["label"]
        )
        self._groups = self.table(
            "groups", "label string, component string, size long", ["label"]
        )

    def start_from(self, edges: DataFrame) -> None:
        """Store the initial graph's components, unless already initialized."""
        if not self._groups.has(INITIAL_BATCH_ID):
            self.apply(self.select(edges), INITIAL_BATCH_ID)

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select(_EDGE_COLUMNS).dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        nodes = snapshot(vertices(batch))
        labelled = nodes.frame.join(
            self._labels.read(before=batch_id, keys=nodes), "node", "left"
        )
        endpoints = snapshot(
            labelled.selectExpr(
                "node", "nvl(label, node) label", "label IS NULL is_new"
            )
        )
        new_nodes = endpoints.frame.where("is_new").drop("is_new")
        affected = self._joined_groups(batch, endpoints, batch_id)
        merged = snapshot(
            aggregate(
                affected,
                ["merger"],
                label="max(struct(size, label)).label",
                component="min(component)",
                size="sum(size)",
            )
        )
        label_mapping = join_lookup(
            affected, merged.select("merger", "label AS heir"), "merger"
        )
        label_changes = snapshot(
            label_mapping.where("label != heir").select("label", "heir")
        )

        stale_members = checkpoint(
            self._members.read(before=batch_id, keys=label_changes.select("label"))
        )
        to_relabel = join_lookup(
            stale_members.union(new_nodes), label_changes, "label", "left"
        )
        relabelled = checkpoint(
            to_relabel.selectExpr("node", "coalesce(heir, label) AS label")
        )
        self._labels.write(batch_id, relabelled)
        self._members.write(batch_id, relabelled, deleted=stale_members)
        self._groups.write(batch_id, merged.frame, deleted=label_changes.frame)

    def result(self) -> DataFrame:
        return join_lookup(self._labels.read(), self._groups.read(), "label").drop(
            "label"
        )

    def _joined_groups(
        self, batch: DataFrame, endpoints: Snapshot, batch_id: int
    ) -> DataFrame:
        """Return affected components with their ``merger`` ID; new vertices are singletons."""
        existing = self._groups.read(
            before=batch_id, keys=endpoints.frame.select("label")
        )
        components = existing.union(
            endpoints.frame.where("is_new").selectExpr("label", "node", "1L")
        )
        label_edges = (
            join_edge_endpoints(batch, endpoints)
            .select("src_label", "dst_label")
            .toDF(*_EDGE_COLUMNS)
        )
        merge_groups = component_labels(checkpoint(undirected_links(label_edges))).toDF(
            "label", "merger"
        )
        joined = components.join(merge_groups, "label", "left")
        return checkpoint(joined.withColumn("merger", F.coalesce("merger", "label")))
