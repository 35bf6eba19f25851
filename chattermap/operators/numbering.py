"""Map vertex names to numeric IDs for algorithms that shuffle the same graph repeatedly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import join_lookup


@dataclass(frozen=True)
class IndexedGraph:
    """A graph in which every vertex, including null, has a unique 64-bit ID.

    ``vertices`` has ``node`` (the ID), ``name``, and the incoming and outgoing input row counts
    ``in_rows`` and ``out_rows``. ``edges`` has the ``src`` and ``dst`` IDs and multiplicity
    (``copies``) of each distinct edge with non-null endpoints. ``edge_rows`` is the input row count.
    """

    vertices: Snapshot
    edges: DataFrame
    edge_rows: int

    def with_names(self, values: DataFrame) -> DataFrame:
        """Left-join the vertices to ``values`` and replace each ``node`` ID with its name."""
        joined = self.vertices.frame.select("node", "name").join(values, "node", "left")
        return joined.drop("node").withColumnRenamed("name", "node")

    def loops(self) -> DataFrame:
        """Return one self-loop per vertex, used to preserve vertex state across iterative joins."""
        return self.vertices.frame.selectExpr("node AS src", "node AS dst")

    def shares(self, scale: float = 1.0) -> DataFrame:
        """Weight each edge by its ``share`` of the source's outgoing rows, times ``scale``."""
        out_degrees = self.vertices.select("node AS src", "out_rows")
        share = F.col("copies") / F.col("out_rows") * scale
        return join_lookup(self.edges, out_degrees, "src").select(
            "src", "dst", share.alias("share")
        )

    def named_groups(self, labels: DataFrame, group_col: str) -> DataFrame:
        """Name each group in ``(node, label)`` after its smallest member and add its ``size``.

        Unlabelled vertices use their own ID as the label.
        """
        labelled = self.vertices.frame.join(labels, "node", "left")
        members = checkpoint(
            labelled.selectExpr("name AS node", "coalesce(label, node) AS label")
        )
        groups = aggregate(
            members, ["label"], **{group_col: "min(node)"}, size="count(*)"
        )
        return join_lookup(members, groups, "label")


def assign_vertex_ids(edges: DataFrame) -> IndexedGraph:
    """Assign vertex IDs by hashing names, so that edges can be mapped without a join.

    IDs are checked for uniqueness; a hash collision triggers a retry with a new seed.
    """
    edge_counts = checkpoint(aggregate(edges, ["src", "dst"], copies="count(*)"))
    endpoints = edge_counts.selectExpr(
        "stack(2, src, 0L, copies, dst, copies, 0L) AS (name, arrive, leave)"
    )
    degrees = aggregate(
        endpoints, ["name"], in_rows="sum(arrive)", out_rows="sum(leave)"
    )
    for seed in count():
        with_ids = degrees.selectExpr(f"{_number('name', seed)} AS node", "*")
        with_collision_flag = with_ids.selectExpr(
            "*", "count(*) OVER (PARTITION BY node) > 1 AS clash"
        )
        vertices = snapshot(
            with_collision_flag, clashes="count_if(clash)", edge_rows="sum(out_rows)"
        )
        if not vertices.measures["clashes"]:
            id_exprs = [
                f"{_number(endpoint, seed)} AS {endpoint}"
                for endpoint in ("src", "dst")
            ]
            return IndexedGraph(
                vertices=vertices.select(*with_ids.columns),
                edges=edge_counts.dropna().selectExpr(*id_exprs, "copies"),
                edge_rows=vertices.measures["edge_rows"] or 0,
            )


def compose_labels(label_mappings: Sequence[Snapshot]) -> DataFrame:
    """Resolve each vertex's final ``label``, where one mapping's labels are the next one's nodes.

    Mappings are composed in reverse, starting from the last and smallest.
    """
    composed = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        label_lookup = composed.select("node AS label", "label AS last")
        joined = join_lookup(mapping.frame, label_lookup, "label", "left")
        composed = snapshot(joined.selectExpr("node", "coalesce(last, label) AS label"))
    return composed.frame


def _number(name: str, seed: int) -> str:
    return f"xxhash64({seed}, {name})"
