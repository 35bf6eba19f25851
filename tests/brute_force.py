"""Brute-force reference implementations of the graph algorithms, following their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def clean_edges(edges) -> set[tuple]:
    return {(a, b) for a, b in edges if a is not None and b is not None and a != b}


def build_directed_adjacency(edges) -> dict[str, set]:
    """Map each vertex to its successors other than itself, ignoring edges with a null endpoint."""
    adjacency = {node: set() for edge in edges if None not in edge for node in edge}
    for a, b in clean_edges(edges):
        adjacency[a].add(b)
    return adjacency


def build_undirected_adjacency(edges) -> dict[str, set]:
    return build_directed_adjacency(
        [pair for a, b in clean_edges(edges) for pair in ((a, b), (b, a))]
    )


def search(graph: dict[str, set], source: str) -> tuple[dict, dict]:
    """Run BFS and return the distance and shortest-path count for each reachable vertex."""
    distance = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for node in queue:
        for neighbour in graph.get(node, ()):
            if neighbour not in distance:
                distance[neighbour] = distance[node] + 1
                queue.append(neighbour)
            if distance[neighbour] == distance[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return distance, path_counts


def find_triangles(edges) -> set[tuple]:
    graph = build_directed_adjacency(edges)
    cycles = (
        (a, b, c) for a in graph for b in graph[a] for c in graph[b] if a in graph[c]
    )
    return {(a, b, c) for a, b, c in cycles if a < b < c or a > b > c}


def undamped_pagerank(edges, iterations: int) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges if src is not None)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        next_scores = {
            node: 0.0 if out_degree[node] else score for node, score in scores.items()
        }
        for src, dst in edges:
            if src is not None and dst is not None:
                next_scores[dst] += scores[src] / out_degree[src]
        scores = next_scores
    return scores


def build_adjacency_matrix(edges) -> tuple[list, np.ndarray]:
    nodes = sorted(build_undirected_adjacency(edges))
    index = {node: i for i, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for a, b in clean_edges(edges):
        matrix[index[a], index[b]] = 1
    return nodes, matrix


def damped_pagerank(edges) -> dict:
    nodes, matrix = build_adjacency_matrix(edges)
    matrix[matrix.sum(axis=1) == 0] = 1
    transition = (matrix / matrix.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition, teleport))
    )


def hubs_and_authorities(edges, iterations: int) -> list[tuple]:
    nodes, matrix = build_adjacency_matrix(edges)
    hubs = np.ones(len(nodes))
    for _ in range(iterations):
        authorities = matrix.T @ hubs
        hubs = matrix @ authorities
    return list(zip(nodes, hubs / hubs.sum(), authorities / authorities.sum()))


def weak_components(edges) -> list[tuple]:
    graph = build_undirected_adjacency(edges)
    assignments = {}
    for node in sorted(graph):
        if node not in assignments:
            members, _ = search(graph, node)
            assignments.update(
                {member: (member, node, len(members)) for member in members}
            )
    return list(assignments.values())


def strong_components(edges) -> list[tuple]:
    graph = build_directed_adjacency(clean_edges(edges))
    reachable = {node: search(graph, node)[0] for node in graph}
    rows = []
    for node in graph:
        members = [other for other in reachable[node] if node in reachable[other]]
        rows.append(
            (node, min(members), len(members), len(members) == len(reachable[node]))
        )
    return rows


def core_numbers(edges) -> dict:
    graph = build_undirected_adjacency(edges)
    cores, remaining, k = {}, set(graph), 1
    while remaining:
        if low_degree := {
            node for node in remaining if len(graph[node] & remaining) <= k
        }:
            cores.update(dict.fromkeys(low_degree, k))
            remaining -= low_degree
        else:
            k += 1
    return cores


def modularity(edges, community: dict) -> float:
    graph = build_undirected_adjacency(edges)
    volume = Counter(community[node] for node in graph for _ in graph[node])
    internal_degree = sum(community[a] == community[b] for a in graph for b in graph[a])
    return internal_degree / volume.total() - sum(
        (n / volume.total()) ** 2 for n in volume.values()
    )


def louvain(edges) -> dict:
    """Detect communities using the sequential Louvain method."""
    graph = build_undirected_adjacency(edges)
    weights = {node: Counter(sorted(graph[node])) for node in sorted(graph)}
    total_degree = sum(neighbours.total() for neighbours in weights.values())
    community = {node: node for node in weights}
    while True:
        label = {node: node for node in weights}
        volume = {node: neighbours.total() for node, neighbours in weights.items()}
        moved = True
        while moved:
            moved = False
            for node, neighbours in weights.items():
                label_weights, degree = Counter({label[node]: 0}), neighbours.total()
                for neighbour, weight in neighbours.items():
                    label_weights[label[neighbour]] += weight * (neighbour != node)
                volume[label[node]] -= degree
                best = max(
                    label_weights,
                    key=lambda c: label_weights[c] * total_degree - degree * volume[c],
                )
                volume[best] += degree
                moved, label[node] = moved or best != label[node], best
        if len(set(label.values())) == len(label):
            return community
        community = {node: label[supernode] for node, supernode in community.items()}
        coarsened = defaultdict(Counter)
        for node, neighbours in weights.items():
            for neighbour, weight in neighbours.items():
                coarsened[label[node]][label[neighbour]] += weight
        weights = coarsened


def betweenness(edges) -> dict:
    graph = build_directed_adjacency(edges)
    centrality = dict.fromkeys(graph, 0.0)
    for source in graph:
        distance, path_counts = search(graph, source)
        dependency = {}
        for node in reversed(distance):
            successors = [
                succ for succ in graph[node] if distance[succ] == distance[node] + 1
            ]
            dependency[node] = sum(
                path_counts[node] / path_counts[succ] * (1 + dependency[succ])
                for succ in successors
            )
            if node != source:
                centrality[node] += dependency[node] / (len(graph) * (len(graph) - 1))
    return centrality


def contact_suggestions(edges, k: int = 5) -> list[tuple]:
    links = clean_edges(edges)
    friends = build_directed_adjacency([(a, b) for a, b in links if (b, a) in links])
    rows = []
    for node in friends:
        mutual_counts = Counter(
            other for friend in friends[node] for other in friends[friend]
        )
        candidates = [
            other
            for other in mutual_counts
            if other != node and (node, other) not in links
        ]
        top_k = sorted(candidates, key=lambda other: (-mutual_counts[other], other))[:k]
        rows += [
            (node, rank, other, mutual_counts[other])
            for rank, other in enumerate(top_k, 1)
        ]
    return rows


def similar_audiences(edges, threshold: float, min_size: int) -> list[tuple]:
    audience = build_directed_adjacency([(b, a) for a, b in clean_edges(edges)])
    nodes = sorted(node for node in audience if len(audience[node]) >= min_size)
    pairs = (
        (a, b, len(audience[a] & audience[b]) / len(audience[a] | audience[b]))
        for a, b in combinations(nodes, 2)
    )
    return [pair for pair in pairs if pair[2] >= threshold]
