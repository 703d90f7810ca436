"""Plain-Python versions of the graph algorithms, for checking the Spark jobs."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict


def vertices_of(edges):
    return sorted({x for e in edges for x in e[:2]})


def page_rank(edges, vertices, tol=0.001):
    out_deg = Counter(s for s, _ in edges)
    rank = {v: 0.15 for v in vertices}
    delta = {v: 0.15 for v in vertices}
    while any(delta[v] > tol and out_deg[v] > 0 for v in vertices):
        got = defaultdict(float)
        for s, d in edges:
            if delta[s] > tol:
                got[d] += delta[s] / out_deg[s]
        delta = {v: 0.85 * got[v] if v in got else 0.0 for v in vertices}
        for v in vertices:
            rank[v] += delta[v]
    return rank


def label_propagation(edges, vertices, rounds=50):
    label = {v: v for v in vertices}
    for _ in range(rounds):
        votes = defaultdict(Counter)
        for s, d in edges:
            votes[d][label[s]] += 1
            votes[s][label[d]] += 1
        label = {v: (min(votes[v].items(), key=lambda kv: (-kv[1], kv[0]))[0] if votes[v] else label[v])
                 for v in vertices}
    return label


def components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def shortest_paths(edges, vertices, source, weight=None):
    """Least (distance, path) per vertex over simple paths, lexicographic on ties."""
    adj = defaultdict(list)
    for e in edges:
        adj[e[0]].append((e[1], 1.0 if weight is None else float(e[2])))
    best = {}
    if source in set(vertices):
        heap = [(0.0, (source,))]
        while heap:
            d, path = heapq.heappop(heap)
            v = path[-1]
            if v in best:
                continue
            best[v] = (d, list(path))
            for w, c in adj[v]:
                if w not in best and w not in path:
                    heapq.heappush(heap, (d + c, path + (w,)))
    return {v: best.get(v, (float("inf"), [])) for v in vertices}


def simple_pairs(edges):
    return {(min(s, d), max(s, d)) for s, d, *_ in edges if s != d}


def triangle_counts(edges, vertices):
    pairs = simple_pairs(edges)
    nbrs = defaultdict(set)
    for a, b in pairs:
        nbrs[a].add(b)
        nbrs[b].add(a)
    count = Counter()
    for a, b in pairs:
        for c in nbrs[a] & nbrs[b]:
            if c > b:
                count[a] += 1
                count[b] += 1
                count[c] += 1
    return {v: count[v] for v in vertices}


def clustering(edges, vertices):
    pairs = simple_pairs(edges)
    deg = Counter(x for p in pairs for x in p)
    tri = triangle_counts(edges, vertices)
    return {v: (2.0 * tri[v] / (deg[v] * (deg[v] - 1)) if deg[v] >= 2 else None) for v in vertices}
