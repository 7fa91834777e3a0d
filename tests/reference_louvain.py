"""A plain-Python statement of the community search, for checking Spark runs.

It applies the same rules as ``acctlink.operators.louvain`` one vertex at a
time with exact fractions, on graphs small enough to hold in a dict.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction


def best_move(i, comm, neighbours, adj, k, internal, totals, m):
    """The community with the largest positive gain, ties to the largest id."""
    links = defaultdict(Fraction)
    for j in neighbours:
        links[comm[j]] += adj[(i, j)]
    gains = []
    for c, w in links.items():
        if c != comm[i]:
            gains.append((w * m - k[i] * totals[c], c))
        elif totals[c] != k[i]:  # alone, staying gains nothing
            gains.append(((w + internal[i]) * m - k[i] * (totals[c] - k[i]), c))
    return max([g for g in gains if g[0] > 0], default=(0, comm[i]))[1]


def louvain_reference(edges, min_progress=1000, progress_counter=1, max_sweeps=10_000):
    """Return ``(membership, history)``; history rows are
    ``(level, passes, n_communities, modularity_clamped, modularity)``."""
    edges = [(u, v, Fraction(w)) for u, v, w in edges]
    verts = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    internal = {v: Fraction(0) for v in verts}
    membership = {v: v for v in verts}
    history = []
    prev_q = Fraction(-1)
    level = 0
    while True:
        node = defaultdict(Fraction)
        adj = defaultdict(Fraction)
        for u, v, w in edges:
            node[u] += w
            node[v] += w
            adj[(u, v)] += w
            adj[(v, u)] += w
        nbrs = defaultdict(set)
        for (u, v) in adj:
            nbrs[u].add(v)
        k = {v: node[v] + internal[v] for v in verts}
        m = sum(k.values())
        comm = {v: v for v in verts}
        pass_moves = []
        while m > 0:
            pass_moves.append(0)
            for direction in (-1, 1):  # only to lower ids, then only to higher ones
                totals = defaultdict(Fraction)
                for v in verts:
                    totals[comm[v]] += k[v]
                chosen = {i: best_move(i, comm, nbrs[i], adj, k, internal, totals, m) for i in verts}
                movers = {i: c for i, c in chosen.items() if (c - comm[i]) * direction > 0}
                comm = comm | movers
                pass_moves[-1] += len(movers)
            slow = [n for n in pass_moves if n < min_progress]
            if not pass_moves[-1] or len(slow) > progress_counter or 2 * len(pass_moves) >= max_sweeps:
                break
        passes = len(pass_moves)
        sigma = defaultdict(Fraction)
        for v in verts:
            sigma[comm[v]] += k[v]
        q_all = Fraction(0)
        q_clamped = Fraction(0)
        for i in verts:
            w_own = sum((adj[(i, j)] for j in nbrs[i] if comm[j] == comm[i]), Fraction(0))
            q = (internal[i] + w_own) / m - sigma[comm[i]] * k[i] / (m * m) if m else Fraction(0)
            q_all += q
            if nbrs[i]:
                q_clamped += max(q, Fraction(0))
        membership = {v: comm[c] for v, c in membership.items()}
        history.append((level, passes, len(set(comm.values())), float(q_clamped), float(q_all)))
        if not (passes > 2 and q_clamped > prev_q + Fraction(1, 1000)):
            return membership, history
        prev_q = q_clamped
        new_internal = defaultdict(Fraction)
        for v in verts:
            new_internal[comm[v]] += internal[v]
        merged = defaultdict(Fraction)
        for u, v, w in edges:
            cu, cv = comm[u], comm[v]
            if cu == cv:
                new_internal[cu] += 2 * w
            else:
                merged[(min(cu, cv), max(cu, cv))] += w
        verts = sorted(set(comm.values()))
        internal = {v: new_internal[v] for v in verts}
        edges = [(u, v, w) for (u, v), w in merged.items()]
        level += 1
