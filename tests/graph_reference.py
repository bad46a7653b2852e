"""Plain-Python graph algorithms, the brute-force side of the graph tests."""

from __future__ import annotations

from collections import defaultdict


def reach(edges: set[tuple[int, int]], start: int) -> set[int]:
    """Tasks reachable from ``start`` in one or more steps."""
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    seen, stack = set(), list(out[start])
    while stack:
        x = stack.pop()
        if x not in seen:
            seen.add(x)
            stack.extend(out[x])
    return seen


def classify(nodes: set[int], edges: set[tuple[int, int]]):
    """(on_cycle, cyclic) task sets of one project."""
    on = {n for n in nodes if n in reach(edges, n)}
    cyclic = set(on)
    for n in on:
        cyclic |= reach(edges, n)
    return on, cyclic


def levels(nodes: set[int], edges: set[tuple[int, int]]) -> dict[int, int | None]:
    _, cyclic = classify(nodes, edges)
    preds = defaultdict(set)
    for a, b in edges:
        preds[b].add(a)
    memo: dict[int, int] = {}

    def lvl(n: int) -> int:
        if n not in memo:
            memo[n] = 0 if not preds[n] else 1 + max(lvl(p) for p in preds[n])
        return memo[n]

    return {n: (None if n in cyclic else lvl(n)) for n in nodes}


def finishes(nodes, edges, duration):
    """Earliest (start, finish) and latest finish per acyclic task."""
    _, cyclic = classify(nodes, edges)
    kept = nodes - cyclic
    e = {(a, b) for a, b in edges if a in kept and b in kept}
    preds, succs = defaultdict(set), defaultdict(set)
    for a, b in e:
        preds[b].add(a)
        succs[a].add(b)
    fin: dict[int, float] = {}

    def f(n):
        if n not in fin:
            start = max((f(p) for p in preds[n]), default=0.0)
            fin[n] = start + duration[n]
        return fin[n]

    for n in kept:
        f(n)
    makespan = max(fin.values(), default=0.0)
    lf: dict[int, float] = {}

    def late(n):
        if n not in lf:
            lf[n] = min((late(s) - duration[s] for s in succs[n]), default=makespan)
        return lf[n]

    return {n: (fin[n] - duration[n], fin[n], late(n)) for n in kept}
