"""A small in-memory model of the graph rules, used as the tests' reference."""

from __future__ import annotations

from collections import deque


def build(vertices, edges):
    pos = {}
    for label, p in vertices:
        pos[label] = min(p, pos.get(label, p))
    by_pos = {p: label for label, p in pos.items()}
    adj = {label: set() for label in pos}
    for s, d in edges:
        if s in pos and d in pos:
            adj[s].add(d)
            adj[d].add(s)
    nbrs = {label: sorted(adj[label], key=lambda x: pos[x]) for label in pos}
    return pos, by_pos, nbrs


def bfs(pos, nbrs, starts):
    seen, out, order = set(), {}, 0
    for root in starts:
        if root in seen:
            continue
        seen.add(root)
        queue = deque([(root, 0, None)])
        while queue:
            v, depth, parent = queue.popleft()
            order += 1
            out[v] = (root, depth, parent, order)
            for w in nbrs[v]:
                if w not in seen:
                    seen.add(w)
                    queue.append((w, depth + 1, v))
    return out


def components(pos, nbrs):
    out = {}
    for root in sorted(pos, key=pos.get):
        if root in out:
            continue
        stack = [root]
        out[root] = root
        while stack:
            v = stack.pop()
            for w in nbrs[v]:
                if w not in out:
                    out[w] = root
                    stack.append(w)
    return out


def depth_first(pos, found):
    """Depth-first numbers over the parents of a breadth-first search ``found``."""
    children, out = {}, {}
    for v, (_, _, parent, _) in found.items():
        children.setdefault(parent, []).append(v)
    for root in children[None]:
        count, stack = 0, [(root, False)]
        while stack:
            v, left = stack.pop()
            if left:
                out[v] += (count,)
                continue
            count += 1
            out[v] = (root, found[v][2], count)
            stack.append((v, True))
            stack += [(w, False) for w in sorted(children.get(v, []), key=pos.get, reverse=True)]
    return out


def bridges(pos, nbrs):
    """``{(src, dst): (root, cut_off)}``: each link is taken away and its ends are searched for again."""
    out, roots = {}, components(pos, nbrs)
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    for a in pos:
        for b in nbrs[a]:
            if pos[a] >= pos[b]:
                continue
            seen, stack = {a}, [a]
            while stack and b not in seen:
                v = stack.pop()
                new = [w for w in nbrs[v] if w not in seen and (v, w) != (a, b)]
                seen.update(new)
                stack += new
            if b not in seen:
                out[a, b] = (roots[a], min(len(seen), sizes[roots[a]] - len(seen)))
    return out
