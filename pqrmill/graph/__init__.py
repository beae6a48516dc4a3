"""Algorithms that process many undirected graphs at once.

The input is an edge list, `links`, of distinct integer rows (`graph`, `node`, `neighbour`), with
every link in both directions and no self-loops. Callers must handle isolated nodes themselves.

Nearly all molecules are small, so graphs with at most `MAX_LINKS_PER_TASK` rows are shuffled once
and solved locally in batches. Larger graphs use distributed algorithms that give the same result,
limit each task to its share of the links, and need few iterations even on long chains.
"""

NODE_KEY = ["graph", "node"]
MAX_LINKS_PER_TASK = 250_000
