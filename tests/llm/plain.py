"""Plain loops that tests compare distributed results with."""


def components_of(count, links):
    """The lowest position reachable from each one."""
    parent = list(range(count))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return [root(i) for i in range(count)]
