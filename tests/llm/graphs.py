def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, using label propagation until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
