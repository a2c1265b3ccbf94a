"""Brute-force reference implementations for checking results on small inputs."""

import numpy as np


def pairwise_distances(vectors):
    return np.array(
        [np.sqrt(np.square(vectors - vector).sum(axis=1)) for vector in vectors]
    )


def renumber_clusters(labels):
    """Renumber clusters from 0 in order of first appearance."""
    first_seen = {}
    return [first_seen.setdefault(label, len(first_seen)) for label in labels]


def within_cluster_cost(vectors, labels):
    labels = np.asarray(labels)
    return sum(
        np.square(vectors[labels == k] - vectors[labels == k].mean(axis=0)).sum()
        for k in set(labels)
    )


def lloyd(vectors, centroids):
    centroids = np.array(centroids, float)
    labels = None
    for _ in range(300):
        previous_labels = labels
        labels = np.square(vectors[:, None] - centroids).sum(axis=2).argmin(axis=1)
        for k in np.unique(labels):
            centroids[k] = vectors[labels == k].mean(axis=0)
        if np.array_equal(previous_labels, labels):
            break
    return labels, centroids


def lowest_kmeans_cost(vectors, k, n_init=40):
    rng = np.random.default_rng(0)
    initial_centroids = (rng.choice(vectors, k, replace=False) for _ in range(n_init))
    return min(
        within_cluster_cost(vectors, lloyd(vectors, centroids)[0])
        for centroids in initial_centroids
    )


def dbscan(vectors, radius, min_samples):
    is_neighbour = pairwise_distances(vectors) <= radius
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.full(len(vectors), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] == -1:
            labels[start], frontier = labels.max() + 1, [start]
            while frontier:
                neighbours = np.flatnonzero(
                    is_neighbour[frontier.pop()] & (labels == -1)
                )
                labels[neighbours] = labels[start]
                frontier += list(neighbours[is_core[neighbours]])
    return labels.tolist(), is_core.tolist()


def ward(vectors, k=1):
    """Run Ward clustering down to ``k`` clusters. Return merges as ``{second: (first, height, size)}`` and labels."""
    labels, merges = np.arange(len(vectors)), {}
    means = np.array(vectors, float)
    sizes = np.ones(len(vectors))
    active = labels.copy()
    while len(active) > k:
        n = sizes[active]
        costs = (
            np.outer(n, n)
            / np.add.outer(n, n)
            * np.square(means[active, None] - means[active]).sum(axis=2)
        )
        costs[np.tril_indices(len(active))] = np.inf
        first, second = active[list(np.unravel_index(costs.argmin(), costs.shape))]
        sizes[first] += sizes[second]
        means[first] += (means[second] - means[first]) * sizes[second] / sizes[first]
        merges[second] = (first, np.sqrt(2 * costs.min()), sizes[first])
        labels[labels == second], active = first, active[active != second]
    return merges, renumber_clusters(labels)


def silhouettes(vectors, labels):
    labels, scores = np.asarray(labels), []
    for distances, label in zip(pairwise_distances(vectors), labels):
        n_others = np.count_nonzero(labels == label) - 1
        intra = distances[labels == label].sum() / max(1, n_others)
        inter = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter - intra) / max(intra, inter)
            if n_others and max(intra, inter)
            else 0.0
        )
    return np.array(scores)


def davies_bouldin(vectors, labels):
    clusters = [vectors[np.asarray(labels) == label] for label in set(labels)]
    centroids = np.array([rows.mean(axis=0) for rows in clusters])
    scatter = np.array(
        [
            np.linalg.norm(rows - centroid, axis=1).mean()
            for rows, centroid in zip(clusters, centroids)
        ]
    )
    distances = pairwise_distances(centroids)
    return (
        (
            np.add.outer(scatter, scatter)
            / np.where(distances > 1e-12, distances, np.inf)
        )
        .max(axis=1)
        .mean()
    )


def logistic_optimum(vectors, labels):
    """Return the minimum L2-regularised log loss and the class probabilities at that optimum."""
    weights = logistic_weights(vectors, labels)
    logits = vectors @ weights[:, :-1].T + weights[:, -1]
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    return np.square(weights[:, :-1]).sum() / 2 - log_probs[
        np.arange(len(labels)), labels
    ].sum(), np.exp(log_probs)


def logistic_weights(vectors, labels):
    """Fit logistic regression with Newton's method. Return one weight row per class, with the intercept last."""
    inputs = np.column_stack([vectors, np.ones(len(vectors))])
    one_hot = np.eye(labels.max() + 1)[labels]
    penalty_mask = np.append(np.ones(vectors.shape[1]), 0)
    weights = np.zeros((one_hot.shape[1], inputs.shape[1]))
    for _ in range(60):
        logits = inputs @ weights.T
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        gradient = (probs - one_hot).T @ inputs + weights * penalty_mask
        classes = range(len(weights))
        hessian = np.block(
            [
                [
                    inputs.T * (probs[:, a] * ((a == b) - probs[:, b])) @ inputs
                    for b in classes
                ]
                for a in classes
            ]
        )
        hessian += np.diag(np.tile(penalty_mask, len(weights)))
        weights -= 0.7 * np.linalg.lstsq(hessian, gradient.ravel(), rcond=1e-12)[
            0
        ].reshape(weights.shape)
    return weights


def isolation_depths(vectors, n_trees=100):
    """Return each row's mean path length in an isolation forest."""
    rng = np.random.default_rng(1)
    path_length_sums = np.zeros(len(vectors))

    def add_path_lengths(sample, rows, depth):
        if depth == 8 or len(sample) <= 1:
            path_length_sums[rows] += depth + sum(
                2 / i for i in range(2, len(sample) + 1)
            )
            return
        feature = rng.integers(vectors.shape[1])
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        add_path_lengths(
            sample[sample[:, feature] <= threshold],
            rows[vectors[rows, feature] <= threshold],
            depth + 1,
        )
        add_path_lengths(
            sample[sample[:, feature] > threshold],
            rows[vectors[rows, feature] > threshold],
            depth + 1,
        )

    for _ in range(n_trees):
        add_path_lengths(
            rng.choice(vectors, min(256, len(vectors)), replace=False),
            np.arange(len(vectors)),
            0,
        )
    return path_length_sums / n_trees


def boosted_logits(vectors, labels, n_trees, max_depth, rate, splits=None):
    """Fit second-order boosted trees sequentially with exact greedy splits, and return the logits.

    Each split's feature and loss reduction are appended to ``splits``, if given.
    """
    one_hot = np.eye(labels.max() + 1)[labels]
    logits = np.zeros(one_hot.shape)

    def grow_tree(rows, gradient, hessian, levels):
        def score_leaf(mask):
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

        candidates = (
            [
                (n, value)
                for n, column in enumerate(vectors.T)
                for value in np.unique(column)
            ]
            if levels
            else []
        )
        left_masks = [(n, rows & (vectors[:, n] <= value)) for n, value in candidates]
        left_masks = [
            (n, left)
            for n, left in left_masks
            if min(hessian[left].sum(), hessian[rows & ~left].sum()) >= 1
        ]
        gains = [
            (score_leaf(left) + score_leaf(rows & ~left) - score_leaf(rows)) / 2
            for _, left in left_masks
        ]
        if max(gains, default=0) <= 1e-6:
            return rows * -rate * gradient[rows].sum() / (hessian[rows].sum() + 1)
        feature, left = left_masks[np.argmax(gains)]
        if splits is not None:
            splits.append((feature, max(gains)))
        return grow_tree(left, gradient, hessian, levels - 1) + grow_tree(
            rows & ~left, gradient, hessian, levels - 1
        )

    for _ in range(n_trees):
        probs = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        for label, prob in enumerate(probs.T):
            gradient, hessian = prob - one_hot[:, label], 2 * prob * (1 - prob)
            logits[:, label] += grow_tree(
                np.full(len(labels), True), gradient, hessian, max_depth
            )
    return logits
