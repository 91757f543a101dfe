import numpy as np

from forkcast.functions.ranking import best_per_row


def test_best_per_row_breaks_ties_by_column():
    scores = np.random.default_rng(2).integers(0, 4, (30, 17)).astype(float)
    for k in (1, 5, 17, 20):
        rows, columns = best_per_row(scores, k)
        for i, row in enumerate(scores):
            assert set(columns[rows == i]) == set(np.lexsort((np.arange(17), -row))[:k])
