"""The highest scores of many groups, kept while a task reads its rows."""

from __future__ import annotations

import numpy as np


class Best:
    """The ``most`` highest scores of each group, equal ones by ascending id.

    ``least[group]`` is the lowest score that can still enter the group's list, at first ``floor``.
    """

    def __init__(self, groups: int, most: int, floor: int | np.ndarray):
        self.most = most
        self.least = np.full(groups, floor, np.int64)
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored rows; those below ``least`` may be left out before."""
        if not len(group):
            return
        group, score, ids = np.append(self.group, group), np.append(self.score, score), np.append(self.id, ids)
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.most
        self.group, self.score, self.id = group[kept], score[kept], ids[kept]
        last = place == self.most - 1
        self.least[group[last]] = np.maximum(self.least[group[last]], score[last])
