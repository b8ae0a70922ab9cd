"""Jaccard similarity threshold and the filtering bounds derived from it, using only integer arithmetic."""

from dataclasses import dataclass
from typing import TypeVar

# Scalars, NumPy arrays or Spark columns.
Sizes = TypeVar("Sizes")


@dataclass(frozen=True)
class Similarity:
    """Two documents match if the Jaccard similarity of their `width`-word shingle sets is at least `percent` percent.

    The other fields only affect performance. A shingle whose document frequency exceeds the first of `class_limits` is
    indexed in pairs, one that exceeds the second in triples, and so on. `block_shingles` is the approximate maximum
    number of shingles on each side of a verification task.
    """

    width: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (32, 4096)
    block_shingles: int = 2**19

    def __post_init__(self):
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def links(self, overlap: Sizes, size: Sizes, other_size: Sizes) -> Sizes:
        """Return whether two sets of the given sizes that share `overlap` shingles meet the threshold."""
        return overlap * 100 >= (size + other_size - overlap) * self.percent

    def may_link(self, n_shared: Sizes, size: Sizes) -> Sizes:
        """Return whether a set can have a match when only `n_shared` of its shingles occur in other sets."""
        return self.links(n_shared, size, n_shared)

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-size * self.percent // 100)

    def reach(self, overlap: Sizes, size: int) -> Sizes:
        """Return the maximum size of a matching set, given at most `overlap` shared shingles."""
        return overlap * (100 + self.percent) // self.percent - size
