"""Exact Jaccard similarity join on word shingles, using token-combination prefix filtering. See `join` for details."""

from farelake.llm.jaccard.join import (
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from farelake.llm.jaccard.similarity import Similarity

__all__ = [
    "Similarity",
    "count_links",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similar_pairs",
]
