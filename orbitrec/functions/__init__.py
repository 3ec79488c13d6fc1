"""Column expressions: keyed randomness and unrolled vector arithmetic."""

from orbitrec.functions.randomness import hash_u01, keep_mask, standard_normal, u01, uniform_index
from orbitrec.functions.vectors import (
    add,
    clip_to_ball,
    diff,
    is_valid_vector,
    multiply,
    scale,
    sq_dist,
    sq_norm,
    zeros,
)

__all__ = [
    "add",
    "clip_to_ball",
    "diff",
    "is_valid_vector",
    "hash_u01",
    "keep_mask",
    "multiply",
    "scale",
    "sq_dist",
    "sq_norm",
    "standard_normal",
    "u01",
    "uniform_index",
    "zeros",
]
