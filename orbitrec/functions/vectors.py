"""Dense-vector column expressions over ``array<double>`` columns.

Vectors have a fixed length (the model rank), known when the plan is built, so
every expression is unrolled coordinate by coordinate into plain arithmetic.
Unrolled expressions stay inside whole-stage code generation, unlike
``aggregate``/``zip_with`` lambdas, which are interpreted per element.

Each expression is generated as SQL text and parsed once (``F.expr``), so a
rank-``d`` expression costs one call into the JVM rather than ``O(d)``; this
keeps plan construction cheap inside iterative jobs. Arguments are SQL
expressions, usually plain column names.

Sums run left to right over coordinates 0..rank-1 and squares are plain
products, so the same distance computed here, in SQL or in NumPy (with the
same left fold) is bit-for-bit identical and ties stay ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ref(name: str) -> str:
    """A column name as SQL, quoted unless it is already an expression."""
    if name.isidentifier():
        return f"`{name}`"
    return f"({name})"


def _num(x) -> str:
    if isinstance(x, str):
        return f"({x})"
    return f"CAST({float(x)!r} AS DOUBLE)"


def sql_item(v: str, k: int) -> str:
    return f"{_ref(v)}[{k}]"


def sql_sq_dist(a: str, b: str, rank: int) -> str:
    terms = [f"(({sql_item(a, k)} - {sql_item(b, k)}) * ({sql_item(a, k)} - {sql_item(b, k)}))" for k in range(rank)]
    return "(" + " + ".join(terms) + ")"


def sql_sq_norm(v: str, rank: int) -> str:
    terms = [f"({sql_item(v, k)} * {sql_item(v, k)})" for k in range(rank)]
    return "(" + " + ".join(terms) + ")"


def sql_array(elements: list[str]) -> str:
    return "array(" + ", ".join(elements) + ")"


def is_valid_vector(c: str, rank: int) -> Column:
    """Non-null, exactly ``rank`` elements, every element non-null and finite."""
    v = _ref(c)
    return F.expr(
        f"coalesce({v} IS NOT NULL AND size({v}) = {rank} AND "
        f"forall({v}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) != double('inf')), false)"
    )


def sq_dist(a: str, b: str, rank: int) -> Column:
    """Squared Euclidean distance, summed coordinate by coordinate."""
    return F.expr(sql_sq_dist(a, b, rank))


def sq_norm(c: str, rank: int) -> Column:
    """Squared Euclidean norm."""
    return F.expr(sql_sq_norm(c, rank))


def scale(c: str, factor, rank: int) -> Column:
    """``factor * v`` element-wise; ``factor`` is a number or SQL expression."""
    f = _num(factor)
    return F.expr(sql_array([f"({sql_item(c, k)} * {f})" for k in range(rank)]))


def add(a: str, b: str, rank: int, wa=1.0, wb=1.0) -> Column:
    """``wa * a + wb * b`` element-wise."""
    ca, cb = _num(wa), _num(wb)
    return F.expr(sql_array([f"({sql_item(a, k)} * {ca} + {sql_item(b, k)} * {cb})" for k in range(rank)]))


def diff(a: str, b: str, rank: int) -> Column:
    """``a - b`` element-wise."""
    return F.expr(sql_array([f"({sql_item(a, k)} - {sql_item(b, k)})" for k in range(rank)]))


def multiply(a: str, b: str, rank: int) -> Column:
    """Element-wise product, used to apply a 0/1 dropout mask."""
    return F.expr(sql_array([f"({sql_item(a, k)} * {sql_item(b, k)})" for k in range(rank)]))


def zeros(rank: int) -> Column:
    return F.expr(sql_array(["CAST(0.0 AS DOUBLE)"] * rank))


def clip_to_ball(c: str, sq_norm_col: str, max_sq_norm: float, rank: int) -> Column:
    """Project ``v`` into the ball of squared radius ``max_sq_norm``.

    ``v`` is returned unchanged when its squared norm is within the bound,
    else ``v * (sqrt(l) / |v|)``. ``sq_norm_col`` must already hold the
    squared norm of ``v`` (project it once rather than recomputing it per
    element).
    """
    s = _ref(sq_norm_col)
    bound = _num(max_sq_norm)
    factor = f"(sqrt({bound}) / sqrt({s}))"
    scaled = sql_array([f"({sql_item(c, k)} * {factor})" for k in range(rank)])
    return F.expr(f"CASE WHEN {s} <= {bound} THEN {_ref(c)} ELSE {scaled} END")


def element_sums(c: str, rank: int) -> Column:
    """Aggregate: the element-wise sum of a group's vectors, as one array."""
    return F.expr(sql_array([f"sum({sql_item(c, k)})" for k in range(rank)]))


def element_means(c: str, rank: int) -> Column:
    """Aggregate: the element-wise mean of a group's vectors, as one array."""
    return F.expr(sql_array([f"avg({sql_item(c, k)})" for k in range(rank)]))
