"""Statistical Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Beyond this the distribution is 0 or 1 in double precision.
_FAR = 8.5
_TERMS = 120


def normal_cdf(z: Column) -> Column:
    """Standard normal cumulative distribution at z, to about 15 digits.

    ``1/2 + density(z) * (z + z^3/3 + z^5/(3*5) + ...)``, a series whose terms
    all have one sign, so nothing cancels.
    """
    z = z.cast("double")
    start = F.struct(z.alias("term"), z.alias("sum"))

    def add(so_far: Column, n: Column) -> Column:
        term = so_far["term"] * z * z / (2 * n + 1)
        return F.struct(term.alias("term"), (so_far["sum"] + term).alias("sum"))

    series = F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, add, lambda so_far: so_far["sum"])
    near = F.lit(0.5) + F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z > _FAR, F.lit(1.0)).when(z < -_FAR, F.lit(0.0)).otherwise(near)


def normal_cdf_sql(z: str) -> str:
    """The same distribution as DuckDB SQL; 1*3*...*(2n+1) is written with the
    gamma function."""
    odd_product = "(pow(2, n + 1) * gamma(n + 1.5) / sqrt(pi()))"
    series = f"list_sum([pow({z}, 2 * n + 1) / {odd_product} for n in range(0, {_TERMS})])"
    near = f"0.5 + exp(-({z}) * ({z}) / 2) / sqrt(2 * pi()) * {series}"
    return f"(CASE WHEN ({z}) > {_FAR} THEN 1.0 WHEN ({z}) < -{_FAR} THEN 0.0 ELSE {near} END)"
