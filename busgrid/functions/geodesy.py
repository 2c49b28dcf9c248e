"""Distances on the WGS84 ellipsoid, as Spark column expressions.

The inverse problem is solved with Vincenty's iteration (1975). The iteration is
unrolled into a fixed number of projections, so it stays inside whole-stage
code generation; for points closer than a few thousand kilometres it converges
far below a millimetre in three iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

_ITERATIONS = 3


def _safe_div(num: Column, den: Column) -> Column:
    """num / den, and 0 where den is 0 (coincident or equatorial points)."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def with_geodesic_m(df: DataFrame, out: str, lon1: Column, lat1: Column,
                    lon2: Column, lat2: Column, iterations: int = _ITERATIONS) -> DataFrame:
    """df with column `out`: the geodesic distance in metres between two (lon, lat) points.

    Each group of terms is a projection over the one before, so every term is computed
    once and in generated code.
    """
    f, c = WGS84_F, {k: F.col(f"__geo_{k}") for k in ("l", "su1", "cu1", "su2", "cu2", "lam", "sl", "ss", "cs", "sig", "sa", "c2a", "c2m")}

    def put(d: DataFrame, **terms: Column) -> DataFrame:
        return d.withColumns({f"__geo_{k}": v for k, v in terms.items()})

    def angles(d: DataFrame) -> DataFrame:
        """Terms that follow from the present longitude difference on the sphere."""
        d = put(d, sl=c["cu2"] * F.sin(c["lam"]), cs=c["cu2"] * F.cos(c["lam"]))
        d = put(d, ss=F.hypot(c["sl"], c["cu1"] * c["su2"] - c["su1"] * c["cs"]), cs=c["su1"] * c["su2"] + c["cu1"] * c["cs"])
        d = put(d, sig=F.atan2(c["ss"], c["cs"]), sa=_safe_div(c["cu1"] * c["sl"], c["ss"]))
        d = put(d, c2a=1 - c["sa"] * c["sa"])
        return put(d, c2m=c["cs"] - _safe_div(2 * c["su1"] * c["su2"], c["c2a"]))

    d = put(df, su1=F.atan((1 - f) * F.tan(F.radians(lat1))), su2=F.atan((1 - f) * F.tan(F.radians(lat2))), l=F.radians(lon2 - lon1))
    d = put(d, cu1=F.cos(c["su1"]), cu2=F.cos(c["su2"]), su1=F.sin(c["su1"]), su2=F.sin(c["su2"]), lam=c["l"])
    c2m = c["c2m"]
    for _ in range(iterations):
        d = angles(d)
        k = f / 16 * c["c2a"] * (4 + f * (4 - 3 * c["c2a"]))
        d = put(d, lam=c["l"] + (1 - k) * f * c["sa"] * (c["sig"] + k * c["ss"] * (c2m + k * c["cs"] * (2 * c2m * c2m - 1))))
    d = angles(d)
    usq = c["c2a"] * ((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
    a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    turn = b * c["ss"] * (c2m + b / 4 * (c["cs"] * (2 * c2m * c2m - 1) - b / 6 * c2m * (4 * c["ss"] * c["ss"] - 3) * (4 * c2m * c2m - 3)))
    return d.withColumn(out, WGS84_B * a * (c["sig"] - turn)).drop(*(f"__geo_{k}" for k in c))
