"""Map projection as column arithmetic: ellipsoidal Lambert conformal conic (two parallels).

Formulas follow Snyder, *Map Projections: A Working Manual* (USGS 1987), chapter 15.
The constants of a projection are computed once on the driver from its parameters; the
per-point work is plain trigonometry inside Spark's generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per US survey foot.
US_SURVEY_FOOT_M = 1200.0 / 3937.0


def _dms(deg: float, minutes: float = 0.0) -> float:
    return deg + minutes / 60.0


@dataclass(frozen=True)
class LambertConformalConic:
    """Lambert conformal conic with two standard parallels on an ellipsoid.

    Angles are in degrees; ``false_easting``/``false_northing`` and the output are in
    units of ``unit_m`` metres.
    """

    semi_major_m: float
    inverse_flattening: float
    lat_1: float
    lat_2: float
    lat_0: float
    lon_0: float
    false_easting: float
    false_northing: float
    unit_m: float = 1.0

    def _constants(self) -> tuple[float, float, float, float]:
        f = 1.0 / self.inverse_flattening
        e = math.sqrt(2 * f - f * f)

        def m(phi: float) -> float:
            return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

        def t(phi: float) -> float:
            es = e * math.sin(phi)
            return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

        p1, p2, p0 = (math.radians(v) for v in (self.lat_1, self.lat_2, self.lat_0))
        if abs(p1 - p2) < 1e-12:
            n = math.sin(p1)
        else:
            n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
        big_f = m(p1) / (n * t(p1) ** n)
        a_f = self.semi_major_m * big_f
        rho0 = a_f * t(p0) ** n
        return e, n, a_f, rho0

    def project_point(self, lon: float, lat: float) -> tuple[float, float]:
        """Project one point on the driver (for tests and constants)."""
        e, n, a_f, rho0 = self._constants()
        phi = math.radians(lat)
        es = e * math.sin(phi)
        t = math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)
        rho = a_f * t**n
        theta = n * math.radians(lon - self.lon_0)
        x = rho * math.sin(theta) / self.unit_m + self.false_easting
        y = (rho0 - rho * math.cos(theta)) / self.unit_m + self.false_northing
        return x, y

    def project(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Column expressions ``(x, y)`` for longitude and latitude columns in degrees."""
        e, n, a_f, rho0 = self._constants()
        phi = F.radians(lat)
        es = F.lit(e) * F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2))
        rho = F.lit(a_f) * F.pow(t, F.lit(n))
        theta = F.lit(n) * F.radians(lon - F.lit(self.lon_0))
        x = rho * F.sin(theta) / F.lit(self.unit_m) + F.lit(self.false_easting)
        y = (F.lit(rho0) - rho * F.cos(theta)) / F.lit(self.unit_m) + F.lit(self.false_northing)
        return x, y

    def project_struct(self, lon: Column, lat: Column) -> Column:
        x, y = self.project(lon, lat)
        return F.struct(x.alias("x"), y.alias("y"))


# New York Long Island state plane (EPSG:2263): NAD83 on GRS80, US survey feet.
# Geographic input in EPSG:4326 is treated as NAD83.
NY_LONG_ISLAND_FT = LambertConformalConic(
    semi_major_m=6378137.0,
    inverse_flattening=298.257222101,
    lat_1=_dms(41, 2),
    lat_2=_dms(40, 40),
    lat_0=_dms(40, 10),
    lon_0=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
    unit_m=US_SURVEY_FOOT_M,
)

PROJECTIONS = {"EPSG:2263": NY_LONG_ISLAND_FT}
