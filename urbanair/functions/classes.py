"""Traffic intensity classes used as a model feature."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds of classes 2..7 in vehicles per hour; below 10 is class 1.
# A value equal to a bound belongs to the upper class.
INTENSITY_CUTS = (10, 50, 100, 500, 1000, 1500)


def intensity_class(x: Column, cuts: tuple[int, ...] = INTENSITY_CUTS) -> Column:
    """Class 1..len(cuts)+1 of an intensity; null stays null."""
    expr = F.when(x < cuts[0], 1)
    for k, cut in enumerate(cuts[1:], start=2):
        expr = expr.when(x < cut, k)
    return expr.when(x >= cuts[-1], len(cuts) + 1)
