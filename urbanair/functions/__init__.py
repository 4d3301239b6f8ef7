"""Column expressions shared by the batch and streaming jobs."""

from urbanair.functions.classes import INTENSITY_CUTS, intensity_class
from urbanair.functions.dates import (four_digit_year, parse_exact_timestamp, try_date,
                                      weekday)
from urbanair.functions.geo import (EARTH_RADIUS_KM, decimal_comma, haversine_km,
                                    unit_xyz, with_wgs84)
from urbanair.functions.text import (ascii_fold, clean_id, is_blank, let, strip_line_tail,
                                     strip_message_end, to_type)

__all__ = [
    "INTENSITY_CUTS", "intensity_class", "four_digit_year", "parse_exact_timestamp",
    "try_date", "weekday", "EARTH_RADIUS_KM", "decimal_comma", "haversine_km", "unit_xyz",
    "with_wgs84", "ascii_fold", "clean_id", "is_blank", "strip_line_tail",
    "strip_message_end", "to_type", "let",
]
