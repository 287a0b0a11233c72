"""Column expressions: field parsing, polygon tests and time formatting."""

from geotally.functions.fields import (field_count, field_text, is_blank, parse_as, parse_double,
                                       parse_int, parse_money, parse_time, split_fields)
from geotally.functions.geometry import (edges_contain, edges_extent, literal_edges, ring_contains,
                                         ring_edges, ring_is_closed, vertices_of)

__all__ = [
    "field_count", "field_text", "is_blank", "parse_as", "parse_double", "parse_int", "parse_money",
    "parse_time", "split_fields", "edges_contain", "edges_extent", "literal_edges", "ring_contains",
    "ring_edges", "ring_is_closed", "vertices_of",
]
