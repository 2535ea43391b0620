"""Column expressions shared by the jobs; all built-in Spark functions."""

from sensorlake.functions.columns import (
    epoch_ms,
    floor_to,
    magnitude,
    named,
    norm_text,
    sha256_hex,
    utc_day,
)
from sensorlake.functions.json import (
    field_value,
    parse_object,
    strict_bigint,
    strict_number,
    strict_int,
)

__all__ = [
    "epoch_ms",
    "field_value",
    "floor_to",
    "magnitude",
    "named",
    "norm_text",
    "parse_object",
    "sha256_hex",
    "strict_bigint",
    "strict_number",
    "strict_int",
    "utc_day",
]
