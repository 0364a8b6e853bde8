"""Column expressions shared by the operators."""

from marketspark.functions.numbers import finite_or_null, parse_number, parse_volume
from marketspark.functions.text import pack_story_text, story_id
from marketspark.functions.timestamps import epoch_to_ntz, format_ntz, parse_vendor_time

__all__ = [
    "epoch_to_ntz",
    "finite_or_null",
    "format_ntz",
    "pack_story_text",
    "parse_number",
    "parse_vendor_time",
    "parse_volume",
    "story_id",
]
