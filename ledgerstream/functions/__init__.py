"""Column expressions shared by batch and streaming jobs."""
from ledgerstream.functions.int64 import add_capped, magnitude, sum_capped
from ledgerstream.functions.json_fields import (as_epoch_millis, as_long,
                                                as_text, field,
                                                looks_like_object, parse)
from ledgerstream.functions.timefmt import (floor_at_zero, iso_millis,
                                            ntz_epoch_millis,
                                            utc_epoch_millis)

__all__ = [
     "add_capped", "magnitude", "sum_capped", "as_epoch_millis", "as_long", "as_text", "field",
    "looks_like_object", "parse", "floor_at_zero", "iso_millis",
    "ntz_epoch_millis", "utc_epoch_millis",
]
