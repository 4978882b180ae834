"""Column expressions used by the operators: key parsing, claims, request checks, times."""
from seasonlake.functions.keys import (
    DEFAULT_LAYER,
    REGISTERED_DATASETS,
    anchored_season,
    key_dataset,
    loose_season,
    partition_key,
    written_entry_parts,
)

__all__ = [
    "DEFAULT_LAYER",
    "REGISTERED_DATASETS",
    "anchored_season",
    "key_dataset",
    "loose_season",
    "partition_key",
    "written_entry_parts",
]
