"""Column expressions that read datasets and seasons out of lake object keys.

A key belongs to dataset ``d`` when it starts with ``{layer}/{d}/`` for a
registered ``d`` (exact case). Its *anchored* season is the integer value of
the digits when the rest of the key starts with ``season=``, one or more ASCII
digits and ``/``; anything else (``preseason=``, ``old/season=``,
``Season=``, ``season=abc``, a trailing space, a loose file) has no season.
The *loose* season is the first ``season=<digits>/`` anywhere in the key,
which is what a plain unanchored search finds.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five datasets of the raw layer, in registry order.
REGISTERED_DATASETS: tuple[str, ...] = (
    "rosters",
    "weekly_stats",
    "depth_charts",
    "draft_picks",
    "injuries",
)

DEFAULT_LAYER = "bronze"


def _alternation(datasets: Sequence[str]) -> str:
    return "|".join(re.escape(d) for d in datasets)


def _digits_to_int(text: Column) -> Column:
    """'' (no match) and values too large for an int become null instead of failing."""
    return F.when(text != "", text).try_cast("int")


def key_dataset(
    key: Column, datasets: Sequence[str] = REGISTERED_DATASETS, layer: str = DEFAULT_LAYER
) -> Column:
    """The registered dataset a key belongs to, or null."""
    pattern = f"^{re.escape(layer)}/({_alternation(datasets)})/"
    found = F.regexp_extract(key, pattern, 1)
    return F.when(found != "", found)


def anchored_season(
    key: Column, datasets: Sequence[str] = REGISTERED_DATASETS, layer: str = DEFAULT_LAYER
) -> Column:
    """Season from ``{layer}/{d}/season=<digits>/...``; null for any other shape."""
    pattern = f"^{re.escape(layer)}/(?:{_alternation(datasets)})/season=([0-9]+)/"
    return _digits_to_int(F.regexp_extract(key, pattern, 1))


def loose_season(key: Column) -> Column:
    """Season from the first ``season=<digits>/`` anywhere in the key (case-sensitive)."""
    return _digits_to_int(F.regexp_extract(key, "season=([0-9]+)/", 1))


def partition_key(dataset: Column | str, season: Column | int, layer: str = DEFAULT_LAYER) -> Column:
    """The name a written partition is reported under: ``{layer}/{dataset}/season={season}``."""
    d = F.lit(dataset) if isinstance(dataset, str) else dataset
    s = F.lit(season) if isinstance(season, int) else season
    return F.format_string(f"{layer}/%s/season=%d", d, s)


def written_entry_parts(
    entry: Column,
    datasets: Sequence[str] = REGISTERED_DATASETS,
    layer: str = DEFAULT_LAYER,
    require_slash: bool = False,
) -> tuple[Column, Column]:
    """(dataset, season) of a ledger ``written`` entry, both null when it does not parse.

    Entries look like ``{layer}/{d}/season={digits}`` followed by ``/`` and a
    file name, or by nothing. With ``require_slash`` only the first form
    parses, as for object keys.
    """
    tail = "/" if require_slash else r"(?:/|\z)"
    pattern = f"^{re.escape(layer)}/({_alternation(datasets)})/season=([0-9]+){tail}"
    dataset = F.regexp_extract(entry, pattern, 1)
    season = _digits_to_int(F.regexp_extract(entry, pattern, 2))
    return F.when(season.isNotNull(), dataset), season
