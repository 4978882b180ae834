"""Texts written to the run ledger, kept in one place so readers can parse them back."""

from __future__ import annotations

import re

# Ledger message when a run starts, and the summary when it finishes.
RUNNING_MESSAGE = "Bronze backfill running for {k} season(s)."
COMPLETE_MESSAGE = "Bronze backfill complete: {w} partitions written"
PURGE_ERROR = "purge {dataset}: {error}"
LOAD_ERROR = "{dataset} season={season}: {error}"


def running_message(n_seasons: int) -> str:
    return RUNNING_MESSAGE.format(k=n_seasons)


def complete_message(n_written: int | str, n_errors: int) -> str:
    tail = f", {n_errors} errors." if n_errors else "."
    return COMPLETE_MESSAGE.format(w=n_written) + tail


def purge_error(dataset: str, error: str) -> str:
    return PURGE_ERROR.format(dataset=dataset, error=error)


def load_error(dataset: str, season: int, error: str) -> str:
    return LOAD_ERROR.format(dataset=dataset, season=season, error=error)


_JVM_TRACE = re.compile(r"\n\s*JVM stacktrace:.*", re.S)


def describe_error(exc: BaseException) -> str:
    """``Type: message`` of an exception, without the JVM stack trace Spark may append."""
    text = _JVM_TRACE.sub("", str(exc)).strip()
    return f"{type(exc).__name__}: {text}" if text else type(exc).__name__
