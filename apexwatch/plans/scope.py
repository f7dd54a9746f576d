"""Compare job options to check whether a completed attempt covers the requested scope."""

from collections.abc import Mapping
from dataclasses import asdict, is_dataclass
from operator import eq, ge, le


def _covers_selection(done: list | None, asked: list | None) -> bool:
    return not done or bool(asked) and set(asked) <= set(done)


def _covers_limit(done: int | None, asked: int | None) -> bool:
    return not done or bool(asked) and asked <= done


# Per-option predicates for whether a previously used value covers the requested one. Other options must be equal.
_COVERAGE_CHECKS = {
    **dict.fromkeys(("sources", "tlds", "registries"), _covers_selection),
    **dict.fromkeys(("enrich_limit", "address_limit"), _covers_limit),
    **dict.fromkeys(("skip_enrichment", "skip_publishing"), le),
    **dict.fromkeys(("catch_up", "short_form", "targets"), ge),
    "exclude": lambda done, asked: set(done) <= set(asked),
    "followers": lambda done, asked: set(done) >= set(asked),
}

# Options that affect execution but not the stored output.
_NON_SCOPE_OPTIONS = ("sources_per_write", "on_stored")


def get_scope(options: Mapping[str, object]) -> dict:
    """Return the options that determine a job's output, as JSON-serializable values."""
    return {
        name: _to_json_value(value)
        for name, value in options.items()
        if name not in _NON_SCOPE_OPTIONS
    }


def covers_scope(done: Mapping[str, object], asked: Mapping[str, object]) -> bool:
    return all(
        name in done and _COVERAGE_CHECKS.get(name, eq)(done[name], value)
        for name, value in asked.items()
    )


def _to_json_value(value: object) -> object:
    if is_dataclass(value):
        return repr(asdict(value))
    if isinstance(value, list | tuple | set | frozenset):
        return sorted(map(_to_json_value, value))
    return getattr(value, "__name__", value)
