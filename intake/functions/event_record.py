"""A plain-Python parser of event documents, for user code that runs over whole partitions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

_TYPES = (("event", str, "INVALID_TYPE:event"), ("user", dict, "INVALID_TYPE:user"), ("tags", list, "INVALID_TYPE:tags"))


def _text(value) -> str | None:
    # Half of a surrogate pair cannot be stored as UTF-8.
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None


def flat_events(records: Iterable[tuple[int, str | None]]) -> Iterator[tuple]:
    """(feed_offset, raw) to (feed_offset, id, event, user_name, user_tier, tag_count, _error).

    The results are those of :func:`intake.operators.json_ops.flatten_events`.
    """

    def refuse(constant: str):
        raise ValueError(constant)

    # Longer integers are out of range in any case, and slow to convert.
    decoder = json.JSONDecoder(parse_constant=refuse, parse_int=lambda digits: int(digits[:25]))
    for offset, raw in records:
        try:
            doc = decoder.decode(raw or "")
        except (ValueError, RecursionError):
            doc = None
        error = None if isinstance(doc, dict) else "MALFORMED_JSON"
        if not error:
            number = doc.get("id")
            if number is not None and not (type(number) is int and -(2**63) <= number < 2**63):
                error = "INVALID_NUMBER:id"
            else:
                error = next((reason for key, kind, reason in _TYPES if not isinstance(doc.get(key), (kind, type(None)))), None)
        if error:
            yield offset, None, "_PARSE_ERROR", None, None, 0, error
        else:
            user = doc.get("user") or {}
            yield offset, number, _text(doc.get("event")), _text(user.get("name")), _text(user.get("tier")), len(doc.get("tags") or ()), None
