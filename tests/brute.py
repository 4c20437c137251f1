"""Plain-Python versions of jobs that have no SQL statement, used to check them row by row.

Each function reads the raw tables with pyarrow and computes the expected
result directly from the rules, one row at a time.  They are only meant for
the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_CEILING, Decimal

import pyarrow.parquet as pq

OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
JSON_SPACE = " \t\n\r"


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def distinct_by(items: list[dict], key: str) -> list[dict]:
    seen: dict = {}
    for r in items:
        seen.setdefault(r[key], r)
    return list(seen.values())


# ---- text and numbers -------------------------------------------------------

def raised(credits: int, rate: str) -> int:
    return credits + int((Decimal(credits) * Decimal(rate)).to_integral_value(rounding=ROUND_CEILING))


def full_name(first, last):
    return None if first is None or last is None else f"{first} {last}"


# ---- JSON -------------------------------------------------------------------

class _Number(str):
    """A JSON number kept as written."""


def _reject_constant(name):
    raise ValueError(name)


def _first_key_wins(pairs):
    out: dict = {}
    for k, v in pairs:
        out.setdefault(k, v)
    return out


def parse_json(text: str):
    return json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant,
                      object_pairs_hook=_first_key_wins)


def is_json(text):
    if text is None:
        return None
    body = text.strip(JSON_SPACE)
    if not body or body[0] not in "{[":
        return False
    try:
        parse_json(body)
    except (ValueError, RecursionError):
        return False
    return True


def scalar_text(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def payload_fields(root: str) -> dict[int, tuple]:
    out = {}
    for e in distinct_by(rows(root, "app_events"), "event_id"):
        if not is_json(e["payload"]):
            continue
        doc = parse_json(e["payload"].strip(JSON_SPACE))
        if isinstance(doc, dict):
            out[e["event_id"]] = (scalar_text(doc.get("tipo")), scalar_text(doc.get("origen")))
        else:
            out[e["event_id"]] = (None, None)
    return out


# ---- event history ----------------------------------------------------------

def accepted_changes(root: str) -> list[dict]:
    kept = []
    for e in distinct_by(rows(root, "app_events"), "event_id"):
        op = None if e["op"] is None else e["op"].strip(" ").lower()
        valid = is_json(e["payload"])
        if op == "upsert" and valid:
            kept.append({**e, "op": op})
        elif op == "delete" and valid is not False:
            kept.append({**e, "op": op})
    return kept


def versions(root: str) -> list[tuple]:
    """(entity_id, event_id, payload, valid_from, valid_to) by replaying the counted changes."""
    last_at: dict = {}
    for c in accepted_changes(root):
        k = (c["entity_id"], c["changed_at"])
        if k not in last_at or c["event_id"] > last_at[k]["event_id"]:
            last_at[k] = c
    by_entity: dict = {}
    for c in last_at.values():
        by_entity.setdefault(c["entity_id"], []).append(c)
    out = []
    for entity, changes in by_entity.items():
        changes.sort(key=lambda c: c["changed_at"])
        for i, c in enumerate(changes):
            if c["op"] != "upsert":
                continue
            end = changes[i + 1]["changed_at"] if i + 1 < len(changes) else OPEN_END
            out.append((entity, c["event_id"], c["payload"], c["changed_at"], end))
    return out


def replay_as_of(root: str, as_of: dt.datetime) -> list[tuple]:
    """The table at ``as_of``: apply counted changes up to and including it, in time order."""
    counted = {(v[0], v[3]) for v in versions(root)}
    state: dict = {}
    last_at: dict = {}
    for c in accepted_changes(root):
        k = (c["entity_id"], c["changed_at"])
        if k not in last_at or c["event_id"] > last_at[k]["event_id"]:
            last_at[k] = c
    for c in sorted(last_at.values(), key=lambda c: c["changed_at"]):
        if c["changed_at"] > as_of:
            continue
        if c["op"] == "upsert":
            assert (c["entity_id"], c["changed_at"]) in counted
            state[c["entity_id"]] = (c["entity_id"], c["event_id"], c["payload"])
        else:
            state.pop(c["entity_id"], None)
    return list(state.values())


# ---- access -----------------------------------------------------------------

def access_decisions(root: str) -> list[tuple]:
    def name(x):
        return None if x is None else x.strip(" ").lower()

    members: dict = {}
    for m in rows(root, "role_members"):
        members.setdefault(name(m["user_name"]), set()).add(name(m["role_name"]))

    def acting(principal):
        seen = {principal}
        todo = [principal]
        while todo:
            for role in members.get(todo.pop(), ()):
                if role not in seen:
                    seen.add(role)
                    todo.append(role)
        return seen

    latest: dict = {}
    for g in rows(root, "access_grants"):
        if g["permission"] is None or g["permission"].strip(" ").upper() != "SELECT":
            continue
        key = (name(g["principal"]), name(g["scope"]), name(g["target"]))
        if key not in latest or g["seq"] > latest[key]["seq"]:
            latest[key] = g
    entries = {}
    for key, g in latest.items():
        action = g["action"].strip(" ").upper()
        if action in ("GRANT", "DENY"):
            entries[key] = action

    out = []
    for a in distinct_by(rows(root, "audit_log"), "audit_id"):
        if a["action_group"] != "SCHEMA_OBJECT_ACCESS_GROUP" or a["object_name"] is None:
            continue
        obj = name(a["object_name"])
        schema = obj.split(".", 1)[0] if "." in obj else None
        grant = deny = False
        for p in acting(name(a["principal"])):
            for (ep, scope, target), action in entries.items():
                if ep != p:
                    continue
                covers = (scope == "database" or (scope == "schema" and target == schema)
                          or (scope == "object" and target == obj))
                if covers:
                    grant |= action == "GRANT"
                    deny |= action == "DENY"
        out.append((a["audit_id"], a["principal"], a["object_name"], grant and not deny))
    return out


# ---- checks -----------------------------------------------------------------

def utf16_len(text: str) -> int:
    return len(text.encode("utf-16-le")) // 2


def rule_violations(root: str) -> list[tuple]:
    out = []
    for s in rows(root, "students"):
        if s["age"] is not None and s["age"] < 16:
            out.append(("students", s["student_id"], "age_min_16"))
    for c in rows(root, "courses"):
        if c["credits"] is not None and not 1 <= c["credits"] <= 10:
            out.append(("courses", c["course_id"], "credits_range"))
    for e in distinct_by(rows(root, "app_events"), "event_id"):
        if is_json(e["payload"]) is False:
            out.append(("app_events", e["event_id"], "payload_is_json"))
    return out


TEXT_LIMITS = {
    ("students", "first_name"): 60, ("students", "last_name"): 60, ("students", "email"): 120,
    ("programs", "program_name"): 80, ("courses", "course_name"): 100, ("contacts", "email"): 120,
    ("contacts", "phone"): 20, ("student_languages", "language"): 40, ("student_languages", "level"): 20,
    ("student_socials", "twitter"): 50, ("student_socials", "instagram"): 50,
}
RANGES = {("students", "age"): (0, 255), ("courses", "credits"): (0, 255)}


def type_violations(root: str) -> list[tuple]:
    out = []
    for (table, column), limit in TEXT_LIMITS.items():
        n = sum(1 for r in rows(root, table) if r[column] is not None and utf16_len(r[column]) > limit)
        if n:
            out.append((table, column, n))
    for (table, column), (low, high) in RANGES.items():
        n = sum(1 for r in rows(root, table) if r[column] is not None and not low <= r[column] <= high)
        if n:
            out.append((table, column, n))
    return out


def exact_distinct_students(root: str) -> dict[str, int]:
    pattern = re.compile(r"[12][0-9]S[12]")
    seen: dict = {}
    for e in rows(root, "enrollments"):
        if e["period"] is None:
            continue
        period = e["period"].strip(" ").upper()
        if pattern.fullmatch(period):
            seen.setdefault(period, set()).add(e["student_id"])
    return {p: len(s) for p, s in seen.items()}


def rank_window(values: list[int], q: float) -> set[int]:
    """Values whose 1-based rank lies within q*n +- (0.01*n + 1)."""
    ordered = sorted(values)
    n = len(ordered)
    slack = 0.01 * n + 1
    return {v for i, v in enumerate(ordered, start=1) if abs(i - q * n) <= slack + 1e-9 and not math.isnan(v)}
