"""Plain-Python statements of the parsing rules, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?"
)
LIMITS = {"int": 2**31, "bigint": 2**63}


def parse_number(text, kind="int"):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    try:
        value = int(Decimal(t))  # int() truncates toward zero
    except (InvalidOperation, ValueError, OverflowError):
        return None
    return value if -LIMITS[kind] <= value < LIMITS[kind] else None


def parse_timestamp(text):
    if text is None:
        return None
    mt = ISO.fullmatch(text.strip(" "))
    if not mt:
        return None
    y, mo, d, h, mi, s, frac, zone = mt.groups()
    try:
        micros = int((frac or "0")[:6].ljust(6, "0"))
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def _loads(payload):
    if payload is None:
        return None
    try:
        return json.loads(payload)
    except ValueError:
        return None


def error_type(payload):
    obj = _loads(payload)
    if not isinstance(obj, dict):
        return "malformed_json"
    mid = obj.get("match_id")
    if "match_id" not in obj or mid is None or mid == "":
        return "missing_match_id"
    return None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _integral(v, kind="int"):
    if _is_number(v) and float(v).is_integer():
        iv = int(v)
        return iv if -LIMITS[kind] <= iv < LIMITS[kind] else None
    return None


def _string(obj, name):
    v = obj.get(name)
    return v if isinstance(v, str) else None


def parse_goal(payload):
    """Canonical goal fields of a good record, or None for other records."""
    obj = _loads(payload)
    if not isinstance(obj, dict):
        return None
    mid = obj.get("match_id")
    if not (_is_number(mid) or (isinstance(mid, str) and mid != "")):
        return None
    if isinstance(mid, str):
        key = mid
    elif float(mid).is_integer():
        key = str(int(mid))
    else:
        key = json.dumps(mid)
    minute = _integral(obj.get("minute"))
    goal_number = _integral(obj.get("goal_number"))
    is_home = obj.get("is_home") if isinstance(obj.get("is_home"), bool) else None
    team, opponent = _string(obj, "team"), _string(obj, "opponent")
    if goal_number is not None:
        home = team if is_home is True else opponent if is_home is False else None
        away = opponent if is_home is True else team if is_home is False else None
        scorer_team = team
    else:
        home, away, scorer_team = _string(obj, "home_team"), _string(obj, "away_team"), _string(obj, "scorer_team")
    event_id = _string(obj, "event_id")
    if event_id is None and goal_number is not None and is_home is not None:
        event_id = f"{key}:{'H' if is_home else 'A'}:{goal_number}"
    if event_id is None and minute is not None:
        event_id = f"{key}:m{minute}"
    league = _string(obj, "league")
    return {
        "event_id": event_id,
        "match_id": _integral(mid, "bigint"),
        "event_ts": parse_timestamp(_string(obj, "timestamp")),
        "minute": minute,
        "league": league if league is not None else _string(obj, "competition"),
        "season": _string(obj, "season"),
        "home_team": home,
        "away_team": away,
        "scorer_team_id": _integral(obj.get("scorer_team_id")),
        "scorer_team": scorer_team,
        "is_home": is_home,
        "scorer": _string(obj, "scorer"),
        "goal_type": _string(obj, "goal_type"),
        "match_key": key,
    }


_EDGE = re.compile(r"^[\s\x1c-\x1f\x85\xa0  -     　]+|"
                   r"[\s\x1c-\x1f\x85\xa0  -     　]+$")


def clean(goals, columns):
    """Trim text, drop rows without key or time, earliest row per event id."""
    text_cols = {"event_id", "league", "season", "home_team", "away_team", "scorer_team", "scorer",
                 "goal_type", "match_key"}
    kept = {}
    for g in goals:
        g = {c: (_EDGE.sub("", v) if c in text_cols and isinstance(v, str) else v) for c, v in g.items()}
        if not g["match_key"] or g["event_ts"] is None:
            continue
        rest = [c for c in columns if c not in ("event_id", "event_ts")]
        rank = (g["event_ts"],) + tuple((g[c] is None, g[c] if g[c] is not None else 0) for c in rest)
        cur = kept.get(g["event_id"])
        if cur is None or rank < cur[0]:
            kept[g["event_id"]] = (rank, g)
    return [tuple(g[c] for c in columns) for _, g in kept.values()]
