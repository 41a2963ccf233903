"""Plain-Python versions of the jobs that keep a lake current, written straight from their definitions."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import timezone

from tests import bruteforce as B


def mean(values):
    return sum(values) / len(values) if values else None


def game_summary(rows):
    """Gold summary of bronze rows (appid, game_name, achievement_name, percentage, player_count), by game."""
    games = defaultdict(list)
    for appid, name, achievement, percentage, players in B.eligible(rows):
        games[appid, name].append((achievement, percentage, players))
    out = {}
    for game, own in games.items():
        rates = [p for _, p, _ in own if p is not None]
        out[game] = (len({a for a, *_ in own} - {None}), mean(rates), min(rates, default=None), max(rates, default=None), max(n for *_, n in own))
    return out


# --- current games ---------------------------------------------------------------

def current_games(players, achievements):
    counts, lists = {}, {}
    for r in players:
        value = B.player_value(r["status"], r["body"])
        if value is not None:
            counts[r["appid"]] = max(counts.get(r["appid"], (r["requested_at"], r["load_id"], value)), (r["requested_at"], r["load_id"], value))
    for r in achievements:
        ok, items = B.achievement_lookup(r["status"], r["body"])
        if ok:
            rank = (r["requested_at"], r["load_id"], r["body"])
            if r["appid"] not in lists or rank > lists[r["appid"]][0]:
                lists[r["appid"]] = (rank, {n: p for n, p in items if n is not None})
    out = {}
    for appid, (_, names) in lists.items():
        players_now = counts.get(appid, (None, None, 0))[2]
        if players_now > 1 and len(names) >= 10:
            rates = [p for p in names.values() if p is not None]
            out[appid] = (len(names), mean(rates), min(rates, default=None), max(rates, default=None), players_now)
    return out


def stream_responses_to_gold(root):
    games = current_games(B.load(root, "player_responses"), B.load(root, "achievement_responses"))
    return [(appid, *values) for appid, values in games.items()]


def publish_daily_changes(root):
    players, achievements = B.load(root, "player_responses"), B.load(root, "achievement_responses")
    day = lambda r: r["requested_at"].astimezone(timezone.utc).date() if r["requested_at"].tzinfo else r["requested_at"].date()
    close = lambda a, b: a == b or None not in (a, b) and abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    before, out = {}, []
    for today in sorted({day(r) for r in players + achievements}):
        after = current_games([r for r in players if day(r) <= today], [r for r in achievements if day(r) <= today])
        out += [(today, a, "added", *after[a]) for a in after.keys() - before.keys()]
        out += [(today, a, "removed", *[None] * 5) for a in before.keys() - after.keys()]
        out += [(today, a, "changed", *after[a]) for a in after.keys() & before.keys() if not all(map(close, after[a], before[a]))]
        before = after
    return out


# --- runs ------------------------------------------------------------------------

def summaries_by_run(root):
    rows = defaultdict(list)
    for run, appid, name, achievement, percentage, players in B.ingest_achievements(root):
        rows[run].append((appid, name, achievement, percentage, players))
    so_far, out = [], {}
    for run in sorted({r["load_id"] for r in B.load(root, "achievement_responses")}):
        so_far += rows[run]
        out[run] = game_summary(so_far)
    return out


def refresh_lake_by_run(root):
    return [(run, *game, *values[:4]) for run, games in summaries_by_run(root).items() for game, values in games.items()]


def completion_chart_moves(root):
    before, out = {}, []
    for run, games in summaries_by_run(root).items():
        order = sorted(games, key=lambda g: (games[g][1] is None, -round(games[g][1] or 0, 9), g[0], g[1].encode()))
        chart = {game: k + 1 for k, game in enumerate(order[:100])}
        out += [(run, *game, chart.get(game), before.get(game), games[game][1]) for game in chart.keys() | before.keys()]
        before = chart
    return out


# --- repairs ---------------------------------------------------------------------

def wrongly_inactive_games(root):
    rows = defaultdict(list)
    for r in B.load(root, "achievement_rates"):
        rows[r["appid"]].append((r["player_count"] or 0) > 1)
    seen = {}
    for r in B.load(root, "player_responses"):
        value = B.player_value(r["status"], r["body"])
        if value is not None and value > 1:
            seen[r["appid"]] = max(seen.get(r["appid"], (r["requested_at"], value)), (r["requested_at"], value))
    return [(appid, len(own), sum(own), seen[appid][1], seen[appid][0]) for appid, own in rows.items()
            if len(own) >= 10 and sum(own) < 10 and appid in seen]


def repair_inactive_games(root):
    count = {w[0]: w[3] for w in wrongly_inactive_games(root)}
    repaired = lambda r: count[r["appid"]] if r["appid"] in count and not (r["player_count"] or 0) > 1 else r["player_count"]
    rows = [(r["appid"], r["game_name"], r["achievement_name"], r["percentage"], repaired(r)) for r in B.load(root, "achievement_rates")]
    return [(*game, *values[:4], game[0] in count) for game, values in game_summary(rows).items()]


def salvage_cut_responses(root):
    """Elements of cut bodies, decoded one after another from the start of their array."""
    out, decoder = [], json.JSONDecoder()
    for r in B.load(root, "achievement_responses"):
        body = r["body"]
        if body is None or r["status"] is None or r["status"] >= 400 or not body.strip().startswith("{") or B.parse(body) is not None:
            continue
        at, place = body.find("[") + 1, 0
        while at:
            while body[at : at + 1] in (" ", ",", "\n") and at < len(body):
                at += 1
            try:
                element, at = decoder.raw_decode(body, at)
            except ValueError:
                break
            place += 1
            if isinstance(element, dict):
                out.append((r["load_id"], r["appid"], r["requested_at"], place, B.text(element.get("name")), B.decimal(element.get("percent"))))
    return out


# --- lookups over time -----------------------------------------------------------

def rates_with_players_at_lookup(root):
    counted = defaultdict(list)
    for r in B.load(root, "player_responses"):
        value = B.player_value(r["status"], r["body"])
        if value is not None:
            counted[r["appid"]].append((r["requested_at"], r["load_id"], value))
    out = []
    for load_id, appid, at, name, percentage in B.flatten_achievement_responses(root):
        best = max((c for c in counted[appid] if c[0] <= at), default=(None, None, None))
        out.append((load_id, appid, at, name, percentage, best[2], best[0]))
    return out


def achievement_list_changes(root):
    lists = defaultdict(dict)
    for r in B.load(root, "achievement_responses"):
        ok, items = B.achievement_lookup(r["status"], r["body"])
        if ok:
            rank, own = (r["load_id"], r["body"]), lists[r["appid"]]
            if r["requested_at"] not in own or rank > own[r["requested_at"]][0]:
                own[r["requested_at"]] = (rank, {n for n, _ in items} - {None})
    out = []
    for appid, own in lists.items():
        times = sorted(own)
        for old, new in zip(times, times[1:]):
            a, b = own[old][1], own[new][1]
            out += [(appid, n, new, old, "added") for n in b - a] + [(appid, n, new, old, "removed") for n in a - b]
    return out


def plan_full_refresh(root):
    tried = B.classify_responses(root)
    newest = max(r[3] for r in tried)
    success, counts = {}, {}
    for kind, _, appid, at, _, outcome in tried:
        if outcome in ("ok", "empty"):
            success[kind, appid] = max(success.get((kind, appid), at), at)
    for r in B.load(root, "player_responses"):
        value = B.player_value(r["status"], r["body"])
        if value is not None:
            counts[r["appid"]] = max(counts.get(r["appid"], (r["requested_at"], r["load_id"], value)), (r["requested_at"], r["load_id"], value))
    calls = []
    for appid in {r["appid"] for r in B.load(root, "app_catalog") if r["name"] is not None}:
        players = counts.get(appid, (0, 0, 0))[2]
        for kind in ("achievements", "players"):
            last = success.get((kind, appid))
            age = newest - last if last else None
            weight = players if last is None else players * (age.days * 86_400_000_000 + age.seconds * 1_000_000 + age.microseconds)
            calls.append((last is not None, -weight, appid, kind, players, last))
    return [(k + 1, 1 + k // 100_000, kind, appid, players, last) for k, (_, _, appid, kind, players, last) in enumerate(sorted(calls, key=lambda c: c[:4]))]


def grow_catalog_table(root):
    pages = B.load(root, "catalog_pages")
    entries, out = B.catalog_entries(pages), []
    for run in sorted({p["load_id"] for p in pages}):
        values = defaultdict(list)
        for e in entries:
            if e["load_id"] <= run and isinstance(e["payload"], dict):
                for field, value in e["payload"].items():
                    if value is not None and field not in ("load_id", "source_page", "appid"):
                        values[field].append(value)
        for field, own in values.items():
            whole = lambda v: (isinstance(v, int) and not isinstance(v, bool) or isinstance(v, str) and B.STRICT_INT.fullmatch(v)) and abs(int(v)) < 2**63
            kind = "bigint" if all(map(whole, own)) else "double" if all(B.decimal(v) is not None for v in own) else "string"
            out.append((run, field, kind, len(own)))
    return out


# --- catalog ---------------------------------------------------------------------

def _whole_number(value):
    if isinstance(value, str) and B.STRICT_INT.fullmatch(value):
        return int(value)
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def _entries_by_app(root):
    apps = defaultdict(list)
    for e in B.catalog_entries(B.load(root, "catalog_pages")):
        if e["appid"] is not None:
            apps[e["appid"]].append(e)
    return {app: sorted(own, key=lambda e: (e["fetched_at"], e["load_id"], e["source_page"])) for app, own in apps.items()}


def catalog_history(root):
    out = []
    for appid, own in _entries_by_app(root).items():
        periods = []
        for e in own:
            state = (e["name"], _whole_number((e["payload"] or {}).get("price")))
            if not periods or periods[-1][0] != state:
                periods.append((state, e["fetched_at"]))
        ends = [start for _, start in periods[1:]] + [None]
        out += [(appid, k + 1, *state, start, end) for k, ((state, start), end) in enumerate(zip(periods, ends))]
    return out


def dashboard_games(root):
    rates = [tuple(r[c] for c in ("appid", "game_name", "achievement_name", "percentage", "player_count")) for r in B.load(root, "achievement_rates")]
    apps, out = _entries_by_app(root), []
    for game, values in game_summary(rates).items():
        payload = (apps[game[0]][-1]["payload"] or {}) if game[0] in apps else {}
        out.append((*game, *values, *[B.text(payload.get(c)) for c in ("developer", "publisher", "genre", "owners")],
                    *[_whole_number(payload.get(c)) for c in ("price", "positive", "negative")]))
    return out


def stale_player_counts(root):
    rows, newest = B.load(root, "player_responses"), {}
    for r in rows:
        counted = B.player_value(r["status"], r["body"]) is not None
        known = newest.setdefault(r["appid"], None)
        if counted and (known is None or r["requested_at"] > known):
            newest[r["appid"]] = r["requested_at"]
    last = max(r["requested_at"] for r in rows)
    return [(app, at, None if at is None else (last - at).days) for app, at in newest.items() if at is None or (last - at).total_seconds() > 7 * 86_400]
