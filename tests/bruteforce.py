"""Plain-Python versions of the jobs, written straight from their definitions.

They load whole tables into memory and loop over rows, which is only
possible for the small test folders; the Spark jobs must agree with them.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

INT_TEXT = re.compile(r"\s*[+-]?[0-9]+\s*")
STRICT_INT = re.compile(r"[+-]?[0-9]+")
DEC_TEXT = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
BUDGET = 100_000


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def parse(body):
    """The JSON value of a body, or None when it is not strict JSON."""
    if body is None:
        return None
    try:
        return json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return None


def player_value(status, body):
    if status is None or status >= 400:
        return None
    doc = parse(body)
    resp = doc.get("response") if isinstance(doc, dict) else None
    if not isinstance(resp, dict):
        return None
    pc = resp.get("player_count")
    if isinstance(pc, bool):
        return None
    if isinstance(pc, int):
        return pc
    if isinstance(pc, float):
        return int(pc) if math.isfinite(pc) else None
    if isinstance(pc, str) and INT_TEXT.fullmatch(pc):
        return int(pc.strip())
    return None


def decimal(p):
    if isinstance(p, bool) or p is None:
        return None
    if isinstance(p, (int, float)):
        return float(p)
    if isinstance(p, str) and DEC_TEXT.fullmatch(p):
        v = float(p.strip())
        return v if math.isfinite(v) else None
    return None


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def achievement_lookup(status, body):
    """(ok, [(name, percentage), ...]) of one achievement lookup."""
    if status is None or status >= 400:
        return False, []
    doc = parse(body)
    if not isinstance(doc, dict):
        return False, []
    if "achievementpercentages" in doc and not isinstance(doc["achievementpercentages"], dict):
        return False, []
    items = doc.get("achievementpercentages", {}).get("achievements")
    if not isinstance(items, list):
        return True, []
    return True, [(text(e.get("name")), decimal(e.get("percent"))) for e in items if isinstance(e, dict)]


def latest(rows):
    """Per (load_id, appid) the attempt that counts."""
    best = {}
    for r in rows:
        key = (r["load_id"], r["appid"])
        rank = (r["requested_at"], (r["status"] is not None, r["status"] or 0), (r["body"] is not None, r["body"] or ""))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


# --- catalog -------------------------------------------------------------------

def page_ok(body):
    if body is None or not body.strip().startswith("{"):
        return None
    doc = parse(body)
    if not isinstance(doc, dict) or not doc:
        return None
    return doc


def kept_pages(pages):
    by_crawl = defaultdict(dict)
    for p in pages:
        by_crawl[p["load_id"]][p["page"]] = p
    kept = []
    for load_id, crawl in by_crawl.items():
        page = 0
        while page in crawl:
            doc = page_ok(crawl[page]["body"])
            if doc is None:
                break
            kept.append((load_id, page, crawl[page], doc))
            page += 1
    return kept


def catalog_entries(pages):
    out = []
    for load_id, page, row, doc in kept_pages(pages):
        for key, payload in doc.items():
            appid = int(key.strip()) if INT_TEXT.fullmatch(key) else None
            name = text(payload.get("name")) if isinstance(payload, dict) else None
            out.append(dict(load_id=load_id, source_page=page, appid=appid, name=name,
                            payload=payload, fetched_at=row["fetched_at"]))
    return out


def ingest_catalog(root):
    return [(e["load_id"], e["source_page"], e["appid"], e["name"]) for e in catalog_entries(load(root, "catalog_pages"))]


def valid_page_prefix(root):
    return [(l, p, len(doc)) for l, p, _, doc in kept_pages(load(root, "catalog_pages"))]


# --- lookups -------------------------------------------------------------------

def parse_player_responses(root):
    out = []
    for r in load(root, "player_responses"):
        v = player_value(r["status"], r["body"])
        out.append((r["load_id"], r["appid"], r["requested_at"], r["status"], v is not None, v or 0))
    return out


def flatten_achievement_responses(root):
    out = []
    for r in load(root, "achievement_responses"):
        ok, items = achievement_lookup(r["status"], r["body"])
        out += [(r["load_id"], r["appid"], r["requested_at"], n, p) for n, p in items] if ok else []
    return out


def ingest_player_counts(root, catalog=None):
    catalog = catalog if catalog is not None else load(root, "app_catalog")
    work = sorted(((r["appid"], r["name"]) for r in catalog if r["appid"] is not None and r["name"] is not None),
                  key=lambda t: (t[0], t[1].encode("utf-8")))[:BUDGET]
    responses = load(root, "player_responses")
    best = latest(responses)
    out = []
    for run in sorted({r["load_id"] for r in responses}):
        for appid, name in work:
            a = best.get((run, appid))
            v = player_value(a["status"], a["body"]) if a else None
            out.append((run, appid, name, v or 0))
    return out


def achievement_order(rows):
    return sorted(rows, key=lambda r: (r["player_count"] is None, -(r["player_count"] or 0), r["appid"],
                                       (r["name"] or "").encode("utf-8")))


def ingest_achievements(root, counts=None):
    counts = counts if counts is not None else load(root, "player_counts")
    work = achievement_order(counts)
    responses = load(root, "achievement_responses")
    best = latest(responses)
    out = []
    for run in sorted({r["load_id"] for r in responses}):
        successes = 0
        for w in work:
            if successes >= BUDGET:
                break
            a = best.get((run, w["appid"]))
            ok, items = achievement_lookup(a["status"], a["body"]) if a else (False, [])
            if ok:
                successes += 1
                out += [(run, w["appid"], w["name"], n, p, w["player_count"]) for n, p in items]
    return out


def classified(kind, rows):
    out = []
    for r in rows:
        s = r["status"]
        if s is None:
            o = "transport_error"
        elif s >= 400:
            o = "http_error"
        elif kind == "players":
            o = "ok" if player_value(s, r["body"]) is not None else "bad_body"
        else:
            ok, items = achievement_lookup(s, r["body"])
            o = "bad_body" if not ok else ("empty" if not items else "ok")
        out.append((kind, r["load_id"], r["appid"], r["requested_at"], s, o))
    return out


def classify_responses(root):
    return classified("players", load(root, "player_responses")) + classified("achievements", load(root, "achievement_responses"))


def player_count_changes(root):
    responses = load(root, "player_responses")
    runs = sorted({r["load_id"] for r in responses})
    values = {}
    for (run, appid), a in latest(responses).items():
        v = player_value(a["status"], a["body"])
        if v is not None:
            values[(run, appid)] = v
    out = []
    for prev, cur in zip(runs, runs[1:]):
        for (run, appid), v in values.items():
            if run == cur and (prev, appid) in values:
                p = values[(prev, appid)]
                out.append((appid, prev, cur, p, v, v - p))
    return out


def achievement_rate_drift(root):
    responses = load(root, "achievement_responses")
    runs = sorted({r["load_id"] for r in responses})
    rates = {}
    for (run, appid), a in latest(responses).items():
        ok, items = achievement_lookup(a["status"], a["body"])
        if not ok:
            continue
        last = {}
        for n, p in items:
            if n is not None:
                last[n] = p
        for n, p in last.items():
            if p is not None:
                rates[(run, appid, n)] = p
    out = []
    for prev, cur in zip(runs, runs[1:]):
        for (run, appid, n), v in rates.items():
            if run == cur and (prev, appid, n) in rates:
                p = rates[(prev, appid, n)]
                out.append((appid, n, prev, cur, p, v, v - p))
    return out


def plan_lookup_days(root):
    counts = load(root, "player_counts")
    responses = load(root, "achievement_responses")
    first = min(r["load_id"] for r in responses)
    best = latest([r for r in responses if r["load_id"] == first])
    out, s = [], 0
    for pos, w in enumerate(achievement_order(counts), start=1):
        a = best.get((first, w["appid"]))
        ok = achievement_lookup(a["status"], a["body"])[0] if a else False
        out.append((pos, w["appid"], ok, 1 + s // BUDGET))
        s += ok
    return out


def upsert_player_counts(root):
    current = {}
    for r in load(root, "player_counts"):
        old = current.get(r["appid"], (None, None))[0]
        pc = r["player_count"]
        current[r["appid"]] = (pc if old is None else (old if pc is None else max(old, pc)), None)
    responses = load(root, "player_responses")
    best = latest(responses)
    for run in sorted({r["load_id"] for r in responses}):
        for (rn, appid), a in best.items():
            if rn == run:
                v = player_value(a["status"], a["body"])
                if v is not None:
                    current[appid] = (v, run)
    return [(k, v[0], v[1]) for k, v in current.items()]


def upsert_achievement_rates(root):
    best = {}
    for r in load(root, "achievement_responses"):
        ok, items = achievement_lookup(r["status"], r["body"])
        if not ok:
            continue
        rank = (r["requested_at"], r["load_id"], r["body"])
        if r["appid"] not in best or rank > best[r["appid"]][0]:
            best[r["appid"]] = (rank, items, r)
    out = []
    for appid, (_, items, r) in best.items():
        last = {}
        for n, p in items:
            if n is not None:
                last[n] = p
        out += [(appid, n, p, r["load_id"], r["requested_at"]) for n, p in last.items()]
    return out


def upsert_catalog(root):
    best = {}
    for e in catalog_entries(load(root, "catalog_pages")):
        if e["appid"] is None:
            continue
        rank = (e["fetched_at"], e["load_id"], e["source_page"])
        if e["appid"] not in best or rank > best[e["appid"]][0]:
            best[e["appid"]] = (rank, e)
    return [(a, e["name"], e["load_id"], e["source_page"], e["fetched_at"]) for a, (_, e) in best.items()]


def profile_catalog_fields(root):
    stats = defaultdict(lambda: [0, 0, True, True])
    for e in catalog_entries(load(root, "catalog_pages")):
        if not isinstance(e["payload"], dict):
            continue
        for f, v in e["payload"].items():
            s = stats[f]
            s[0] += 1
            if v is None:
                s[1] += 1
                continue
            is_int = (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, str) and bool(STRICT_INT.fullmatch(v)))
            is_num = ((isinstance(v, (int, float)) and not isinstance(v, bool))
                      or (isinstance(v, str) and decimal(v) is not None))
            s[2] &= is_int
            s[3] &= is_num
    out = []
    for f, (present, nulls, all_int, all_num) in stats.items():
        kind = "string" if present == nulls else "bigint" if all_int else "double" if all_num else "string"
        out.append((f, present, nulls, kind))
    return out


def crawl_report(root):
    pages = load(root, "catalog_pages")
    by_crawl = defaultdict(dict)
    for p in pages:
        by_crawl[p["load_id"]][p["page"]] = p
    out = []
    for load_id, crawl in by_crawl.items():
        page, reason, entries = 0, None, 0
        while True:
            if page not in crawl:
                reason = "missing"
                break
            body = crawl[page]["body"]
            if body is None:
                reason = "null_body"
                break
            if not body.strip().startswith("{"):
                reason = "not_object"
                break
            doc = parse(body)
            if not isinstance(doc, dict):
                reason = "bad_json"
                break
            if not doc:
                reason = "empty"
                break
            entries += len(doc)
            page += 1
        out.append((load_id, len(crawl), page, reason, page, entries, sum(1 for p in crawl if p > page)))
    return out


INTEGER_FIELDS = ("positive", "negative", "ccu", "price", "initialprice", "discount",
                  "average_forever", "median_forever", "userscore")
TEXT_FIELDS = ("developer", "publisher", "owners", "score_rank", "languages", "genre")


def widen_catalog_attributes(root):
    out = []
    for e in catalog_entries(load(root, "catalog_pages")):
        p = e["payload"] if isinstance(e["payload"], dict) else {}

        def integer(v):
            if isinstance(v, int) and not isinstance(v, bool):
                return v
            return int(v) if isinstance(v, str) and STRICT_INT.fullmatch(v) else None
        out.append((e["load_id"], e["source_page"], e["appid"], *[text(p.get(f)) for f in TEXT_FIELDS],
                    *[integer(p.get(f)) for f in INTEGER_FIELDS]))
    return out


def catalog_repeats(root):
    seen = defaultdict(list)
    for e in catalog_entries(load(root, "catalog_pages")):
        if e["appid"] is not None:
            seen[(e["load_id"], e["appid"])].append(e["source_page"])
    return [(k[0], k[1], len(v), sorted(set(v))) for k, v in seen.items() if len(v) >= 2]


def parse_achievement_responses(root):
    out = []
    for r in load(root, "achievement_responses"):
        ok, items = achievement_lookup(r["status"], r["body"])
        out.append((r["load_id"], r["appid"], r["requested_at"], r["status"], ok, len(items) if ok else 0))
    return out


def repeated_achievement_names(root):
    out = []
    for r in load(root, "achievement_responses"):
        ok, items = achievement_lookup(r["status"], r["body"])
        if ok:
            counts = Counter(n for n, _ in items if n is not None)
            out += [(r["load_id"], r["appid"], r["requested_at"], n, c) for n, c in counts.items() if c >= 2]
    return out


def lookup_outcomes(root):
    groups = defaultdict(list)
    for kind, load_id, appid, _, _, outcome in classify_responses(root):
        groups[(kind, load_id, outcome)].append(appid)
    return [(k[0], k[1], k[2], len(v), len(set(v))) for k, v in groups.items()]


def player_count_history(root):
    out = []
    for (run, appid), a in latest(load(root, "player_responses")).items():
        v = player_value(a["status"], a["body"])
        if v is not None:
            out.append((appid, run, a["requested_at"], v))
    return out


def eligible(rows, min_players=1, min_rows=10):
    """Silver rows of (appid, game_name, achievement_name, percentage, player_count) tuples."""
    active = [r for r in rows if r[4] is not None and r[4] > min_players]
    counts = Counter(r[0] for r in active if r[0] is not None)
    return [r for r in active if r[0] is not None and counts[r[0]] >= min_rows]


def refresh_counts(root):
    """Row counts of the seven tables of a refresh from landed responses."""
    bronze_catalog = ingest_catalog(root)
    catalog_rows = [dict(appid=a, name=n) for _, _, a, n in bronze_catalog]
    counts = ingest_player_counts(root, catalog=catalog_rows)
    count_rows = [dict(appid=a, name=n, player_count=c) for _, a, n, c in counts]
    rates = ingest_achievements(root, counts=count_rows)
    silver = eligible([r[1:] for r in rates])
    games = {(r[0], r[1]) for r in silver}
    return {
        "bronze.catalog": len(bronze_catalog), "bronze.player_count": len(counts),
        "bronze.global_achievements": len(rates), "silver.global_achievements": len(silver),
        "gold.app_achievement_summary": len(games),
        "gold.hardest_achievements": sum(1 for r in silver if r[3] is not None and r[3] > 0),
        "gold.completion_friendly_games": len(games),
    }
