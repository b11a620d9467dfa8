"""Plain-Python versions of the sync and merge rules, for checking the Spark jobs.

Everything here runs row by row over the small test tables; it is written
from the rules, not from the Spark code, so the two can be compared.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

COLS = ["id", "start_date", "distance", "elapsed_time", "moving_time", "total_elevation_gain", "activity_type", "athlete_id"]
MEASURES = ["distance", "elapsed_time", "moving_time", "total_elevation_gain"]
MAX_PAGES = 100


def load(data_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def distinct_pages(pages: list[dict]) -> list[dict]:
    seen, out = set(), []
    for p in pages:
        key = (p["run_id"], p["page_no"], p["fetched_at"], p["http_status"], p["body"])
        if key not in seen:
            seen.add(key)
            out.append(p)
    return out


def elements(page: dict):
    """The parsed array of a status-200 page whose whole body is a JSON array, else None."""
    if page["http_status"] != 200:
        return None
    try:
        value = json.loads(page["body"], parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s))
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, list) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, tuple):
        return v[1]
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def records(pages: list[dict]) -> list[dict]:
    out = []
    for p in distinct_pages(pages):
        arr = elements(p)
        if arr is None:
            continue
        for pos, el in enumerate(arr):
            if not isinstance(el, dict):
                continue
            athlete = el.get("athlete")
            rec = {"run_id": p["run_id"], "page_no": p["page_no"], "position": pos}
            for f in ["id", "start_date", "distance", "elapsed_time", "moving_time", "total_elevation_gain", "type", "name"]:
                rec[f] = text(el.get(f))
            rec["athlete_ref"] = text(athlete.get("id")) if isinstance(athlete, dict) else None
            out.append(rec)
    return out


def walk(pages: list[dict], run_ids) -> dict:
    """run_id -> (status, reason, pages_used, record_count)."""
    by_run = defaultdict(lambda: defaultdict(list))
    for p in distinct_pages(pages):
        by_run[p["run_id"]][p["page_no"]].append(p)
    out = {}
    for run in set(run_ids) | set(by_run):
        pages_of = by_run.get(run, {})
        count = 0
        result = None
        for n in range(1, MAX_PAGES + 1):
            copies = pages_of.get(n, [])
            if len(copies) > 1:
                result = ("failed", "conflicting_page", n, None)
            elif not copies:
                result = ("failed", "missing_page", n, None)
            else:
                arr = elements(copies[0])
                if arr is None:
                    result = ("failed", "page_error", n, None)
                elif len(arr) == 0:
                    result = ("complete", None, n, count)
                elif n == MAX_PAGES:
                    result = ("failed", "page_cap", n, None)
                else:
                    count += len(arr)
                    continue
            break
        out[run] = result
    return out


def to_bigint(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def to_instant(s):
    pat = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
    if s is None or not re.fullmatch(pat, s):
        return None
    try:
        v = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def to_measure(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 29 else None


def typed(rec: dict) -> tuple[dict, list[str]]:
    conv = {"id": to_bigint, "start_date": to_instant, **{m: to_measure for m in MEASURES}}
    out, bad = {}, []
    for f, c in conv.items():
        v = c(rec[f])
        if rec[f] is not None and v is None:
            bad.append(f)
        out[f] = v
    out["activity_type"] = rec["type"]
    return out, bad


def to_date_arg(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def windows(sync_runs: list[dict]) -> dict:
    """run_id -> (athlete_id, valid, start, end)."""
    out = {}
    for r in sync_runs:
        s, e = to_date_arg(r["start_arg"]), to_date_arg(r["end_arg"])
        valid = not (r["start_arg"] is not None and s is None) and not (r["end_arg"] is not None and e is None)
        day = r["started_at"].date()
        s = s or day - dt.timedelta(days=3)
        e = e or day + dt.timedelta(days=1)
        lo = dt.datetime.combine(s, dt.time()) if valid else None
        hi = dt.datetime.combine(e, dt.time()) if valid else None
        out[r["run_id"]] = (r["athlete_id"], valid, lo, hi)
    return out


def merge(table: list[tuple], batch: list[tuple]) -> tuple[list[tuple], bool]:
    """One keyed merge; returns (new table, applied)."""
    counts = Counter(r[0] for r in batch if r[0] is not None)
    ids = {r[0] for r in table if r[0] is not None}
    if any(n > 1 and i in ids for i, n in counts.items()):
        return table, False
    by_id = {r[0]: r for r in batch if r[0] is not None and counts[r[0]] == 1}
    out = [by_id[r[0]] if r[0] is not None and r[0] in by_id else r for r in table]
    out += [r for r in batch if r[0] is None or r[0] not in ids]
    return out, True


def sync_batches(data_dir: str) -> tuple[dict, dict]:
    """(run_id -> status, run_id -> batch rows) for every sync run, by the sync rules."""
    pages = load(data_dir, "activity_pages")
    runs = load(data_dir, "sync_runs")
    wins = windows(runs)
    walked = walk(pages, [r["run_id"] for r in runs])
    recs = defaultdict(list)
    for rec in records(pages):
        recs[rec["run_id"]].append(rec)
    status, batches = {}, {}
    for r in sorted(runs, key=lambda r: r["run_id"]):
        run = r["run_id"]
        athlete, valid, lo, hi = wins[run]
        w = walked[run]
        if not valid:
            status[run] = "bad_arguments"
            continue
        if w[0] != "complete":
            status[run] = w[1]
            continue
        rows, bad = [], False
        for rec in recs.get(run, []):
            if rec["page_no"] >= w[2]:
                continue
            vals, bad_fields = typed(rec)
            bad = bad or bool(bad_fields)
            if vals["start_date"] is None or lo <= vals["start_date"] < hi:
                rows.append(tuple(vals[c] for c in COLS[:-1]) + (athlete,))
        if bad:
            status[run] = "bad_record"
            continue
        status[run] = "ok"
        batches[run] = rows
    return status, batches


def table_rows(data_dir: str, name: str = "activities") -> list[tuple]:
    return [tuple(r[c] for c in COLS) for r in load(data_dir, name)]
