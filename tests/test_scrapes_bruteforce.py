"""The scrape and profile queries against a direct Python computation of their definitions
over the collected replies (sf0.01 and the odd rows)."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from fleetlens.operators import profile, scrapes
from fleetlens.sources.tables import Tables
from tests.helpers import normalize

TOMB, CONTACT = "____tombstone", "form:contact:"


def truthy(v):
    if v is None or v is False:
        return False
    if v is True:
        return True
    if isinstance(v, (int, float)):
        return v != 0
    if isinstance(v, str):
        return len(v) > 0
    return True


def parse(reply):
    if reply is None or reply["body"] is None:
        return None
    try:
        return json.loads(reply["body"])
    except ValueError:
        return None


def get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def rev_number(v):
    s = text(v) or ""
    digits = ""
    for c in s:
        if not c.isdigit():
            break
        digits += c
    return int(digits) if digits else 0


def scrapes_of(spark, tables_dir):
    t = Tables(spark, tables_dir)
    urls = {r.id: r.asDict() for r in t.urls.collect()}
    groups = defaultdict(dict)
    for r in t.responses.distinct().collect():
        groups[(r.url_id, r.created)][r.endpoint] = r.asDict()
    return urls, groups


def settings_doc(g):
    s = parse(g.get("settings"))
    if isinstance(s, dict) and "error" not in s and g["settings"]["body"].lstrip().startswith("{"):
        return g["settings"]["body"], s
    d = parse(g.get("design_doc"))
    if g.get("design_doc") is not None and d is not None:
        return g["design_doc"]["body"], d
    if g.get("design_doc") is not None and g["design_doc"]["body"] is not None and g["design_doc"]["body"].strip() == "null":
        return g["design_doc"]["body"], None
    return None, None


def body_of(doc):
    app = get(doc, "app_settings")
    chosen = app if app is not None and app is not False else get(doc, "settings")
    return chosen


def status(g, reg):
    ping = g.get("ping")
    if ping is not None and ping["error"] is not None:
        return "error", "error: " + ping["error"]
    level = (reg or {}).get("access_level") or 0
    client = bool((reg or {}).get("dashboard_client_id"))
    mon = g.get("monitoring")
    crash = False
    if mon is None or not (mon["http_status"] is not None and 200 <= mon["http_status"] <= 299):
        crash = True
    if mon is not None and "json" in (mon["content_type"] or "").lower() and parse(mon) is None:
        crash = True
    if client:
        ds = parse(g.get("datasources"))
        if get(ds, "meta", "success") is not True:
            crash = True
    if level > 2 and parse(g.get("users")) is None:
        crash = True
    if level > 1 and settings_doc(g)[0] is None:
        crash = True
    if level > 1 and parse(g.get("forms")) is None:
        crash = True
    return ("crash", None) if crash else ("ok", "ok")


def profile_of(g, reg):
    level = reg["access_level"]
    doc_text, doc = settings_doc(g)
    sv = body_of(doc)
    users = []
    if level > 2:
        rows = get(parse(g.get("users")), "rows")
        for e in rows if isinstance(rows, list) else []:
            d = get(e, "doc")
            if d is None or truthy(get(d, "tombstone")):
                continue
            roles = get(d, "roles")
            users.append((text(get(d, "_id")), [text(x) for x in roles] if isinstance(roles, list) else []))
    role_cfg = get(sv, "roles")
    offline = {k for k, v in (role_cfg.items() if isinstance(role_cfg, dict) else []) if truthy(get(v, "offline"))}

    def holders(roles):
        return len({u for u, rs in users if u is not None and set(rs) & set(roles)})

    pv = get(sv, "permissions")
    perms = {}
    if isinstance(pv, dict):
        for k, v in pv.items():
            perms[k] = holders([text(x) for x in v] if isinstance(v, list) else [])
    elif isinstance(pv, list):
        last = {}
        for e in pv:
            name = text(get(e, "name"))
            if name is not None:
                r = get(e, "roles")
                last[name] = [text(x) for x in r] if isinstance(r, list) else []
        perms = {k: holders(v) for k, v in last.items()}
    trans = get(sv, "transitions")
    transitions = {k: truthy(v) and not truthy(get(v, "disable")) for k, v in trans.items()} if isinstance(trans, dict) else {}

    def alen(v):
        return len(v) if isinstance(v, list) else None

    def klen(v):
        return len(v) if isinstance(v, dict) else None

    def nz(n):
        return None if n == 0 else n

    forms_v = parse(g.get("forms"))
    if g.get("forms") is None or forms_v is None:
        contact = app = form_revs = None
    else:
        rows = get(forms_v, "rows")
        kept = [e for e in (rows if isinstance(rows, list) else [])
                if not (isinstance(get(e, "id"), str) and get(e, "id").endswith(TOMB))]
        contact = sum(1 for e in kept if isinstance(get(e, "id"), str) and get(e, "id").startswith(CONTACT))
        app = len(kept) - contact
        form_revs = sum(rev_number(get(e, "value", "rev")) for e in kept)
    rules = get(sv, "tasks", "rules")
    return {
        "url": reg["url"], "status": "ok",
        "numberOfUsers": len(users),
        "numberOfRoles": len({r for _, rs in users for r in rs if r is not None}),
        "numberOfOfflineUser": holders(offline),
        "isDeclarativeConfig": isinstance(rules, str) and "__esModule" in rules,
        "enabledPurging": truthy(get(sv, "purge", "fn")),
        "uhcEnabled": truthy(get(sv, "uhc", "visit_count")),
        "numberOfConfigurableHierarchyContactTypes": alen(get(sv, "contact_types")),
        "dhisDataSourceCount": alen(get(sv, "dhis_data_sets")),
        "numberOfTargets": nz(alen(get(sv, "tasks", "targets", "items"))),
        "numberOfTaskSchedulesNonDeclarative": nz(alen(get(sv, "tasks", "schedules"))),
        "countOfJsonReplications": nz(alen(get(sv, "replications"))),
        "countOfJsonRegistrations": nz(alen(get(sv, "registrations"))),
        "countOfJsonPatient_reports": nz(alen(get(sv, "patient_reports"))),
        "countOfJsonSchedules": nz(alen(get(sv, "schedules"))),
        "countOfJsonForms": klen(get(sv, "forms")),
        "countOfOutboundPushes": nz(klen(get(sv, "outbound"))),
        "numberOfContactForms": contact, "numberOfAppForms": app,
        "appSettingRevs": rev_number(get(doc, "_rev")), "formRevs": form_revs,
        "permissions": perms, "transitions": transitions,
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_and_profile_match_direct_computation(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    t = Tables(spark, tables_dir)
    urls, groups = scrapes_of(spark, tables_dir)
    got_status = {(r.url_id, r.created): (r.outcome, r.status) for r in scrapes.scrape_status(t.responses, t.urls).collect()}
    assert set(got_status) == set(groups)
    for k, g in groups.items():
        outcome, text_ = status(g, urls.get(k[0]))
        assert got_status[k][0] == outcome, k
        if outcome == "crash":
            assert got_status[k][1].startswith("crash: ")
        else:
            assert got_status[k][1] == text_
    want = {}
    for k, g in groups.items():
        reg = urls.get(k[0])
        if reg is not None and reg["access_level"] > 1 and status(g, reg)[0] == "ok":
            want[k] = profile_of(g, reg)
    got = {(r.url_id, r.created): {c: r[c] for c in r.asDict() if c not in ("url_id", "created")}
           for r in profile.config_profile(t.responses, t.urls).collect()}
    assert set(got) == set(want)
    for k in want:
        assert normalize([tuple(sorted(got[k].items()))]) == normalize([tuple(sorted(want[k].items()))]), k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settings_resolution_and_redaction_match(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    t = Tables(spark, tables_dir)
    _, groups = scrapes_of(spark, tables_dir)
    resolved = scrapes.resolve_settings(t.responses)
    got = {(r.url_id, r.created): (r.settings_doc, r.settings) for r in resolved.collect()}
    want_keys = {k for k, g in groups.items() if "settings" in g or "design_doc" in g}
    assert set(got) == want_keys
    for k in want_keys:
        doc_text, doc = settings_doc(groups[k])
        assert (None if got[k][0] is None else json.loads(got[k][0])) == (None if doc_text is None else json.loads(doc_text))
        body = body_of(doc)
        assert (None if got[k][1] is None else json.loads(got[k][1])) == body
    redacted = {(r.url_id, r.created): r.settings_doc for r in scrapes.redact_settings(resolved).collect()}
    for k in want_keys:
        _, doc = settings_doc(groups[k])
        if isinstance(doc, dict):
            doc = json.loads(json.dumps(doc))
            for key in ("settings", "app_settings"):
                b = doc.get(key)
                if isinstance(b, dict):
                    b.pop("contact_summary", None)
                    if isinstance(b.get("purge"), dict):
                        b["purge"].pop("fn", None)
                    if isinstance(b.get("tasks"), dict):
                        b["tasks"].pop("rules", None)
        assert (None if redacted[k] is None else json.loads(redacted[k])) == doc, k


def redacted(doc):
    if not isinstance(doc, dict):
        return doc
    doc = json.loads(json.dumps(doc))
    for key in ("settings", "app_settings"):
        b = doc.get(key)
        if isinstance(b, dict):
            b.pop("contact_summary", None)
            for outer, inner in (("purge", "fn"), ("tasks", "rules")):
                if isinstance(b.get(outer), dict):
                    b[outer].pop(inner, None)
    return doc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_rows_match_direct_computation(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    t = Tables(spark, tables_dir)
    urls, groups = scrapes_of(spark, tables_dir)
    want = set()
    for (url_id, created), g in groups.items():
        reg = urls.get(url_id)
        if reg is None or not reg["enabled"]:
            continue
        outcome, _ = status(g, reg)
        if outcome != "ok":
            st = [r for r in scrapes.scrape_status(t.responses.where(f"url_id = {url_id}"), t.urls).collect()
                  if r.created == created][0].status
            want.add((url_id, "error", created, json.dumps({"status": st}, sort_keys=True)))
            continue
        mon = parse(g.get("monitoring"))
        if g.get("monitoring") is not None and mon is not None:
            want.add((url_id, "monitoring", created, json.dumps(mon, sort_keys=True)))
        ds = get(parse(g.get("datasources")), "data", "datasources")
        if ds is not None:
            want.add((url_id, "datasource", created, json.dumps(ds, sort_keys=True)))
        if reg["access_level"] > 1:
            want.add((url_id, "settings", created, json.dumps(redacted(settings_doc(g)[1]), sort_keys=True)))
            p = profile_of(g, reg)
            flat = {k: v for k, v in p.items() if k not in ("permissions", "transitions")}
            for k in profile.SIZE_METRICS:
                if flat[k] is None:
                    flat[k] = False if k in ("dhisDataSourceCount", "countOfJsonForms") else "n/a"
            flat["uhcEnabled"] = flat["uhcEnabled"] or "disabled"
            flat.update({f"permission.{k}": v for k, v in p["permissions"].items()})
            flat.update({f"transitions.{k}": "true" if v else "" for k, v in p["transitions"].items()})
            want.add((url_id, "analysis", created, json.dumps(flat, sort_keys=True)))
    got = {(r.url_id, r.doctype, r.created, json.dumps(json.loads(r.doc), sort_keys=True))
           for r in scrapes.snapshot_rows(t.responses, t.urls).collect()}
    assert got == want


def test_approximate_percentiles_stay_within_rank_tolerance(spark, data_root):
    from fleetlens.operators import telemetry

    t = Tables(spark, f"{data_root}/sf0.01")
    exact = {(r.partner_name, r.form_name): r for r in telemetry.form_completion_times(t.metrics, t.tenants).collect()}
    approx = {(r.partner_name, r.form_name): r for r in telemetry.form_completion_times_approx(t.metrics, t.tenants).collect()}
    assert set(exact) == set(approx)
    vals = defaultdict(list)
    for r in t.metrics.distinct().where("period_start >= DATE'2024-03-02'").collect():
        if (r.metric.startswith("enketo:") and ":add:" in r.metric and r.metric.endswith(":user_edit_time")
                and r["count"] != 0 and (r.partner_name, r.metric.split(":")[2]) in exact):
            vals[(r.partner_name, r.metric.split(":")[2])].append((r["sum"] or 0.0) / r["count"])
    for k, e in exact.items():
        xs = sorted(vals.get(k, []))
        for p in ("p10", "p50", "p90"):
            if not xs:
                assert approx[k][p] is None
                continue
            tol = max(1, int(0.01 * len(xs)))
            ranks = [i for i, x in enumerate(xs) if x == approx[k][p]]
            target = xs.index(e[p])
            assert ranks and min(abs(i - target) for i in ranks) <= tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_instance_scrape_health_matches_direct_computation(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    t = Tables(spark, tables_dir)
    status_of = {(r.url_id, r.created): (r.outcome, r.status) for r in scrapes.scrape_status(t.responses, t.urls).collect()}
    urls, _ = scrapes_of(spark, tables_dir)
    want = set()
    for url_id, reg in urls.items():
        mine = sorted((c, o, s) for (u, c), (o, s) in status_of.items() if u == url_id)
        if not mine:
            continue
        oks = [c for c, o, _ in mine if o == "ok"]
        last_ok = max(oks) if oks else None
        fails = sum(1 for c, o, _ in mine if o != "ok" and (last_ok is None or c > last_ok))
        last = max(mine, key=lambda x: (x[0], x[2]))
        want.add((url_id, reg["url"], reg["partner_name"], len(mine), last[0], last[2], last_ok, fails))
    got = {tuple(r) for r in scrapes.instance_scrape_health(t.responses, t.urls).collect()}
    assert got == want
