"""Sequential reference models of the user synchronisation, applied one event at a time.

They follow the rules event by event in plain Python over small inputs, so
the Spark jobs, which never process events one by one, can be checked
against them.
"""

from __future__ import annotations

import hashlib
import json

LANGUAGE_TO_LOCALE = {"german": "de_DE", "english": "en_US", "francais": "fr_FR",
                      "bulgarian": "bg_BG", "nederlands": "nl_NL", "italian": "it_IT"}


def key(name):
    return None if name is None else name.strip(" ").lower()


def split_last(fullname):
    s = (fullname or "").strip(" ")
    if " " in s:
        i = s.rindex(" ")
        return s[:i], s[i + 1:]
    return "", s


def derived_uid(salt, *parts):
    text = "\u001f".join([salt] + ["\u0000" if p is None else str(p) for p in parts])
    return "0x" + hashlib.md5(text.encode()).hexdigest()


def parsed(payload, required):
    try:
        p = json.loads(payload)
    except (TypeError, ValueError):
        return None
    if not isinstance(p, dict) or any(p.get(f) is None for f in required):
        return None
    return p


def sync_from_cms(platform_users, events, salt="cms-account"):
    """platform_users: dicts with the platform columns; events: change_events rows as dicts."""
    by_key = {}
    others = []
    for u in sorted(platform_users, key=lambda u: u["oid"]):
        k = key(u["username"])
        if k in by_key:
            others.append(dict(u))
        else:
            by_key[k] = dict(u)
    seen = set()
    evs = []
    for e in events:
        t = (e["seq"], e["entity"], e["op"], e["entity_key"], e["payload"], e["occurred_at"])
        if t in seen or e["entity"] != "cms_user":
            continue
        seen.add(t)
        p = parsed(e["payload"], ["username"])
        if p is not None:
            evs.append((e["seq"], e["op"], p))
    for seq, op, p in sorted(evs, key=lambda x: x[0]):
        k = key(str(p["username"]))
        if op == "delete":
            by_key.pop(k, None)
            continue
        if op != "save":
            continue
        first, last = split_last(p.get("fullname"))
        fields = {"first_name": first, "last_name": last,
                  "locale": LANGUAGE_TO_LOCALE.get(p.get("language")), "email": p.get("email")}
        old = p.get("old_username")
        ok = key(old) if old is not None and old.strip(" ") != "" else None
        if ok == k:
            ok = None
        if ok is not None and ok in by_key:
            if k in by_key:
                del by_key[ok]
                by_key[k].update(fields)
            else:
                u = by_key.pop(ok)
                u["username"] = str(p["username"]).strip(" ")
                u.update(fields)
                by_key[k] = u
        elif k in by_key:
            by_key[k].update(fields)
        else:
            by_key[k] = {"oid": derived_uid(salt, k, seq), "username": str(p["username"]).strip(" "), **fields}
    return list(by_key.values()) + others


LOCALE_TO_LANGUAGE = {v: k for k, v in LANGUAGE_TO_LOCALE.items()}
EMAIL_PATTERN = "[#username#]@example.invalid"
REALM_LANGUAGE_SETTING = {"web": "language", "mgr": "manager_language"}


def _last_setting(settings, name):
    vals = [s["setting_value"] for s in settings or [] if s["setting_name"] == name]
    return vals[-1] if vals else None


def sync_to_cms(platform_users, cms_users, events, ops=("create", "update")):
    """Returns (accounts, rejected, names): accounts as (realm, username, fullname, email, language),
    names from each platform user's oid."""
    pname, holders = {}, {}
    for u in platform_users:
        pname[u["oid"].lower()] = u["username"]
        holders.setdefault(key(u["username"]), set()).add(u["oid"].lower())
    cms = {}
    seen_acc = set()
    for a in cms_users:
        if (a["realm"], a["id"]) in seen_acc:
            continue
        seen_acc.add((a["realm"], a["id"]))
        prof = a["profile"] or {}
        acc = {"username": a["username"], "fullname": prof.get("fullname"), "email": prof.get("email"),
               "language": _last_setting(a["settings"], REALM_LANGUAGE_SETTING[a["realm"]])}
        cms.setdefault(key(a["username"]), {}).setdefault(a["realm"], []).append(acc)
    seen, evs = set(), []
    for e in events:
        t = (e["seq"], e["entity"], e["op"], e["entity_key"], e["payload"], e["occurred_at"])
        if t in seen or e["entity"] != "platform_user" or e["op"] not in ops:
            continue
        seen.add(t)
        p = parsed(e["payload"], ["username", "oid"])
        if p is not None:
            evs.append((e["seq"], e["op"], p))
    rejected = []
    for seq, op, p in sorted(evs, key=lambda x: x[0]):
        new = str(p["username"]).strip(" ")
        nk = new.lower()
        oid = str(p["oid"]).lower()
        if new == "":
            rejected.append((seq, "empty_name"))
            continue
        if op == "delete":
            holders.get(key(pname.pop(oid, None)), set()).discard(oid)
            own = cms.get(nk, {})
            own.pop("web" if "web" in own else "mgr", None)
            if not own:
                cms.pop(nk, None)
            continue
        prev = p.get("previous_username")
        prev = prev.strip(" ") if isinstance(prev, str) else ""
        old = prev if prev != "" else pname.get(oid)
        ok = key(old) if old is not None else None
        if ok == nk:
            ok = None
        if ok is not None and holders.get(nk, set()) - {oid}:
            rejected.append((seq, "name_taken"))
            continue
        parts = [x for x in (p.get("first_name"), p.get("last_name")) if x is not None]
        fullname = " ".join(parts).strip(" ")
        lang = LOCALE_TO_LANGUAGE.get(p.get("locale"))
        email = p.get("email") if p.get("email") not in (None, "") else None
        old_in = ok is not None and ok in cms
        new_in = nk in cms
        if old_in and new_in:
            del cms[ok]
            target = cms[nk]
        elif old_in:
            target = cms.pop(ok)
            for accs in target.values():
                for a in accs:
                    a["username"] = new
            cms[nk] = target
        elif new_in:
            target = cms[nk]
        else:
            target = {"web": [{"username": new, "fullname": None, "language": None,
                               "email": EMAIL_PATTERN.replace("[#username#]", new)}]}
            cms[nk] = target
        if "web" in target and "mgr" in target:
            del target["web"]
        for accs in target.values():
            for a in accs:
                a["fullname"] = fullname
                if lang is not None:
                    a["language"] = lang
                if email is not None:
                    a["email"] = email
        cur = pname.get(oid)
        if cur is not None:
            holders[key(cur)].discard(oid)
        pname[oid] = new
        holders.setdefault(nk, set()).add(oid)
    accounts = [(realm, a["username"], a["fullname"], a["email"], a["language"])
                for accs_by_realm in cms.values() for realm, accs in accs_by_realm.items() for a in accs]
    return accounts, rejected, pname
