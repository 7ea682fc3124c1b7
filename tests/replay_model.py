"""A plain-Python, one-request-at-a-time model of the change-log replay.

Used only by tests as the brute-force reference for the distributed replay.
"""

import json

OPS = ("insert_one", "insert_many", "update_one", "update_many", "delete_one", "delete_many")


def _obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _valid_doc(d):
    return isinstance(d, dict) and isinstance(d.get("_id"), str)


def reason(op, flt, chg, docs):
    if op not in OPS:
        return "unknown_op"
    if op.startswith(("update", "delete")):
        if flt is None:
            return "missing_filter"
        if _obj(flt) is None:
            return "bad_filter"
    if op.startswith("update"):
        if chg is None:
            return "missing_changes"
        if _obj(chg) is None:
            return "bad_changes"
    if op == "insert_one":
        try:
            d = json.loads(docs) if docs is not None else None
        except ValueError:
            d = None
        if not _valid_doc(d):
            return "bad_docs"
    if op == "insert_many":
        try:
            d = json.loads(docs) if docs is not None else None
        except ValueError:
            d = None
        if not (isinstance(d, list) and d and all(_valid_doc(x) for x in d)):
            return "bad_docs"
    return None


def _same(a, b):
    if isinstance(a, bool) or isinstance(b, bool):
        return isinstance(a, bool) and isinstance(b, bool) and a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    if isinstance(a, str) and isinstance(b, str):
        return a == b
    if isinstance(a, (dict, list)) and isinstance(b, (dict, list)):
        return json.dumps(a, sort_keys=True) == json.dumps(b, sort_keys=True)
    return False


def _matches(doc, flt):
    for k, v in flt.items():
        if v is None or k not in doc or doc[k] is None:
            return False
        if not _same(doc[k], v):
            return False
    return True


def replay(docs, log):
    """docs: {doc_id: dict}; log: iterable of (change_id, op, filter, changes, docs) rows."""
    state = {k: dict(v) for k, v in docs.items()}
    for change_id, op, flt, chg, payload in sorted(log, key=lambda r: r[0]):
        if reason(op, flt, chg, payload) is not None:
            continue
        if op in ("insert_one", "insert_many"):
            items = json.loads(payload)
            items = [items] if op == "insert_one" else items
            for d in items:
                if d["_id"] not in state:
                    state[d["_id"]] = {k: v for k, v in d.items() if k != "_id"}
            continue
        f = _obj(flt)
        hits = sorted(k for k, d in state.items() if _matches(d, f))
        if op.endswith("_one"):
            hits = hits[:1]
        for k in hits:
            if op.startswith("delete"):
                del state[k]
            else:
                state[k].update(_obj(chg))
    return state


def view_row(doc_id, d):
    def s(k):
        v = d.get(k)
        return v if isinstance(v, str) else None

    def n(k):
        v = d.get(k)
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return (doc_id, s("Name"), s("Platform"), n("Year_of_Release"), s("Year_of_Release"), s("Genre"),
            n("NA_sales"), n("EU_sales"), n("JP_sales"), n("Other_sales"), n("Critic_Score"),
            s("User_Score"), s("Rating"))
