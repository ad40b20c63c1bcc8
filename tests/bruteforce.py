"""Plain-Python versions of the order rules, used as an independent check.

They read the same Parquet tables through pandas and apply the rules record
by record with the standard ``json`` and ``base64`` modules.  Only suitable
for the small test tables.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import re

import pandas as pd

REQUIRED = ("order_id", "customer_id", "seller_id", "order_purchase_timestamp", "products")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
_B64 = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")
_TS = re.compile(r"\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?)")


def _json_int(v, lo=INT_MIN, hi=INT_MAX):
    return isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi


def decode(data):
    """(error, obj) for one payload, checking the lake rules in order."""
    if data is None or not _B64.fullmatch(data):
        return "bad_base64", None
    raw = base64.b64decode(data)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    if any(k not in obj for k in REQUIRED):
        return "missing_key", obj
    if obj["order_id"] is None:
        return "null_order_id", obj
    prods = obj["products"]
    if not isinstance(prods, list):
        return "bad_products", obj
    for p in prods:
        if not isinstance(p, dict) or not _json_int(p.get("product_price")) or not _json_int(p.get("product_qty")):
            return "bad_products", obj
    return None, obj


def parse_ts(s):
    if not isinstance(s, str) or not _TS.fullmatch(s):
        return None
    t = s.replace("T", " ")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    if not re.search(r"[+-]\d{2}:\d{2}$", t):
        t = t + "+00:00"
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _str(obj, k):
    v = obj.get(k) if isinstance(obj, dict) else None
    return v if isinstance(v, str) else None


def decoded_records(base: str) -> pd.DataFrame:
    """One row per distinct record id with its decode result."""
    df = pd.read_parquet(f"{base}/order_stream.parquet").drop_duplicates("record_id")
    out = []
    for r in df.itertuples(index=False):
        err, obj = decode(r.data)
        prods = obj.get("products") if isinstance(obj, dict) else None
        ok = err is None
        lines = [(p.get("product_code"), p.get("product_name"), p["product_price"], p["product_qty"])
                 for p in prods] if ok else None
        out.append(dict(
            record_id=r.record_id, seq=r.seq, shard_id=r.shard_id, partition_key=r.partition_key,
            arrival_ts=pd.Timestamp(r.arrival_ts).tz_convert(None) if pd.Timestamp(r.arrival_ts).tzinfo else pd.Timestamp(r.arrival_ts),
            data=r.data, error=err, status="ok" if ok else "error",
            order_id=_str(obj, "order_id"), customer_id=_str(obj, "customer_id"),
            seller_id=_str(obj, "seller_id"), order_purchase_timestamp=_str(obj, "order_purchase_timestamp"),
            n_products=len(prods) if isinstance(prods, list) else None,
            named=ok and all("product_code" in p and "product_name" in p for p in prods),
            lines=lines, order_value=sum(a * b for _, _, a, b in lines) if ok else None))
    return pd.DataFrame(out)


def current_orders(base: str) -> pd.DataFrame:
    d = decoded_records(base)
    d = d[d.error.isna()]
    versions = d.groupby("order_id").record_id.nunique().rename("versions")
    cur = d.sort_values("seq").groupby("order_id").tail(1).set_index("order_id")
    cur = cur.join(versions).reset_index()
    cur["purchase_ts"] = cur.order_purchase_timestamp.map(parse_ts)
    return cur


# ---------------------------------------------------------------- reports

def _lines(cur: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in cur.itertuples(index=False):
        for code, name, price, qty in r.lines:
            rows.append(dict(order_id=r.order_id, customer_id=r.customer_id, seller_id=r.seller_id,
                             purchase_ts=r.purchase_ts, product_code=code, product_name=name,
                             product_price=price, product_qty=qty, line_revenue=price * qty))
    return pd.DataFrame(rows, columns=["order_id", "customer_id", "seller_id", "purchase_ts", "product_code",
                                       "product_name", "product_price", "product_qty", "line_revenue"])


def _day(ts):
    return None if ts is None or pd.isna(ts) else ts.date()


def report(name: str, base: str) -> pd.DataFrame:
    """Brute-force result of one report, as a pandas frame."""
    import collections
    import itertools
    import math

    if name == "decode_order_records":
        d = decoded_records(base)
        return d[["record_id", "seq", "status", "error", "order_id", "customer_id", "seller_id",
                  "order_purchase_timestamp", "n_products"]]
    if name == "order_record_errors":
        d = decoded_records(base)
        return d[d.error.notna()][["record_id", "seq", "arrival_ts", "data", "error"]]
    if name == "replayed_records":
        s = pd.read_parquet(f"{base}/order_stream.parquet")
        g = s.groupby("record_id").agg(shard_id=("shard_id", "min"), seq=("seq", "min"), copies=("seq", "size"))
        return g[g.copies >= 2].reset_index()
    if name in ("order_version_history", "arrival_lag_by_day"):
        d = decoded_records(base)
        v = d[d.error.isna()].sort_values("seq")
        out = []
        for oid, g in v.groupby("order_id"):
            f, l = g.iloc[0], g.iloc[-1]
            if name == "order_version_history":
                if len(g) < 2:
                    continue
                out.append(dict(order_id=oid, versions=len(g), first_seq=f.seq, last_seq=l.seq, first_value=f.order_value,
                                last_value=l.order_value, first_products=f.n_products, last_products=l.n_products,
                                delay_seconds=int((l.arrival_ts - f.arrival_ts) // pd.Timedelta(seconds=1))))
            else:
                ts = parse_ts(f.order_purchase_timestamp)
                if ts is not None:
                    out.append(dict(d=ts.date(), lag=f.arrival_ts - pd.Timestamp(ts)))
        if name == "order_version_history":
            return pd.DataFrame(out)
        df = pd.DataFrame(out)
        g = df.groupby("d").lag
        return pd.DataFrame(dict(orders=g.size(), late_1h=g.apply(lambda s: (s > pd.Timedelta(hours=1)).sum()),
                                 late_1d=g.apply(lambda s: (s > pd.Timedelta(days=1)).sum()),
                                 max_lag_seconds=g.max().map(lambda t: int(t // pd.Timedelta(seconds=1))))).reset_index().rename(columns={"d": "purchase_date"})
    if name == "partition_key_skew":
        d = decoded_records(base)
        g = d.groupby("partition_key").agg(shard_id=("shard_id", "min"), records=("record_id", "size")).reset_index()
        shard = g.groupby("shard_id").records.sum()
        g["share"] = g.records / g.records.sum()
        g["shard_share"] = g.records / g.shard_id.map(shard)
        return g
    cur = current_orders(base)
    lines = _lines(cur)
    if name == "current_orders":
        return cur[["order_id", "seq", "record_id", "arrival_ts", "customer_id", "seller_id",
                    "order_purchase_timestamp", "purchase_ts", "n_products", "order_value", "versions"]]
    if name == "hourly_revenue":
        lines = lines.assign(purchase_hour=lines.purchase_ts.map(lambda t: None if t is None or pd.isna(t) else t.replace(minute=0, second=0, microsecond=0)))
        out = []
        for h, g in lines.groupby(lines.purchase_hour.astype(object).where(lines.purchase_hour.notna(), "NULL"), dropna=False):
            out.append(dict(purchase_hour=None if h == "NULL" else h, orders=g.order_id.nunique(), lines=len(g),
                            units=int(g.product_qty.sum()), revenue=int(g.line_revenue.sum())))
        return pd.DataFrame(out)
    if name == "daily_seller_revenue":
        c = cur[cur.purchase_ts.notna()].copy()
        c["purchase_date"] = c.purchase_ts.map(_day)
        out = []
        for (d, s), g in c.groupby(["purchase_date", c.seller_id.fillna("\x00NULL")]):
            out.append(dict(purchase_date=d, seller_id=None if s == "\x00NULL" else s, orders=len(g),
                            customers=g.customer_id.dropna().nunique(), revenue=int(g.order_value.sum())))
        return pd.DataFrame(out)
    if name in ("top_sellers_per_day", "top_products_per_day"):
        key, metric = ("seller_id", "revenue") if name == "top_sellers_per_day" else ("product_code", "units")
        l = lines[lines.purchase_ts.notna() & lines[key].notna()].copy()
        l["purchase_date"] = l.purchase_ts.map(_day)
        g = l.groupby(["purchase_date", key]).agg(units=("product_qty", "sum"), revenue=("line_revenue", "sum")).reset_index()
        g["rank"] = g.groupby("purchase_date")[metric].rank(method="min", ascending=False).astype(int)
        g = g[g["rank"] <= 10]
        cols = ["purchase_date", key, "revenue", "rank"] if key == "seller_id" else ["purchase_date", key, "units", "revenue", "rank"]
        return g[cols]
    if name == "customer_order_summary":
        c = cur[cur.customer_id.notna()]
        out = []
        for cid, g in c.groupby("customer_id"):
            ts = [t for t in g.purchase_ts if t is not None and not pd.isna(t)]
            out.append(dict(customer_id=cid, orders=len(g), spend=int(g.order_value.sum()),
                            first_purchase=min(ts) if ts else None, last_purchase=max(ts) if ts else None,
                            sellers=g.seller_id.dropna().nunique()))
        return pd.DataFrame(out)
    if name == "new_vs_returning_customers":
        c = cur[cur.customer_id.notna() & cur.purchase_ts.notna()].copy()
        c["d"] = c.purchase_ts.map(_day)
        first = c.groupby("customer_id").d.min()
        pairs = c[["customer_id", "d"]].drop_duplicates()
        pairs["new"] = pairs.apply(lambda r: first[r.customer_id] == r.d, axis=1)
        g = pairs.groupby("d").agg(customers=("customer_id", "size"), new_customers=("new", "sum")).reset_index()
        g["returning_customers"] = g.customers - g.new_customers
        return g.rename(columns={"d": "purchase_date"})
    if name == "basket_size_histogram":
        return cur.groupby("n_products").agg(orders=("order_id", "size"), avg_value=("order_value", "mean")).reset_index()
    if name == "product_price_changes":
        l = lines[lines.product_code.notna()]
        g = l.groupby("product_code").agg(prices=("product_price", "nunique"), min_price=("product_price", "min"),
                                          max_price=("product_price", "max"), lines=("product_price", "size")).reset_index()
        return g[g.prices >= 2]
    if name == "product_name_variants":
        l = lines[lines.product_code.notna() & lines.product_name.notna()]
        out = []
        for code, g in l.groupby("product_code"):
            names = g.product_name.value_counts()
            if len(names) < 2:
                continue
            top = max(names.values)
            canon = min(n for n, c in names.items() if c == top)
            normal = {" ".join(n.split()).lower() for n in names.index}
            out.append(dict(product_code=code, names=len(names), normal_names=len(normal), canonical_name=canon))
        return pd.DataFrame(out)
    if name == "revenue_rollup":
        l = lines[lines.purchase_ts.notna()].copy()
        l["purchase_date"] = l.purchase_ts.map(_day)
        l["s"] = l.seller_id.fillna("\x00NULL")
        out = []
        for (d, s), g in l.groupby(["purchase_date", "s"]):
            out.append(("date_seller", d, s, len(g), int(g.line_revenue.sum())))
        for d, g in l.groupby("purchase_date"):
            out.append(("date", d, None, len(g), int(g.line_revenue.sum())))
        for s, g in l.groupby("s"):
            out.append(("seller", None, s, len(g), int(g.line_revenue.sum())))
        out.append(("all", None, None, len(l), int(l.line_revenue.sum())))
        df = pd.DataFrame(out, columns=["level", "purchase_date", "seller_id", "lines", "revenue"])
        df["seller_id"] = df.seller_id.map(lambda s: None if s == "\x00NULL" else s)
        return df
    if name == "customer_sessions":
        c = cur[cur.customer_id.notna() & cur.purchase_ts.notna()].sort_values(["customer_id", "purchase_ts", "order_id"])
        out = []
        for cid, g in c.groupby("customer_id"):
            sess = None
            for r in g.itertuples(index=False):
                if sess is None or (r.purchase_ts - sess["session_end"]).total_seconds() > 1800:
                    if sess:
                        out.append(sess)
                    sess = dict(customer_id=cid, session_start=r.purchase_ts, session_end=r.purchase_ts, orders=0, revenue=0)
                sess["session_end"] = r.purchase_ts
                sess["orders"] += 1
                sess["revenue"] += int(r.order_value)
            out.append(sess)
        return pd.DataFrame(out)
    if name == "order_value_outliers":
        c = cur[cur.seller_id.notna()]
        out = []
        for s, g in c.groupby("seller_id"):
            if len(g) < 20:
                continue
            v = g.order_value.astype(float)
            mean, sd = v.mean(), v.std(ddof=0)
            if sd <= 0:
                continue
            for r in g.itertuples(index=False):
                if abs(r.order_value - mean) > 3 * sd:
                    out.append(dict(order_id=r.order_id, seller_id=s, order_value=r.order_value, seller_mean=mean,
                                    seller_stddev=sd, z=(r.order_value - mean) / sd))
        return pd.DataFrame(out, columns=["order_id", "seller_id", "order_value", "seller_mean", "seller_stddev", "z"])
    if name == "seller_status_revenue":
        d = pd.read_parquet(f"{base}/seller_directory.parquet")
        st = dict(zip(d.seller_id, d.status))
        l = lines.assign(status=lines.seller_id.map(lambda s: st.get(s, "unknown") if s is not None else "unknown"))
        return l.groupby("status").agg(orders=("order_id", "nunique"), lines=("order_id", "size"),
                                       revenue=("line_revenue", "sum")).reset_index()
    baskets = [sorted({c for c, _, _, _ in r.lines if c is not None}) for r in cur.itertuples(index=False)]
    baskets = [b for b in baskets if b]
    if name == "product_pair_counts":
        cnt = collections.Counter(p for b in baskets for p in itertools.combinations(b, 2))
        return pd.DataFrame([dict(code_a=a, code_b=b, orders=n) for (a, b), n in cnt.items() if n >= 2])
    if name in ("frequent_product_itemsets", "product_association_rules"):
        m = len(baskets)
        thr = max(5, math.ceil(0.001 * m))
        sets = [frozenset(b) for b in baskets]
        freq = {}
        level = {frozenset([c]): 0 for b in sets for c in b}
        while level:
            for s in sets:
                for cand in level:
                    if cand <= s:
                        level[cand] += 1
            keep = {c: n for c, n in level.items() if n >= thr}
            freq.update(keep)
            items = sorted({i for c in keep for i in c})
            nxt = {}
            for c in keep:
                for i in items:
                    if i not in c:
                        u = c | {i}
                        if all((u - {x}) in keep for x in u):
                            nxt[frozenset(u)] = 0
            level = nxt
        if name == "frequent_product_itemsets":
            return pd.DataFrame([dict(items=sorted(s), size=len(s), baskets=n) for s, n in freq.items()])
        out = []
        for s, n in freq.items():
            if len(s) < 2:
                continue
            for y in s:
                x = s - {y}
                conf = n / freq[x]
                if conf >= 0.3:
                    out.append(dict(antecedent=sorted(x), consequent=y, support=n / m, confidence=conf,
                                    lift=conf / (freq[frozenset([y])] / m)))
        return pd.DataFrame(out)
    if name == "customer_seller_components":
        parent = {}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        for r in cur.itertuples(index=False):
            ks = []
            if r.customer_id is not None:
                ks.append((r.customer_id, "customer"))
            if r.seller_id is not None:
                ks.append((r.seller_id, "seller"))
            for k in ks:
                parent.setdefault(k, k)
            if len(ks) == 2:
                a, b = find(ks[0]), find(ks[1])
                if a != b:
                    parent[a] = b
        groups = collections.defaultdict(list)
        for k in parent:
            groups[find(k)].append(k)
        out = []
        for members in groups.values():
            comp = min(m[0] for m in members)
            for node, kind in members:
                out.append(dict(node=node, kind=kind, component=comp, component_size=len(members)))
        return pd.DataFrame(out)
    raise KeyError(name)


# ---------------------------------------------------------------- landing

def split_body(body: str) -> list[str]:
    """Top-level objects and a trailing fragment of a back-to-back JSON body."""
    out, i, n = [], 0, len(body)
    ws = " \t\n\r"
    while i < n:
        while i < n and body[i] in ws:
            i += 1
        if i >= n:
            break
        start, depth, in_str, esc = i, 0, False, False
        while i < n:
            ch = body[i]
            if in_str:
                if esc:
                    esc = False
                elif ch == "\\":
                    esc = True
                elif ch == '"':
                    in_str = False
            elif ch == '"':
                in_str = True
            elif ch in "{[":
                depth += 1
            elif ch in "}]":
                depth -= 1
                if depth == 0:
                    i += 1
                    break
            i += 1
        out.append(body[start:i].strip(ws))
    return [o for o in out if o]


def _obj(raw):
    try:
        o = json.loads(raw)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _kb(n):
    if n is None or pd.isna(n):
        return None
    n = int(n)
    frac = f"{n % 1000:03d}".rstrip("0") or "0"
    return f"{n // 1000}.{frac}"


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _naive(t):
    t = pd.Timestamp(t)
    return t.tz_convert(None) if t.tzinfo else t


def landing_fragments(base: str):
    lo = pd.read_parquet(f"{base}/landing_objects.parquet")
    for r in lo.itertuples(index=False):
        if not r.object_key.startswith("orders/"):
            continue
        for i, raw in enumerate(split_body(r.body), 1):
            yield r, i, raw, _obj(raw)


def staging_lines(base: str, lo=INT_MIN, hi=INT_MAX):
    out = []
    for r, i, raw, o in landing_fragments(base):
        if o is None or not _json_int(o.get("order_value"), lo, hi):
            continue
        prods = o.get("products")
        if not isinstance(prods, list):
            continue
        if not all(isinstance(p, dict) and _json_int(p.get("product_price"), lo, hi) and _json_int(p.get("product_qty"), lo, hi) for p in prods):
            continue
        ts = parse_ts(_str(o, "order_purchase_timestamp"))
        for p in prods:
            out.append(dict(order_id=_str(o, "order_id"), customer_id=_str(o, "customer_id"), seller_id=_str(o, "seller_id"),
                            product_code=p.get("product_code"), product_name=p.get("product_name"),
                            product_price=p["product_price"], product_qty=p["product_qty"], order_value=o["order_value"],
                            order_purchase_timestamp=_str(o, "order_purchase_timestamp"),
                            order_purchase_year=ts.year if ts else None, order_purchase_month=ts.month if ts else None,
                            order_purchase_day=ts.day if ts else None, order_purchase_hour=ts.hour if ts else None))
    return pd.DataFrame(out)


def landing_report(name: str, base: str) -> pd.DataFrame:
    import collections
    if name == "split_landing_objects":
        return pd.DataFrame([dict(object_key=r.object_key, position=i, raw=raw, ok=o is not None,
                                  order_id=_str(o, "order_id")) for r, i, raw, o in landing_fragments(base)])
    if name == "staging_hourly_revenue":
        l = staging_lines(base)
        keys = ["order_purchase_year", "order_purchase_month", "order_purchase_day", "order_purchase_hour"]
        l["rev"] = l.product_price * l.product_qty
        l[keys] = l[keys].fillna(-1)
        g = l.groupby(keys).agg(lines=("order_id", "size"), orders=("order_id", "nunique"), units=("product_qty", "sum"),
                                revenue=("rev", "sum")).reset_index()
        for k in keys:
            g[k] = g[k].map(lambda v: None if v == -1 else int(v))
        return g
    if name == "late_staging_lines":
        acc = collections.defaultdict(lambda: [0, 0, None])
        for r, i, raw, o in landing_fragments(base):
            if o is None:
                continue
            ts = parse_ts(_str(o, "order_purchase_timestamp"))
            if ts is None:
                continue
            hour = ts.replace(minute=0, second=0, microsecond=0)
            delay = _naive(r.last_modified) - (hour + dt.timedelta(hours=1))
            if delay > dt.timedelta(hours=1):
                a = acc[hour]
                a[0] += 1
                a[1] += len(o["products"]) if isinstance(o.get("products"), list) else 0
                h = int(delay.total_seconds() // 3600)
                a[2] = h if a[2] is None else max(a[2], h)
        return pd.DataFrame([dict(purchase_hour=h, late_objects=a[0], late_lines=a[1], max_delay_hours=a[2]) for h, a in acc.items()])
    if name == "landing_current_orders":
        best, count = {}, collections.Counter()
        for r, i, raw, o in landing_fragments(base):
            oid = _str(o, "order_id")
            if o is None or oid is None:
                continue
            count[oid] += 1
            k = (_naive(r.last_modified), i)
            if oid not in best or k > best[oid][0]:
                prods = o.get("products")
                best[oid] = (k, dict(order_id=oid, object_key=r.object_key, position=i, customer_id=_str(o, "customer_id"),
                                     seller_id=_str(o, "seller_id"), order_purchase_timestamp=_str(o, "order_purchase_timestamp"),
                                     n_products=len(prods) if isinstance(prods, list) else None,
                                     stored_value=_num(o.get("order_value"))))
        return pd.DataFrame([dict(v, versions=count[k]) for k, (_, v) in best.items()])
    if name == "landing_value_mismatches":
        out = []
        for r, i, raw, o in landing_fragments(base):
            if o is None or _num(o.get("order_value")) is None or not isinstance(o.get("products"), list):
                continue
            prods = o["products"]
            if not all(isinstance(p, dict) and _num(p.get("product_price")) is not None and _num(p.get("product_qty")) is not None for p in prods):
                continue
            comp = 0.0
            for p in prods:
                comp += _num(p["product_price"]) * _num(p["product_qty"])
            if _num(o["order_value"]) != comp:
                out.append(dict(object_key=r.object_key, position=i, order_id=_str(o, "order_id"),
                                stored_value=_num(o["order_value"]), computed_value=comp))
        return pd.DataFrame(out, columns=["object_key", "position", "order_id", "stored_value", "computed_value"])
    if name == "landing_failure_records":
        lo = pd.read_parquet(f"{base}/landing_objects.parquet")
        out = []
        for r in lo.itertuples(index=False):
            if not r.object_key.startswith("order-errors/"):
                continue
            for i, line in enumerate(r.body.split("\n"), 1):
                o = _obj(line)
                if o is None:
                    continue
                rd = o.get("rawData")
                txt = None
                if isinstance(rd, str) and _B64.fullmatch(rd):
                    try:
                        txt = base64.b64decode(rd).decode("utf-8")
                    except UnicodeDecodeError:
                        txt = None
                out.append(dict(object_key=r.object_key, position=i, error_code=o.get("errorCode"),
                                error_message=o.get("errorMessage"), attempts=o.get("attemptsMade"), raw_data=rd, raw_text=txt))
        return pd.DataFrame(out)
    if name == "landing_file_size_profile":
        lo = pd.read_parquet(f"{base}/landing_objects.parquet")
        fam = lo.object_key.map(lambda k: "orders" if k.startswith("orders/") else "order-errors" if k.startswith("order-errors/") else "other")
        g = lo.assign(key_family=fam).groupby("key_family").size_bytes
        return pd.DataFrame(dict(objects=g.size(), total_bytes=g.sum(), empty_objects=g.apply(lambda s: (s == 0).sum()),
                                 under_1kb=g.apply(lambda s: (s < 1000).sum()), max_bytes=g.max(), avg_bytes=g.mean())).reset_index()
    notes = pd.read_parquet(f"{base}/bucket_notifications.parquet")
    items = []
    for r in notes.sort_values("received_at").drop_duplicates("message_id").itertuples(index=False):
        o = _obj(r.body)
        recs = o.get("Records") if o else None
        if not isinstance(recs, list):
            continue
        for i, it in enumerate(recs, 1):
            s3 = (it or {}).get("s3") or {}
            obj = s3.get("object") or {}
            items.append(dict(message_id=r.message_id, received_at=_naive(r.received_at), position=i, event_name=it.get("eventName"),
                              bucket_name=(s3.get("bucket") or {}).get("name"), object_key=obj.get("key"),
                              size_bytes=obj.get("size"), etag=obj.get("eTag")))
    items = pd.DataFrame(items)
    lo = pd.read_parquet(f"{base}/landing_objects.parquet")
    audit = pd.read_parquet(f"{base}/file_audit.parquet")
    if name == "unnest_notifications":
        return items.drop(columns=["received_at"])
    if name == "audit_landing":
        it = items[items.object_key.notna()].sort_values(["received_at", "position"])
        latest = it.groupby("object_key").tail(1)
        new = pd.DataFrame(dict(file_name=latest.object_key, file_etag=latest.etag, file_size=latest.size_bytes.map(_kb),
                                pipeline_layer="landing_area"))
        old = audit[~audit.file_name.isin(set(new.file_name))]
        return pd.concat([old, new])
    if name == "audit_from_object_listing":
        return pd.DataFrame(dict(file_name=lo.object_key, file_etag=lo.etag, file_size=lo.size_bytes.map(_kb),
                                 pipeline_layer="landing_area"))
    if name == "audit_coverage_gaps":
        names = set(audit.file_name)
        keys = set(lo.object_key)
        a = lo[~lo.object_key.isin(names)]
        b = audit[(audit.pipeline_layer == "landing_area") & ~audit.file_name.isin(keys)]
        return pd.concat([pd.DataFrame(dict(file_name=a.object_key, gap="not_audited", size_bytes=a.size_bytes)),
                          pd.DataFrame(dict(file_name=b.file_name, gap="no_object", size_bytes=None))])
    if name == "audit_mismatches":
        m = lo.merge(audit, left_on="object_key", right_on="file_name")
        m["object_size"] = m.size_bytes.map(_kb)
        m = m[(m.file_etag != m.etag) | (m.file_size != m.object_size)]
        return pd.DataFrame(dict(file_name=m.file_name, recorded_etag=m.file_etag, object_etag=m.etag,
                                 recorded_size=m.file_size, object_size=m.object_size))
    if name == "notification_gaps":
        allitems = []
        for r in notes.itertuples(index=False):
            o = _obj(r.body)
            recs = o.get("Records") if o else None
            if isinstance(recs, list):
                for it in recs:
                    k = (((it or {}).get("s3") or {}).get("object") or {}).get("key")
                    if k is not None:
                        allitems.append((k, r.message_id))
        notices = pd.DataFrame(allitems, columns=["k", "m"]).groupby("k").m.nunique()
        keys = set(lo.object_key)
        out = [dict(object_key=k, gap="not_notified", notices=0) for k in keys if k not in notices.index]
        out += [dict(object_key=k, gap="no_object", notices=n) for k, n in notices.items() if k not in keys]
        return pd.DataFrame(out)
    if name == "redelivered_notifications":
        out = []
        for mid, g in notes.groupby("message_id"):
            if len(g) < 2:
                continue
            o = _obj(g.body.iloc[0])
            recs = o.get("Records") if o else None
            out.append(dict(message_id=mid, deliveries=len(g), first_received=_naive(g.received_at.min()),
                            last_received=_naive(g.received_at.max()), max_receive_count=g.receive_count.max(),
                            items=len(recs) if isinstance(recs, list) else 0))
        return pd.DataFrame(out)
    if name == "match_staging_object_events":
        ev = pd.read_parquet(f"{base}/bus_events.parquet")
        out = []
        for r in ev.itertuples(index=False):
            d = r.detail
            b = (d or {}).get("bucket") or {}
            if r.source == "aws.s3" and r.detail_type == "Object Created" and b.get("name") == "orders-staging-area":
                out.append(dict(event_id=r.event_id, event_time=_naive(r.event_time), object_key=((d or {}).get("object") or {}).get("key")))
        return pd.DataFrame(out)
    raise KeyError(name)


# ---------------------------------------------------------------- streams and pipelines
