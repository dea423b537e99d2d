"""Plain sequential Python versions of the order-dependent jobs.

Each model reads the tables with DuckDB and applies the requests one at a
time, exactly as the rules describe, so the distributed jobs can be checked
against a brute-force run on small tables.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, getcontext

from tests.oracle import duck

WS = " \t\n\r\x00\x0b"
LEAD_DEC = re.compile(r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))")
LEAD_INT = re.compile(r"^\s*([+-]?[0-9]+)")


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def lead_dec(v, default=Decimal(0)):
    t = text(v)
    m = LEAD_DEC.match(t) if t is not None else None
    return Decimal(m.group(1)) if m else default


def lead_int(v, default=0):
    t = text(v)
    m = LEAD_INT.match(t) if t is not None else None
    return int(m.group(1)) if m else default


def money(d):
    return None if d is None else Decimal(d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def trim(v):
    t = text(v)
    return None if t is None else t.strip(WS)


def blank(v):
    t = trim(v)
    return t is None or t == ""


def requests(base, endpoint):
    """(request_id, received_at, body dict) of valid requests of one endpoint, in order."""
    rows = duck(base).execute(
        "select request_id, received_at, body from api_requests where endpoint = ?"
        " order by request_id", [endpoint]).fetchall()
    out = []
    for rid, at, body in rows:
        try:
            parsed = json.loads(body)
        except (ValueError, TypeError):
            continue
        if isinstance(parsed, dict):
            out.append((rid, at, parsed))
    return out


def payments(base, endpoint):
    con = duck(base)
    paid = defaultdict(Decimal)
    for bill, amt in con.execute("select bill_no, paid_amount from payment_history").fetchall():
        paid[bill] += amt or Decimal(0)
    totals, bad_basis = {}, set()
    if endpoint == "credit/payment":
        for inv, t in con.execute(
                "select invoice_no, total_amount from bill_details"
                " order by invoice_no, created_on, total_amount").fetchall():
            totals.setdefault(inv, t)
    else:
        for inv, fa in con.execute("select invoice_no, final_amount from order_lines").fetchall():
            if fa is None:
                totals.setdefault(inv, Decimal(0))
                continue
            try:
                totals[inv] = totals.get(inv, Decimal(0)) + money(Decimal(fa.strip()))
            except InvalidOperation:
                bad_basis.add(inv)
    remaining = {}
    out = {}
    for rid, _, b in requests(base, endpoint):
        bill = text(b.get("bill_no"))
        amount = money(lead_dec(b.get("amount")))
        if blank(bill) or amount <= 0 or bill in bad_basis:
            out[rid] = (rid, bill, amount, False, None)
            continue
        if bill not in remaining:
            remaining[bill] = totals.get(bill, Decimal(0)) - paid.get(bill, Decimal(0))
        if amount <= remaining[bill]:
            remaining[bill] -= amount
            out[rid] = (rid, bill, amount, True, remaining[bill])
        else:
            out[rid] = (rid, bill, amount, False, remaining[bill])
    return list(out.values())


def transfers(base):
    con = duck(base)
    products = con.execute("select id, product_name from products order by id").fetchall()
    lowest = {}
    for pid, name in products:
        if name is not None:
            lowest.setdefault(name.strip(WS), pid)
    units = defaultdict(list)
    for iid, pid, branch in con.execute(
            "select inventory_id, product_id, to_branch from inventory where status = 'received'"
            " order by inventory_id").fetchall():
        units[(pid, branch)].append(iid)
    taken = defaultdict(int)
    out = []
    for rid, _, b in requests(base, "stock/transfer"):
        name = trim(b.get("product_name"))
        qty = lead_int(b.get("quantity"))
        if lead_int(b.get("user_id")) <= 0 or blank(name) or qty <= 0 or name not in lowest:
            continue
        key = (lowest[name], trim(b.get("from_branch")))
        pool = units.get(key, [])
        if len(pool) - taken[key] < qty:
            continue
        for iid in pool[taken[key]:taken[key] + qty]:
            out.append((iid, rid, trim(b.get("from_branch")), trim(b.get("to_branch")),
                        trim(b.get("vehicle_no")), trim(b.get("invoice_no"))))
        taken[key] += qty
    return out


def approvals(base):
    con = duck(base)
    catalogue = {r[0] for r in con.execute(
        "select lower(trim(product_name)) from products where product_name is not null").fetchall()}
    stock = defaultdict(dict)
    for iid, name, qty in con.execute(
            "select inventory_id, lower(trim(product_name)), product_qty from inventory"
            " where product_name is not null").fetchall():
        stock[name][iid] = qty
    lines = defaultdict(list)
    for inv, name, qty, created, total, final in con.execute(
            "select invoice_no, product_name, quantity, created_on, total_price, final_amount"
            " from order_lines").fetchall():
        lines[inv].append((created, name, qty, total, final))
    for inv in lines:
        lines[inv].sort(key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))
    out = []
    for rid, _, b in requests(base, "order/approve"):
        inv = text(b.get("invoice_no"))
        if blank(inv):
            out.append((rid, inv, False, "bad request"))
            continue
        undo, failed = [], None
        for _, name, qty, _, _ in lines.get(inv, []):
            key = None if name is None else name.strip(" ").lower()
            if not key or key not in catalogue:
                failed = "unknown product"
                break
            rows = stock.get(key)
            if not rows:
                failed = "no stock row"
                break
            iid, have = min(rows.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))
            sold = qty or 0
            if (have or 0) < sold:
                failed = "short stock"
                break
            undo.append((key, iid, have))
            rows[iid] = (have or 0) - sold
        if failed:
            for key, iid, have in reversed(undo):
                stock[key][iid] = have
        out.append((rid, inv, failed is None, failed))
    return out


def customer_adds(base):
    con = duck(base)
    emails = {r[0] for r in con.execute(
        "select lower(email_id) from customers where email_id is not null").fetchall()}
    phones = {r[0] for r in con.execute(
        "select phone from customers where phone is not null").fetchall()}
    out = []
    for rid, _, b in requests(base, "customer/add"):
        email, phone = trim(b.get("email_id")), trim(b.get("phone"))
        ekey = None if blank(email) else email.lower()
        pkey = None if blank(phone) else phone
        if ekey is not None and ekey in emails:
            out.append((rid, False, "email exists"))
        elif pkey is not None and pkey in phones:
            out.append((rid, False, "phone exists"))
        else:
            if ekey is not None:
                emails.add(ekey)
            if pkey is not None:
                phones.add(pkey)
            out.append((rid, True, None))
    return out


def customer_updates(base):
    con = duck(base)
    rows = {cid: (e or "", p or "") for cid, e, p in con.execute(
        "select customer_id, email_id, phone from customers").fetchall()}
    out = []
    for rid, _, b in requests(base, "customer/update"):
        cid = lead_int(b.get("id"))
        email = text(b.get("email_id")) or ""
        phone = text(b.get("phone")) or ""
        if any(e == email and k != cid for k, (e, _) in rows.items()):
            out.append((rid, cid, False, "email exists", False))
        elif any(p == phone and k != cid for k, (_, p) in rows.items()):
            out.append((rid, cid, False, "phone exists", False))
        elif cid in rows:
            rows[cid] = (email, phone)
            out.append((rid, cid, True, None, True))
        else:
            out.append((rid, cid, True, None, False))
    return out


def receipts(base):
    con = duck(base)
    lowest = {}
    for pid, name, price in con.execute(
            "select id, product_name, purchase_price from products order by id").fetchall():
        lowest.setdefault(name, (pid, price))
    q = defaultdict(int)
    v = defaultdict(Decimal)
    for pid, qty, price in con.execute(
            "select product_id, product_qty, purchase_price from inventory").fetchall():
        if qty is not None:
            q[pid] += qty
            if price is not None:
                v[pid] += qty * price
    out = []
    for rid, _, b in requests(base, "stock/receive"):
        name = trim(b.get("product_name"))
        qty = lead_int(b.get("qty"))
        if blank(name) or qty <= 0 or name not in lowest:
            continue
        pid, pprice = lowest[name]
        if b.get("purchase_price") is not None:
            price = money(lead_dec(b.get("purchase_price")))
        else:
            price = money(pprice if pprice is not None else Decimal(0))
        q[pid] += qty
        v[pid] += qty * price
        avg = money(v[pid] / q[pid]) if q[pid] > 0 else Decimal("0.00")
        out.append((rid, pid, qty, price, q[pid], avg))
    return out


def _get(lst, i):
    return lst[i] if isinstance(lst, list) and i < len(lst) else None


def create_orders(base):
    con = duck(base)
    customers = con.execute("select customer_id, lower(trim(customer_name)) from customers"
                            " order by customer_id").fetchall()
    catalogue = [r[0] for r in con.execute(
        "select lower(trim(product_name)) from products where product_name is not null")
        .fetchall()]
    digits = [int(r[0]) for r in con.execute(
        "select invoice_no from order_lines where regexp_full_match(invoice_no, '[0-9]+')")
        .fetchall()]
    next_no = max(digits, default=0)
    out = []
    for rid, _, b in requests(base, "order/create"):
        name = trim(b.get("customer_name"))
        if blank(name):
            continue
        needle = name.lower()
        cid = next((c for c, n in customers if n is not None and needle in n), None)
        names = b.get("product_name")
        if cid is None or not isinstance(names, list) or not names:
            continue
        lines, unknown = [], False
        for i, item in enumerate(names):
            pname, pcode = trim(item), trim(_get(b.get("product_code"), i))
            if blank(pname) or blank(pcode):
                continue
            if not any(pname.lower() in c for c in catalogue if c is not None):
                unknown = True
                break
            q, p = lead_dec(_get(b.get("quantity"), i)), lead_dec(_get(b.get("price"), i))
            g = lead_dec(_get(b.get("gst_percent"), i))
            if q <= 0 or p <= 0:
                continue
            gtype = text(_get(b.get("gst_type"), i))
            base_amt = q * p
            final = base_amt + base_amt * g / 100 if gtype in (None, "Exclusive") else base_amt
            lines.append((i + 1, pname, pcode, money(q), money(p), money(base_amt), money(final),
                          g.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP),
                          (g / 2).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)))
        if unknown:
            continue
        next_no += 1
        branch = text(b.get("to_branch"))
        for ln, pname, pcode, q, p, t, f, g, half in lines:
            out.append((rid, ln, str(next_no), cid, name, "Mumbai" if branch is None else branch,
                        pname, pcode, q, p, t, f, g, half, half))
    return out


def incoming(base):
    con = duck(base)
    users = dict(con.execute("select id, city from staff_users").fetchall())
    lowest = {}
    for pid, name, price in con.execute(
            "select id, product_name, purchase_price from products order by id").fetchall():
        lowest.setdefault(name, (pid, price))
    out = []
    for rid, _, b in requests(base, "stock/incoming"):
        uid = lead_int(b.get("user_id"), None)
        name = text(b.get("product_name"))
        qty = lead_int(b.get("quantity"))
        pid, pprice = lowest.get(name, (None, None))
        if uid is None or uid == 0 or uid not in users:
            reason = "invalid user"
        elif name is None or name == "":
            reason = "product_name missing"
        elif pid is None:
            reason = "product not found"
        elif qty <= 0:
            reason = "invalid quantity"
        else:
            reason = None
        if b.get("purchase_price") is not None:
            price = money(lead_dec(b.get("purchase_price")))
        else:
            price = money(pprice if pprice is not None else Decimal(0))
        out.append((rid, reason is None, reason, pid, qty, price, users.get(uid)))
    return out


def product_imports(base):
    getcontext().prec = 60
    con = duck(base)
    codes = {r[0] for r in con.execute("select product_code from products").fetchall()}
    out = []
    for rid, _, b in requests(base, "product/import"):
        data = b.get("data")
        if not isinstance(data, list):
            continue
        for pos, row in enumerate(data, start=1):
            if not isinstance(row, dict):
                continue
            name, sku = trim(row.get("product") or ""), trim(row.get("sku") or "")
            if name == "":
                continue
            gtype = next((v for v in (row.get("gst"), row.get("gst_type")) if v is not None),
                         "exclusive")
            gtype = text(gtype).strip(" ").lower()
            rate = next((v for v in (row.get("gstPerc"), row.get("gst_perc")) if v is not None),
                        None)
            g = lead_dec(rate)
            price = lead_dec(row.get("price"))
            inclusive = gtype == "inclusive"
            if inclusive and g == -100:
                continue
            if sku in codes:
                continue
            codes.add(sku)
            sale = price / (1 + g / 100) if inclusive else price
            mrp = price if inclusive else price + price * g / 100
            out.append((rid, pos, name, sku, text(row.get("category")), text(row.get("size")),
                        money(mrp), money(sale), gtype[:1].upper() + gtype[1:],
                        g.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
    return out


def branch_saves(base):
    con = duck(base)
    rows = {i: [n, a, p, h] for i, n, a, p, h in con.execute(
        "select id, branch_name, address, address_proof_img, hide from branches").fetchall()}
    next_id = max(rows, default=0)
    for _, _, b in requests(base, "branch/save"):
        if b.get("id") is None:
            if blank(b.get("branch_name")):
                continue
            next_id += 1
            rows[next_id] = [text(b.get("branch_name")), text(b.get("address")),
                             text(b.get("address_proof_img")), "N"]
            continue
        bid = lead_int(b.get("id"), None)
        if bid in rows:
            r = rows[bid]
            r[0], r[1] = text(b.get("branch_name")), text(b.get("address"))
            if not blank(b.get("address_proof_img")):
                r[2] = text(b.get("address_proof_img"))
    return [(i, *r) for i, r in rows.items()]


def product_saves(base):
    con = duck(base)
    rows = {r[0]: list(r[1:]) for r in con.execute(
        "select id, product_name, product_code, category, type, sale_price, gst_type, active"
        " from products").fetchall()}
    next_id = max(rows, default=0)

    def price(v):
        return None if v is None else money(lead_dec(v))

    for _, _, b in requests(base, "product/save"):
        fields = [text(b.get(k)) for k in ("product_name", "product_code", "category", "type")]
        if b.get("id") is None:
            next_id += 1
            act = lead_int(b.get("active"), None)
            rows[next_id] = [f if f is not None else "" for f in fields] + [
                price(b.get("sale_price")) or Decimal("0.00"),
                text(b.get("gst_type")) or "Exclusive", 1 if act is None else act]
            continue
        pid = lead_int(b.get("id"), None)
        if pid in rows:
            rows[pid] = fields + [price(b.get("sale_price")), text(b.get("gst_type")),
                                  lead_int(b.get("active"), None)]
    return [(i, *r) for i, r in rows.items()]


def user_saves(base):
    con = duck(base)
    rows = {r[0]: list(r[1:]) for r in con.execute(
        "select id, fullname, modules, access_branch, reporting_users from staff_users")
        .fetchall()}
    stored = set(rows)
    next_id = max(rows, default=0)

    def joined(v):
        if not isinstance(v, list):
            return ""
        seen = []
        for x in v:
            x = text(x)
            if x not in seen:
                seen.append(x)
        return ",".join("" if x is None else x for x in seen)

    adds = []
    for _, _, b in requests(base, "user/save"):
        uid = lead_int(b.get("id"), None)
        vals = [text(b.get("fullname")), joined(b.get("modules")), joined(b.get("branches")),
                joined(b.get("reporting_users"))]
        if uid in stored:
            rows[uid] = vals
        else:
            adds.append(vals)
    for vals in adds:
        next_id += 1
        rows[next_id] = vals
    return [(i, *r) for i, r in rows.items()]


def master_deletes(base):
    con = duck(base)
    known = {
        "branch": {r[0] for r in con.execute("select id from branches").fetchall()},
        "customer": {r[0] for r in con.execute("select customer_id from customers").fetchall()},
        "product": {r[0] for r in con.execute("select id from products").fetchall()},
        "user": {r[0] for r in con.execute("select id from staff_users").fetchall()},
    }
    out = set()
    for _, _, b in requests(base, "master/delete"):
        entity, mid = text(b.get("entity")), lead_int(b.get("id"), None)
        if entity in known and mid in known[entity]:
            out.add((entity, mid, "hide" if entity in ("branch", "customer") else "delete"))
    return sorted(out)


def order_statuses(base):
    con = duck(base)
    latest = {}
    for _, _, b in requests(base, "order/status"):
        inv, st = text(b.get("invoice_no")), text(b.get("status"))
        if not blank(inv) and not blank(st):
            latest[inv] = st
    return [(inv, name, qty, created, latest.get(inv, status)) for inv, name, qty, created, status
            in con.execute("select invoice_no, product_name, quantity, created_on, status"
                           " from order_lines").fetchall()]


def despatch_documents(base):
    con = duck(base)
    stored = dict(con.execute("select invoice_no, max(image1) from order_lines group by 1")
                  .fetchall())
    image, updated = dict(stored), set()
    for _, _, b in requests(base, "despatch/upload"):
        inv = text(b.get("invoice_no"))
        if inv in stored:
            updated.add(inv)
            if b.get("image1") is not None:
                image[inv] = text(b.get("image1"))
    return [(inv, image[inv], inv in updated) for inv in stored]


def notification_reads(base):
    con = duck(base)
    ids = {lead_int(b.get("inventory_id"), None) for _, _, b in
           requests(base, "notification/read")}
    rows = con.execute("select inventory_id, readable from inventory").fetchall()
    marked = sum(1 for i, r in rows if i in ids and r == 0)
    unread = sum(1 for i, r in rows if i not in ids and r == 0)
    return [(marked, unread)]
