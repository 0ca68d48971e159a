"""Supply contract, signatory and letter jobs against plain loops over the same tables."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from gridbook.plans import contracts, correspondence

TODAY = dt.date(2025, 1, 9)
DAY = dt.timedelta(days=1)


class Rows:
    """Tables as lists of rows, and lookups by key; repeated orders count once."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        if name == "ord_accounts":
            rows = list({r["ord_account_id"]: r for r in rows}.values())
        setattr(self, name, rows)
        return rows

    def by(self, name, key):
        return {r[key]: r for r in getattr(self, name)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, data_root):
    return Rows(f"{data_root}/{request.param}")


def same(df, expected):
    """The rows of ``df`` are the expected tuples."""
    found = Counter(tuple(r) for r in df.collect())
    expected = Counter(expected)
    assert found == expected, (list((found - expected).elements())[:4], list((expected - found).elements())[:4])
    assert expected


def blank(v):
    return v is None or not v.strip(" ")


def email(v):
    return None if blank(v) else v.strip(" ").lower()


def history(t):
    """{(account, contract): [start, end]} by replaying the orders."""
    terms, found = t.by("contracts", "contract_id"), {}
    for o in sorted(t.ord_accounts, key=lambda o: o["ord_account_id"]):
        if o["status"] == "SENT_ESCO" and o["account_id"] is not None and o["contract_id"] in terms and o["sale_type"] != "GREEN_UPGRADE":
            account, contract = o["account_id"], o["contract_id"]
            start = terms[contract]["start_date"] or TODAY
            for (a, c), period in found.items():
                if a == account and c != contract and period[1] is None:
                    period[1] = max(start - DAY, period[0])
            found.setdefault((account, contract), [start, None])[1] = None
    return found


def test_contract_history(spark, t):
    found = history(t)
    same(contracts.contract_history_rollover(spark, t.folder), [(*key, *period) for key, period in found.items()])
    assert all(n == 1 for n in Counter(a for (a, _), p in found.items() if p[1] is None).values())


def test_account_green_backfill(spark, t, tmp_path):
    green = {o["contract_id"] for o in t.ord_accounts if o["sale_type"] == "GREEN_NEW"}
    current = {a for (a, c), (start, end) in history(t).items() if c in green and start < TODAY and (end is None or end > TODAY)}
    market = lambda a: (a["esco_code"], a["utility_code"], a["commodity"])
    rates = defaultdict(Counter)
    for a in t.accounts:
        if a["green_rate_code"] is not None:
            rates[market(a)][a["green_rate_code"]] += 1
    best = {m: min(c, key=lambda r: (-c[r], r)) for m, c in rates.items()}
    expected = {a["account_id"]: best[market(a)] for a in t.accounts if a["green_rate_code"] is None and a["account_id"] in current and market(a) in best}
    same(contracts.account_green_backfill(spark, t.folder), expected.items())
    contracts.write_account_green_backfill(spark, t.folder, str(tmp_path))
    same(spark.read.parquet(f"{tmp_path}/accounts.parquet").select("account_id", "green_rate_code"),
         [(a["account_id"], a["green_rate_code"] or expected.get(a["account_id"])) for a in t.accounts])


def test_contract_amendments(spark, t, tmp_path):
    terms, accounts, linked = t.by("contracts", "contract_id"), t.by("accounts", "account_id"), history(t)
    expected = {}
    for o in t.ord_accounts:
        k, a = terms.get(o["contract_id"]), accounts.get(o["account_id"])
        if o["bank_type"] is None or o["status"] in ("NEW", "SEND_CUST", "SEND_ESCO") or not k or not a or k["status"] not in ("PENDING", "ACTIVE"):
            continue
        if any(k[c] is None for c in ("signed_date", "start_date", "bank_account", "account_num", "facility")) or not (k["personal_tax_num"] or k["business_tax_num"]):
            continue
        pair = (a["account_id"], k["contract_id"])
        if k["account_change_flag"] and a["status"] in ("ACTIVE", "ENROLL_SENT"):
            continue
        if pair not in linked or k["bank_change_flag"] or k["account_change_flag"]:
            status = "RESENT_ESCO" if a["status"] == "ENROLL_REJECTED" else a["status"]
            expected[pair] = (k["bank_change_flag"], k["account_change_flag"], pair not in linked, status)
    same(contracts.contract_amendments(spark, t.folder), [(*pair, *v) for pair, v in expected.items()])

    contracts.write_contract_amendments(spark, t.folder, str(tmp_path))
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}.parquet")
    requests = read("mandate_requests").collect()
    assert Counter(r.signatory_email for r in requests) == Counter(terms[c]["contract_email"] for (_, c), v in expected.items() if v[0])
    assert len({r.request_id for r in requests}) == len(requests)
    new_data = {}
    for (a, c), v in sorted(expected.items()):
        if v[1]:
            new_data[a] = terms[c]
    status = {a: v[3] for (a, _), v in expected.items()}
    same(read("accounts").select("account_id", "account_num", "facility", "status", "personal_tax_num"),
         [(i, new_data.get(i, a)["account_num"], new_data.get(i, a)["facility"], status.get(i, a["status"]), new_data.get(i, {}).get("personal_tax_num"))
          for i, a in accounts.items()])
    applied = {c for (_, c), v in expected.items() if v[0] or v[1]}
    same(read("contracts").select("contract_id", "bank_change_flag", "account_change_flag"),
         [(i, k["bank_change_flag"] and i not in applied, k["account_change_flag"] and i not in applied) for i, k in terms.items()])
    periods = defaultdict(dict)
    for (a, c), period in linked.items():
        periods[a][c] = list(period)
    for (a, c), v in sorted(expected.items()):
        if v[2]:
            for period in periods[a].values():
                period[1] = period[1] or max(TODAY - DAY, period[0])
            periods[a][c] = [max((p[1] for p in periods[a].values()), default=TODAY - DAY) + DAY, None]
    same(read("contract_history"), [(a, c, *p) for a, found in periods.items() for c, p in found.items()])


def test_intake_contract_requests(spark, t, tmp_path):
    terms, known = t.by("contracts", "contract_id"), t.by("ord_customers", "ord_cust_id")
    addressee = {}
    for c in sorted(t.ord_contacts, key=lambda c: -c["ord_contact_id"]):
        if c["contact_type"] == "WL":
            addressee[c["ord_cust_id"]] = c["email1"] if c["email1"] is not None else c["email2"]
    products = defaultdict(list)
    for s in t.market_settings:
        if s["active_flag"]:
            products[s["esco_code"], s["utility_code"]].append(s["setting_id"])
    expected = {}
    for o in t.ord_accounts:
        if o["status"] != "NEW" or (o["contract_id"] in terms and terms[o["contract_id"]]["end_date"] is None):
            continue
        mail, product = addressee.get(o["ord_cust_id"]), products.get((o["esco_code"], o["utility_code"]))
        outcome = "FAILED_INSERT" if o["ord_cust_id"] not in known else "REJECTED" if blank(mail) else "CREATED" if product else "FAILED_INSERT"
        expected[o["ord_account_id"]] = (outcome, mail, min(product)) if outcome == "CREATED" else (outcome, None, None)
    same(contracts.intake_contract_requests(spark, t.folder), [(i, *v) for i, v in expected.items()])

    contracts.write_intake_contract_requests(spark, t.folder, str(tmp_path))
    new = {r.contract_id: r for r in spark.read.parquet(f"{tmp_path}/contracts_new.parquet").collect()}
    created = [i for i, v in expected.items() if v[0] == "CREATED"]
    assert len(new) == len(created) and not set(new) & set(terms) and {r.status for r in new.values()} == {"NEW"}
    orders = {r.ord_account_id: r.contract_id for r in spark.read.parquet(f"{tmp_path}/ord_accounts.parquet").collect()}
    before = t.by("ord_accounts", "ord_account_id")
    assert all(new[orders[i]].account_num == before[i]["account_num"] for i in created) and len({orders[i] for i in created}) == len(created)
    assert all(orders[i] == o["contract_id"] for i, o in before.items() if i not in created)
    rejects = spark.read.parquet(f"{tmp_path}/contract_rejects.parquet").collect()
    assert {r.ord_account_id for r in rejects} == set(expected) - set(created) and all(r.reason for r in rejects)


def test_contact_recover(spark, t, tmp_path):
    terms, owners = t.by("contracts", "contract_id"), t.by("ord_customers", "ord_cust_id")
    considered = [c for c in t.ord_contacts if owners.get(c["ord_cust_id"], {}).get("cust_id") is not None]
    mails = lambda c: {email(c["email1"]), email(c["email2"])} - {None}
    known = set().union(*[mails(c) for c in considered if c["processed_ts"] is not None])
    wanted = {email(terms[m["contract_id"]]["contract_email"] if m["contract_id"] in terms else m["signatory_email"]) for m in t.bank_contract} - known - {None}
    expected = {c["ord_contact_id"]: owners[c["ord_cust_id"]]["cust_id"] for c in considered if c["processed_ts"] is None and mails(c) & wanted}
    same(contracts.contact_recover(spark, t.folder), [(i, cust, "OTHER") for i, cust in expected.items()])
    contracts.write_contact_recover(spark, t.folder, str(tmp_path))
    signers = {r.ord_contact_id for r in spark.read.parquet(f"{tmp_path}/signatories.parquet").collect()}
    assert signers & set(expected) and signers <= set(expected) | {c["ord_contact_id"] for c in considered if c["processed_ts"] is not None}


def tax_numbers(t):
    """cust_id and contract_id to (number, source)."""
    number = lambda v: None if blank(v) else v.strip(" ").upper()
    accounts, terms = t.by("accounts", "account_id"), t.by("contracts", "contract_id")
    on_contract = {(o["contract_id"], accounts[o["account_id"]]["cust_id"]) for o in t.ord_accounts if o["account_id"] in accounts}
    own = {}
    for c in sorted(t.ord_customers, key=lambda c: -c["ord_cust_id"]):
        if number(c["personal_tax_num"]):
            own[c["cust_id"]] = number(c["personal_tax_num"])

    def derive(cust, contract):
        first = number(terms[contract]["personal_tax_num"]) if contract in terms and (contract, cust) in on_contract else None
        return (first, "CONTRACT") if first else (own[cust], "CUSTOMER") if cust in own else (None, None)

    return derive


def test_signatory_tax_backfill(spark, t, tmp_path):
    derive = tax_numbers(t)
    expected = []
    for m in t.bank_contract:
        number, source = derive(m["cust_id"], m["contract_id"])
        stored = m["signatory_personal_tax_num"]
        expected.append((m["bank_contract_id"], number, source, number if blank(stored) else stored))
    same(contracts.signatory_tax_backfill(spark, t.folder), expected)
    contracts.write_signatory_tax_backfill(spark, t.folder, str(tmp_path))
    same(spark.read.parquet(f"{tmp_path}/bank_contract.parquet").select("bank_contract_id", "signatory_personal_tax_num"), [(e[0], e[3]) for e in expected])


def test_mandate_migration(spark, t, tmp_path):
    derive, owners = tax_numbers(t), t.by("ord_customers", "ord_cust_id")
    ends = {}
    for (_, c), (_, end) in history(t).items():
        if end:
            ends[c] = max(end, ends.get(c, end))
    signers = defaultdict(dict)
    for c in t.ord_contacts:
        cust = owners.get(c["ord_cust_id"], {}).get("cust_id")
        for mail in {c["email1"], c["email2"]} - {None}:
            mail = mail.strip(" ").lower()
            for key in [(0, cust)] * (c["contact_type"] == "WL") + [(1, cust)]:
                if cust is not None:
                    signers[mail][key] = min(c["ord_contact_id"], signers[mail].get(key, c["ord_contact_id"]))
            signers[mail][2] = min(c["ord_contact_id"], signers[mail].get(2, c["ord_contact_id"]))
    by_key = defaultdict(list)
    for k in t.contracts:
        if not blank(k["document_key"]):
            by_key[k["document_key"]].append(k)
    expected = []
    for b in t.banks:
        for k in by_key.get(b["document_key"], []) if b["cust_id"] is not None else []:
            found = signers.get(k["contract_email"].strip(" ").lower(), {})
            signer = found.get((0, b["cust_id"]), found.get((1, b["cust_id"]), found.get(2)))
            expected.append((b["bank_id"], k["contract_id"], b["cust_id"], "ACTIVE" if b["status"] == "ACTIVE" else "INACTIVE", ends.get(k["contract_id"]),
                             signer, derive(b["cust_id"], k["contract_id"])[0]))
    same(contracts.mandate_migration_run(spark, t.folder), expected)
    contracts.write_mandate_migration_run(spark, t.folder, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/mandates_without_signatory.parquet").count() == sum(e[5] is None for e in expected)


# --- letters ---------------------------------------------------------------------------

def phone(facility, c):
    second = (c["phone2"], c["phone2_ext"]) if c["phone2"] is not None else (c["cell_phone"], None)
    return second if facility == "RESI" else ((c["phone1"], c["phone1_ext"]) if c["phone1"] is not None else second) if facility == "COMM" else (None, None)


def addressees(t):
    found = defaultdict(list)
    for c in t.ord_contacts:
        if c["contact_type"] == "WL":
            found[c["ord_cust_id"]].append(c)
    return found


NOBODY = dict.fromkeys(("ord_contact_id", "title", "first_name", "last_name", "email1", "phone1", "phone1_ext", "phone2", "phone2_ext", "cell_phone"))


def link(letter, key):
    return letter["template_url"] + key if letter["template_url"] is not None and key is not None else None


def order_cust_fields(t):
    customers, people = t.by("ord_customers", "ord_cust_id"), addressees(t)
    for x in t.letters:
        c = customers.get(x["ord_cust_id"])
        if x["queue"] == "ORD_CUST" and x["status"] == "PENDING" and c:
            for p in people.get(x["ord_cust_id"]) or [NOBODY]:
                yield (x["letter_id"], p["ord_contact_id"], *[c[f] for f in ("cust_name", "birth_date", "address", "city", "zip", "esco_code")],
                       *[p[f] for f in ("title", "first_name", "last_name", "email1")], *phone(x["cust_facility"], p), link(x, x["web_reg_key"]))


def order_account_fields(t):
    customers, people, orders = t.by("ord_customers", "ord_cust_id"), addressees(t), t.by("ord_accounts", "ord_account_id")
    terms, parents = t.by("contracts", "contract_id"), {x["letter_id"]: x for x in t.letters if x["queue"] == "ORD_CUST"}
    for x in t.letters:
        o = orders.get(x["ord_account_id"])
        if x["queue"] == "ORD_ACCOUNT" and x["status"] == "PENDING" and o:
            k, parent = terms.get(x["contract_id"], {}), parents.get(x["parent_letter_id"], {})
            cust = parent.get("ord_cust_id")
            for p in people.get(cust) or [NOBODY]:
                yield (x["letter_id"], p["ord_contact_id"], *[o[f] if k.get(f) is None else k[f] for f in ("account_num", "bank_account", "commodity", "facility")],
                       k.get("proposed_flow_date"), o["meter_num"], o["gas_use_type"], o["tax_rate"], customers.get(cust, {}).get("cust_name"),
                       p["first_name"], p["last_name"], p["email1"], *phone(parent.get("cust_facility"), p), link(x, parent.get("web_reg_key")))


def test_merge_fields(spark, t, tmp_path):
    order_cust, order_account = list(order_cust_fields(t)), list(order_account_fields(t))
    same(correspondence.merge_fields_order_cust(spark, t.folder), order_cust)
    same(correspondence.merge_fields_order_account(spark, t.folder), order_account)
    first, people, mandates = {}, defaultdict(list), t.by("bank_contract", "bank_contract_id")
    for c in sorted(t.ord_customers, key=lambda c: c["ord_cust_id"]):
        if c["cust_id"] is not None:
            first.setdefault(c["cust_id"], c)
            people[c["cust_id"]] += addressees_of(t).get(c["ord_cust_id"], [])
    cust = [(x["letter_id"], p["ord_contact_id"], "CUST", first[x["cust_id"]]["cust_name"], mandates.get(x["bank_contract_id"], {}).get("bank_account"),
             dt.date(2025, 1, 12), p["phone1"], link(x, x["web_reg_key"]))
            for x in t.letters if x["queue"] == "CUST" and x["status"] == "PENDING" and x["cust_id"] in first for p in people[x["cust_id"]] or [NOBODY]]
    correspondence.write_merge_field_feed(spark, t.folder, str(tmp_path))
    feed = spark.read.parquet(f"{tmp_path}/merge_fields.parquet")
    assert feed.count() == len(order_cust) + len(order_account) + len(cust)
    same(feed.where("queue = 'CUST'").select("letter_id", "ord_contact_id", "queue", "cust_name", "bank_account", "due_date", "phone1", "url"), cust)


def addressees_of(t):
    if "people" not in vars(t):
        t.people = addressees(t)
    return t.people


def test_outbox(spark, t):
    accounts, numbers = t.by("accounts", "account_id"), defaultdict(set)
    for x in t.account_bank_contract:
        numbers[x["bank_contract_id"]] |= {accounts[x["account_id"]]["account_num"]} if x["account_id"] in accounts else set()
    orders, behind = t.by("ord_accounts", "ord_account_id"), defaultdict(list)
    for c in t.ord_customers:
        behind["CUST", c["cust_id"]].append(c["ord_cust_id"])
        behind["ORD_CUST", c["ord_cust_id"]].append(c["ord_cust_id"])
    for o in orders.values():
        behind["ORD_ACCOUNT", o["ord_account_id"]].append(o["ord_cust_id"])
    expected = []
    for x in t.letters:
        kind = x["queue"].lower()
        entity = x.get(f"{kind}_id")
        if x["status"] != "HTML_CREATED" or entity is None or (x["queue"], entity) not in behind:
            continue
        people = [p for c in behind[x["queue"], entity] for p in addressees_of(t).get(c, [])]
        covered = ", ".join(sorted(numbers[x["bank_contract_id"]])) if x["queue"] == "CUST" and x["bank_contract_id"] in numbers else None
        expected += [(x["letter_id"], p["ord_contact_id"], x["queue"], entity, f"{kind}_send.{x['letter_id']}.{kind}.{entity}.pdf", p["first_name"],
                      p["last_name"], covered or None) for p in people or [NOBODY]]
    same(correspondence.outbox(spark, t.folder), expected)


def accepted(t):
    """The answers that end a letter's waiting, in order."""
    waiting = {(x["letter_id"], x["queue"]): x for x in t.letters if x["status"] == "PDF_CREATED" or (x["status"] == "HTML_CREATED" and not x["create_pdf_flag"])}
    for r in sorted(t.letter_results, key=lambda r: r["letter_result_id"]):
        letter = waiting.pop((r["letter_id"], r["queue"]), None)
        if letter:
            yield r, letter


def test_renderer_answers(spark, t, tmp_path):
    answers = {r["letter_result_id"]: (r, x) for r, x in accepted(t)}
    found = {r.letter_result_id: r for r in correspondence.document_results(spark, t.folder).collect()}
    assert set(found) == {r["letter_result_id"] for r in t.letter_results}
    assert {i for i, r in found.items() if r.refused is None} == set(answers)
    assert all(found[i].new_status == ("DOCUMENT_FAILED" if r["error"] else "DOCUMENT_CREATED") for i, (r, _) in answers.items())
    correspondence.write_document_results(spark, t.folder, str(tmp_path))
    news = {x["letter_id"]: (None if blank(r["document_key"]) else r["document_key"], found[i].new_status) for i, (r, x) in answers.items()}
    same(spark.read.parquet(f"{tmp_path}/letters.parquet").select("letter_id", "document_key", "status"),
         [(x["letter_id"], *news.get(x["letter_id"], (x["document_key"], x["status"]))) for x in t.letters])


def test_document_keys(spark, t, tmp_path):
    tables = {"CUST": ("MANDATE", "bank_contract_id", t.by("bank_contract", "bank_contract_id")), "ORD_ACCOUNT": ("CONTRACT", "contract_id", t.by("contracts", "contract_id"))}
    expected = {}
    for r, x in accepted(t):
        if x["queue"] in tables:
            name, column, rows = tables[x["queue"]]
            if x[column] in rows:
                expected[name, x[column]] = (None if blank(r["document_key"]) else r["document_key"], r["letter_result_id"])
    same(correspondence.document_key_propagate(spark, t.folder), [(*k, *v) for k, v in expected.items()])
    correspondence.write_document_key_propagate(spark, t.folder, str(tmp_path))
    for table, (name, column, rows) in zip(("bank_contract", "contracts"), tables.values(), strict=True):
        same(spark.read.parquet(f"{tmp_path}/{table}.parquet").select(column, "document_key"),
             [(i, expected.get((name, i), (r["document_key"],))[0]) for i, r in rows.items()])


def test_correspondence_run(spark, t):
    steps = Counter(r.record for r in correspondence.correspondence_run(spark, t.folder).collect())
    assert steps["ANSWER"] == len(t.letter_results)
    assert 0 < steps["BATCH_EMAIL"] <= min(50, steps["OUTBOX"]) and steps["BATCH_TEXT"] == 0
    assert [r.send_id for r in correspondence.outbox_batch(spark, t.folder).collect()]
