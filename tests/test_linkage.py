"""Misspelt emails find their customers; strangers with similar emails don't."""

import random
from datetime import date, timedelta

from clientele.operators.linkage import _forms, link_records, near_emails

CUSTOMER = "customer_id long, email string, country string, signup_date date"
RECORD = CUSTOMER.replace("customer_id", "record_id")


def misspell(r, email):
    i = r.randrange(len(email))
    return email[:i] + r.choice(["", email[i] * 2, "x" if email[i] != "x" else "y"]) + email[i + 1 :]


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or len(b) - len(a) < 2 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_all_near_emails_are_found(spark):
    r = random.Random(3)
    a, b = ({"".join(r.choices("abø", k=r.randrange(0, 6))) for _ in range(150)} for _ in "ab")
    tables = [spark.createDataFrame([(e,) for e in [*s, None]], "email string") for s in (a, b)]
    found = [tuple(x) for x in near_emails(*tables).collect()]
    assert sorted(found) == sorted((x, y) for x in a for y in b if x and y and one_apart(x, y))


def test_misspelt_records_find_their_customer(spark):
    # Made-up customers: numbered mailboxes, so that most misspellings also resemble a stranger's email.
    r = random.Random(5)
    people = [(i, f"ana{i % 400}@shop{i % 3}.test", r.choice(["DK", "SE", "NO"]),
               r.choice([None] + [date(2023, 1, 1) + timedelta(d) for d in range(300)])) for i in range(1, 1500)]
    people += [(5000 + i, "shared@shop.test", "DK", date(2023, 5, 1)) for i in range(50)] + [(6000, None, "DK", None), (6001, "", "FI", None)]
    records = [(i, misspell(r, e), c, d) for i, e, c, d in people if e] + [(7000, None, "DK", None), (7001, "nobody@far.test", "DK", None)]
    rows = link_records(spark.createDataFrame(people, CUSTOMER), spark.createDataFrame(records, RECORD)).collect()
    profile = {i: rest for i, *rest in people}
    right = [x for x in rows if profile.get(x.record_id) == profile[x.customer_id]]
    assert len({x.record_id for x in rows}) == len(rows) and all(0.5 <= x.match_probability <= 1 for x in rows)
    assert len(right) >= 0.95 * len(rows) and len(right) >= 0.9 * 1549, (len(right), len(rows))


def test_nothing_to_link(spark):
    none = spark.createDataFrame([], RECORD)
    assert not link_records(spark.createDataFrame([(1, "a@b.test", "DK", None)], CUSTOMER), none).collect()


def test_forms_of_emails_carry_no_text(spark):
    forms = _forms(spark.createDataFrame([("ab@c.se",)], "email string"), "a")
    assert [kind for _, kind in forms.dtypes] == ["bigint", "bigint"] and forms.count() == 8
