"""Identity merging against a union-find over the same pairs."""

from ordermart.plans import identities
from ordermart.sources.tables import read_order_docs
from tests.docs import doc, to_df
from tests.helpers import data_dir


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for c, e in pairs:
        find(c)
        if e is not None:
            by_email.setdefault(e, []).append(c)
    for cs in by_email.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def cust(i, email):
    return {"id": i, "firstName": None, "lastName": None, "gender": None, "email": email, "birthDate": None,
            "address": None, "company": None, "password": None, "ssn": None, "bank": None}


def test_chain_of_shared_addresses(spark):
    # Made-up addresses: 5-4 share one (after trimming, case and +suffix), 4-3 another, 9 stands alone.
    docs = [doc(1, cust(5, "a.b+3@example.com"), [], 1), doc(2, cust(4, " A.B@example.com"), [], 2),
            doc(3, cust(4, "x@example.com"), [], 3), doc(4, cust(3, "x+1@example.com"), [], 4),
            doc(5, cust(9, "solo@example.com"), [], 5), doc(6, cust(None, "x@example.com"), [], 6),
            doc(7, cust(8, None), [], 7)]
    got = {r[0]: (r[1], r[2]) for r in identities.merge_identities(to_df(spark, docs)).collect()}
    assert got == {5: (3, 3), 4: (3, 3), 3: (3, 3), 9: (9, 1), 8: (8, 1)}


def test_matches_union_find_on_landing_folder(spark):
    docs = read_order_docs(spark, data_dir("sf0.01"))
    pairs = [(r[0], r[1]) for r in docs.select("customer.id", identities.normalize_email(
        docs["customer.email"])).where("id IS NOT NULL").collect()]
    want = union_find(pairs)
    got = {r[0]: (r[1], r[2]) for r in identities.merge_identities(docs).collect()}
    assert got == want
