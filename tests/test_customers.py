"""Persons, their deals and win chances, against plain Python over the same tables."""

import math

import pytest

from crmlake.plans import contacts, customers
from crmlake.plans.common import current_contacts, current_deals
from crmlake.sources.tables import read_contact_pages, read_deal_records


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_persons_hold_the_newest_filled_values(spark, request, tables):
    data = request.getfixturevalue(tables)
    current = current_contacts(read_contact_pages(spark, data), drop_archived=True).collect()
    cluster = {r.contact_id: r.cluster_id for r in contacts.contact_identity_clusters(spark, data).collect()}
    people = {}
    for r in current:
        people.setdefault(cluster.get(r.id, r.id), []).append(r)
    got = {r.person_id: r for r in customers.contact_golden_records(spark, data).collect()}
    assert got.keys() == people.keys()
    for person, members in people.items():
        members.sort(key=lambda r: r.id)
        members.sort(key=lambda r: r.updated_at, reverse=True)
        for field in ("firstname", "email", "phone", "company"):
            filled = [r[field] for r in members if r[field] and r[field].strip() and (field != "email" or "@" in r[field])]
            assert got[person][field] == (filled[0] if filled else None)
        assert got[person].contact_ids == sorted(r.id for r in members)
        assert got[person].updated_at == members[0].updated_at

    deals = {r.id: r for r in current_deals(read_deal_records(spark, data), ["dealstage", "amount_value"]).collect()}
    owner = {c: p for p, r in got.items() for c in r.contact_ids}
    owned = {(owner[r.contact_id], r.deal_id) for r in customers.contact_links(read_deal_records(spark, data)).collect() if r.contact_id in owner and r.deal_id in deals}
    table = {r.person_id: r for r in customers.customer_360(spark, data).collect()}
    assert table.keys() == people.keys() and sum(r.deals for r in table.values()) == len(owned)
    for person, r in table.items():
        won = [deals[d].amount_value for p, d in owned if p == person and deals[d].dealstage == "closedwon"] if r.won_deals else []
        assert r.won_deals == len(won) and (r.won_amount or 0) == sum(a for a in won if a is not None)
