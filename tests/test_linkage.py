"""Persons entered twice: made-up typing errors must be found."""

from pyspark.sql import functions as F

from crmlake.operators import linkage
from crmlake.plans.customers import contact_golden_records, matching_people
from crmlake.session import written

FIELDS = ["firstname", "lastname", "email", "phone", "company"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_copies_with_typing_errors_are_paired(spark, sf001):
    people = written(contact_golden_records(spark, sf001), "test_people")
    filled = people.where(" AND ".join(f"length(trim({f})) > 0" for f in FIELDS))
    some = filled.orderBy(F.xxhash64("person_id")).limit(max(people.count() // 100, 1))
    # Made-up errors: another letter in the email, another digit in the phone number.
    wrong = some.withColumns(
        {
            "person_id": F.concat(F.lit("copy-"), "person_id"),
            "email": F.regexp_replace("email", "^(.)[a-z]", "$1q"),
            "phone": F.concat(F.expr("left(phone, length(phone) - 1)"), F.pmod(F.expr("int(right(phone, 1))") + 1, F.lit(10)).cast("string")),
        }
    )
    everyone = written(people.unionByName(wrong), "test_people")
    found = matching_people(everyone).collect()
    pairs = {(r.person_a, r.person_b) for r in found}
    assert len(pairs) == len(found)
    assert all(r.person_a < r.person_b and 0.5 < r.match_probability <= 1 for r in found)
    planted = {(r.person_id.removeprefix("copy-"), r.person_id) for r in wrong.select("person_id").collect()}
    assert len(planted & pairs) >= 0.95 * len(planted)
    values = {r.person_id: [(r[f] or "").strip().lower() for f in FIELDS] for r in everyone.collect()}
    for a, b in pairs:
        both = [(x, y) for x, y in zip(values[a], values[b]) if x and y]
        assert sum(2 * edits(x, y) > max(len(x), len(y)) for x, y in both) < 3


def test_no_people_and_people_without_fields(spark):
    schema = "person_id string, " + ", ".join(f"{f} string" for f in FIELDS)
    rows = [("1", None, None, None, None, None), ("2", "", " ", None, None, None), ("3", "A", None, None, None, None)]
    assert matching_people(spark.createDataFrame(rows, schema)).collect() == []
    assert matching_people(spark.createDataFrame([], schema)).collect() == []


def test_crowded_groups_still_find_close_records(spark, monkeypatch):
    monkeypatch.setattr(linkage, "GROUP", 5)
    rows = [(f"{i:03}", "ann", "lee", f"u{i * 7919 % 1000:03}@acme.example", f"555{i * 104729 % 100000:05}", "acme") for i in range(60)]
    rows.append(("copy", *rows[9][1:3], rows[9][3].replace("u", "v"), rows[9][4][:-1] + "x", "acme"))
    people = spark.createDataFrame(rows, "id string, " + ", ".join(f"{f} string" for f in FIELDS))
    described = linkage._described(people, FIELDS, ["email", "phone"])
    assert ("009", "copy") in {tuple(r) for r in linkage._candidates(described).collect()}
