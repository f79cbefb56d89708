"""Jobs that search data for something, against plain versions that try everything."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from stratum.operators import discovery
from stratum.operators.spelling import correct_spelling, count_spellings, misspellings
from stratum.plans.food_activity import active_customers, daily_visits, store_visits, stored_visits
from stratum.plans.movie_shifts import rating_shifts
from tests.conftest import rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def slow_misspellings(values):
    forms, spellings = Counter(), defaultdict(Counter)
    for v in values:
        if v not in (None, "", "NULL", "null") and v.strip(" "):
            forms[v.strip(" ").lower()] += 1
            spellings[v.strip(" ").lower()][v.strip(" ")] += 1
    fix = {}
    for a, n in forms.items():
        near = [(edits(a, b), -m, b) for b, m in forms.items()
                if m >= 5 * n and edits(a, b) <= (1 if min(len(a), len(b)) < 8 else 2)]
        if near:
            fix[a] = min(near)[2]
    found = []
    for a in fix:
        b = fix[a]
        while b in fix:
            b = fix[b]
        found.append(("city", a, min(spellings[b].items(), key=lambda x: (-x[1], x[0]))[0], forms[a]))
    return sorted(found)


def test_misspellings_equal_all_comparisons(spark):
    draw = random.Random(5)
    values = [None, "NULL", " ", "Agra", "x", "y", "y", "y", "y", "y", "é"] + ["confirmed"] * 150 + ["Confirmed "] * 160
    values += ["confirmeed"] * 30 + ["confirmeeed"] * 5 + ["confirmeeedd", "CONFIRMEEEEED"]     # a chain of corrections
    for base, n in (("Hyderabad", 60), ("Pune", 40), ("Mumbai", 30), ("Nagpur 𝒳yz", 30), ("ab", 20), ("seventh", 25),
                    ("eighteen", 25)):
        values += [base] * n
        for _ in range(25):
            word = list(base)
            for _ in range(draw.randint(1, 3)):
                at = draw.randrange(len(word) + 1)
                word[at:at + draw.randint(0, 1)] = draw.choice(["", "e", "𝒳", "n"])
            values.append("".join(word))
    df = spark.createDataFrame([(v,) for v in values], "city string")
    repairs = misspellings(count_spellings(df, ["city"]))
    expected = slow_misspellings(values)
    assert rows(repairs) == expected and len(expected) > 50
    fixes = {form: to for _, form, to, _ in expected}
    assert Counter(r.city for r in correct_spelling(df, repairs, ["city"]).collect()) == Counter(
        v if v is None else fixes.get(v.strip(" ").lower(), v) for v in values)
    assert misspellings(count_spellings(df.limit(0), ["city"])).count() == 0


def test_rating_shifts_equal_all_splits(spark):
    draw = random.Random(7)
    ratings = [(draw.randrange(5), draw.randrange(9) / 2, draw.randrange(40) * 20_000 - 90_000) for _ in range(400)]
    ratings += [(9, 1.0, 5), (9, 5.0, 5), (8, 1.0, 1), (8, math.nan, 2), (8, None, 3), (8, math.inf, 4)]  # one moment only
    found = {r.movie_id: r for r in rating_shifts(
        spark.createDataFrame(ratings, "movieId long, rating double, timestamp long")).collect()}
    assert set(found) == set(range(5))
    for movie, r in found.items():
        mine = [(t, x) for m, x, t in ratings if m == movie]
        shifts = {}
        for at in sorted({t for t, _ in mine})[1:]:
            a, b = [x for t, x in mine if t < at], [x for t, x in mine if t >= at]
            means = sum(a) / len(a), sum(b) / len(b)
            shifts[at] = (len(a) * len(b) / len(mine) * (means[0] - means[1]) ** 2, len(a), means[0], len(b), means[1])
        at = int(r.changed_at.timestamp())
        assert r.shift == pytest.approx(max(shifts.values())[0])
        assert (r.shift, *r[2:6]) == pytest.approx(shifts[at])


@pytest.fixture(scope="module")
def visits(spark):
    draw, start = random.Random(3), dt.datetime(2024, 1, 1, 23)
    orders = [(f"c{draw.randrange(12)}", draw.choice([1, 2, 3, None]), start + dt.timedelta(days=draw.randrange(90)))
              for _ in range(120)] + [(None, 1, start), ("c1", 1, None), ("c1", None, start + dt.timedelta(days=200))]
    places = [(1, 10), (2, 10)]           # restaurant 3 has no known location
    return orders, dict(places), daily_visits(
        spark.createDataFrame(orders, "customer_uid_fk string, restaurant_id_fk long, ordered_at timestamp_ntz"),
        spark.createDataFrame(places, "restaurant_id long, location_id_fk long"))


def test_active_customers_equal_a_count_of_every_period(visits):
    orders, places, found = visits
    placed = [(who, place, at.date()) for who, place, at in orders if who and at]
    expected = []
    for level, area in {("all", None)} | {("restaurant", p) for _, p, _ in placed if p} | {("location", 10)}:
        mine = [(who, day) for who, p, day in placed
                if level == "all" or area == (p if level == "restaurant" else places.get(p))]
        for n in range(201):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=n)
            counts = [len({who for who, d in mine if 0 <= (day - d).days < length}) for length in (1, 7, 30)]
            if counts[2]:
                expected.append((level, area, day, *counts))
    columns = ["level", "area_id", "day", "customers_1d", "customers_7d", "customers_30d"]
    assert Counter(map(tuple, active_customers(found).select(columns).collect())) == Counter(expected)


def test_a_new_day_needs_only_the_stored_days(spark, visits, tmp_path):
    found, path, day = visits[2], str(tmp_path / "visits"), dt.date(2024, 3, 1)
    store_visits(found.where(found.day < day), path)
    for _ in range(2):                    # the second load repeats the first
        store_visits(found.where(found.day >= day), path)
    after = active_customers(found).where(f"day >= '{day}'")
    assert rows(active_customers(stored_visits(spark, path), since=day), after.columns) == rows(after)


@pytest.mark.parametrize("first_rows", [20_000, 10])
def test_keys_and_references_equal_a_search_of_all_sets(spark, monkeypatch, first_rows):
    monkeypatch.setattr(discovery, "FIRST_ROWS", first_rows)
    draw = random.Random(1)
    made = {"a": [(i, i % 4, i // 4 % 3, draw.randrange(3), None if i == 7 else i) for i in range(40)],
            "b": [(i, 2 * i, draw.randrange(2), i % 5, i if i % 4 else None) for i in range(20)],
            "empty": [], "same": [(1, 1, 1, 1, 1)] * 2}
    names = ["c0", "c1", "c2", "c3", "c4"]
    tables = {k: spark.createDataFrame(v, ", ".join(f"{c} long" for c in names)) for k, v in made.items()}
    expected, single = [], []
    for table, data in made.items():
        keys = []
        for group in (g for n in (1, 2, 3) for g in combinations(range(5), n)):
            values = {tuple(r[c] for c in group) for r in data}
            if data and len(values) == len(data) and not any(None in v for v in values) and not any(
                    set(k) <= set(group) for k in keys):
                keys.append(group)
                expected.append(("key", table, ",".join(names[c] for c in group), None, None, 1.0))
        single += [(table, k[0], {r[k[0]] for r in data}) for k in keys if len(k) == 1]
    for table, data in made.items():
        for c in range(5):
            values = [r[c] for r in data if r[c] is not None]
            for parent, key, held in single:
                if values and parent != table and (share := sum(v in held for v in values) / len(values)) >= 0.95:
                    expected.append(("reference", table, names[c], parent, names[key], share))
    columns = ["kind", "hub", "column_names", "parent_hub", "parent_column", "matched_share"]
    assert Counter(map(tuple, discovery.describe_keys(tables).select(columns).collect())) == Counter(expected)
    assert any(e[0] == "reference" for e in expected)


def test_only_likely_keys_are_searched_in_all_rows(spark, monkeypatch):
    """Values that repeat far apart are found in a part of them."""
    monkeypatch.setattr(discovery, "FIRST_ROWS", 10)
    search, searched = discovery._repeated, []
    monkeypatch.setattr(discovery, "_repeated", lambda tables, sets, parts: (
        searched.append((parts, sets)) or search(tables, sets, parts)))
    table = spark.range(4000).selectExpr("id", "id % 2000 AS twice")
    assert discovery.find_keys({"t": table}, largest=1) == {"t": [("id",)]}
    assert searched[-1] == (1, [("t", ("id",))])
