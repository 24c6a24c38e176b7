"""Connected rows and series of incidents, against a plain search on made-up rows."""

import random

from blotter.operators.components import connected
from blotter.plans import series as series_plan
from blotter.plans.patterns import located
from blotter.plans.series import series
from blotter.session import materialize
from incidents import incidents


def roots(links):
    """The smallest end that each end is connected to, found by plain search."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_chains_stars_and_rings_are_connected(spark):
    chain = [(i, i + 1) for i in random.Random(1).sample(range(60), 55)]
    links = chain + [(200, i) for i in range(201, 240)] + [(301, 300), (302, 301), (300, 302), (300, 302)] + [(400, 400)]
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.member for r in found})
    assert {r.member: r.root for r in found} == roots([link for link in links if link[0] != link[1]])
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_series_link_close_incidents_with_two_methods_in_common(spark):
    draw = random.Random(7)
    rows = [{
        "dr_no": i, "crm_cd": draw.choice((510, 330)), "date_occ": f"{draw.randint(1, 12):02d}/{draw.randint(1, 28):02d}/2020 12:00:00 AM",
        "lat": draw.randint(-400, 400) / 10_000 + 0.00001, "lon": draw.randint(-150, 150) / 10_000,
        "mocodes": draw.choice((None, "", "0100", " ".join(draw.sample(["0100", "0200", "0300", "0400", "0500"], 3)))),
    } for i in range(400)]
    rows += [{**rows[0], "dr_no": 1000 + i, "mocodes": "1 2 2"} for i in range(50)]  # a crowded place
    placed = located(incidents(spark, rows))
    known = [(r.dr_no, r.crm_cd, r.day, r.x, r.y, set((r.mocodes or "").split())) for r in placed.collect()]
    close = lambda a, b: (
        a[1] == b[1] and abs(a[2] - b[2]) <= 28 and abs(a[3] - b[3]) <= 100 and abs(a[4] - b[4]) <= 100 and len(a[5] & b[5]) > 1)
    want = roots([(a[0], b[0]) for a in known for b in known if a[0] < b[0] and close(a, b)])
    got = series(placed).collect()
    assert len(got) == len(want) > 60
    assert {r.dr_no: r.series_id for r in got} == want
    assert all(r.incidents == sum(root == r.series_id for root in want.values()) and r.first_day <= r.last_day for r in got)


def test_stored_rows_do_not_grow_with_the_number_of_methods(spark, monkeypatch):
    stored = []

    def counted(df):
        kept = materialize(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(series_plan, "materialize", counted)
    methods = " ".join(f"{code:04d}" for code in range(12))
    rows = [{"dr_no": i, "lat": 1.0, "lon": 1.0, "mocodes": methods} for i in range(30)]
    assert {(r.series_id, r.incidents) for r in series(located(incidents(spark, rows))).collect()} == {(0, 30)}
    assert max(stored) <= len(rows)
