"""Care pathways, the research release and similar courses against plain Python.
All patients are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from cohortflow.operators import nearest
from cohortflow.plans import courses, jobs, outcomes, pathways, release


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def test_pathways_equal_trying_every_order(spark):
    rng = random.Random(4)
    names = outcomes.MILESTONES[:6]
    people = {f"p{n}": {m: rng.randrange(12) for m in names if rng.random() < 0.6} for n in range(60)}
    people = {p: reached for p, reached in people.items() if reached}
    rows = [(p, m, day(d)) for p, reached in people.items() for m, d in reached.items()]
    followed = defaultdict(list)
    for reached in people.values():
        for length in range(2, len(reached) + 1):
            for order in permutations(reached, length):
                if all(reached[a] < reached[b] for a, b in zip(order, order[1:])):
                    followed[" > ".join(order)].append(reached[order[-1]] - reached[order[0]])
    want = {(p, len(days), float(statistics.median(days))) for p, days in followed.items() if len(days) / len(people) >= 0.05}
    found = pathways.care_pathways(spark.createDataFrame(rows, "pid string, milestone string, fecha date")).collect()
    assert len(found) == len(want) > 20 and {tuple(r) for r in found} == want


def test_no_milestones_give_no_pathways(spark):
    assert pathways.care_pathways(spark.createDataFrame([], "pid string, milestone string, fecha date")).count() == 0


def test_release_hides_rare_combinations(spark):
    rng = random.Random(5)
    people = {f"p{n}": (rng.choice(["Male", "Female", None]), rng.choice([None, 1931, 1940, 1949, 1955, 1962]), rng.choice([None, "AVIA", *"BBBCCD"])) for n in range(150)}
    people["rare"] = ("Other", 1999, "E")
    registered = [(p, s, dt.date(y, 5, 1) if y else None, t) for p, (s, y, t) in people.items()]
    registered += registered[:40] + [(None, "Male", None, None), ("only registered", "Male", None, None)]
    records = [(p, t, None, None) for p in people for t in ("PBP", "Bulbar", None)] + [("only diagnosed", None, None, None)]
    patients = spark.createDataFrame(registered, "pid string, sexo string, fecha_nacimiento date, municipio_residencia string")
    clinical = spark.createDataFrame(records, "pid string, fenotipo_al_diagnostico string, patron_debilidad_inicial string, estudio_gen_c9 string")

    groups = {p: (s, y and y // 10 * 10, t) for p, (s, y, t) in people.items()}
    for hide in (lambda s, y, t: (s, y, None), lambda s, y, t: (s, None, t)):
        sizes = Counter(groups.values())
        groups = {p: g if sizes[g] >= 5 else hide(*g) for p, g in groups.items()}
    sizes = Counter(groups.values())
    want = Counter({g: n for g, n in sizes.items() if n >= 5})

    found = release.research_release(patients, clinical, "secret").collect()
    assert Counter((r.sexo, r.birth_decade, r.municipio_residencia) for r in found) == want
    assert want.total() < len(people) and len({t for _, _, t in want}) > 2 and len({y for _, y, _ in want}) > 2
    assert {r.fenotipo_al_diagnostico for r in found} == {"Bulbar"}
    names = {r.pseudonym for r in found}
    assert len(names) == len(found) and not names & set(people)
    assert names == {r.pseudonym for r in release.research_release(patients, clinical, "secret").collect()}
    assert not names & {r.pseudonym for r in release.research_release(patients, clinical, "other").collect()}


def test_release_keeps_its_secret_out_of_plans_and_between_runs(spark, small_dir):
    first, second = (jobs.research_release(spark, small_dir) for _ in range(2))
    assert first.columns == ["pseudonym", *release.TRAITS, *release.FINDINGS]
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))
    people = spark.createDataFrame([("a",)], "pid string").select(release.pseudonym("pid", "do not show"))
    assert "do not show" not in people._jdf.queryExecution().toString()


@pytest.mark.parametrize("cell_points", [7, 5000])
def test_neighbours_equal_comparing_all(spark, monkeypatch, cell_points):
    monkeypatch.setattr(nearest, "CELL_POINTS", cell_points)
    rng = np.random.default_rng(6)
    places = np.concatenate([rng.normal(0, 9, (150, 3)), rng.integers(0, 3, (60, 3)), np.ones((80, 3)), [[900, 0, 0]]]).astype(float)
    table = spark.createDataFrame([(f"p{n}", p) for n, p in enumerate(places.tolist())], "id string, place array<double>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table, 4).orderBy("id", "rank").collect():
        found[r.id].append(r)
    assert len(found) == len(places)
    for n, place in enumerate(places):
        rows = found[f"p{n}"]
        distances = np.linalg.norm(places - place, axis=1)
        assert [r["rank"] for r in rows] == [1, 2, 3, 4] and len({r.neighbour for r in rows} - {f"p{n}"}) == 4
        assert [r.distance for r in rows] == pytest.approx(np.sort(np.delete(distances, n))[:4].tolist())
        assert [r.distance for r in rows] == pytest.approx([distances[int(r.neighbour[1:])] for r in rows])


def test_few_points_have_few_neighbours(spark):
    table = spark.createDataFrame([("a", [0.0]), ("b", [3.0])], "id string, place array<double>")
    assert sorted(map(tuple, nearest.nearest_neighbours(table, 10).collect())) == [("a", 1, "b", 3.0), ("b", 1, "a", 3.0)]
    assert nearest.nearest_neighbours(table.limit(1), 10).count() == 0
    assert nearest.nearest_neighbours(table.limit(0), 10).count() == 0


@pytest.mark.parametrize("shift", [0, 500])
def test_courses_are_read_off_straight_lines(spark, shift):
    visits = {"A": [(0, 48), (0, 46), (0, 46), (182, 40), (400, 20)], "B": [(5, 30), (369, 10)], "C": [(0, 48), (363, 40)], "D": [(9, None), (10, 44), (374, 44), (380, 0)]}
    rows = [(p, day(d + shift), t) for p, seen in visits.items() for d, t in seen] + [(None, day(1), 3), (None, day(999), 3)]
    scored = spark.createDataFrame(rows, "pid string, fecha_visita date, alsfrs_total int")
    found = {r.pid: r.course for r in courses.first_year_courses(scored).collect()}
    assert set(found) == {"A", "B", "D"}
    at = [0, 91, 182, 273, 364]
    assert found["A"] == pytest.approx(np.interp(at, [0, 182, 400], [47, 40, 20]).tolist())
    assert found["B"] == pytest.approx(np.interp(at, [0, 364], [30, 10]).tolist())
    assert found["D"] == [44] * 5
    near = courses.similar_courses(scored, k=1).where("pid = 'D'").first()
    assert near.neighbour == "A" and near.distance == round(float(np.sqrt(np.mean((44 - np.array(found["A"])) ** 2))), 4)
