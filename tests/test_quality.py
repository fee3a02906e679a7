"""Station names and series compared with comparing all with all."""

import random
from collections import Counter

from stationwise.operators.station_names import match_station_names
from stationwise.plans.quality import duplicate_series


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_equal_comparing_all(spark):
    rng = random.Random(6)
    listed = ["", "a", "ab", "Éa", "wick", "Wick ", "armagh", "aldergrove", "😀😀b"] + ["".join(rng.choice("abc") for _ in range(rng.randrange(9))) for _ in range(60)]
    used = listed + ["zzzzzzzzzz", "É", "armag", " ARMAGH", "ramagh"]
    for name in listed * 4:  # invented typing errors
        at = rng.randrange(len(name) + 1)
        used.append(name[:at] + rng.choice(["", "x", "B", " "]) + name[at + rng.randrange(3) :])

    def plain(name):
        return "".join(c.lower() if c.isascii() else c for c in name).strip(" ")

    expected = set()
    for text in set(used):
        found = [(edits(plain(text), plain(name)), name) for name in set(listed) if name != text]
        least = min(d for d, _ in found)
        matches = [(name, d) for d, name in found if d == least <= 2] or [(None, None)]
        expected |= {(text, text in listed, *match) for match in matches}
    frames = [spark.createDataFrame([(name,) for name in names], "station string") for names in (used, listed)]
    found = match_station_names(*frames).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_copied_series_are_found(spark):
    rng = random.Random(2)
    series = {f"s{i}": {m: tuple(rng.randrange(4) / 1.0 for _ in range(3)) for m in range(60) if rng.random() < 0.9} for i in range(5)}
    series |= {f"copy{i}": dict(series["s3"]) for i in range(6)} | {"part": {m: v for m, v in series["s2"].items() if m > 30}}
    series |= {"minus": {3: (-0.0, 1.0, 2.0), 200: (0.0, 1.0, 2.0)}, "plus": {200: (-0.0, 1.0, 2.0)}, "empty": {5: (None, 1.0, 2.0)}, "lone": {900: (1.0, 1.0, 2.0)}}
    rows = [(s, m // 12, m % 12 + 1, *v) for s, months in series.items() for m, v in months.items()]
    found = duplicate_series(spark.createDataFrame(rows, "station string, year int, month int, max_temp double, min_temp double, rain double"))
    expected = set()
    for s, own in series.items():
        equal = Counter({t: sum(own[m] == other.get(m) and None not in own[m] for m in own) for t, other in series.items() if t != s})
        most = max(equal.values())
        twin = min(t for t, n in equal.items() if n == most) if most else None
        expected.add((s, twin, most, len(own.keys() & series[twin].keys()) if twin else 0))
    assert set(map(tuple, found.collect())) == expected and found.count() == len(series)
