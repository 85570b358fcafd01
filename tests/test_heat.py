"""The smoothed heat map and its hotspots against plain loops, on made-up cells."""

from __future__ import annotations

import random
from collections import Counter

from aqtraffic.operators.heat import hotspots, smoothed


def test_heat_and_hotspots(spark):
    rnd = random.Random(6)
    cells = Counter({(rnd.randint(-12, 12), rnd.randint(-12, 12)): rnd.randint(1, 5) for _ in range(40)})
    cells |= Counter({(k, -20 + abs(k - 30)): 60 for k in range(20, 41)})  # a long bent street
    cells[0, 0] = 400
    heat = Counter()
    for (x, y), n in cells.items():
        for dx in range(-2, 3):
            for dy in range(-2, 3):
                heat[x + dx, y + dy] += n * (3 - abs(dx)) * (3 - abs(dy))
    frame = spark.createDataFrame([(x, y, n) for (x, y), n in cells.items()], "cell_x long, cell_y long, points long").repartition(3)
    found = smoothed(frame, 2)
    assert {(r.cell_x, r.cell_y): (r.points, round(r.heat * 81)) for r in found.collect()} == {c: (cells[c], h) for c, h in heat.items()}
    mean = sum(heat.values()) / len(heat)
    open_, spots = {c for c, h in heat.items() if h >= 3 * mean}, []
    while open_:
        spot, todo = set(), [open_.pop()]
        while todo:
            x, y = todo.pop()
            spot.add((x, y))
            near = {(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)} & open_
            open_ -= near
            todo += near
        spots.append((*min(spot, key=lambda c: (-heat[c], c)), len(spot), sum(cells[c] for c in spot), sum(heat[c] for c in spot)))
    assert sorted((r.cell_x, r.cell_y, r.cells, r.points, round(r.heat * 81)) for r in hotspots(found).collect()) == sorted(spots)
    assert len(spots) > 1 and hotspots(smoothed(frame.limit(0))).count() == 0
