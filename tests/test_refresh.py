"""Nightly revenue against a plain statement of its rules, and tables from mixed layouts."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import random

import pytest
from ledgerline.plans.tables import prepare_database
from ledgerline.sources import files, tables
from ledgerline.sources.writers import escaped

DAYS = [dt.datetime(2021, 3, d, d) for d in range(1, 4)]


def plain_revenue(orders, lines, updates):
    """Loads applied one by one to a list of rows, then every line looked up."""
    rows = [list(r) for r in orders]
    for n in sorted({u[1] for u in updates}):
        load = [u for u in updates if u[1] == n]
        count = collections.Counter(u[2] for u in load)
        if any(count[r[0]] > 1 for r in rows if r[0] is not None):
            continue
        known = {r[0] for r in rows}
        for u in load:
            for r in rows:
                if u[2] is not None and r[0] == u[2] and u[2] in known:
                    r[3] = u[3]
        rows += [[u[2], None, None, u[3]] for u in load if u[2] is None or u[2] not in known]
    totals = {}
    fulfilled = {(r[0], r[1]) for r in rows if r[3] in ("COMPLETE", "CLOSED") and r[0] is not None}
    for line in set(lines):
        for order_id, date in fulfilled:
            if order_id == line[1]:
                totals.setdefault((date, line[2]), []).append(line[4])
    cent = decimal.Decimal("0.01")
    return {(*k, None if all(v is None for v in vs) else sum(v for v in vs if v is not None).quantize(cent, decimal.ROUND_HALF_UP))
            for k, vs in totals.items()}


def made_up_shop(rng: random.Random) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Orders, lines and loads with repeated ids, orders that loads insert, nulls, and loads that are rejected."""
    status = ["COMPLETE", "CLOSED", "PENDING", "complete", None]
    orders = [(rng.choice([*range(12), None]), rng.choice([*DAYS, None]), 5, rng.choice(status)) for _ in range(30)]
    money = [decimal.Decimal("1.0050"), decimal.Decimal("2.5000"), decimal.Decimal("0.0000"), None]
    lines = [(i, rng.choice([*range(18), None]), rng.choice([1, 2, None]), 1, rng.choice(money), None) for i in range(60)]
    updates = [(i, rng.randrange(1, 12), rng.choice([*range(18), None]), rng.choice(status), DAYS[0]) for i in range(30)]
    return orders, lines, updates


def test_a_carriage_return_inside_a_line_stays_in_its_field(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'1,a\rb,c,d\r\n\r\n\n2,"x,\ry","say ""so""",e,f\n3\n"4",,\r')
    got = [tuple(r) for r in files.scan_csv_raw(spark, str(tmp_path), 4).collect()]
    assert got == [("1", "a\rb", "c", "d"), ("2", "x,\ry", 'say "so"', "e"), ("3", None, None, None), ("4", None, None, None)]
