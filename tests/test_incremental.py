"""Totals kept from changed lines alone, and from arriving lines, equal totals over
the whole ledger. The ledgers are made up."""

from __future__ import annotations

import random

import pytest
from tables import d, m, table
from ledgerspark.streaming import balances


def books(spark):
    return table(spark, "books", [{"book_id": b, "kind": "DC", "fy_start": d("2020-01-01"), "fy_end": d("2020-12-31"), "class0_role": "C" if b == 2 else None} for b in (1, 2, 3)])


def random_lines(seed: int, count: int) -> list[dict]:
    own = random.Random(seed)
    return [
        {
            "book_id": own.choice([1, 2]), "entry_id": k, "account": own.choice(["0A", "9B", "60100000", "51200000"]), "journal": own.choice(["AC", "VE", "AN"]),
            "folio": own.randint(0, 1), "folio_line": 10 * k, "period": d(f"2020-{own.randint(11, 12)}-01"), "day": own.randint(1, 28),
            "debit": m(f"{own.randint(0, 99)}.10"), "credit": m("1.00"), "line_type": own.choice("EEEA"),
        }
        for k in range(count)
    ]


def rows(df) -> list:
    return sorted(df.collect(), key=str)


@pytest.mark.parametrize("every", [50, 2])
def test_live_totals_survive_restarts(spark, scratch_dir, monkeypatch, every):
    monkeypatch.setattr(balances, "SNAPSHOT_EVERY", every)
    lines = random_lines(3, 60)
    own = random.Random(4)
    arriving = [lines[:20] + lines[:3], lines[20:40] + own.sample(lines[:20], 5), lines[40:] + own.sample(lines, 20), lines[5:9], lines[:1]]
    write, failed = balances.write_changes, []

    def stopping(batch, batch_id, out):
        write(batch, batch_id, out)
        if batch_id == 1 and not failed:
            failed.append(True)
            raise OSError("stopped by the test after writing")

    monkeypatch.setattr(balances, "write_changes", stopping)
    seen: list[dict] = []
    for n, part in enumerate(arriving):
        table(spark, "entries", part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/incoming")
        seen += part
        for _ in range(2):
            try:
                balances.start_balance_stream(spark, f"{scratch_dir}/incoming", f"{scratch_dir}/out", f"{scratch_dir}/progress").awaitTermination()
                break
            except Exception:
                assert n == 1
        expected: dict = {}
        for line in {r["entry_id"]: r for r in seen if r["line_type"] == "E"}.values():
            debit, credit, count, last = expected.get((line["book_id"], line["account"]), (m("0.00"), m("0.00"), 0, d("1900-01-01")))
            date = line["period"].replace(day=line["day"])
            expected[line["book_id"], line["account"]] = (debit + line["debit"], credit + line["credit"], count + 1, max(last, date))
        found = balances.live_account_balances(spark, f"{scratch_dir}/out").collect()
        assert {(r.book_id, r.account): tuple(r)[2:] for r in found} == expected
    assert failed
