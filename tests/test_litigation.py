"""Names matched despite typing errors, bursts, links and frequent names of filings, golden records: against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkledger.operators import litigation as ops
from linkledger.operators.names import closest_names, possible_matches, shortened
from linkledger.plans import litigation, wide_column
from linkledger.session import new_work_dir
from linkledger.streaming import filings as filing_stream

ROLES = {"plaintiff": "plaintiff_filings", "defendant": "defendant_filings"}
DAY = re.compile(r"(\d{4}-\d\d-\d\d)( \d{1,2}:\d\d(:\d\d(\.\d+)?)?)?", re.ASCII)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _day(text):
    found = DAY.fullmatch(text or "")
    try:
        return dt.date.fromisoformat(found[1]) if found else None
    except ValueError:
        return None


def _filings(spark, path):
    """Distinct filings of both lists as ``(role, row)``."""
    rows = {}
    for role, table in ROLES.items():
        for row in spark.read.parquet(f"{path}/{table}.parquet").collect():
            rows[role, row.case_id] = row
    return [(role, row) for (role, _), row in rows.items()]


def _listed(row):
    return {name.strip(" ") for name in (row.parties or "").split(";")} - {""}


def test_closest_names_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    known = {"".join(rng.choice("ab达") for _ in range(rng.randrange(0, 15))) for _ in range(150)} | {"", "a", "northern light ltd"}
    names = {"".join(rng.choice("ab达") for _ in range(rng.randrange(0, 16))) for _ in range(150)} | {"", "nothern lihgt ltd", "norther light td"}
    want = set()
    for name in names:
        far = {other: _edits(name, other) for other in known}
        least = min(far.values())
        if least <= (2 if len(name) >= 12 else 1):
            want |= {(name, least, other) for other, d in far.items() if d == least}
    tables = [spark.createDataFrame([(n,) for n in sorted(side)], "name string") for side in (names, known)]
    found = [tuple(r) for r in closest_names(*tables).collect()]
    assert {d for _, d, _ in want} == {0, 1, 2}
    assert sorted(found) == sorted(want)
    assert closest_names(tables[0], tables[1].limit(0)).count() == 0


def test_forms_of_names_are_few_and_shuffled(spark):
    names = spark.createDataFrame([("banana",), ("",)], "name string")
    forms = shortened(names, 2).where("name = 'banana'")
    # Of 3 a, 2 n and 1 b: all, less a, n or b, less aa, an, ab, nn or nb.
    assert forms.count() == forms.distinct().count() == 9
    path = new_work_dir(spark, "few-names")
    names.write.parquet(path)
    few = spark.read.parquet(path)
    plan = possible_matches(few, few, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_notices_name_their_company(spark):
    # Company names made up for the test.
    notices = [(1, " ACME Holdings Ltd"), (2, "Acme Holding Lt"), (3, None), (4, "Zeta"), (5, "Twin Textile Co."), (6, "Zet"), (7, "Ze"), (8, "")]
    registry = [(10, "Acme Holdings Ltd "), (11, "Zeta"), (12, "Twin Textile Co"), (13, "twin textile co"), (14, None)]
    tables = {
        "court_notices": spark.createDataFrame(notices, "notice_id long, company_name string"),
        "enterprise_data": spark.createDataFrame(registry, "company_id long, name string"),
    }
    found = {r.notice_id: (r.company_id, r.distance, r.matches) for r in litigation.notice_company_match(spark, tables).collect()}
    none = (None, None, 0)
    assert found == {
        1: (10, 0, 1), 2: (10, 2, 1), 3: none, 4: (11, 0, 1), 5: (None, 1, 2), 6: (11, 1, 1), 7: none, 8: none,
    }


def _bursts(days, gap=7):
    """``{(name, first_day, last_day, filings)}`` of ``[(name, day)]``."""
    runs = []
    for name, day in sorted(days):
        if runs and runs[-1][0] == name and (day - runs[-1][2]).days <= gap:
            runs[-1][2:] = [day, runs[-1][3] + 1]
        else:
            runs.append([name, day, day, 1])
    return sorted(map(tuple, runs))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_bursts_equal_sorting_all_filings(spark, root, folder):
    path = f"{root}/{folder}"
    days = [(r.company_name, _day(r.filing_date)) for _, r in _filings(spark, path)]
    want = _bursts([d for d in days if None not in d])
    assert sorted(map(tuple, filing_stream.filing_bursts(spark, path).collect())) == want


def test_bursts_in_batches_with_restart_and_late_filings(spark):
    rng = random.Random(3)
    start = dt.date(2018, 1, 1)
    rows = [(k, rng.choice("ABC"), str(start + dt.timedelta(rng.randrange(400)))) for k in range(90)]
    rows += rows[:9] + [(900, None, "2018-02-01"), (901, "A", "soon"), (902, "A", None)]
    schema = "case_id long, company_name string, filing_date string"
    work = new_work_dir(spark, "bursts-in-batches")
    ranked = spark.createDataFrame(rows, schema).withColumn("part", F.ntile(4).over(Window.orderBy(F.hash("case_id", "filing_date"))))

    def run():
        streams = {
            role: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{work}/{role}")
            for role in ROLES
        }
        query, table = filing_stream.filing_days_query(streams, f"{work}/out")
        query.awaitTermination()
        return table

    for parts in ([1, 2], [3, 4]):
        for role in ROLES:
            for part in parts:
                ranked.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{work}/{role}/{part}")
        table = run()
    days = [(name, _day(day)) for _, name, day in rows[:90]] * 2
    assert sorted(map(tuple, ops.bursts(table.read()).collect())) == _bursts(days)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_litigation_network_equals_counting_filings(spark, root, folder):
    path = f"{root}/{folder}"
    links = defaultdict(list)
    for role, row in _filings(spark, path):
        company = (row.company_name or "").strip(" ")
        for party in _listed(row) - {company} if company else ():
            links[company, party].append((role, row.claim_amount, _day(row.filing_date)))
    found = {(r.company, r.party): r for r in litigation.litigation_network(spark, path).collect()}
    assert found.keys() == links.keys()
    for pair, filings in links.items():
        roles = Counter(role for role, _, _ in filings)
        claims = [c for _, c, _ in filings if c is not None]
        days = [d for _, _, d in filings if d]
        row = found[pair]
        assert (row.as_plaintiff, row.as_defendant) == (roles["plaintiff"], roles["defendant"])
        assert row.claim_total == (pytest.approx(sum(claims)) if claims else None)
        assert (row.first_day, row.last_day) == (min(days, default=None), max(days, default=None))


def test_frequent_names_of_any_period(spark, root):
    path = f"{root}/sf0.01"
    exact = defaultdict(Counter)
    for _, row in _filings(spark, path):
        if day := _day(row.filing_date):
            exact[day].update(_listed(row) | ({(row.company_name or "").strip(" ")} - {""}))
    tables = {role: spark.read.parquet(f"{path}/{table}.parquet") for role, table in ROLES.items()}
    filings = ops.distinct_filings(ops.pooled_filings(tables, "company_name", "parties"))
    # The second error leaves fewer counters than there are names, so that summaries have to forget some.
    for error, share in ((0.00004, 0.0005), (0.002, 0.005)):
        summaries = ops.party_summaries(filings, error).cache()
        assert summaries.count() == len(exact)
        for first, last in (("2018-04-07", "2018-07-05"), ("2015-01-01", "2019-12-31"), ("2018-05-01", "2018-05-01")):
            first, last = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
            counts = sum((c for day, c in exact.items() if first <= day <= last), Counter())
            total = counts.total()
            found = {r.name: r.mentions for r in ops.frequent_names(summaries, first, last, share, error).collect()}
            assert {n for n, c in counts.items() if c >= share * total} <= found.keys()
            assert all(counts[n] >= (share - error) * total for n in found)
            assert all(0 <= m - counts[n] <= error * total for n, m in found.items())
        assert ops.frequent_names(summaries, "1900-01-01", "1900-01-02", share, error).count() == 0
        summaries.unpersist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_golden_records_take_the_newest_values(spark, root, folder):
    path = f"{root}/{folder}"
    records = defaultdict(dict)
    for c in wide_column.cell_scan_latest(spark, path).collect():
        records[c.row_key][c.family, c.qualifier] = c.ts, _text(c.value)
    companies = defaultdict(list)
    for key, cells in records.items():
        if ("objects", "object_key") in cells:
            companies[cells["objects", "object_key"][1]].append((key, cells))
    want = {}
    for company, rows in companies.items():
        fields = {}
        for field in ("name", "status", "province"):
            fields[field] = sorted((-c["meta", field][0], k, c["meta", field][1]) for k, c in rows if c.get(("meta", field), (0, ""))[1])
        want[company] = (
            len(rows), sorted({c["objects", "from_key"][1] for _, c in rows if c.get(("objects", "from_key"), (0, ""))[1]}),
            *(values[0][2] if values else None for values in fields.values()),
            sorted(f for f, values in fields.items() if len({v for _, _, v in values}) > 1),
        )
    found = {r.object_key: tuple(r)[1:] for r in wide_column.company_golden_record(spark, path).collect()}
    assert found == want


def _text(value):
    return bytes(value).decode("utf-8", "replace")
