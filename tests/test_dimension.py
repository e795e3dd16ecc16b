"""The Type 2 dimension: the one-pass replay agrees with applying batches one by one, the
invariants hold, and the step-by-step scenarios behave as documented."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import scd2
from ledgerloom.plans import dimension, inputs
from tests.conftest import rows_of

D = dt.date


def _sequential(spark, tables):
    dim = scd2.initial_load(inputs.snapshot(spark, tables), dimension.LOAD_DATE)
    changes = inputs.changes(spark, tables)
    dates = [r[0] for r in changes.select("batch_date").distinct().orderBy("batch_date").collect()]
    for d in dates:
        dim = scd2.apply_batch(dim, changes.where(F.col("batch_date") == d), d)
    return dim


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_equals_sequential_batches(spark, request, which):
    tables = request.getfixturevalue(which)
    assert rows_of(dimension.dimension_rows(spark, tables)) == rows_of(_sequential(spark, tables))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dimension_invariants(spark, request, which):
    tables = request.getfixturevalue(which)
    check = dimension.dimension_integrity_check(spark, tables)
    assert check.where("NOT ok").count() == 0
    census = dimension.agg_dimension_census(spark, tables).first()
    assert census.total_rows == census.current_rows + census.historical_rows
    distinct = dimension.dimension_rows(spark, tables).select("customer_id").distinct().count()
    assert census.current_rows == distinct


def test_replaying_a_batch_changes_nothing(spark, sf001):
    dim = dimension.scd2_apply(spark, sf001)
    batch = inputs.changes(spark, sf001).where(F.col("batch_date") == dimension.FIRST_BATCH)
    again = scd2.apply_batch(dim, batch, dimension.FIRST_BATCH)
    assert rows_of(again) == rows_of(dim)
    empty = scd2.apply_batch(dim, batch.limit(0), dimension.FIRST_BATCH)
    assert rows_of(empty) == rows_of(dim)


def test_apply_batch_on_published_state(spark, sf001):
    got = dimension.dimension_apply_batch(spark, sf001)
    assert rows_of(got) == rows_of(dimension.dimension_rows(spark, sf001))


def _dim(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER_SCHEMA)


def _batch(spark, rows, d, start_seq=1):
    data = [r + (d, start_seq + i) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.CHANGE_SCHEMA)


ORLA = ("CU000000731", "Orla Fennick", "orla@mail.example", "7 Quay Row", "Leith", "GB", "silver")


def test_a_move_closes_the_version_the_day_before(spark):
    dim = scd2.initial_load(_dim(spark, [ORLA]), D(2024, 1, 30))
    moved = (*ORLA[:3], "Flat 2, Mill Wynd", "Perth", *ORLA[5:])
    out = scd2.apply_batch(dim, _batch(spark, [moved], D(2024, 3, 1)), D(2024, 3, 1))  # the day after a leap day
    assert sorted((r.city, str(r.effective_from), str(r.effective_to), r.is_current) for r in out.collect()) == [
        ("Leith", "2024-01-30", "2024-02-29", False), ("Perth", "2024-03-01", "9999-12-31", True)]


def test_null_tier_member_is_matched_not_new(spark):
    snap = _dim(spark, [ORLA[:6] + (None,)])
    dim = scd2.initial_load(snap, D(2026, 4, 1))
    batch = scd2.latest_per_customer(_batch(spark, [ORLA[:6] + (None,)], D(2026, 4, 16)))
    kinds = [r.change_type for r in scd2.classify(dim, batch).collect()]
    assert kinds == ["unchanged"]


def test_untracked_change_and_repeated_key(spark):
    snap = _dim(spark, [ORLA])
    dim = scd2.initial_load(snap, D(2026, 4, 1))
    email_only = (*ORLA[:2], "fennick@mail.example", *ORLA[3:])
    first, second = ORLA[:6] + ("bronze",), ORLA[:6] + ("gold",)
    b = _batch(spark, [email_only], D(2026, 4, 10))
    assert scd2.apply_batch(dim, b, D(2026, 4, 10)).count() == 1
    twice = _batch(spark, [first, second], D(2026, 4, 10))
    out = scd2.apply_batch(dim, twice, D(2026, 4, 10))
    assert out.where("is_current").select("tier").first()[0] == "gold"


def test_back_dated_change_is_refused(spark):
    dim = scd2.initial_load(_dim(spark, [ORLA]), D(2026, 4, 1))
    gold = ORLA[:6] + ("gold",)
    with pytest.raises(Exception):
        scd2.apply_batch(dim, _batch(spark, [gold], D(2026, 4, 1)), D(2026, 4, 1)).collect()


def test_history_of_a_tier_that_is_lost_and_regained(spark):
    """Tiers over seven batches, NULL among them; unchanged ones open no version."""
    tiers = ["platinum", "platinum", None, None, "gold", "platinum", "platinum"]
    days = [D(2027, 2, 3 * i + 2) for i in range(len(tiers))]
    changes = [_batch(spark, [(*ORLA[:6], t)], d, i) for i, (t, d) in enumerate(zip(tiers, days))]
    dim = scd2.replay(_dim(spark, [(*ORLA[:6], "gold")]), reduce(lambda a, b: a.unionByName(b), changes), D(2027, 1, 31)).cache()
    moves = [("gold", "platinum", days[0]), ("platinum", None, days[2]), (None, "gold", days[4]), ("gold", "platinum", days[5])]
    assert [(r.old_tier, r.new_tier, r.changed_on) for r in scd2.change_history(dim).orderBy("changed_on").collect()] == moves
    assert dim.count() == len(moves) + 1
    for tier, day in zip(tiers, days):
        assert [r.tier for r in scd2.as_of(dim, day).collect()] == [tier]


def test_keyed_table_commits_are_idempotent_and_compact(spark, sf001):
    import tempfile

    from ledgerloom.plans import facts as fj
    from ledgerloom.sources import upserts

    root = tempfile.mkdtemp(prefix="ledgerloom-upsert-")
    feed = inputs.feed(spark, sf001)
    snap = inputs.snapshot(spark, sf001)
    order = fj.fact_version_order()
    days = [r[0] for r in feed.select("day").distinct().orderBy("day").collect()]
    for i, d in enumerate(days):
        rows = fj.enriched_versions(fj.clean(feed.where(F.col("day") == d)), snap)
        assert upserts.commit_batch(rows, root, i, "transaction_id", order, "event_date", compact_every=7)
        assert not upserts.commit_batch(rows, root, i, "transaction_id", order, "event_date", compact_every=7)
    got = upserts.read_latest(spark, root, "transaction_id", order).select(*schemas.FACT_COLUMNS)
    assert rows_of(got) == rows_of(fj.fact_rows(spark, sf001))


def test_keyed_table_folds_only_new_batches(spark):
    """Folding leaves earlier runs as they are until there are enough of them to fold together."""
    import tempfile

    from ledgerloom.sources import upserts

    root, order = tempfile.mkdtemp(prefix="ledgerloom-upsert-"), [F.col("version").desc()]
    for i in range(10):
        rows = spark.createDataFrame([(f"k{i}", i), ("again", i)], "key string, version int")
        assert upserts.commit_batch(rows, root, i, "key", order, compact_every=3)
    sizes = [spark.read.parquet(f"{root}/run-{i:012d}").count() for i in (2, 5, 8)]
    assert sizes == [4, 4, 10]  # the third fold takes both earlier runs and the new batches
    got = {(r.key, r.version) for r in upserts.read_latest(spark, root, "key", order).collect()}
    assert got == {(f"k{i}", i) for i in range(10)} | {("again", 9)}


def test_tier_transitions_sum_to_history(spark, sf001):
    matrix = dimension.tier_transition_matrix(spark, sf001)
    total = matrix.agg(F.sum("customers")).first()[0]
    assert total == dimension.window_change_history(spark, sf001).count()


DIMENSION_CASES = [
    ("scd2_initial_load", "INITIAL_LOAD_SQL"),
    ("dimension_build", "DIMENSION_ROWS_SQL"),
    ("filter_current", "FILTER_CURRENT_SQL"),
    ("scd2_as_of", "AS_OF_SQL"),
    ("agg_population_as_of", "POPULATION_AS_OF_SQL"),
    ("agg_dimension_census", "CENSUS_SQL"),
    ("window_change_history", "CHANGE_HISTORY_SQL"),
    ("scd2_batch_audit", "BATCH_AUDIT_SQL"),
]


@pytest.mark.parametrize("job,sql", DIMENSION_CASES, ids=[c[0] for c in DIMENSION_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dimension_matches_sql(spark, request, which, job, sql):
    from ledgerloom.plans import dimension_sql
    from tests.conftest import same_rows

    tables = request.getfixturevalue(which)
    fn = getattr(dimension, job) if job != "dimension_build" else dimension.dimension_rows
    same_rows(fn(spark, tables), getattr(dimension_sql, sql), tables)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_currency_mix_matches_sql(spark, request, which):
    from ledgerloom.plans import event_time_sql
    from tests.conftest import same_rows

    tables = request.getfixturevalue(which)
    same_rows(dimension.currency_mix_by_tier(spark, tables), event_time_sql.CURRENCY_MIX_BY_TIER_SQL, tables)


def test_change_before_the_load_date_is_refused(spark):
    snap = _dim(spark, [ORLA])
    changes = _batch(spark, [ORLA], D(2026, 4, 1)).unionByName(_batch(spark, [ORLA[:6] + ("gold",)], D(2026, 4, 2), 5))
    with pytest.raises(Exception, match="dated on or before"):
        scd2.replay(snap, changes, D(2026, 4, 3)).collect()
