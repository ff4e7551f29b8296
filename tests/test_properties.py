"""Properties over generated rows: dedup and merge are idempotent, merge keeps every key,
and Gold counts reconcile with Silver."""

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import marts, merge, refine

LANDED = (
    "step int, type string, amount double, nameOrig string, nameDest string, isFraud int, "
    "ingest_timestamp timestamp"
)

loads = st.sampled_from([datetime(2026, 2, d) for d in (2, 9, 16)] + [None])
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-2, 60)),
        st.sampled_from(["PAYMENT", "TRANSFER", "payment", None]),
        st.one_of(st.none(), st.sampled_from([1.0, 2.5, 1e7, 1e-4, float("nan")])),
        st.sampled_from(["C1", "C2", "C1 ", None]),
        st.sampled_from(["M1", None]),
        st.one_of(st.none(), st.integers(0, 1)),
        loads,
    ),
    min_size=0,
    max_size=25,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows)
def test_silver_is_idempotent_and_reconciles(spark, data):
    landed = spark.createDataFrame(data, LANDED)
    silver = refine.silver_rows(landed)
    once = sorted(map(str, silver.collect()))
    assert once == sorted(map(str, refine.dedup_by_key(silver).collect()))
    keys = {r.transaction_id for r in silver.collect()}
    assert len(keys) == len(once)
    counts = refine.stage_row_counts(landed).first()
    assert counts.rows_stored == len(once) and counts.rows_read == len(data)
    total = sum(r.transaction_count for r in marts.day_type_summary(silver).collect())
    assert total == len(once)


@SETTINGS
@given(rows, rows)
def test_merge_keeps_every_key_and_repeats_cleanly(spark, old, new):
    target = refine.silver_rows(spark.createDataFrame(old, LANDED))
    source = refine.silver_rows(spark.createDataFrame(new, LANDED))
    merged = merge.merge_upsert(target, source)
    t_keys = {r.transaction_id for r in target.collect()}
    s_rows = {r.transaction_id: str(r) for r in source.collect()}
    m_rows = {r.transaction_id: str(r) for r in merged.collect()}
    assert set(m_rows) == t_keys | set(s_rows)
    assert all(m_rows[k] == v for k, v in s_rows.items())
    again = merge.merge_upsert(merged, source)
    assert sorted(map(str, again.collect())) == sorted(m_rows.values())
