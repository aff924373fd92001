"""Small hand-made inputs for each rule of the load, with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.operators.integrity import missing_refs
from martforge.plans.pipeline import count_table
from martforge.functions.dates import PAYMENT_DATE_LAYOUTS, parse_mixed_date
from martforge.functions.money import convert_currency, high_risk_amount, parse_amount, unpaid_amount
from martforge.plans import cleaning as C
from martforge.plans import conforming as K
from martforge.plans import warehouse as W
from martforge.schemas import CUSTOMER_MASTER, FX_QUOTES, ORDER_FEED, PAYMENT_SHEET, PROFILE_HISTORY

D = dt.date
TS = dt.datetime


def quotes(spark, rows):
    """rows: (day, quote_currency, rate, source, seq)."""
    data = [(d, "USD", q, None if r is None else float(r), s, None, seq) for d, q, r, s, seq in rows]
    return spark.createDataFrame(data, FX_QUOTES)


def profiles(spark, rows):
    """rows: (customer, segment, risk, country, start, end, current, seq)."""
    data = [(c, seg, "VERIFIED", risk, iso, a, b, cur, TS(2026, 1, 1), seq) for c, seg, risk, iso, a, b, cur, seq in rows]
    return spark.createDataFrame(data, PROFILE_HISTORY)


def orders(spark, rows):
    """rows: (order_id, customer_id, date text, amount, currency, seq)."""
    data = [(o, c, d, a, cur, "completed", None, seq) for o, c, d, a, cur, seq in rows]
    return spark.createDataFrame(data, ORDER_FEED)


def test_blank_rows_dropped_and_first_row_wins(spark):
    master = spark.createDataFrame(
        [(None, None, None, None, None, 5), ("C1", "Ann", "a@x", "US", "2020-01-01", 2), ("C1", "Ann", "a@x", "UK", "2020-01-01", 1)],
        CUSTOMER_MASTER,
    )
    out = C.cleaned_customers(master).collect()
    assert [(r.customer_id, r.country, r._seq) for r in out] == [("C1", "UK", 1)]


def test_order_date_layouts_month_first_then_day_first(spark):
    df = spark.createDataFrame([("03/04/2020",), ("23/04/2020",), ("2020/03/04",), ("31/02/2020",), (" 2020-01-05 ",), ("",)], "t string")
    got = [r.d for r in df.select(parse_mixed_date("t").alias("d")).collect()]
    assert got == [D(2020, 3, 4), D(2020, 4, 23), D(2020, 3, 4), None, D(2020, 1, 5), None]
    day_first = [r.d for r in df.select(parse_mixed_date("t", PAYMENT_DATE_LAYOUTS).alias("d")).collect()]
    assert day_first[0] == D(2020, 4, 3)


def test_payment_totals_keep_repeats_and_null_amounts(spark):
    pay = spark.createDataFrame([("O1", "2020-01-01", "Card", "10", 1), ("O1", "2020-01-01", "Card", "10", 2), ("O1", "25/01/2020", "Cash", None, 3), ("O1", "2020-02-03", "UPI", "7,100.25", 4)], PAYMENT_SHEET)
    orders_df = spark.createDataFrame([("O1",)], "order_id string")
    kept, rejected = K.conformed_payments(C.cleaned_payments(pay), orders_df)
    assert [r.payment_id for r in K.numbered_payments(kept, pay).orderBy("payment_id").collect()] == [1, 2, 3, 4]
    tot = W.payment_totals(kept).collect()[0]
    assert tot.total_paid_amount == Decimal("7120.25")
    assert tot.payment_count == 4
    assert tot.last_payment_date == D(2020, 2, 3)
    assert rejected.count() == 0


def test_parse_amount_with_separators(spark):
    df = spark.createDataFrame([("7,100.25",), (" 12.5 ",), ("abc",), (None,)], "t string")
    assert [r.a for r in df.select(parse_amount("t").alias("a")).collect()] == [Decimal("7100.25"), Decimal("12.50"), None, None]


def test_country_mismatch_rules(spark):
    master = spark.createDataFrame([("C1", "n", "e", "USA", "x", 1), ("C2", "n", "e", "US", "x", 2), ("C3", "n", "e", None, "x", 3)], CUSTOMER_MASTER)
    prof = profiles(spark, [("C1", "Gold", 1, "US", TS(2020, 1, 1), None, True, 10), ("C2", "Gold", 1, None, TS(2020, 1, 1), None, True, 11), ("C3", "Gold", 1, "US", TS(2020, 1, 1), None, True, 12)])
    flagged = C.country_flags(prof, master)
    assert sorted(r._seq for r in C.country_mismatches(flagged).collect()) == [10, 11]
    fixed = {r._seq: r.country_iso2 for r in C.reconciled_profiles(flagged).collect()}
    assert fixed == {10: "USA", 11: "US", 12: "US"}


def test_best_quote_primary_then_secondary(spark):
    q = quotes(spark, [(D(2020, 1, 1), "EUR", 1.1, "API_SECONDARY", 1), (D(2020, 1, 1), "EUR", 1.0, "API_PRIMARY", 2), (D(2020, 1, 2), "EUR", 1.2, "API_SECONDARY", 3)])
    got = {r.rate_date: r.source for r in C.best_fx_quotes(q).collect()}
    assert got == {D(2020, 1, 1): "API_PRIMARY", D(2020, 1, 2): "API_SECONDARY"}


@pytest.mark.parametrize(
    "rates, flagged",
    [([1, 1, 1.5], []), ([1, 1, 1.5001], [3]), ([10, 1, 1], [2]), ([0, 0, 1], [3])],
)
def test_spike_rule(spark, rates, flagged):
    q = quotes(spark, [(D(2020, 1, i + 1), "EUR", r, "API_PRIMARY", i) for i, r in enumerate(rates)])
    spikes = C.fx_spikes(C.fx_with_spike_flags(C.best_fx_quotes(q))).collect()
    assert sorted(r.rate_date.day for r in spikes) == flagged


def test_trailing_median_includes_the_row(spark):
    q = quotes(spark, [(D(2020, 1, i + 1), "EUR", r, "API_PRIMARY", i) for i, r in enumerate([10, 1, 1])])
    med = [r.rolling_median for r in C.fx_with_spike_flags(C.best_fx_quotes(q)).orderBy("rate_date").collect()]
    assert med == [10.0, 5.5, 1.0]
    repaired = [float(r.fx_rate) for r in C.repaired_fx_rates(C.fx_with_spike_flags(C.best_fx_quotes(q))).orderBy("rate_date").collect()]
    assert repaired == [10.0, 10.0, 1.0]


def test_gap_fill_and_imputed_days(spark):
    q = quotes(spark, [(D(2020, 1, 1), "EUR", 1, "API_PRIMARY", 1), (D(2020, 1, 2), "EUR", 1, "API_PRIMARY", 2), (D(2020, 1, 4), "EUR", 10, "API_PRIMARY", 3),
                       (D(2020, 1, 3), "GBP", 2, "API_PRIMARY", 4), (D(2020, 1, 4), "GBP", 2, "API_PRIMARY", 5),
                       (D(2020, 1, 1), "JPY", None, "API_PRIMARY", 6)])
    grid = C.repaired_fx_rates(C.fx_with_spike_flags(C.best_fx_quotes(q)))
    rows = {(r.quote_currency, r.rate_date.day): (r.fx_rate, r.source) for r in grid.collect()}
    assert len(rows) == 12
    assert [rows[("EUR", d)][0] for d in (1, 2, 3, 4)] == [Decimal("1.0000")] * 4
    assert rows[("EUR", 3)][1] == "IMPUTED" and rows[("EUR", 4)][1] == "API_PRIMARY"
    assert rows[("GBP", 1)] == (Decimal("2.0000"), "IMPUTED") and rows[("GBP", 2)] == (Decimal("2.0000"), "IMPUTED")
    assert all(rows[("JPY", d)][0] is None for d in (1, 2, 3, 4))


def test_overlap_cut_and_touching_versions(spark):
    prof = profiles(spark, [
        ("C1", "Gold", 1, "US", TS(2020, 1, 1), TS(2020, 2, 1), False, 1), ("C1", "Gold", 1, "US", TS(2020, 2, 1), None, True, 2),
        ("C2", "Gold", 1, "US", TS(2020, 1, 1), TS(2020, 3, 1), False, 3), ("C2", "Gold", 1, "US", TS(2020, 2, 1), None, True, 4),
    ])
    flagged = C.overlap_flags(prof)
    assert [r._seq for r in C.overlap_quarantine(flagged).collect()] == [3]
    ends = {r._seq: r.effective_to for r in C.repaired_profiles(flagged).collect()}
    assert ends == {1: TS(2020, 2, 1), 2: None, 3: TS(2020, 2, 1), 4: None}


def _fact(spark, order_rows, profile_rows, rate_rows=()):
    o = C.cleaned_orders(orders(spark, order_rows))
    p = profiles(spark, profile_rows)
    r = spark.createDataFrame([(d, "USD", q, Decimal(str(v)), "API_PRIMARY", None) for d, q, v in rate_rows],
                              "rate_date date, base_currency string, quote_currency string, fx_rate decimal(12,4), source string, ingested_at timestamp_ntz")
    return W.enriched_orders(o, p, r)


def test_point_in_time_versions(spark):
    fact = _fact(
        spark,
        [("O1", "C1", "2020-03-10", 1.0, "USD", 1), ("O2", "C2", "2020-03-10", 1.0, "USD", 2), ("O3", "C3", "2020-01-01", 1.0, "USD", 3), ("O4", "C4", "2020-05-01", 1.0, "USD", 4)],
        [
            ("C1", "Old", 1, "US", TS(2020, 1, 1), TS(2020, 3, 10, 12), False, 1), ("C1", "New", 1, "US", TS(2020, 3, 10, 12), None, True, 2),
            ("C2", "Old", 1, "US", TS(2020, 1, 1), TS(2020, 3, 10), False, 3), ("C2", "New", 1, "US", TS(2020, 3, 10), None, True, 4),
            ("C3", "Late", 1, "US", TS(2020, 2, 1), None, True, 5),
            ("C4", "A", 1, "US", TS(2020, 1, 1), None, True, 6), ("C4", "B", 1, "US", TS(2020, 2, 1), None, True, 7),
        ],
    )
    got = sorted((r.order_id, r.segment) for r in fact.collect())
    assert got == [("O1", "Old"), ("O2", "New"), ("O3", None), ("O4", "A"), ("O4", "B")]


def test_currency_conversion_rounding(spark):
    fact = _fact(
        spark,
        [("O1", "C1", "2020-01-01", 100.0, "INR", 1), ("O2", "C1", "2020-01-01", 100.0, "XXX", 2), ("O3", "C1", "2020-01-01", 0.01, "EUR", 3), ("O4", "C1", "2020-01-01", -0.01, "EUR", 4), ("O5", "C1", "2020-01-01", None, "EUR", 5)],
        [],
        [(D(2020, 1, 1), "INR", 83), (D(2020, 1, 1), "EUR", 2)],
    )
    got = {r.order_id: (r.fx_rate, r.amount_usd) for r in fact.collect()}
    assert got["O1"] == (Decimal("83.0000"), Decimal("1.20"))
    assert got["O2"] == (Decimal("1.0000"), Decimal("100.00"))
    assert got["O3"][1] == Decimal("0.01") and got["O4"][1] == Decimal("-0.01")
    assert got["O5"][1] is None


def test_dedup_before_reference_filter(spark):
    o = C.cleaned_orders(orders(spark, [("O1", "C9", "2020-01-01", 1.0, "USD", 1), ("O1", "C1", "2020-01-01", 1.0, "USD", 2), ("O2", "C9", "2020-01-01", 5.0, "USD", 3)]))
    customers = spark.createDataFrame([("C1", "n", "e", "US", "s")], "customer_id string, name string, email string, country string, signup_date string")
    kept, rejected = K.conformed_orders(o, customers)
    assert kept.count() == 0
    pay = C.cleaned_payments(spark.createDataFrame([("O2", "2020-01-02", "Card", "5", 9)], PAYMENT_SHEET))
    _, pay_rejects = K.conformed_payments(pay, kept)
    orphans = sorted((r.entity, r._seq) for r in K.rejected_orphans(rejected, pay_rejects).collect())
    assert orphans == [("order", 1), ("order", 3), ("payment", 9)]


def test_orphan_profile_stops_the_load(spark):
    customers = spark.createDataFrame([("C1", "n", "e", "US", "s")], "customer_id string, name string, email string, country string, signup_date string")
    prof = profiles(spark, [("C2", "Gold", 1, "US", TS(2020, 1, 1), None, True, 1), ("C1", "Gold", 1, "US", TS(2020, 1, 1), None, True, 2), ("C1", "Gold", 1, "US", TS(2020, 2, 1), None, True, 3)])
    empty_orders = spark.createDataFrame([], "order_id string, customer_id string")
    empty_pay = spark.createDataFrame([], "order_id string")
    v = K.integrity_violations(customers, empty_orders, empty_pay, prof)
    kinds = sorted((r.kind, r.key_value, r.rows) for r in v.collect())
    assert kinds == [("current_versions", "C1", 2), ("missing_parent", "C2", 1), ("open_versions", "C1", 2)]
    with pytest.raises(K.IntegrityError):
        K.raise_on_violations(v)


def test_exposure_amounts(spark):
    df = spark.createDataFrame([(Decimal("100.00"), Decimal("120.00"), 81), (Decimal("10.00"), Decimal("5.00"), 80), (Decimal("10.00"), Decimal("5.00"), None), (None, Decimal("1.00"), 99)],
                               "amount decimal(18,2), paid decimal(28,2), score int")
    rows = df.select(unpaid_amount("amount", "paid").alias("u"), "score").select("u", high_risk_amount("u", "score").alias("h")).collect()
    assert [(r.u, r.h) for r in rows] == [(Decimal("0.00"), Decimal("0.00")), (Decimal("5.00"), Decimal("0.00")), (Decimal("5.00"), Decimal("0.00")), (None, None)]


def test_mart_sums_ties_and_missing_segments(spark):
    fact = spark.createDataFrame(
        [
            ("O1", TS(2020, 1, 1), Decimal("100.00"), "SMB", 90, Decimal("50.00")),
            ("O2", TS(2020, 1, 1), Decimal("50.00"), "Silver", 10, Decimal("50.00")),
            ("O3", TS(2020, 1, 2), None, None, 10, None),
        ],
        "order_id string, order_date timestamp_ntz, amount decimal(18,2), segment string, risk_score int, amount_usd decimal(18,2)",
    )
    totals = spark.createDataFrame([("O1", Decimal("120.00"), D(2020, 1, 5), 1)], "order_id string, total_paid_amount decimal(28,2), last_payment_date date, payment_count long")
    mart = {r.report_date: r for r in W.daily_mart(fact, totals).collect()}
    d1, d2 = mart[D(2020, 1, 1)], mart[D(2020, 1, 2)]
    assert (d1.total_revenue_raw, d1.total_revenue_usd, d1.paid_exposure, d1.unpaid_exposure, d1.high_risk_unpaid_amounts) == (
        Decimal("150.00"), Decimal("100.00"), Decimal("120.00"), Decimal("50.00"), Decimal("0.00"))
    assert d1.top_segment_by_revenue == "SMB"
    assert (d2.total_revenue_raw, d2.total_revenue_usd, d2.paid_exposure, d2.unpaid_exposure, d2.top_segment_by_revenue) == (
        Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), "N/A")


def test_mart_without_payments_is_all_unpaid(spark):
    fact = spark.createDataFrame([("O1", TS(2020, 1, 1), Decimal("100.00"), "Gold", 90, Decimal("1.00")), ("O2", TS(2020, 1, 1), Decimal("-5.00"), "Gold", 90, Decimal("1.00"))],
                                 "order_id string, order_date timestamp_ntz, amount decimal(18,2), segment string, risk_score int, amount_usd decimal(18,2)")
    totals = spark.createDataFrame([], "order_id string, total_paid_amount decimal(28,2), last_payment_date date, payment_count long")
    r = W.daily_mart(fact, totals).collect()[0]
    assert (r.paid_exposure, r.unpaid_exposure, r.high_risk_unpaid_amounts) == (Decimal("0.00"), Decimal("100.00"), Decimal("100.00"))


def test_dimension_keeps_customers_without_profile(spark):
    customers = spark.createDataFrame([("C1", "n", "e", "US", "s"), ("C2", "n", "e", "US", "s")], "customer_id string, name string, email string, country string, signup_date string")
    prof = profiles(spark, [("C1", "Gold", 1, "US", TS(2020, 1, 1), None, True, 1), ("C1", "SMB", 1, "US", TS(2020, 2, 1), None, True, 2), ("C2", "Gold", 1, "US", TS(2020, 1, 1), None, False, 3)])
    got = sorted((r.customer_id, r.segment) for r in W.customer_dimension(customers, prof).collect())
    assert got == [("C1", "Gold"), ("C1", "SMB"), ("C2", None)]


def test_money_helpers_on_zero_rate(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("0.0000"))], "a decimal(18,2), r decimal(12,4)")
    assert df.select(convert_currency("a", "r").alias("x")).first().x is None
    assert F is not None


def test_a_busy_customer_is_split_by_adaptive_execution(spark):
    """One customer with nearly all orders: the plan splits its partition, and no row is lost."""
    from martforge.operators.history import point_in_time_join

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        day = F.to_timestamp_ntz(F.lit("2024-01-01"))
        who = F.when(F.col("id") % 50 == 0, F.concat(F.lit("C"), "id")).otherwise("BUSY")
        orders = spark.range(0, 60_000, 1, 8).select("id", who.alias("customer_id"), day.alias("order_date"))
        versions = [("BUSY", "Gold", TS(2023, 1, 1), TS(2024, 6, 1)), ("BUSY", "SMB", TS(2024, 6, 1), None)]
        history = spark.createDataFrame(versions, "customer_id string, segment string, a timestamp_ntz, b timestamp_ntz")
        joined = point_in_time_join(orders, history, "customer_id", "order_date", "a", "b", ["segment"])
        assert {r.segment: r["count"] for r in joined.groupBy("segment").count().collect()} == {"Gold": 58_800, None: 1_200}
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_deviation_of_exactly_half_is_no_spike(spark):
    from martforge.functions.series import is_spike

    rows = [(0.9, "0.60000", False), (0.9001, "0.60000", True), (0.3, "0.60000", False), (0.2999, "0.60000", True), (None, "0.6", False)]
    df = spark.createDataFrame([(a, Decimal(b), c) for a, b, c in rows], "rate double, median decimal(12,5), want boolean")
    assert df.where(is_spike(F.col("rate"), F.col("median")) != F.col("want")).count() == 0


def test_a_line_value_is_rounded_once(spark):
    from martforge.plans.reports import order_lines

    items = "array<struct<sku:string, qty:int, unit_price:double>>"
    df = spark.createDataFrame([("O1", [("a", 1, 0.00499999999), ("b", 3, 0.005)])], f"order_id string, items {items}")
    assert [r.line_value for r in order_lines(df).orderBy("line_no").collect()] == [Decimal("0.00"), Decimal("0.02")]


def test_an_oversized_usd_amount_is_null(spark):
    df = spark.createDataFrame([(Decimal("9999999999999999.99"), Decimal("0.0001"))], "a decimal(18,2), r decimal(12,4)")
    assert df.select(convert_currency("a", "r").alias("x")).first().x is None


def test_small_distinct_counts_are_exact(spark):
    """Many days of 99 customers each: sketches alone miss some of them."""
    from martforge.plans.approx import daily_distinct_customers

    day = F.date_add(F.lit("2000-01-01").cast("date"), F.floor(F.col("id") / 99).cast("int"))
    orders = spark.range(99 * 3000).select(day.cast("timestamp_ntz").alias("order_date"), F.concat(F.lit("C"), "id").alias("customer_id"))
    days = daily_distinct_customers(orders).where("grain = 'day'")
    assert [tuple(r) for r in days.select("customers").distinct().collect()] == [(99,)] and days.count() == 3000


def test_rejected_orders_from_unknown_customers(spark):
    rows = [("O1", "C9", "2020-01-01", 1.0, "USD", 1), ("O1", "C1", "2020-01-01", 1.0, "USD", 2), ("O2", "C1", "2020-01-01", 5.0, "USD", 3),
            ("O2", "C9", "2020-01-01", 5.0, "USD", 4), ("O3", "C8", "2020-01-01", 5.0, "USD", 5)]
    clean = C.cleaned_orders(orders(spark, rows))
    customers = spark.createDataFrame([("C1",), (None,)], "customer_id string")
    unknown = missing_refs(clean, customers, "customer_id")
    assert sorted(r.customer_id for r in unknown.collect()) == ["C8", "C9"]
    assert sorted(r._seq for r in K.rejected_orders(clean, unknown, lambda df: df).collect()) == [1, 5]


def test_count_table_needs_no_python(spark):
    table = count_table(spark, [("raw", "raw_orders", 3), ("cleaned", "cleaned_orders", 2**40)])
    assert [tuple(r) for r in table.collect()] == [("raw", "raw_orders", 3), ("cleaned", "cleaned_orders", 2**40)]
    assert count_table(spark, []).count() == 0
    assert "ExistingRDD" not in table._jdf.queryExecution().toString()
