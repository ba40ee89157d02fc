"""Tests that sketches and samples stay within their error bounds relative to exact SQL results."""

from fractions import Fraction

import pytest

from claimstar.plans.estimates import sketches
from claimstar.plans.estimates.sampling import audit_sample, run_audit_sample
from claimstar.sources.feeds import read_source
from tests.support import collect_sorted_rows, connect_duckdb

ON_SAMPLE_AND_EDGE_CASES = pytest.mark.parametrize(
    "data_dir", ["large_dir", "awkward_dir"], indirect=True
)


@ON_SAMPLE_AND_EDGE_CASES
def test_approx_distinct_patient_counts_are_within_five_percent(spark, data_dir):
    connection = connect_duckdb(
        data_dir, found=sketches.run_approx_distinct_patients(spark, data_dir)
    )
    mismatches = connection.sql("""WITH states AS (
            SELECT provider_id, last(state ORDER BY feed_pos) AS state FROM hospitals GROUP BY ALL
        ), exact AS (
            SELECT state, period, count(*) AS claims, count(DISTINCT patient_id) AS patients
            FROM claims JOIN states USING (provider_id),
                unnest([strftime(admit_date, '%Y-%m'), strftime(admit_date, '%Y'), 'all'])
                    AS periods (period)
            WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL
            GROUP BY ALL
        )
        FROM exact e
        FULL JOIN found f ON e.state IS NOT DISTINCT FROM f.state AND e.period = f.period
        WHERE claims IS DISTINCT FROM total_claims
            OR abs(approx_patients - patients) > greatest(1, 0.05 * patients)""")
    assert mismatches.fetchall() == []


@ON_SAMPLE_AND_EDGE_CASES
def test_approx_quantiles_are_observed_payments_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        """SELECT diagnosis_code, payer_type, list_sort(list(avg_payment))
        FROM claims WHERE avg_payment IS NOT NULL GROUP BY ALL"""
    )
    payments_by_group = {
        (code, payer): payments for code, payer, payments in groups.fetchall()
    }
    rows = sketches.run_approx_payment_quantiles(spark, data_dir).collect()
    assert len(rows) == len(payments_by_group)
    for code, payer, count, *estimates in rows:
        payments = payments_by_group[code, payer]
        assert count == len(payments)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = payments.index(estimate) + 1
            tolerance = 0.002 * count + 1
            assert (
                min_rank - tolerance
                <= quantile * count
                <= min_rank + payments.count(estimate) - 1 + tolerance
            )


def check_heavy_billers(rows, exact_counts, min_share):
    total = sum(exact_counts.values())
    assert {pair for pair, n in exact_counts.items() if n >= min_share * total} <= {
        row[:2] for row in rows
    }
    for provider, code, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[provider, code] >= min_share / 2 * total
        assert abs(estimate - exact_counts[provider, code]) <= min_share / 2 * total


@ON_SAMPLE_AND_EDGE_CASES
def test_finds_all_heavy_billers(spark, data_dir):
    pair_counts = connect_duckdb(data_dir).sql(
        """SELECT (provider_id, diagnosis_code), count(*) FROM claims
        WHERE provider_id IS NOT NULL AND diagnosis_code IS NOT NULL GROUP BY ALL"""
    )
    rows = sketches.run_approx_heavy_billers(spark, data_dir).collect()
    check_heavy_billers(rows, dict(pair_counts.fetchall()), Fraction(1, 1000))


def test_biller_at_threshold_is_retained_after_merging_many_sketches(spark):
    claims = spark.range(0, 100_000, numPartitions=40).selectExpr(
        "IF(id % 100 = 0, -1, id) AS provider_id", "' A 1' AS diagnosis_code"
    )
    exact_counts = {(-1, " A 1"): 1000} | {
        (n, " A 1"): 1 for n in range(100_000) if n % 100
    }
    min_share = Fraction(1, 100)
    check_heavy_billers(
        sketches.find_heavy_billers(claims, min_share).collect(),
        exact_counts,
        min_share,
    )


@ON_SAMPLE_AND_EDGE_CASES
def test_audit_sample_is_complete_and_unbiased(spark, data_dir):
    connection = connect_duckdb(data_dir, drawn=run_audit_sample(spark, data_dir))
    connection.sql("""CREATE VIEW population AS
        SELECT provider_id, claim_id, avg_payment AS paid, count(*) OVER own AS n,
            (row_number() OVER (own ORDER BY feed_pos) - 0.5) / count(*) OVER own AS by_position,
            (row_number() OVER (own ORDER BY claim_id) - 0.5) / count(*) OVER own AS by_id
        FROM (FROM claims QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id))
        WHERE claim_id IS NOT NULL AND provider_id IS NOT NULL
        WINDOW own AS (PARTITION BY provider_id)""")
    mismatches = connection.sql(
        """SELECT provider_id FROM population FULL JOIN drawn USING (provider_id, claim_id)
        GROUP BY provider_id, n
        HAVING n IS NULL
            OR list_sort(list_distinct(list(draw_no))) <> generate_series(1, least(n, 30))
            OR count(*) <> n
            OR bool_or(hospital_claims <> n OR sample_weight <> n / least(n, 30))
            OR bool_or(draw_no > 0 AND avg_payment IS DISTINCT FROM paid)"""
    )
    assert mismatches.fetchall() == []
    sample_size, *mean_ranks = connection.sql(
        "SELECT count(*), avg(by_position), avg(by_id) FROM population JOIN drawn USING (claim_id)"
    ).fetchall()[0]
    assert mean_ranks == pytest.approx([0.5, 0.5], abs=1.5 / sample_size**0.5)


def test_audit_sample_depends_on_seed_not_partitioning(spark, small_dir):
    claims = read_source(spark, small_dir, "claims")
    sample_rows = collect_sorted_rows(audit_sample(claims, seed=1))
    assert (
        collect_sorted_rows(audit_sample(claims.repartition(7), seed=1)) == sample_rows
    )
    assert collect_sorted_rows(audit_sample(claims, seed=2)) != sample_rows
