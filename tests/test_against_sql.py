"""Compare every SQL-expressible job with its reference query on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from orderloom.jobs import jobs
from orderloom.plain_sql import statement_names
from tests.comparing import (
    assert_results_equal,
    run_reference_query,
    run_sql,
    to_sorted_tuples,
)

TABLE_FIXTURES = ["sample_tables", "awkward_tables", "empty_tables"]

pytestmark = pytest.mark.parametrize("tables", TABLE_FIXTURES)


@pytest.fixture(scope="module")
def running_jobs(request, spark):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"]) for item in items
    ]
    locations = {tables: request.getfixturevalue(tables) for _, tables in cases}

    def run_job(job, tables):
        return jobs()[job](spark, locations[tables]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_jobs, job, tables):
    return running_jobs[job, tables].result()


@pytest.fixture
def location(request, tables):
    return request.getfixturevalue(tables)


def assert_new_sequential_ids(ids, location, table, id_column):
    ((max_existing_id,),) = to_sorted_tuples(
        run_sql(location, f"SELECT max({id_column}) FROM {table}")
    )
    ids = sorted(ids.to_pylist())
    assert all(new_id > max_existing_id for new_id in ids)
    assert all(next_id - prev_id == 1 for prev_id, next_id in zip(ids, ids[1:]))


@pytest.mark.parametrize("job", sorted(set(jobs()) & set(statement_names())))
def test_result_matches_reference_query(job, result, location):
    assert_results_equal(result, run_reference_query(job, location))


@pytest.mark.parametrize(
    ("job", "statement", "entity"),
    [
        ("merge_customer_names", "customers_with_merged_names", "customer"),
        ("merge_product_names", "products_with_merged_names", "product"),
        ("upsert_customers", "customers_after_calls", "customer"),
        ("upsert_products", "products_after_calls", "product"),
    ],
)
def test_dimension_upsert_matches_reference_with_new_ids(
    statement, entity, result, location
):
    id_column = f"{entity}_id"
    is_new = pc.equal(result["change_kind"], "inserted")
    assert_new_sequential_ids(
        result[id_column].filter(is_new), location, f"core_{entity}", id_column
    )
    existing_ids = pc.if_else(is_new, pa.scalar(None, pa.int64()), result[id_column])
    assert_results_equal(
        result.set_column(1, id_column, existing_ids),
        run_reference_query(statement, location),
    )


@pytest.mark.parametrize(
    ("job", "statement", "entity"),
    [
        ("load_new_orders", "orders_for_known_buyers", "order"),
        ("load_late_order_lines", "lines_for_loaded_orders", "order_line"),
    ],
)
def test_inserts_match_reference_with_new_ids(statement, entity, result, location):
    id_column = f"{entity}_id"
    assert_new_sequential_ids(result[id_column], location, f"core_{entity}", id_column)
    assert_results_equal(
        result.drop_columns(id_column), run_reference_query(statement, location)
    )


@pytest.mark.parametrize("job", ["quarantine_replay"])
def test_replayed_lines_match_reference_with_new_ids(result, location):
    is_loaded = pc.equal(result["outcome"], "loaded")
    ids = result["order_line_id"]
    assert ids.is_valid().to_pylist() == is_loaded.to_pylist()
    assert_new_sequential_ids(
        ids.filter(is_loaded), location, "core_order_line", "order_line_id"
    )
    assert_results_equal(
        result.drop_columns("order_line_id"),
        run_reference_query("lines_after_replay", location),
    )


@pytest.mark.parametrize("job", ["concurrent_load_and_upserts"])
def test_master_data_is_consistent_after_concurrent_writes(result, location):
    expected = run_reference_query("master_data_after_both_streams", location)
    assert_results_equal(
        result.drop_columns("entity_id"), expected.drop_columns("entity_id")
    )
    assert all(
        expected_row[2] in (None, row[2])
        for row, expected_row in zip(
            to_sorted_tuples(result), to_sorted_tuples(expected)
        )
    )
    assert len(set(to_sorted_tuples(result.select(["entity", "entity_id"])))) == len(
        result
    )


@pytest.mark.parametrize("job", ["stream_drop_resent_files"])
def test_deduplicates_files_by_content(result, location):
    contents = result.drop_columns(["file_name", "received_at"])
    assert_results_equal(
        contents, run_reference_query("distinct_file_contents", location)
    )
    select_list = (
        "sender, sha256(file_bytes), octet_length(file_bytes), file_name, received_at"
    )
    source_files = run_sql(
        location, f"SELECT {select_list} FROM edi_files WHERE suffix(file_name, '.edi')"
    )
    assert set(to_sorted_tuples(result)) <= set(to_sorted_tuples(source_files))


@pytest.mark.parametrize("job", ["approx_similar_buyers"])
def test_finds_all_similar_buyer_pairs(result, location):
    assert_results_equal(result, run_reference_query("similar_buyer_pairs", location))


@pytest.mark.parametrize("job", ["approx_active_buyers"])
def test_approx_distinct_counts_are_within_tolerance(result, location):
    exact_rows = to_sorted_tuples(
        run_reference_query("active_buyers_per_period", location)
    )
    assert [row[:3] for row in to_sorted_tuples(result)] == [
        row[:3] for row in exact_rows
    ]
    for approx_row, exact_row in zip(to_sorted_tuples(result), exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("job", ["approx_order_value_quantiles"])
def test_approx_quantiles_are_within_rank_tolerance(result, location):
    values_by_month = dict(
        to_sorted_tuples(run_reference_query("order_values_per_month", location))
    )
    assert [row[0] for row in to_sorted_tuples(result)] == list(values_by_month)
    for month, count, *estimates in to_sorted_tuples(result):
        values, rank_tolerance = values_by_month[month], 0.005 * count + 1
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value <= estimate for value in values)
                >= quantile * count - rank_tolerance
            )
            assert (
                sum(value < estimate for value in values)
                <= quantile * count + rank_tolerance
            )


@pytest.mark.parametrize("job", ["approx_heavy_skus"])
def test_finds_heavy_hitter_skus(result, location):
    exact_counts = dict(
        to_sorted_tuples(
            run_sql(location, "SELECT sku, count(*) FROM stg_order_line GROUP BY sku")
        )
    )
    total = sum(exact_counts.values())
    heavy_hitters = {
        sku for sku, line_count in exact_counts.items() if line_count >= 0.001 * total
    }
    assert heavy_hitters <= set(result["sku"].to_pylist())
    for sku, estimate, total_lines in to_sorted_tuples(result):
        assert total_lines == total
        assert exact_counts[sku] >= 0.0008 * total
        assert abs(estimate - exact_counts[sku]) <= 0.0002 * total


@pytest.mark.parametrize(
    ("job", "statement", "learned", "lowest", "highest"),
    [
        (
            "forecast_product_demand",
            "demand_in_test_months",
            "forecast_quantity",
            0,
            1e30,
        ),
        ("predict_buyer_lapse", "buyers_at_cutoff", "lapse_probability", 0, 1),
        ("estimate_missing_prices", "lines_to_price", "estimated_price", 1e-9, 1e30),
        ("segment_buyers", "buyer_activity", "segment", 0, 4),
    ],
)
def test_predictions_cover_expected_rows_and_are_in_range(
    statement, learned, lowest, highest, result, location
):
    assert_results_equal(
        result.drop_columns(learned), run_reference_query(statement, location)
    )
    assert all(
        lowest <= prediction <= highest for prediction in result[learned].to_pylist()
    )
