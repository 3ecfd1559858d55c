"""Test sketches, samples and models against exact results or holdout data. Hand-built rows are synthetic."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.ml import PipelineModel

from gatehouse.plans import anomalies, metrics, predictions, validation
from gatehouse.plans.expected import build_standalone_sql
from gatehouse.session import session_settings
from tests.builders import (
    timestamp_at,
    body,
    write_input_file,
    make_nino,
    collect_sorted_rows,
)
from tests.compare import run_duckdb_sql
from tests.settings import LARGE_DATA_SETTINGS

CUTOFF_DAY = 21


@pytest.fixture(params=["sf0.1", "awkward"])
def tables(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def query(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_duckdb_sql(build_standalone_sql(sql), data_dir).to_pylist()
    ]


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, tables):
    latencies = defaultdict(list)
    for operation, day, nanos in query(
        "SELECT operation, ts::DATE, timer_ns FROM read_replies WHERE timer_ns IS NOT NULL ORDER BY timer_ns",
        tables,
    ):
        latencies[operation, str(day)].append(nanos)
        latencies[operation, "all"].append(nanos)
    actual = collect_sorted_rows(metrics.approx_latency_percentiles(spark, tables))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(values)) for key, values in latencies.items()
    )
    for operation, period, count, *estimates in actual:
        for percentile, estimate in zip((50, 95, 99), estimates, strict=True):
            low, high = (
                latencies[operation, period][
                    math.ceil(count * (percentile + tolerance) / 100) - 1
                ]
                for tolerance in (-0.5, 0.5)
            )
            assert low <= estimate <= high


def test_approx_active_people_is_within_five_percent(spark, tables):
    ninos_by_group = defaultdict(list)
    for day, operation, nino in query(
        "SELECT ts::DATE, operation, nino FROM paired_calls WHERE nino IS NOT NULL AND operation <> 'Create'",
        tables,
    ):
        ninos_by_group[day, operation].append(nino)
        ninos_by_group[day, "all"].append(nino)
    actual = collect_sorted_rows(metrics.approx_active_people(spark, tables))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ninos)) for key, ninos in ninos_by_group.items()
    )
    for day, operation, _, *estimates in actual:
        for window_days, estimate in zip((1, 7), estimates, strict=True):
            exact = len(
                {
                    nino
                    for lag in range(window_days)
                    for nino in ninos_by_group[day - timedelta(lag), operation]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_stratified_sample_has_exact_sizes_and_weights(spark, tables):
    rejected = set(
        query(
            "SELECT request_id, operation, verdict FROM screened WHERE verdict <> 'accepted'",
            tables,
        )
    )
    stratum_sizes = Counter(row[1:] for row in rejected)
    sample = collect_sorted_rows(validation.quarantine_review_sample(spark, tables))
    assert len({row[:3] for row in sample} & rejected) == len(sample)
    assert Counter(row[1:] for row in sample) == {
        (*key, size, size / min(size, 25)): min(size, 25)
        for key, size in stratum_sizes.items()
    }


def test_sample_is_order_independent_and_uniform_over_ids(spark, tmp_path):
    rows = [{"request_id": request_id} for request_id in range(4000)]
    write_input_file(tmp_path / "whole", "applications", rows)
    for batch in (rows[:999:-1], rows[:2000]):
        write_input_file(tmp_path / "split", "applications", batch)
    single_file_sample, multi_file_sample = (
        collect_sorted_rows(
            validation.quarantine_review_sample(
                spark, str(tmp_path / name), per_stratum=400
            ),
            "request_id",
        )
        for name in ("whole", "split")
    )
    assert single_file_sample == multi_file_sample
    assert all(
        70 <= count <= 130
        for count in Counter(
            request_id // 1000 for (request_id,) in single_file_sample
        ).values()
    )


def assert_score_quality(scored_df, labels, min_auc: float, max_bias: float):
    pdf = scored_df.toPandas()
    assert sorted(zip(pdf.request_id, pdf.label)) == sorted(labels)
    assert pdf.probability.between(0, 1).all()
    positives = pdf.label.sum()
    negatives = (1 - pdf.label).sum()
    rank_sum = pdf.probability.rank()[pdf.label == 1].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= min_auc
    assert abs(pdf.probability.mean() - pdf.label.mean()) <= max_bias


def test_predicts_rejections_on_holdout_week(spark, data_root, output_dir):
    data_dir = str(data_root / "sf0.1")
    labels = query(
        """SELECT request_id, (status = 400)::INT FROM accepted JOIN (
            SELECT request_id, first(upstream_status ORDER BY ts, reply_id) AS status FROM provider_replies GROUP BY ALL
        ) USING (request_id) WHERE operation = 'create' AND status IN (201, 400) AND ts >= '2025-02-24'""",
        data_dir,
    )
    assert_score_quality(
        predictions.predict_provider_rejection(spark, data_dir, output_dir),
        labels,
        0.65,
        0.05,
    )
    assert PipelineModel.load(f"{output_dir}/model").stages


def test_predicts_failures_on_holdout_week(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = query(
        "SELECT request_id, (NOT good)::INT FROM paired_calls WHERE ts >= '2025-02-24'",
        data_dir,
    )
    assert_score_quality(
        predictions.predict_call_failure(spark, data_dir), labels, 0.6, 0.03
    )


def test_scores_do_not_depend_on_partitioning(spark, awkward_dir):
    scores = collect_sorted_rows(predictions.predict_call_failure(spark, awkward_dir))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_sorted_rows(predictions.predict_call_failure(spark, awkward_dir))
            == scores
        )


def test_probability_defaults_to_half_without_training_data(spark, input_dir):
    write_input_file(
        input_dir,
        "applications",
        [{"request_id": 1, "ts": timestamp_at(days=CUTOFF_DAY), "body": body()}],
    )
    write_input_file(
        input_dir,
        "provider_replies",
        [{"reply_id": 1, "request_id": 1, "upstream_status": 400}],
    )
    assert collect_sorted_rows(
        predictions.predict_provider_rejection(spark, input_dir)
    ) == [(1, 1, 0.5)]


def test_call_score_has_no_leakage_from_own_or_future_replies(spark, input_dir):
    cutoff = timestamp_at(days=CUTOFF_DAY)
    calls = [
        {"request_id": i, "ts": cutoff - timedelta(seconds=20 * i)} for i in range(200)
    ]
    write_input_file(input_dir, "provider_calls", calls)
    write_input_file(
        input_dir,
        "provider_replies",
        [
            {**call, "reply_id": call["request_id"], "upstream_status": 201}
            for call in calls[40:]
        ],
    )
    [(_, _, label, baseline_score)] = collect_sorted_rows(
        predictions.predict_call_failure(spark, input_dir)
    )
    own_and_future_replies = [(0, -90), (0, 0), (1, 1), (2, 1)]
    write_input_file(
        input_dir,
        "provider_replies",
        [
            {
                "reply_id": -i,
                "request_id": request_id,
                "ts": cutoff + timedelta(seconds=delay),
                "upstream_status": 201,
            }
            for i, (request_id, delay) in enumerate(own_and_future_replies)
        ],
    )
    assert label == 1
    assert collect_sorted_rows(predictions.predict_call_failure(spark, input_dir)) == [
        (0, "create", 0, baseline_score)
    ]


@pytest.mark.parametrize(("scale", "bar"), [("sf0.01", 0.9), ("sf0.1", 0.6)])
def test_forecast_outperforms_hourly_mean_baseline(spark, data_root, scale, bar):
    data_dir = str(data_root / scale)
    hourly_counts = query(
        "SELECT operation, date_trunc('hour', ts), count(*) FROM paired_calls GROUP BY ALL",
        data_dir,
    )
    means = Counter()
    actual = {(operation, hour): calls for operation, hour, calls in hourly_counts}
    for operation, hour, calls in hourly_counts:
        means[operation] += (
            calls * (hour < timestamp_at(days=CUTOFF_DAY)) / (CUTOFF_DAY * 24)
        )
    forecast_rows = collect_sorted_rows(
        predictions.forecast_hourly_calls(spark, data_dir)
    )
    assert len(forecast_rows) == 4 * 168
    assert all(
        calls == actual.get((operation, hour), 0) and forecast >= 0
        for operation, hour, calls, forecast in forecast_rows
    )
    total_abs_error = sum(
        abs(calls - forecast) for _, _, calls, forecast in forecast_rows
    )
    assert total_abs_error <= bar * sum(
        abs(calls - means[operation]) for operation, _, calls, _ in forecast_rows
    )


def test_forecast_has_no_leakage_from_holdout_week(spark, input_dir):
    write_input_file(
        input_dir,
        "provider_calls",
        [{"request_id": i, "ts": timestamp_at(hours=i * 7)} for i in range(70)],
    )
    baseline = collect_sorted_rows(
        predictions.forecast_hourly_calls(spark, input_dir).drop("actual")
    )
    holdout_calls = [
        {"request_id": 100, "ts": timestamp_at(days=CUTOFF_DAY)},
        {"request_id": 101, "ts": timestamp_at(days=22), "operation": "query"},
    ]
    write_input_file(input_dir, "provider_calls", holdout_calls)
    assert (
        collect_sorted_rows(
            predictions.forecast_hourly_calls(spark, input_dir).drop("actual")
        )
        == baseline
    )


def test_log_templates_mask_parameters_and_flag_new_failures(spark, input_dir):
    names = ["Ann", "Bob", "Cy", "Di", "Ed", "Flo"]
    messages = [
        *(
            f"For NINO [{make_nino(i)}], greeted {name} at desk {i}"
            for i, name in enumerate(names)
        ),
        *(
            f"mail to {name}@example.com bounced" + "\n at relay.send(12)" * len(name)
            for name in names
        ),
        None,
    ]
    logs = [
        {"log_id": log_id, "message": message}
        for log_id, message in enumerate(messages)
    ]
    write_input_file(
        input_dir,
        "service_logs",
        [
            *logs,
            *logs,
            {
                "log_id": 99,
                "ts": timestamp_at(days=20),
                "message": "disk is full on lane 3",
            },
        ],
    )
    write_input_file(
        input_dir,
        "provider_replies",
        [{"reply_id": 1, "transport_error": f"No route to {make_nino(1)}"}],
    )
    assert collect_sorted_rows(
        anomalies.cluster_log_messages(spark, input_dir),
        "source",
        "template",
        "messages",
        "is_new",
    ) == [
        ("provider_error", "No route to <NINO>", 1, False),
        ("service_log", "disk is full on lane #", 1, True),
        ("service_log", "greeted <*> at desk #", 6, False),
        ("service_log", "mail to <EMAIL> bounced at relay.send(#)", 6, False),
    ]


def test_rejection_messages_with_common_suffix_get_distinct_templates(report):
    rejection_messages = [
        f"{reason} for this application"
        for reason in (
            "Nominated account is needed",
            "Applicant age is wrong",
            "Postal address is incomplete",
            "Email contact is unavailable",
            "Chosen country is excluded",
            "Sort code is unknown",
        )
    ]
    replies = [
        {"reply_id": i, "upstream_status": 400, "response_body": text}
        for i, text in enumerate(rejection_messages)
    ]
    actual = report("cluster_log_messages", provider_replies=replies, service_logs=[])
    assert [template for _, template, *_ in actual] == sorted(rejection_messages)


@pytest.mark.usefixtures("as_if_large")
def test_injected_anomalous_callers_rank_highest_with_expected_reasons(
    spark, input_dir
):
    events = [
        (f"user-{user}", timestamp_at(days=day, hours=9 + (user + day) % 8), user, None)
        for user in range(100)
        for day in range(3)
    ]
    for day_offset in range(40):
        business_hours_ts = timestamp_at(days=day_offset, hours=9 + day_offset % 8)
        events += [
            ("night-owl", timestamp_at(days=day_offset, hours=day_offset % 8), 0, None),
            ("harvester", business_hours_ts, day_offset, None),
            ("locked-out", business_hours_ts, 0, "InvalidBearerToken"),
        ]
    indexed_events = list(enumerate(events))
    write_input_file(
        input_dir,
        "access_log",
        [
            {"request_id": i, "caller": caller, "ts": ts, "auth_reason": reason}
            for i, (caller, ts, _, reason) in indexed_events
        ],
    )
    write_input_file(
        input_dir,
        "claimant_checks",
        [{"request_id": i, "nino": make_nino(event[2])} for i, event in indexed_events],
    )
    write_input_file(input_dir, "account_queries", [])
    ranking = collect_sorted_rows(
        anomalies.score_unusual_callers(spark, input_dir),
        "place",
        "caller",
        "main_reason",
    )
    assert [row[0] for row in ranking] == list(range(1, 104))
    assert {row[1:] for row in ranking[:3]} == {
        ("night-owl", "rhythm"),
        ("harvester", "spread"),
        ("locked-out", "refusals"),
    }


def test_anomaly_report_counts_reconcile_on_edge_case_data(spark, awkward_dir):
    expected_callers = query(
        "SELECT caller, count(*), count(refusal) FROM sign_ins WHERE caller IS NOT NULL GROUP BY ALL",
        awkward_dir,
    )
    scored_df = anomalies.score_unusual_callers(spark, awkward_dir)
    assert collect_sorted_rows(scored_df, "caller", "requests", "refused") == sorted(
        expected_callers
    )
    [(message_count,)] = query(
        "SELECT count(DISTINCT log_id) FROM service_logs WHERE message <> ''",
        awkward_dir,
    )
    templates = collect_sorted_rows(
        anomalies.cluster_log_messages(spark, awkward_dir),
        "source",
        "template",
        "messages",
    )
    assert (
        sum(count for source, _, count in templates if source == "service_log")
        == message_count
    )
    assert "AB0000" not in repr(templates)
