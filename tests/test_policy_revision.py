"""Test SLA policy revisions against manually calculated compliance results."""

import json
from datetime import date

import pytest

from rentroll import cli
from rentroll.maintenance.queries import sla_policy_revision
from rentroll.maintenance.service_levels import InvalidPolicyError, ServiceLevel
from tests.comparison import collect_by_key
from tests.extracts import MASTER_DATA, rows, write_extracts

SLA_RESULT_COLUMNS = (
    "policy_version",
    "response_target_hours",
    "response_sla_met",
    "resolution_sla_met",
    "verdict_changed",
)
SERVICE_LEVEL = ServiceLevel("first", "high", 1, 2, date(2025, 1, 1), date(2025, 6, 30))


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("extracts"),
        **MASTER_DATA,
        work_orders=rows(
            "work_order_id priority opened_at first_response_at",
            ("eve", "high", "2025-06-30 23:59:59", "2025-07-01 03:00"),
            ("first-day", "high", "2025-07-01 00:00", "2025-07-01 03:00"),
            ("on-the-dot", "high", "2025-07-01 00:00", "2025-07-01 02:00"),
            ("unrevised", "low", "2026-06-30 00:00", None),
            ("now-overdue", "normal", "2026-06-30 00:00", None),
            ("still-in-time", "normal", "2026-06-30 11:59:59", None),
        ),
        work_order_status_history=rows(
            "work_order_id status event_at",
            ("on-the-dot", "closed", "2025-07-01 12:00"),
        ),
    )


def test_policy_version_is_selected_by_opened_date(spark, source_dir):
    assert collect_by_key(
        sla_policy_revision(spark, source_dir), "work_order_id", *SLA_RESULT_COLUMNS
    ) == {
        "eve": ("original", 4, True, False, False),
        "first-day": ("revised", 2, False, False, True),
        "on-the-dot": ("revised", 2, True, True, False),
        "unrevised": ("original", 48, None, None, False),
        "now-overdue": ("revised", 12, False, None, True),
        "still-in-time": ("revised", 12, None, None, False),
    }


def test_policy_file_is_applied_and_unmatched_orders_have_null_sla_results(
    spark, source_dir, tmp_path
):
    policy_path = tmp_path / "policy.json"
    output_dir = str(tmp_path / "verdicts")
    policy_path.write_text(json.dumps([SERVICE_LEVEL._asdict()], default=str))
    cli.main(
        [
            "run",
            "sla_policy_revision",
            "--source-dir",
            source_dir,
            "--policy",
            str(policy_path),
            "--output",
            output_dir,
        ]
    )
    sla_results = collect_by_key(
        spark.read.parquet(output_dir), "work_order_id", *SLA_RESULT_COLUMNS
    )
    assert len(sla_results) == 6
    assert sla_results["eve"] == ("first", 1, False, False, True)
    assert sla_results["first-day"] == (None, None, None, None, True)


@pytest.mark.parametrize(
    "policy",
    [
        [
            SERVICE_LEVEL._replace(effective_from=date(2025, 6, 30), effective_to=None),
            SERVICE_LEVEL,
        ],
        [
            SERVICE_LEVEL._replace(effective_from=date(2020, 1, 1), effective_to=None),
            SERVICE_LEVEL._replace(priority="low"),
            SERVICE_LEVEL,
        ],
        [SERVICE_LEVEL._replace(response_target_hours=0)],
        [SERVICE_LEVEL._replace(resolution_target_hours=1)],
        [SERVICE_LEVEL._replace(resolution_target_hours=None)],
        [SERVICE_LEVEL._replace(effective_to=date(2024, 12, 31))],
    ],
    ids=[
        "shared_day",
        "open_end",
        "no_time_to_respond",
        "equal_targets",
        "no_target",
        "reversed_dates",
    ],
)
def test_invalid_policy_raises_error(spark, source_dir, policy):
    with pytest.raises(InvalidPolicyError):
        sla_policy_revision(spark, source_dir, policy=policy)
