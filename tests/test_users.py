"""Tests for tenant user search, erasure and export. All names and addresses are synthetic."""

from datetime import datetime

import pytest

from ledgermill import read_table
from ledgermill.plans import privacy, tenants
from tests.support import (
    collect_warehouse_rows,
    write_landing_tables,
    collect_sorted_rows,
)

JANUARY = [datetime(2024, 1, day) for day in range(1, 31)]


def make_request(request_id, command, subject_id, **columns):
    row = {
        "request_id": request_id,
        "received_at": JANUARY[request_id],
        "tenant_id": "t",
        "user_id": subject_id,
    }
    return row | {"command": command, "subject_id": subject_id} | columns


def create(request_id, subject_id, full_name):
    arguments = {"email": f"{subject_id}@firm.example", "full_name": full_name}
    return make_request(request_id, "create_user", subject_id, user_args=arguments)


def make_erasure_request(
    request_id, subject_id, confirmed=True, table_names=None, **columns
):
    arguments = {"confirmed": confirmed, "table_names": table_names}
    return make_request(
        request_id, "erase_data", subject_id, privacy_args=arguments, **columns
    )


def test_search_matches_literally_with_turkish_case_folding_and_skips_deleted_users(
    spark, landing
):
    names = {"a": "IŞIK", "b": "Işıl", "c": "İşçi", "d": "ışın 5%", "e": "IŞIL"}
    requests = [
        create(n, subject_id, name)
        for n, (subject_id, name) in enumerate(names.items())
    ]
    write_landing_tables(
        landing,
        api_requests=[*requests, make_request(9, "delete_user", "e", user_id="a")],
    )
    hits = tenants.search_tenant_users(spark, landing, ["IŞ", "%", "_"], page_size=2)
    assert collect_sorted_rows(
        hits, "search_term", "subject_id", "page_no", "row_no", "total"
    ) == [
        ("%", "d", 1, 1, 1),
        ("IŞ", "a", 1, 1, 3),
        ("IŞ", "b", 1, 2, 3),
        ("IŞ", "d", 2, 1, 3),
    ]


def test_erasure_skips_rejected_requests_applies_to_later_users_and_persists_after_replay(
    spark, landing, warehouse_dir
):
    legal_hold_card = {
        "card_id": 1,
        "tenant_id": "t",
        "subject_id": "can",
        "legal_basis": "legal_obligation",
    }
    create_requests = [
        create(0, "ada", "Ada Kaya"),
        create(1, "bora", "Bora"),
        create(2, "can", "Can"),
    ]
    ineligible_requests = [
        make_erasure_request(4, "bora", confirmed=None),
        make_erasure_request(5, "bora", table_names=["Users"]),
        make_erasure_request(6, "can"),
    ]
    admin_requests = [
        make_erasure_request(3, "ada", user_id="panel"),
        *ineligible_requests,
        make_erasure_request(7, "bora", tenant_id="other"),
        make_erasure_request(8, "deniz"),
    ]
    write_landing_tables(
        landing,
        api_requests=[*create_requests, make_erasure_request(3, "ada")],
        admin_requests=admin_requests * 2,
        audit_log=[],
    )
    write_landing_tables(
        landing,
        party_cards=[legal_hold_card | {"retention_until": datetime(2030, 1, 1)}],
    )
    privacy.user_erasure(spark, landing, warehouse_dir)
    erased = privacy.user_erasure(
        spark,
        write_landing_tables(landing, api_requests=[create(9, "deniz", "Deniz Kaya")]),
        warehouse_dir,
    )

    assert collect_sorted_rows(erased, "subject_id", "full_name", "anonymized_by") == [
        ("ada", "anonymized", "ada"),
        ("bora", "Bora", None),
        ("can", "Can", None),
        ("deniz", "anonymized", "deniz"),
    ]
    audit = read_table(spark, warehouse_dir, "audit_log")
    assert collect_sorted_rows(audit, "request_id", "admin_request_id") == [
        (None, 3),
        (None, 8),
        (3, None),
    ]
    outcomes = read_table(spark, warehouse_dir, "user_erasure_outcomes").filter(
        "outcome != 'granted'"
    )
    assert collect_sorted_rows(outcomes, "request_id", "outcome") == [
        (4, "unconfirmed"),
        (6, "legal_hold"),
    ]
    tenants.user_directory_replay(spark, landing, warehouse_dir)
    assert "Kaya" not in repr(collect_warehouse_rows(spark, warehouse_dir))
    assert tenants.search_tenant_users(spark, warehouse_dir, ["kaya"]).count() == 0


def test_user_export_round_trips_in_every_format_and_is_retrievable_by_request(
    spark, landing, warehouse_dir
):
    def make_export_request(request_id, user_id="ada", **arguments):
        return make_request(
            request_id, "export_data", "ada", user_id=user_id, privacy_args=arguments
        )

    name = ' "Ada",\r\n<Kaya> '
    admin_requests = [
        make_export_request(2, export_format="csv", date_to=JANUARY[1]),
        make_export_request(3, export_format="xml", date_from=JANUARY[1]),
    ]
    admin_requests += [
        make_export_request(4, date_from=JANUARY[2]),
        make_export_request(5, user_id="bora"),
        make_export_request(6, export_format="JSON"),
    ]
    write_landing_tables(
        landing,
        api_requests=[create(1, "ada", name), make_export_request(2)],
        admin_requests=admin_requests,
        audit_log=[],
    )
    exported = privacy.user_export(spark, landing, warehouse_dir)
    assert collect_sorted_rows(
        exported, "export_format", "source_log", "request_id", "full_name"
    ) == [
        ("csv", "admin_requests", 2, name),
        ("json", "api_requests", 2, name),
        ("xml", "admin_requests", 3, name),
    ]
    assert read_table(spark, warehouse_dir, "audit_log").count() == 3
    (record,) = privacy.read_user_export(
        spark, warehouse_dir, "admin_requests", 3
    ).collect()
    assert record.created_at == JANUARY[1] and "deleted_at" not in record
    with pytest.raises(LookupError):
        privacy.read_user_export(spark, warehouse_dir, "admin_requests", 5)
