"""Hand-written test cases for rule logic where the Spark code and the reference SQL could share a bug."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from mendline.reconciliation.activation import activation_audit, compare_audits
from mendline.reconciliation.contact_email import email_patch
from mendline.reconciliation.rules import (
    ACTIVATION_DATE,
    ASSET_TERMINATION,
    TERMINATION_REASON,
    get_rules_by_name,
)
from mendline.reconciliation.settings import CrmCodes, RunSettings
from mendline.reconciliation.termination import (
    summarize_ceased_contracts,
    termination_patch,
)
from mendline.reconciliation.termination_reason import (
    get_blocked_contracts,
    build_reason_patch,
)
from tests.builders import (
    NOW,
    asset,
    make_billing_account,
    make_contract,
    customer,
    make_tables,
    order,
)
from tests.comparison import assert_same_rows

SETTINGS = RunSettings(NOW)
CEASED_CONTRACT = make_contract(status="CESSATO")


def get_proposed_dates(tables, settings=SETTINGS):
    return dict(
        activation_audit(tables, settings).select("assetid", "date_to_update").collect()
    )


def test_proposes_later_of_start_and_created_dates_or_null_without_start_date(spark):
    tables = make_tables(
        spark,
        crm_contract=[make_contract(), make_contract("unstarted", startdate=None)],
        crm_asset=[
            asset("after"),
            asset("before", createddate="2023-12-31 23:59:59"),
            asset("ageless", createddate=None),
            asset("no start", "unstarted"),
            asset("neither", "unstarted", createddate="n/d"),
            asset("empty date", vlocity_cmt__activationdate__c=""),
        ],
    )
    assert get_proposed_dates(tables) == {
        "after": "2024-03-01",
        "before": "2024-02-01",
        "no start": None,
        "neither": None,
    }
    assert (
        get_proposed_dates(tables, replace(SETTINGS, fallback_to_created=True))[
            "no start"
        ]
        == "2024-03-01"
    )


def test_crm_codes_are_configurable(spark):
    tables = make_tables(
        spark,
        crm_contract=[make_contract(status="ON")],
        crm_asset=[asset("a", status="ON")],
    )
    assert list(
        get_proposed_dates(tables, replace(SETTINGS, codes=CrmCodes(active="ON")))
    ) == ["a"]


def test_activation_filters_on_record_type_and_email_on_contract_type(spark):
    tables = make_tables(
        spark,
        crm_contract=[make_contract(recordtypeid="type-HW", billing_id__c="bill")],
        crm_asset=[asset("a")],
        crm_account=[make_billing_account("bill", ""), customer()],
        crm_contact=[{"id": "person"}],
    )
    assert get_proposed_dates(tables) == {}
    assert_same_rows(email_patch(tables, SETTINGS), [("person", "")])


@pytest.mark.parametrize(
    "rule",
    [ACTIVATION_DATE, ASSET_TERMINATION, TERMINATION_REASON],
    ids=lambda rule: rule.name,
)
def test_malformed_timestamp_fails_only_in_strict_mode(spark, rule):
    tables = make_tables(
        spark,
        crm_contract=[
            CEASED_CONTRACT,
            make_contract("live", startdate="2023-02-30 00:00:00"),
        ],
        crm_asset=[asset("a"), asset("b", "live")],
        crm_order=[order("o", created="yesterday")],
    )
    assert len(rule.find(tables, SETTINGS).collect()) == 1
    with pytest.raises(PySparkException, match="Malformed CRM time"):
        rule.find(tables, replace(SETTINGS, strict=True)).collect()


def test_summary_counts_assets_of_other_product_lines_as_one(spark):
    assets = [asset(asset_id) for asset_id in ("tv1", "tv1", "tv2")] + [
        asset(asset_id, rootproductspec__c="TELCO") for asset_id in "xyz"
    ]
    summary_df = summarize_ceased_contracts(
        make_tables(spark, crm_contract=[CEASED_CONTRACT], crm_asset=assets),
        SETTINGS,
        True,
    )
    assert_same_rows(summary_df.select("numero_asset_attivi", "live_assets"), [(3, 5)])


def test_summary_sorts_by_asset_count_descending_and_includes_unpatched_migration_fees(
    spark,
):
    tables = make_tables(
        spark,
        crm_contract=[CEASED_CONTRACT, make_contract("c2", "CESSATO")],
        crm_asset=[
            asset("fee", productcode="COSTI_DI_MIGRAZIONE_BB"),
            asset("a", "c2"),
            asset("b", "c2"),
        ],
    )
    assert [
        row.contratto_id
        for row in summarize_ceased_contracts(tables, SETTINGS).collect()
    ] == ["c2", "c1"]
    assert_same_rows(termination_patch(tables, SETTINGS).select("id"), [("a",), ("b",)])


@pytest.mark.parametrize(
    ("newer", "disconnected_at", "blocker"),
    [
        ({}, "2024-06-01T08:00:00.000+0000", None),
        ({"offertype__c": "BB"}, None, "OFFER_MISMATCH"),
        (
            {"type": "CONTRACT_RECONNECTION"},
            "2024-06-01T08:00:00.000+0000",
            "RECONNECTED",
        ),
        ({"status": "SUBMITTED"}, "2024-06-01T08:00:00.000+0000", "UNFINISHED"),
        (
            {"status": "SUBMITTED", "tv": None, "bb": "c1"},
            "2024-05-01T08:00:00.000+0000",
            "UNFINISHED",
        ),
        (
            {"status": "SUBMITTED", "created": "2024-05-01 08:00:00"},
            "2024-05-01T08:00:00.000+0000",
            "UNFINISHED",
        ),
        (
            {"status": "SUBMITTED", "created": "2099-02-30 08:00:00"},
            "2024-05-01T08:00:00.000+0000",
            None,
        ),
    ],
    ids=[
        "closure",
        "other offer",
        "reconnection",
        "unfinished",
        "other link",
        "tie",
        "malformed",
    ],
)
def test_latest_order_determines_disconnect_date_and_blocker(
    spark, newer, disconnected_at, blocker
):
    orders = [order("o1"), order("o2", **{"created": "2024-06-01 08:00:00", **newer})]
    tables = make_tables(
        spark, crm_contract=[CEASED_CONTRACT], crm_asset=[asset("a")], crm_order=orders
    )
    assert (
        termination_patch(tables, SETTINGS).first().vlocity_cmt__disconnectdate__c
        == disconnected_at
    )
    assert [
        row.blocker for row in get_blocked_contracts(tables, SETTINGS).collect()
    ] == ([blocker] if blocker else [])


def test_limit_applies_after_blocked_contracts_are_filtered_out(spark):
    contracts = [make_contract(contract_id, "CESSATO") for contract_id in "dcbaZ"]
    tables = make_tables(
        spark,
        crm_contract=contracts,
        crm_order=[order(f"o{contract_id}", tv=contract_id) for contract_id in "dcbZ"],
    )
    assert [
        row.id for row in build_reason_patch(tables, SETTINGS, limit=2).collect()
    ] == ["Z", "b"]


def test_audits_are_compared_by_asset_id(spark):
    def build_audit(*asset_ids):
        tables = make_tables(
            spark,
            crm_contract=[make_contract(startdate=None)],
            crm_asset=list(map(asset, asset_ids)),
        )
        return activation_audit(tables, SETTINGS)

    changes_df = compare_audits(build_audit("a", "b"), build_audit("b", "c")).select(
        "assetid", "change"
    )
    assert_same_rows(changes_df, [("a", "FIXED"), ("b", "STILL_OPEN"), ("c", "NEW")])


@pytest.mark.parametrize("names", [[], [""], ["contact_email_updater", "no_such_rule"]])
def test_missing_and_unknown_rule_names_are_rejected(names):
    with pytest.raises(ValueError, match="choose from"):
        get_rules_by_name(names)
