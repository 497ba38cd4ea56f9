"""Find assets that are still active although their contract has ceased."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, least, lit, struct, when

from mendline.functions.text import first_failed_check
from mendline.operators.joins import salted_join
from mendline.reconciliation.contracts import (
    BROADBAND_LINK_COLUMN,
    TV_LINK_COLUMN,
    active_assets,
    get_latest_orders,
    get_contracts_with_type,
)
from mendline.reconciliation.settings import CrmCodes, RunSettings
from mendline.sources.tables import Tables


def _is_exit_charge(codes: CrmCodes) -> Column:
    """Match penalties and exit fees, which are billed after a contract ends and are expected to stay active."""
    return col("productcode").contains(codes.penalty_marker) | col("productcode").isin(
        *codes.exit_fees
    )


def _is_service(codes: CrmCodes) -> Column:
    return ~_is_exit_charge(codes) & ~col("productcode").isin(*codes.switching_fees)


def _disconnection_checks(codes: CrmCodes) -> list[tuple[Column, str]]:
    """Return the ``(condition, failure reason)`` checks for disconnecting an active asset of a ceased contract."""
    product_line = col("rootproductspec__c")
    matches_line = when(
        col("recordtypename__c") == codes.broadband,
        product_line == codes.broadband_line,
    ).otherwise(product_line.isNull() | ~product_line.isin(*codes.non_tv_lines))
    return [
        (col("has_record_type"), "NO_RECORD_TYPE"),
        (col("recordtypename__c").isin(*codes.service_types), "CONTRACT_TYPE"),
        (col("productcode").isNotNull(), "NO_PRODUCT"),
        (_is_service(codes), "FEE"),
        (matches_line, "OTHER_LINE"),
    ]


def get_assets_to_disconnect(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return the asset rows to disconnect, with their contract and ``disconnected_at``.

    The date comes from the latest lifecycle order on the link column for the contract's type. It is null if that
    order's offer type doesn't match the contract; there is no fallback to older orders. The date is resolved per
    contract, before the join to the much larger asset table.
    """
    codes = settings.codes
    link_column = when(
        col("recordtypename__c") == codes.broadband, BROADBAND_LINK_COLUMN
    ).otherwise(TV_LINK_COLUMN)
    matches_offer = col("offertype__c") == col("record_type_name")
    orders_df = get_latest_orders(
        tables["crm_order"], settings, per_link=True, details=["offertype__c"]
    )
    contracts_df = (
        get_contracts_with_type(tables, codes.ceased)
        .withColumn("link", link_column)
        .join(orders_df, ["contract_id", "link"], "left")
        .withColumn("disconnected_at", when(matches_offer, col("created_at")))
    )
    services_df = active_assets(tables["crm_asset"], settings).filter(
        _is_service(codes)
    )
    assets_df = salted_join(services_df, contracts_df, "contract_id", by="asset_id")
    for condition, _ in _disconnection_checks(codes):
        assets_df = assets_df.filter(condition)
    return assets_df


def termination_patch(tables: Tables, settings: RunSettings) -> DataFrame:
    """Build the patch with the new values for each asset row to disconnect."""
    codes = settings.codes
    return get_assets_to_disconnect(tables, settings).select(
        col("asset_id").alias("id"),
        lit(codes.ceased).alias("status"),
        lit(codes.deleted).alias("vlocity_cmt__provisioningstatus__c"),
        col("disconnected_at").alias("vlocity_cmt__disconnectdate__c"),
        lit(codes.disconnect).alias("vlocity_cmt__action__c"),
    )


def get_assets_left_active(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return active assets of ceased contracts that are not disconnected, with the first failed check as ``reason``."""
    contracts_df = get_contracts_with_type(tables, settings.codes.ceased)
    assets_df = salted_join(
        active_assets(tables["crm_asset"], settings),
        contracts_df,
        "contract_id",
        by="asset_id",
    )
    reason = first_failed_check(_disconnection_checks(settings.codes))
    checked_df = assets_df.select(
        "asset_id", "contract_id", "productcode", reason.alias("reason")
    )
    return checked_df.filter(col("reason").isNotNull()).distinct()


def summarize_ceased_contracts(
    tables: Tables, settings: RunSettings, include_total_count: bool = False
) -> DataFrame:
    """Return ceased contracts with active assets and their latest TV and broadband orders, by descending asset count.

    ``numero_asset_attivi`` counts the assets in the contract's own product line, plus one if it has any others.
    ``include_total_count`` adds ``live_assets``, the full count across all product lines.
    """
    codes = settings.codes
    asset_counts_df = (
        active_assets(tables["crm_asset"], settings)
        .filter(~_is_exit_charge(codes))
        .select(
            "asset_id",
            "contract_id",
            col("rootproductspec__c").eqNullSafe(codes.broadband_line).alias("bb"),
        )
        .distinct()
        .groupBy("contract_id")
        .agg(
            count(lit(1)).alias("live_assets"), count_if("bb").alias("broadband_assets")
        )
    )
    matching_line_count = (
        when(
            col("recordtypename__c") == codes.tv,
            col("live_assets") - col("broadband_assets"),
        )
        .when(col("recordtypename__c") == codes.broadband, col("broadband_assets"))
        .otherwise(0)
    )
    detail_columns = ["order_type", "order_status", "og_action__c", "offertype__c"]
    order_struct = struct(*detail_columns, "created_at")
    orders_df = (
        get_latest_orders(
            tables["crm_order"], settings, per_link=True, details=detail_columns
        )
        .groupBy("contract_id")
        .agg(
            *(
                F.max(when(col("link") == link, order_struct)).alias(link)
                for link in (TV_LINK_COLUMN, BROADBAND_LINK_COLUMN)
            )
        )
    )
    tv_order, broadband_order = (
        when(col(link).offertype__c == col("record_type_name"), col(link))
        for link in (TV_LINK_COLUMN, BROADBAND_LINK_COLUMN)
    )
    return (
        get_contracts_with_type(tables, codes.ceased)
        .filter(col("has_record_type") & (col("recordtypename__c") != codes.hardware))
        .join(asset_counts_df, "contract_id")
        .join(orders_df, "contract_id", "left")
        .select(
            least(matching_line_count + 1, col("live_assets")).alias(
                "numero_asset_attivi"
            ),
            col("contract_id").alias("contratto_id"),
            "order_number__c",
            "data_cessazione_dt__c",
            "recordtypename__c",
            tv_order.order_type.alias("type_tv"),
            tv_order.order_status.alias("status_tv"),
            tv_order.og_action__c.alias("og_action_tv"),
            broadband_order.order_type.alias("type_bb"),
            broadband_order.order_status.alias("status_bb"),
            broadband_order.og_action__c.alias("og_action_bb"),
            tv_order.created_at.alias("createddate_tv"),
            broadband_order.created_at.alias("createddate_bb"),
            *(["live_assets"] if include_total_count else []),
        )
        .orderBy(desc("numero_asset_attivi"), "contratto_id")
    )
