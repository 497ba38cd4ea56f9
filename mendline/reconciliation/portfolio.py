"""Profile relationships between accounts, contracts and products to estimate a cleanup's impact before it runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from mendline.operators.graph import connected_components, find_roots
from mendline.operators.joins import salted_join
from mendline.reconciliation.contracts import (
    BROADBAND_LINK_COLUMN,
    TV_LINK_COLUMN,
    active_assets,
)
from mendline.reconciliation.settings import RunSettings
from mendline.scratch import materialize
from mendline.sources.tables import Tables


def find_root_accounts(accounts_df: DataFrame) -> DataFrame:
    """Return each account's root account and depth, setting ``in_loop`` if its parent chain contains a cycle."""
    roots_df = find_roots(accounts_df.select("id", col("parentid").alias("parent")))
    return roots_df.select(
        "id",
        col("root").alias("root_id"),
        col("depth").cast("int"),
        isnull("root").alias("in_loop"),
    )


def find_contract_bundles(tables: Tables, settings: RunSettings) -> DataFrame:
    """Group contracts connected by orders into bundles, and flag bundles with both active and ceased contracts."""
    contracts_df = tables["crm_contract"].select(col("id").alias("node"), "status")
    pairs_df = (
        tables["crm_order"]
        .select(col(TV_LINK_COLUMN).alias("a"), col(BROADBAND_LINK_COLUMN).alias("b"))
        .dropna()
    )
    endpoints_df = pairs_df.withColumn("node", explode(array("a", "b"))).withColumn(
        "edge", xxhash64("a", "b")
    )
    edges_df = (
        salted_join(endpoints_df, contracts_df, "node", "left_semi", by="edge")
        .groupBy("a", "b")
        .agg(
            *(
                bool_or(col("node") == col(endpoint)).alias(f"{endpoint}_exists")
                for endpoint in "ab"
            )
        )
        .filter("a_exists and b_exists")
    )
    members_df = materialize(
        contracts_df.join(connected_components(edges_df), "node", "left").select(
            col("node").alias("contract_id"),
            coalesce("component", "node").alias("bundle_id"),
            "status",
        )
    )

    def any_has_status(status: str) -> Column:
        return bool_or(col("status").eqNullSafe(status))

    bundle_stats_df = members_df.groupBy("bundle_id").agg(
        count(lit(1)).alias("bundle_size"),
        (
            any_has_status(settings.codes.active)
            & any_has_status(settings.codes.ceased)
        ).alias("partly_ceased"),
    )
    enriched_df = salted_join(
        members_df, bundle_stats_df, "bundle_id", by="contract_id"
    )
    return enriched_df.select(
        "contract_id", "bundle_id", "bundle_size", "partly_ceased"
    )


def estimate_contracts_per_product(
    tables: Tables, settings: RunSettings, precision: int = 14
) -> DataFrame:
    """Estimate, per product, the number of distinct contracts with an active asset and how many of them have ceased.

    Each task shuffles HyperLogLog sketches of ``2 ** precision`` buckets per product instead of the contract ids.
    """
    contracts_df = tables["crm_contract"].select(
        col("id").alias("contract_id"),
        (col("status") == settings.codes.ceased).alias("ceased"),
    )
    assets_df = active_assets(tables["crm_asset"], settings).filter(
        isnotnull("productcode")
    )
    contract_hash = xxhash64("contract_id")
    sketch_inputs = {
        "contracts": contract_hash,
        "ceased_contracts": when(col("ceased"), contract_hash),
    }
    return (
        salted_join(assets_df, contracts_df, "contract_id", by="productcode")
        .groupBy("productcode")
        .agg(
            *(
                hll_sketch_estimate(hll_sketch_agg(ids, precision)).alias(name)
                for name, ids in sketch_inputs.items()
            )
        )
    )


def find_heavy_hitter_contracts(
    assets_df: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return contracts referenced by at least ``min_share`` of the asset rows, with exact ``asset_rows`` counts.

    A frequent-items pass finds at most ``2 / min_share`` candidates, with no false negatives. A second pass
    counts only those candidates, so neither pass shuffles a row per contract.
    """
    contract_ids_df = assets_df.select(
        col("childcontract__c").alias("contract_id")
    ).dropna()
    candidates = contract_ids_df.freqItems(["contract_id"], min_share / 2).first()[0]
    candidate_id = when(col("contract_id").isin(candidates), col("contract_id"))
    counts_df = contract_ids_df.groupBy(candidate_id.alias("contract_id")).agg(
        count(lit(1)).alias("asset_rows")
    )
    return (
        counts_df.agg(
            F.sum("asset_rows").alias("total"),
            collect_list(struct("*")).alias("counts"),
        )
        .select("total", inline("counts"))
        .filter(
            isnotnull("contract_id") & (col("asset_rows") / col("total") >= min_share)
        )
        .drop("total")
    )
