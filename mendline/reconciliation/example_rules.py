"""Example custom rules. A plugin is a module that defines a ``RULES`` list and is passed with ``--plugin``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from mendline.functions.times import crm_time
from mendline.reconciliation.rules import Rule
from mendline.reconciliation.settings import RunSettings
from mendline.sources.tables import Tables


def undated_ceased_assets(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return the ids of ceased assets that have no disconnect date."""
    ceased_df = tables["crm_asset"].filter(col("status") == settings.codes.ceased)
    return (
        ceased_df.filter(isnull("vlocity_cmt__disconnectdate__c"))
        .select("id")
        .distinct()
    )


def contacts_without_id(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return contacts with a null id, which cannot be patched. A valid extract has none, so the run is skipped."""
    return tables["crm_contact"].filter(isnull("id"))


def strict_start_dates(tables: Tables, settings: RunSettings) -> DataFrame:
    """Parse each contract's start date in strict mode, so any malformed value fails the run."""
    start_day = crm_time(col("startdate"), strict=True).cast("date")
    return (
        tables["crm_contract"]
        .filter(isnotnull("startdate"))
        .select("id", start_day.alias("start_day"))
    )


RULES = [
    Rule(func.__name__, func)
    for func in (undated_ceased_assets, contacts_without_id, strict_start_dates)
]
