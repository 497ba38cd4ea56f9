"""What a correction rule is, and the four that are built in."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mendline.reconciliation.activation import activation_audit
from mendline.reconciliation.contact_email import email_patch
from mendline.reconciliation.settings import RunSettings
from mendline.reconciliation.termination import termination_patch
from mendline.reconciliation.termination_reason import build_reason_patch
from mendline.sources.tables import Tables


@dataclass(frozen=True)
class PatchTarget:
    """The table that a patch corrects, and which of the patch's columns go to which of the table's.

    A null in the patch keeps the stored value, unless ``write_nulls``.
    """

    table: str
    mapping: Mapping[str, str]
    write_nulls: bool = False


@dataclass(frozen=True)
class Rule:
    """``find`` gives the audit rows, in which ``key`` is the record's id.

    The patch is those rows, narrowed to ``patch_columns`` if given. Only a rule with a ``target`` can be
    applied here; any rule can be published for an outside loader.
    """

    name: str
    find: Callable[[Tables, RunSettings], DataFrame]
    target: PatchTarget | None = None
    key: str = "id"
    patch_columns: Sequence[str] = ("*",)

    def patch(self, findings: DataFrame) -> DataFrame:
        return findings.select(*self.patch_columns)


ACTIVATION_DATE = Rule(
    "asset_activation_date_updater",
    activation_audit,
    PatchTarget("crm_asset", {"date_to_update": "vlocity_cmt__activationdate__c"}),
    key="assetid",
    patch_columns=("assetid", "date_to_update"),
)
_DISCONNECTION_COLUMNS = (
    "status",
    "vlocity_cmt__provisioningstatus__c",
    "vlocity_cmt__disconnectdate__c",
    "vlocity_cmt__action__c",
)
ASSET_TERMINATION = Rule(
    "asset_product_termination_updater",
    termination_patch,
    PatchTarget("crm_asset", {column: column for column in _DISCONNECTION_COLUMNS}),
)
CONTACT_EMAIL = Rule(
    "contact_email_updater",
    email_patch,
    PatchTarget("crm_contact", {"email_to_update": "email"}),
)
TERMINATION_REASON = Rule(
    "contract_termination_reason_updater",
    lambda tables, settings: build_reason_patch(
        tables, settings, settings.reason_limit
    ),
    PatchTarget("crm_contract", {"causale_cessazione__c": "causale_cessazione__c"}),
)
BUILT_IN_RULES = (ACTIVATION_DATE, ASSET_TERMINATION, CONTACT_EMAIL, TERMINATION_REASON)


def get_rules_by_name(
    names: Sequence[str], available: Iterable[Rule] = BUILT_IN_RULES
) -> list[Rule]:
    """Look rules up before anything runs, refusing an empty list and unknown names."""
    by_name = {rule.name: rule for rule in available}
    unknown = [name for name in names if name not in by_name]
    if unknown or not names:
        problem = f"Unknown rule {unknown[0]!r}" if unknown else "No rule named"
        raise ValueError(f"{problem}; choose from {', '.join(by_name)}")
    return [by_name[name] for name in dict.fromkeys(names)]
