"""CRM code values and per-run settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from mendline.functions.times import to_naive_utc


@dataclass(frozen=True)
class CrmCodes:
    """Status, type and product codes as stored in the CRM. Matching is exact, including case and whitespace."""

    active: str = "ATTIVO"
    ceased: str = "CESSATO"
    electronic_billing: str = "ELETTRONICO"
    default_reason: str = "BONIFICA DA IT"

    tv: str = "TV"
    broadband: str = "BB"
    hardware: str = "HW"
    service_types: tuple[str, ...] = ("TV", "MA", "BB")

    closure: str = "CLOSE_CONTRACT"
    reconnection: str = "CONTRACT_RECONNECTION"
    change: str = "CHANGE_CONSISTENCY"
    cease_action: str = "CEASE"
    completed_statuses: tuple[str, ...] = ("COMPLETED", "Completato")
    underway_statuses: tuple[str, ...] = ("SUBMITTED", "EXECUTION", "Activated")

    broadband_line: str = "TELCO"
    non_tv_lines: tuple[str, ...] = ("TELCO", "LLAMA")
    penalty_marker: str = "PENAL"
    exit_fees: tuple[str, ...] = (
        "EXIT_FEE_TV",
        "COSTI_DI_DISATTIVAZIONE_TV",
        "COSTI_DI_CESSAZIONE_BB",
    )
    switching_fees: tuple[str, ...] = (
        "COSTI_DI_MIGRAZIONE_BB",
        "COSTI_RIATTIVAZIONE_BB",
    )
    deleted: str = "Deleted"
    disconnect: str = "Disconnect"

    @classmethod
    def from_json(cls, overrides: Mapping[str, str | list[str]]) -> CrmCodes:
        """Return the default codes with ``overrides`` applied: a string for a single code, a list for a group."""
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
        for name, value in kwargs.items():
            if name not in vars(cls()) or not isinstance(
                value, type(getattr(cls, name))
            ):
                raise ValueError(
                    f"{name!r} is no code that can be set to {overrides[name]!r}"
                )
        return cls(**kwargs)


@dataclass(frozen=True)
class RunSettings:
    """Settings for a single run. Rules use ``run_time`` and never read the system clock.

    A malformed timestamp is treated as null, or fails the run if ``strict`` is set. With ``fallback_to_created``,
    the proposed date for an asset whose contract has no known start is the asset's creation date instead of null.
    ``reason_limit`` caps the number of contracts that receive the default termination reason per run.
    """

    run_time: datetime
    strict: bool = False
    fallback_to_created: bool = False
    codes: CrmCodes = CrmCodes()
    reason_limit: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "run_time", to_naive_utc(self.run_time))

    @property
    def tag(self) -> str:
        """Version tag for this run's stored outputs, used to find them after a restart."""
        return self.run_time.isoformat()
