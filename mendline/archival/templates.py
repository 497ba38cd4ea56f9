"""Delivery templates supported by the archive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# Job statuses, and the file names that the archive expects in a delivery folder.
READY = "READY"
ARCHIVED = "ARCHIVED"
SKIPPED = "ARCHIVAL SKIPPED"
MANIFEST_NAME = "index.csv"
MARKER_NAME = "STARTDMS"
ARCHIVE_TIME_ZONE = "Europe/Rome"


@dataclass(frozen=True)
class Template:
    """Configuration for one type of delivery.

    Jobs are matched by ``description_prefix``. A template without a prefix gets its documents from the settings.
    """

    name: str
    description_prefix: str | None
    delimiter: str
    manifest_fields: tuple[str, ...]
    needs_details: bool = False
    source_prefix: str = "jobs/"


CONTRACTS = Template(
    "CONTRATTO", "SIL", "||", ("input_file_name", "cga", "output_file_name")
)
SIGNED_DOCUMENTS = Template(
    "DIGITAL",
    "Apollo",
    "#",
    (
        "output_file_name",
        "ds_mode",
        "ds_date_time",
        "ds_id_cgs",
        "contract_type",
        "tv_order_number",
        "bb_order_number",
        "hw_order_number",
        "offer_type",
    ),
    needs_details=True,
)
WORK_ORDERS = Template(
    "SOAS",
    "Report",
    "#",
    ("contract_code_tv", "work_order_number", "template", "output_file_name"),
    needs_details=True,
)
TERMS = Template("CGA", None, "|", ("cga_version", "file_name"), source_prefix="terms/")

JOB_TEMPLATES = (CONTRACTS, SIGNED_DOCUMENTS, WORK_ORDERS)
TEMPLATES = (*JOB_TEMPLATES, TERMS)


def get_template(name: str) -> Template:
    for template in TEMPLATES:
        if template.name == name:
            return template
    raise ValueError(
        f"Unknown template {name!r}; choose from {', '.join(t.name for t in TEMPLATES)}"
    )


def match_template(
    description: Column, templates: Sequence[Template] = JOB_TEMPLATES
) -> Column:
    """Return the name of the first template whose prefix matches the job description, or null if none does."""
    return coalesce(
        *(when(description.startswith(t.description_prefix), t.name) for t in templates)
    )


def select_by_template(
    templates: Sequence[Template], value_fn: Callable[[Template], Column | int]
) -> Column:
    """Return the result of ``value_fn`` for the template named in each row's ``template`` column."""
    return coalesce(*(when(col("template") == t.name, value_fn(t)) for t in templates))
