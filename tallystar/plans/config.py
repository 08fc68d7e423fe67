"""Configuration for a single load."""

import json
from dataclasses import dataclass
from pathlib import Path

from tallystar.rules import DEFAULT_RULES, Rules
from tallystar.warehouse.external import ExternalWarehouse
from tallystar.warehouse.specs import FACT, MONTHLY_FACT, TableSpec
from tallystar.warehouse.star import WRITE_MODES

_FACT_LAYOUTS = {"day": FACT, "month": MONTHLY_FACT}


@dataclass(frozen=True)
class LoadConfig:
    """Source and target settings for a load. Exactly one of the three input types must be set.

    Attributes:
        database: The catalog database that holds the star schema.
        location: The directory for the database's tables; defaults to the location chosen by the catalog.
        allocations_csv: Together with ``entries_csv``, a single pair of exports of any size.
        deliveries_table: A Parquet table of deliveries, with the contents of both files in each row.
        deliveries_folder: An inbox of ``<delivery_id>/allocations.csv`` and ``entries.csv`` files of any size.
        mode: ``append`` adds to the stored tables, ``overwrite`` replaces them.
        partition_by: The fact table's partition granularity, ``day`` or ``month``.
        multiline: Whether quoted fields in the export pair or inbox files may contain line breaks.
        quarantine: Quarantine invalid rows from an export pair and load the rest, instead of failing.
        skip_resends: Skip deliveries whose records were already seen in this load or an earlier one with this
            option. Tables are then partitioned by load, so all loads into a database must use the same setting.
        publish_to: An external warehouse that also receives the seven tables.
        rules: Null tokens, date formats and key width.
    """

    database: str
    location: str | None = None
    allocations_csv: str | None = None
    entries_csv: str | None = None
    deliveries_table: str | None = None
    deliveries_folder: str | None = None
    mode: str = "append"
    partition_by: str = "day"
    multiline: bool = True
    quarantine: bool = False
    skip_resends: bool = False
    publish_to: ExternalWarehouse | None = None
    rules: Rules = DEFAULT_RULES

    def __post_init__(self) -> None:
        if bool(self.allocations_csv) != bool(self.entries_csv):
            raise ValueError("allocations_csv and entries_csv must be given together")
        if (
            sum(
                map(
                    bool,
                    (
                        self.allocations_csv,
                        self.deliveries_table,
                        self.deliveries_folder,
                    ),
                )
            )
            != 1
        ):
            raise ValueError(
                "Give one input: a pair of CSV exports, deliveries_table or deliveries_folder"
            )
        if self.mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {', '.join(WRITE_MODES)}")
        if self.partition_by not in _FACT_LAYOUTS:
            raise ValueError(f"partition_by must be one of {', '.join(_FACT_LAYOUTS)}")
        if self.quarantine and not self.allocations_csv:
            raise ValueError(
                "quarantine applies to a pair of exports; a delivery loads whole or not at all"
            )
        if self.skip_resends and (self.allocations_csv or self.mode != "append"):
            raise ValueError("skip_resends applies to deliveries that are appended")
        if self.publish_to and self.mode != "append":
            raise ValueError(
                "publish_to only appends; it never replaces what another system stores"
            )

    @classmethod
    def from_file(cls, path: str) -> "LoadConfig":
        """Read the settings from a JSON object whose keys are the attribute names."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        rules = settings.pop("rules", {})
        rules_kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in rules.items()
        }
        publish_settings = settings.pop("publish_to", None)
        return cls(
            **settings,
            rules=Rules(**rules_kwargs),
            publish_to=(
                ExternalWarehouse(**publish_settings) if publish_settings else None
            ),
        )

    @property
    def fact_spec(self) -> TableSpec:
        return _FACT_LAYOUTS[self.partition_by]
