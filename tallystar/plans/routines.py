"""Scheduled routines that update a persistent database from a data directory.

Each routine resumes from the stored state and is safe to rerun after a failure or when there is no new data.
"""

from dataclasses import replace

from tallystar.history.plan import PLAN_HISTORY, update_history
from tallystar.operators.changes import first_versions, latest_versions, newer_versions
from tallystar.operators.facts import build_star_schema
from tallystar.plans.incremental import IncrementalFact
from tallystar.plans.maintenance import MutableFact
from tallystar.plans.resumable import ResumableLoad
from tallystar.sources.tables import ALLOCATION_SNAPSHOTS, ENTRY_CHANGES, read_exports
from tallystar.warehouse.keyed import KeyedTable
from tallystar.warehouse.specs import FACT
from tallystar.warehouse.star import validate_star
from tallystar.warehouse.tables import Warehouse

LOGGED_FACT = replace(FACT, name="fact_as_logged")
EDITED_FACT = replace(FACT, name="fact_as_edited")


def first_load(warehouse: Warehouse, data_dir: str) -> None:
    """Load the star schema into an empty database, or resume an interrupted load."""
    ResumableLoad(warehouse).run(
        validate_star(build_star_schema(*read_exports(warehouse.spark, data_dir)))
    )


def new_entries(warehouse: Warehouse, data_dir: str) -> None:
    """Append the entries logged since the last run to ``fact_as_logged``."""
    IncrementalFact(warehouse, LOGGED_FACT).append_new(
        *read_exports(warehouse.spark, data_dir)
    )


def entry_changes(warehouse: Warehouse, data_dir: str) -> None:
    """Apply new entries and the change feed to ``current_entries`` and the affected dates in ``fact_as_edited``."""
    allocations, entries = read_exports(warehouse.spark, data_dir)
    edited_fact = MutableFact(warehouse, allocations, EDITED_FACT)
    edited_fact.seed(entries)
    changes = ENTRY_CHANGES.read(warehouse.spark, data_dir)
    stored_versions = edited_fact.store.versions.read()
    untracked_entries = entries.join(stored_versions, "entry_id", "left_anti").join(
        latest_versions(changes), "entry_id", "left_anti"
    )
    edited_fact.refresh(
        newer_versions(stored_versions, changes).unionByName(
            first_versions(untracked_entries)
        )
    )


def plan_history(warehouse: Warehouse, data_dir: str) -> None:
    """Update ``plan_history`` with the allocation snapshots that have not been applied yet."""
    update_history(
        KeyedTable(warehouse, PLAN_HISTORY),
        ALLOCATION_SNAPSHOTS.read(warehouse.spark, data_dir),
    )


ROUTINES = {
    routine.__name__: routine
    for routine in (first_load, new_entries, entry_changes, plan_history)
}
