"""End-to-end ETL: read CSV exports, then build, validate and write the star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallystar.jobs import job
from tallystar.operators.facts import StarSchema, build_star_schema
from tallystar.operators.gate import validate_parsed_deliveries
from tallystar.operators.validation import find_export_violations, require_no_violations
from tallystar.plans.config import LoadConfig
from tallystar.plans.loads import QUARANTINE, build_quarantine_rows
from tallystar.runtime import materialize, spread
from tallystar.sources.csv_files import read_export
from tallystar.sources.deliveries import ParsedDeliveries, parse_deliveries
from tallystar.sources.inbox import read_inbox
from tallystar.sources.layouts import ALLOCATION_EXPORT, ENTRY_EXPORT
from tallystar.sources.tables import DELIVERIES
from tallystar.warehouse.ledger import DeliveryLedger
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.star import WRITE_MODES, StoredStar, validate_star
from tallystar.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)

REJECTED_DELIVERIES = TableSpec(
    "refused_deliveries", "delivery_id BIGINT NOT NULL, status STRING NOT NULL"
)


def run_load(spark: SparkSession, config: LoadConfig) -> StoredStar:
    """Create the database and its tables if they are missing, and load the configured input into them.

    For a single pair of exports, any violation raises ``ValidationError`` before anything is loaded, unless
    quarantine is enabled. For deliveries, invalid ones are recorded in ``refused_deliveries`` with their
    rejection reason, and the rest are loaded.
    """
    warehouse = Warehouse(spark, config.database, config.location)
    stored_star = StoredStar(warehouse, config.fact_spec, numbered=config.skip_resends)
    if config.allocations_csv:
        _load_exports(stored_star, config)
    elif config.skip_resends:
        _load_new_deliveries(stored_star, config)
    else:
        _load_deliveries(stored_star, config)
    logger.info("Loaded the star into %s", config.database)
    return stored_star


def _load_exports(stored_star: StoredStar, config: LoadConfig) -> None:
    spark, rules = stored_star.spark, config.rules
    allocations = read_export(
        spark, config.allocations_csv, ALLOCATION_EXPORT, rules, config.multiline
    )
    entries = spread(
        read_export(spark, config.entries_csv, ENTRY_EXPORT, rules, config.multiline)
    )
    if not config.quarantine:
        require_no_violations(find_export_violations(allocations, entries, rules))
    star = build_star_schema(allocations, entries, rules)
    stored_star.load(star, config.mode)
    if config.quarantine:
        WRITE_MODES[config.mode](
            stored_star.warehouse.table(QUARANTINE),
            build_quarantine_rows(allocations, entries, rules),
        )
    _publish(star, config)


def _load_deliveries(stored_star: StoredStar, config: LoadConfig) -> None:
    star, rejected = _validate_deliveries(
        _read_deliveries(stored_star.spark, config), config
    )
    WRITE_MODES[config.mode](stored_star.warehouse.table(REJECTED_DELIVERIES), rejected)
    stored_star.write(star, config.mode)
    _publish(star, config)


def _load_new_deliveries(stored_star: StoredStar, config: LoadConfig) -> None:
    """Load unseen deliveries under the next load number. A retry overwrites a load the ledger has not committed."""
    deliveries = _read_deliveries(stored_star.spark, config)
    ledger = DeliveryLedger(stored_star.warehouse)
    contents = materialize(deliveries.contents(), "delivery_contents")
    star, rejected = _validate_deliveries(
        deliveries.only(ledger.unseen(contents)), config
    )
    load_no = ledger.next_load()
    stored_star.warehouse.table(
        REJECTED_DELIVERIES.sliced_by("load_no")
    ).overwrite_slice(rejected, load_no)
    stored_star.write_load(star, load_no)
    _publish(star, config)
    ledger.record(contents)


def _read_deliveries(spark: SparkSession, config: LoadConfig) -> ParsedDeliveries:
    if config.deliveries_table:
        return parse_deliveries(
            spread(DELIVERIES.read_path(spark, config.deliveries_table)), config.rules
        )
    return read_inbox(spark, config.deliveries_folder, config.rules, config.multiline)


def _validate_deliveries(
    deliveries: ParsedDeliveries, config: LoadConfig
) -> tuple[StarSchema, DataFrame]:
    """Return the validated star schema for accepted deliveries and the statuses of rejected ones."""
    validation_result = validate_parsed_deliveries(deliveries, config.rules)
    rejected = validation_result.verdicts.filter("status <> 'ok'")
    if count := rejected.count():
        logger.warning(
            "Refused %d deliveries; see %s.%s",
            count,
            config.database,
            REJECTED_DELIVERIES.name,
        )
    return validate_star(validation_result.star()), rejected


def _publish(star: StarSchema, config: LoadConfig) -> None:
    if config.publish_to:
        config.publish_to.append(star)


@job
def star_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid deliveries into a new database and return the fact table."""
    target = Warehouse.scratch(spark, "star")
    config = LoadConfig(
        target.database, target.location, deliveries_table=DELIVERIES.path(data_dir)
    )
    return run_load(spark, config).fact.read()
