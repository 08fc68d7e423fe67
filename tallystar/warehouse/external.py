"""Export of the star schema to a warehouse outside the Spark catalog."""

from collections.abc import Mapping
from dataclasses import dataclass

from tallystar.operators.facts import StarSchema
from tallystar.warehouse.specs import STAR_TABLES

_PLACEHOLDER = "{table}"


@dataclass(frozen=True)
class ExternalWarehouse:
    """Any sink that Spark can write to, such as ``jdbc`` or a connector on the classpath.

    Attributes:
        format: The name of the data source.
        options: Writer options, where ``{table}`` is a placeholder for each table's name.
    """

    format: str
    options: Mapping[str, str]

    def __post_init__(self) -> None:
        if not any(_PLACEHOLDER in str(value) for value in self.options.values()):
            raise ValueError(
                f"One option must contain {_PLACEHOLDER}, or all tables would go to one place"
            )

    def append(self, star: StarSchema) -> None:
        """Append the dimensions, then the fact table, writing only declared columns. Never overwrites data."""
        for spec in STAR_TABLES:
            options = {
                name: str(value).replace(_PLACEHOLDER, spec.name)
                for name, value in self.options.items()
            }
            df = star[spec.name].select(*spec.schema.names)
            df.write.format(self.format).options(**options).mode("append").save()
