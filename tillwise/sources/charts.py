"""Chart datasets: small CSV files that any plotting tool can render."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwise.sources.tables import empty_dataframe
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Chart:
    """The name, schema and sort order of a chart dataset."""

    name: str
    schema: str
    order_by: Sequence[str]

    def write(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Overwrite the chart dataset and return it as stored."""
        return warehouse.write_csv(
            self.name, df.to(StructType.fromDDL(self.schema)), self.order_by
        )

    def skip(
        self, warehouse: Warehouse, reason: str, level: int = logging.WARNING
    ) -> DataFrame:
        """Log why the chart is skipped, unpublish any output from an earlier run and return an empty DataFrame."""
        log.log(level, "Skipping %s: %s", self.name, reason)
        warehouse.withdraw(self.name)
        return empty_dataframe(warehouse.spark, self.schema)
