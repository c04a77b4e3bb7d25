"""Report types: which feed a report reads and which of its totals are business measures.

A new report type is one more ``ReportDefinition``; every job takes the definition as
an argument instead of branching on the type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DoubleType, StringType, StructType

from feed_audit.sources import schemas as S

ROWS = "scrapper_rows"


@dataclass(frozen=True)
class ReportDefinition:
    report_type: str
    source_table: str
    row_id: str
    declared: StructType
    # source column -> widened measure column, in output order
    measures: tuple[tuple[str, str], ...]

    @property
    def kpis(self) -> tuple[str, ...]:
        """Business measures; an outlier in one of them is what makes a series suspicious."""
        return tuple(dst for _, dst in self.measures)

    @property
    def metrics(self) -> tuple[str, ...]:
        """Every tested daily figure: the business measures and the row count."""
        return (*self.kpis, ROWS)

    @property
    def raw_export_schema(self) -> StructType:
        """Columns of the raw CSV export: the day label as stored and the widened measures."""
        return S.schema(("daily", StringType()), *[(dst, DoubleType()) for _, dst in self.measures])

    @property
    def missing_measures(self) -> tuple[str, ...]:
        """Warehouse measures this report does not have; they are stored as 0."""
        return tuple(m for m in S.MEASURES if m not in self.metrics)


SELLOUT = ReportDefinition(
    report_type="SELLOUT",
    source_table="sellout_rows",
    row_id="sellout_id",
    declared=S.SELLOUT_ROWS,
    measures=(("pos_qty", "scrapper_pos_qty"), ("pos_sales", "scrapper_pos_sales")),
)

INVENTORY = ReportDefinition(
    report_type="INVENTORY",
    source_table="inventory_rows",
    row_id="inventory_id",
    declared=S.INVENTORY_ROWS,
    measures=(("curr_on_hand_qty", "scrapper_curr_on_hand_qty"),),
)

REPORTS = {r.report_type: r for r in (SELLOUT, INVENTORY)}
