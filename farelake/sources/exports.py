"""Sorted reports and their single-file CSV exports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from farelake.functions.text import quoted
from farelake.sources import storage


@dataclass(frozen=True)
class Report:
    """A result set and its sort order. Its size depends on the date range, not on the number of trips."""

    name: str
    rows: DataFrame
    order: Sequence[Column | str]

    def sorted(self) -> DataFrame:
        """Return the rows in the report's sort order."""
        return self.rows.orderBy(*self.order)

    def export(self, output_dir: str) -> None:
        """Overwrite `<output_dir>/<name>` with a single sorted CSV file that includes a header."""
        export_df = format_doubles(
            self.rows.repartition(1).sortWithinPartitions(*self.order)
        )
        export_df.write.mode("overwrite").option("header", True).csv(
            storage.join(output_dir, self.name)
        )

    def exported(self, output_dir: str) -> DataFrame:
        """Read the export from `output_dir`, numbering its data rows from 1 in `line_no`."""
        # Spark never splits a file in multiLine mode, so the IDs within the single file are consecutive.
        reader = self.rows.sparkSession.read.schema(self.rows.schema).options(
            header=True, multiLine=True
        )
        export_df = reader.csv(storage.join(output_dir, self.name))
        return export_df.withColumn(
            "line_no", (monotonically_increasing_id() + 1).cast("int")
        )


def format_doubles(df: DataFrame) -> DataFrame:
    """Format double columns as plain decimals. Spark would otherwise write a month's revenue as 7.747057792E7."""
    sql_template = (
        "IF(abs({0}) < 1e18, format_number({0}, '0.0#################'), string({0}))"
    )
    double_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "double" and df.columns.count(name) == 1
    ]
    return df.withColumns(
        {name: expr(sql_template.format(quoted(name))) for name in double_columns}
    )
