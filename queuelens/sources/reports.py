"""Write human-readable CSV reports with RFC 4180 quoting, preserving whitespace and line breaks."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.scaling.bounds import collect_bounded, is_broadcastable
from queuelens.sources import files

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(
    report: DataFrame, path: str, *order: Column | str, mode: str = "overwrite"
) -> None:
    """Write a small report (teams, months or a fixed-size sample) as one CSV file, sorted by ``order`` if given."""
    coalesced_df = report.coalesce(1)
    (coalesced_df.sortWithinPartitions(*order) if order else coalesced_df).write.csv(
        path, mode=mode, **CSV_OPTIONS
    )


def announce(report: DataFrame, path: str, *order: Column | str) -> None:
    """Write a job's metrics as a report, and log them if INFO logging is enabled."""
    write_report(report, path, *order)
    if log.isEnabledFor(logging.INFO):
        lines = collect_bounded(report.sparkSession.read.text(path), "report lines")
        log.info("%s\n%s", path, "\n".join(line.value for line in lines))


def write_matrix(counts: DataFrame, path: str, rows: str, columns: str) -> None:
    """Write ticket counts as a crosstab of the observed values of ``rows`` and ``columns``.

    CSV lines are built as text on the executors, which avoids pivot limits and column name collisions. A large matrix
    is written as multiple part files, to be concatenated in filename order.
    """
    cells_df = (
        counts.dropna(subset=[rows, columns])
        .groupBy(rows, columns)
        .sum("tickets")
        .toDF("row", "name", "tickets")
    )
    # An unpartitioned window is safe here because it only covers the header's column names.
    header_window = Window.orderBy("name")
    position_cols = {
        "place": F.row_number().over(header_window),
        "width": F.count("*").over(Window.partitionBy()),
    }
    names_df = cells_df.select("name").distinct()
    sparse_rows = cells_df.join(names_df.withColumns(position_cols), "name").groupBy(
        "row", "width"
    )
    sparse_rows = sparse_rows.agg(
        F.sort_array(F.collect_list(F.struct("place", "tickets"))).alias("cells")
    )

    def format_cell(cell: Column, index: Column) -> Column:
        num_missing = (
            cell["place"] - F.coalesce(F.get("cells", index - 1)["place"], F.lit(0)) - 1
        )
        return F.concat(
            F.repeat(F.lit(",0"), num_missing),
            F.lit(","),
            cell["tickets"].cast("string"),
        )

    trailing_zeros = F.repeat(
        F.lit(",0"), (F.col("width") - F.element_at("cells", -1)["place"]).cast("int")
    )
    line = F.concat(
        _quote_csv_field(F.col("row")),
        F.array_join(F.transform("cells", format_cell), ""),
        trailing_zeros,
    )
    header = F.concat_ws(
        ",",
        F.lit(rows),
        F.transform(F.sort_array(F.collect_list("name")), _quote_csv_field),
    )
    lines_df = sparse_rows.select("row", line.alias("line")).union(
        names_df.select(F.lit(None), header)
    )
    sorted_df = (
        lines_df.coalesce(1).sortWithinPartitions("row")
        if is_broadcastable(counts)
        else lines_df.orderBy("row")
    )
    sorted_df.select("line").write.mode("overwrite").text(path)
    files.change_extension(counts.sparkSession, path, ".txt", ".csv")


def _quote_csv_field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[,"\r\n]'), quoted).otherwise(value)
