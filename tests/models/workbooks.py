import csv
import io

from tests.models.common import group_by, model


def pipe_line(cells):
    csv.writer(buffer := io.StringIO(), delimiter="|").writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


@model
def workbook_export(tables):
    cells = [
        cell
        for cell in tables.workbook_cells
        if cell.release in ("old", "new") and min(cell.row_no, cell.col_no) > 0
    ]
    sheets = group_by(cells, lambda cell: (cell.workbook_id, cell.release, cell.sheet))
    for key, sheet_cells in sheets.items():
        in_both_releases = all(
            (key[0], release, key[2]) in sheets for release in ("old", "new")
        )
        metadata = in_both_releases, sum(
            other_key[:2] == key[:2] for other_key in sheets
        )
        values = {
            (cell.row_no, cell.col_no): cell.cell_value
            for cell in sheet_cells
            if cell.cell_value
        }
        if not values:
            yield *key, 0, None, *metadata
            continue
        num_rows, num_cols = map(max, zip(*values))
        names = [
            values.get((1, column + 1), f"Unnamed: {column}")
            for column in range(num_cols)
        ]
        header = [
            name + f".{names[:i].count(name)}" * (name in names[:i])
            for i, name in enumerate(names)
        ]
        yield *key, 1, pipe_line(header), *metadata
        for row in range(2, num_rows + 1):
            yield *key, row, pipe_line(
                [values.get((row, column + 1), "") for column in range(num_cols)]
            ), *metadata
