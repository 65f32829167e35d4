"""DuckDB SQL for reading columns by header name."""

from rollcall.operators.headers import Header


def accepted_files_sql(header: Header, lines: str) -> str:
    """Build a subquery for files that have all required columns, including their ``headings``."""
    return f"""(
SELECT file_id, school_id, run_date, line_no, cells AS headings FROM {lines}
WHERE line_no = {header.line_no} AND list_has_all(cells, {list(header.names)}))"""


def data_lines_sql(files: str, lines: str) -> str:
    """Build a subquery for the data lines of the given accepted files, including their ``headings``."""
    return f"""(
SELECT l.*, headings
FROM {lines} l JOIN {files} f ON f.file_id = l.file_id AND l.line_no > f.line_no)"""


def cell_by_header(name: str) -> str:
    """Build an expression for the named column's value, or an empty string if the line is too short."""
    return f"coalesce(cells[list_position(headings, '{name}')], '')"
